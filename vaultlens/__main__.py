"""Run one job from the command line.

    python -m vaultlens JOB FOLDER [--set country=Peru] [--output PATH]
    spark-submit vaultlens/__main__.py JOB FOLDER --output PATH

JOB is a function name of ``vaultlens.jobs`` (for example ``bank_overview``) and FOLDER the
folder of the raw tables. With ``--output`` the result is written there (the path must not
exist yet); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vaultlens import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vaultlens", description="Run a vaultlens job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result to this new path")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a filter of the job, such as country=Peru")
    args = parser.parse_args(argv)
    filters = dict(item.split("=", 1) for item in args.set)

    spark = SparkSession.builder.appName(f"vaultlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder, **filters)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
