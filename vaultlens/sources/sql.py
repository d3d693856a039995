"""Caller-supplied SQL over the bank tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..model import RAW_NAMES, Tables


def register_views(tables: Tables, names: dict[str, str] | None = None) -> None:
    """Expose each table as a temporary view under its raw name (``bank_transactions``, ...)."""
    names = names or RAW_NAMES
    for t, df in tables.items():
        df.createOrReplaceTempView(names[t])


def run_sql(tables: Tables, query: str, args: Sequence | None = None) -> DataFrame:
    """Run ``query`` with positional ``?`` parameters bound from ``args``.

    The views are registered first, so the query can name any of the six tables. The result
    is lazy; an empty result is an ordinary empty DataFrame, not an error.
    """
    spark: SparkSession = tables.customers.sparkSession
    register_views(tables)
    if args:
        return spark.sql(query, args=list(args))
    return spark.sql(query)
