"""Helpers shared by the corpus jobs: reading, intermediate tables and distributed ordering."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir

#: Ranges of the order per shuffle partition in ``number_rows``; more ranges even out the tasks.
RANGES_PER_PARTITION = 8


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the shared folder, used by one run only."""
    return f"{shared_dir(spark)}/vaultlens/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Cuts the lineage, so that lost executors cost no recomputation, and forgets how the rows
    were partitioned, so that a later join shuffles both sides and can split a hot key.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def number_rows(rows: DataFrame, groups: Sequence[str], order: str, tie: str, add: Sequence[str] = ()) -> DataFrame:
    """Number each group's rows from 0 in the order of (``order``, ``tie``), without a task per group.

    ``order`` must be a bigint that is spread evenly, such as a hash. Its range is cut into equal
    parts; rows are numbered within a part and the parts' totals are added up. Adds ``position``,
    and for each column in ``add`` its sum over the earlier rows as ``before_<column>``. The
    result does not depend on how many parts there are.
    """
    spark = rows.sparkSession
    parts = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (parts - 1).bit_length())
    ranged = rows.withColumn("range", F.shiftright(order, 64 - bits))
    keys = [*groups, "range"]
    totals = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_{c}") for c in add])
    earlier = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_at_{c}") for c in ("n", *add)],
    )
    inside = Window.partitionBy(*keys).orderBy(order, tie)
    numbered = ranged.select(
        "*",
        (F.row_number().over(inside) - 1).alias("_row"),
        *[(F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(c)).alias(f"_sum_{c}") for c in add],
    )
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return numbered.join(offsets, same).select(
        *[F.col(c) for c in rows.columns],
        (F.col("_at_n") + F.col("_row")).alias("position"),
        *[(F.col(f"_at_{c}") + F.col(f"_sum_{c}")).alias(f"before_{c}") for c in add],
    )
