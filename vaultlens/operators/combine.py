"""Placing one-row results side by side without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Combine one-row DataFrames with disjoint columns into one row.

    The frames are stacked with a union (each missing column NULL) and collapsed by a global
    aggregate that keeps each column's one non-null value. Unlike a cross join this needs no
    nested-loop join, and each input aggregate stays a separate branch of the same plan.
    """
    names = [c for f in frames for c in f.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"overlapping columns: {names}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    types = {f.name: f.dataType for fr in frames for f in fr.schema.fields}
    return stacked.agg(*[F.max(F.col(c)).cast(types[c]).alias(c) for c in names])


def attach_total(rows: DataFrame, total: DataFrame, column: str) -> DataFrame:
    """Add the single value of the one-row ``total`` frame as ``column`` to every row of ``rows``.

    For small results only (a top-k, a handful of groups): the union and window put those
    rows and the total into one partition.
    """
    from pyspark.sql import Window

    marker = "_is_total"
    stacked = rows.withColumn(marker, F.lit(False)).unionByName(
        total.select(F.col(total.columns[0]).alias(column)).withColumn(marker, F.lit(True)),
        allowMissingColumns=True,
    )
    return (
        stacked.withColumn(column, F.max(F.col(column)).over(Window.partitionBy()))
        .where(~F.col(marker))
        .drop(marker)
    )
