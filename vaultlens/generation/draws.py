"""Reproducible random draws as column expressions.

Every draw is a hash of (seed, tag, row number): the same row gets the same value on any
cluster layout, partition count or task retry, unlike ``rand(seed)``, which depends on the
partitioning. One tag per drawn quantity keeps the draws independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, tag: str, key) -> Column:
    """A double uniform on (0, 1), from the top 53 bits of xxhash64(seed, tag, key)."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.lit(tag), key)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / _TWO_53


def uniform_between(seed: int, tag: str, key, low: float, high: float) -> Column:
    return F.lit(low) + uniform(seed, tag, key) * (high - low)


def integer_below(seed: int, tag: str, key, n) -> Column:
    """A long uniform on 0 .. n - 1 (``n`` a number or a column)."""
    n = n if isinstance(n, Column) else F.lit(n)
    return F.least(F.floor(uniform(seed, tag, key) * n).cast("long"), n.cast("long") - 1)


def standard_normal(seed: int, tag: str, key) -> Column:
    """Box-Muller transform of two independent uniforms."""
    u1 = uniform(seed, tag + ".1", key)
    u2 = uniform(seed, tag + ".2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def lognormal(seed: int, tag: str, key, mu: float, sigma: float) -> Column:
    """exp(mu + sigma * z): log-normal with mean ``mu`` and deviation ``sigma`` on the log scale."""
    return F.exp(F.lit(mu) + F.lit(sigma) * standard_normal(seed, tag, key))


def choice(seed: int, tag: str, key, values, weights) -> Column:
    """One of ``values`` with the given probabilities (cumulative cut points on one uniform)."""
    u = uniform(seed, tag, key)
    expr = None
    cum = 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        cum += w
        expr = (F.when(u < cum, F.lit(v)) if expr is None else expr.when(u < cum, F.lit(v)))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)


def id_number(c) -> Column:
    """The trailing number of an id such as ``CUST000042``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, r"(\d+)$", 1).cast("long")


def running_offset(
    df: DataFrame, number: str, weight: Column | None = None, groups: tuple[str, ...] = (), bucket_size: int = 1 << 16
) -> DataFrame:
    """Add ``_offset``: the sum of ``weight`` (1 by default) over rows of the same group with a
    smaller ``number``; with weight 1 this is a gap-free 0-based ordinal.

    A global running sum without a single-partition window: rows are cut into fixed ranges
    of ``number``, summed inside each range (one task per range) and shifted by the running
    total of the ranges before it, a table of one row per range.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    gcols = list(groups)
    df = df.withColumn("_w", w).withColumn("_bucket", F.floor(F.col(number) / bucket_size))
    inside = Window.partitionBy(*gcols, "_bucket").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inner", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    sizes = df.groupBy(*gcols, "_bucket").agg(F.sum("_w").alias("_size"))
    before = Window.partitionBy(*gcols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (
        df.join(starts, [*gcols, "_bucket"])
        .withColumn("_offset", F.col("_start") + F.col("_inner"))
        .drop("_w", "_bucket", "_inner", "_start")
    )
