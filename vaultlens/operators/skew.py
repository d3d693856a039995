"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a settlement account carrying a
third of all transactions would make one task do a third of the work. The heaviest keys are
found first, with a partial aggregate (one row per key per map task), and their rows are joined
against a broadcast of the matching lookup rows instead of through the shuffle. The number
of hot keys is capped, so the broadcast has a proven size bound; keys beyond the cap keep
the ordinary path, which is still exact and where adaptive execution's skew-join splitting
still applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .combine import attach_total


def default_min_share(df: DataFrame) -> float:
    """Half the share of rows an even shuffle partition holds: a key above it would make its
    partition a straggler, so it is joined by broadcast instead."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return 1.0 / (2 * max(partitions, 1))


def hot_keys(df: DataFrame, key: str, min_share: float | None = None) -> DataFrame:
    """The keys that each hold at least ``min_share`` of the non-null rows (by default half an
    even shuffle partition's share). There can be no more than 1 / min_share of them."""
    if min_share is None:
        min_share = default_min_share(df)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    heavy = counts.orderBy(F.desc("_n"), F.asc(key)).limit(int(1 / min_share) + 1)
    return attach_total(heavy, total, "_total").where(F.col("_n") >= F.col("_total") * min_share).select(key)


def skew_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "left", most_broadcast: int = 0) -> DataFrame:
    """``big.join(lookup, key, how)`` with the rows of hot keys joined by broadcast.

    ``lookup`` must hold at most one row per key (a dimension or a distinct key set), so the
    broadcast part holds at most two rows per shuffle partition. Supports inner and left joins.
    The hot keys are looked up at once, not when the result is read.

    A lookup of at most ``most_broadcast`` rows is broadcast whole. Then no key needs care, and
    ``big`` is read once. Its rows are counted for this, so give a limit only for a stored lookup.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if most_broadcast and lookup.limit(most_broadcast + 1).count() <= most_broadcast:
        return big.join(lookup.hint("broadcast"), key, how)
    hot = [row[key] for row in hot_keys(big, key).collect()]
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    hot_part = big.where(is_hot).join(lookup.where(is_hot).hint("broadcast"), key, how)
    return hot_part.unionByName(big.where(~is_hot).join(lookup, key, how))
