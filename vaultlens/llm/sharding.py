"""Cuts a corpus into shards of nearly equal bytes, with equal texts always together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import number_rows, text_or_empty

#: Texts are dealt by hash into this many groups, the smallest parts that a shard is made of.
#: The number is fixed, so the sizes that the planner sees never grow with the corpus.
GROUPS = 1 << 16
#: Bytes that a stored document takes besides its text.
OVERHEAD = 16


def _reach(ends: Sequence[int], start: int, capacity: int) -> int:
    """The last group end within ``capacity`` of ``start``."""
    return ends[bisect_right(ends, start + capacity) - 1]


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity with which consecutive groups fit into ``shards`` shards."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = _reach(ends, at, capacity)
        return at == ends[-1]

    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: Sequence[int], shards: int) -> list[int]:
    """Where each shard but the last ends, as a number of groups, under the smallest capacity.

    Within that capacity a shard ends near an even share of what is left, so that the last
    shards are as full as the first.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    needed = [ends[-1]]  # from the back: where a shard must at least end for the rest to fit
    for _ in range(shards - 1):
        needed.append(ends[bisect_left(ends, max(0, needed[-1] - capacity))])
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = at + (ends[-1] - at) / left
        near = bisect_left(ends, even)
        near -= near > 0 and even - ends[near - 1] < ends[near] - even
        at = max(needed[left - 1], min(ends[near], _reach(ends, at, capacity)))
        cuts.append(bisect_right(ends, at) - 1)
    return cuts


def plan_shards(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards of the groups that take one alone, and the group numbers where later shards begin.

    A group larger than an even share of what is left comes first and fills its own shard; the
    rest is cut in the order of the group numbers.
    """
    rest, alone = dict(sizes), {}
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        left = shards - len(alone)
        if left < 2 or sizes[group] * left <= sum(rest.values()):
            break
        alone[group] = len(alone)
        del rest[group]
    order = sorted(rest)
    cuts = cut_points([rest[g] for g in order], shards - len(alone))
    return alone, [order[c] if c < len(order) else GROUPS for c in cuts]


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 16. ``slot`` numbers a shard's documents from 0
    without gaps. Equal texts share a shard, so a text that fills more than a shard's share makes
    that shard larger. A null text counts as none, rows without an id and repeated rows are placed
    like any other, an empty table gives an empty result, and other columns are not read.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        F.xxhash64(F.col(id_col), F.lit("slot")).alias("order"),
    )
    sizes = {r["group"]: r["size"] for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    alone, begins = plan_shards(sizes, shards)
    later = F.size(F.filter(F.array(*map(F.lit, begins)).cast("array<int>"), lambda b: b <= F.col("group")))
    shard = later + len(alone)
    for group, number in alone.items():
        shard = F.when(F.col("group") == group, number).otherwise(shard)
    placed = number_rows(rows.withColumn("shard", shard.cast("int")), ["shard"], "order", "id")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("position").alias("slot"))
