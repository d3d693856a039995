"""Joins documents with similar sets of word n-grams, found by their rarest n-grams under several orders.

Two sets of similarity 0.85 must share one of the first 15 % of their shingles in any order that is
the same for all documents. With rare shingles first, passages that many documents share bring
hardly any together. Further orders must agree before whole sets are compared, and so must a bitmap
of each set, at most a thirtieth of its size, that bounds how alike two large sets can be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from .common import stored
from .components import connected_components
from .near_duplicates import shingle_set

#: Orders under which a pair must share a leading shingle; the first one finds the pairs.
ORDERS = 3
#: Counters that all shingles of the corpus are hashed into, to tell frequent ones from rare ones.
COUNTERS = 1 << 18
#: Sets that a task remembers, so as to list the shingles of repeated texts once.
REMEMBERED = 1 << 18

#: Up to this many ids (8 bytes each) are sent to the texts instead of shuffling the texts to them.
SENT_IDS = 1 << 20

Batches = Iterator[pd.DataFrame]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - (COUNTERS - 1).bit_length())).astype(np.int64)


def parity_map(shingles: np.ndarray) -> bytes:
    """A bit for each place that shingles fall on: whether an odd number of them does.

    There are as many places as shingles or up to twice as many, a power of two and at least 64.
    """
    places = 1 << max(6, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, other: bytes) -> int:
    """A number of shingles that stand in only one of two sets at the least, by their parity maps.

    A shingle of both sets changes no bit of the difference, and any other changes one.
    """
    short, long = sorted((np.frombuffer(m, np.uint64) for m in (one, other)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def _measured(words: int) -> Callable[[Batches], Batches]:
    """A row for each document, and at the end of a task the counters that its shingles raised."""

    def measure(batches: Batches) -> Batches:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            np.add.at(counts, _counter(np.concatenate([*sets, np.empty(0, np.uint64)])), 1)
            keys = [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            maps = [parity_map(s) if len(s) else None for s in sets]
            yield batch[["id", "has_id"]].assign(n_shingles=[len(s) for s in sets], set_key=keys, parity=maps, raised=None)
        at = np.flatnonzero(counts)
        for i in range(0, len(at), 1 << 14):
            part = at[i : i + (1 << 14)]
            raised = [{"counter": c, "n": n} for c, n in zip(part.tolist(), counts[part].tolist(), strict=True)]
            yield pd.DataFrame({"id": [0], "has_id": False, "n_shingles": 0, "set_key": None, "parity": None, "raised": [raised]})

    return measure


def frequency_classes(measured: DataFrame) -> np.ndarray:
    """A class from 0 (rare) to 255 for each counter: how far it stands above the usual one.

    At any size of the corpus the usual counter holds rare shingles only, and a frequent one stands
    out by its own count. The unit is the deviation that chance would give.
    """
    raised = measured.where("raised is not null").select(F.inline("raised"))
    found = raised.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS)
    counts[found["counter"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    usual = np.median(counts)
    return np.clip((counts - usual) / (2 * np.sqrt(usual + 1)), 0, 255).astype(np.uint8)


def leading(shingles: np.ndarray, classes: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set under one order: rare classes first, then by a hash of the order.

    As many as two sets of the least similarity cannot all differ in. Each is given as its rank.
    """
    mixed = (shingles ^ np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    ranks = np.sort((classes[_counter(shingles)].astype(np.uint64) << np.uint64(56)) | (mixed >> np.uint64(8)))
    return ranks[: len(ranks) + (-percent * len(ranks)) // 100 + 1]


def _listed(words: int, classes: np.ndarray, percent: int) -> Callable[[Batches], Batches]:
    """(token, tag, n, at): the leading shingles of each different set, with its hash and size."""

    def write(batches: Batches) -> Batches:
        seen: set[bytes] = set()
        for batch in batches:
            tokens, tags, sizes = [np.empty(0, np.uint64)], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                key = xxh3_128_digest(shingles.tobytes())
                if not len(shingles) or key in seen:
                    continue
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen.add(key)
                tokens.append(leading(shingles, classes, 0, percent))
                tags.append(int.from_bytes(key[:8], "big", signed=True))
                sizes.append(len(shingles))
            each = [len(t) for t in tokens[1:]]
            at = np.concatenate([np.arange(n) for n in (0, *each)])
            columns = {"tag": np.repeat(np.array(tags, np.int64), each), "n": np.repeat(np.array(sizes, np.int64), each), "at": at}
            yield pd.DataFrame({"token": np.concatenate(tokens).view(np.int64), **columns})

    return write


def _with_sets(words: int, classes: np.ndarray, percent: int) -> Callable[[Batches], Batches]:
    """(id, shingles, leads): whole sets, and the upper halves of their leading ranks under every order."""

    def write(batches: Batches) -> Batches:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            leads = [b"".join((leading(s, classes, order, percent) >> np.uint64(32)).astype(np.uint32).tobytes() for order in range(ORDERS)) for s in sets]
            yield pd.DataFrame({"id": batch["id"], "shingles": [s.tobytes() for s in sets], "leads": leads})

    return write


def _can_reach(percent: int, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether two sets can be similar enough if their first common shingle stands at these places."""
    return (100 + percent) * F.least(n - at, other_n - other_at) >= percent * (n + other_n)


def most_common(left: np.ndarray, right: np.ndarray, n: int, m: int) -> int:
    """The most shingles that two sets of n and m can share, by the leading ranks of both; 0 if none of those agree.

    Below the smaller of the last ranks every shingle of either set is seen, so what one lacks there
    is lost for good. Edits leave rare shingles, which lead; so little is left to guess.
    """
    if not np.isin(left, right).any():
        return 0
    end = min(left[-1], right[-1])
    left, right = left[left < end], right[right < end]
    return int(np.isin(left, right).sum()) + min(n - len(left), m - len(right))


def _near(percent: int):
    """Whether two sets can be similar enough by their parity maps."""

    @F.pandas_udf(T.BooleanType())
    def near(a: pd.Series, b: pd.Series, shingles: pd.Series) -> pd.Series:
        found = [(100 + percent) * least_difference(x, y) <= (100 - percent) * n for x, y, n in zip(a, b, shingles, strict=True)]
        return pd.Series(found, dtype="bool")

    return near


def _agreeing(percent: int):
    """Whether two sets can be similar enough by their leading shingles under each of the orders."""

    @F.pandas_udf(T.BooleanType())
    def agree(a: pd.Series, a_bytes: pd.Series, b: pd.Series, b_bytes: pd.Series) -> pd.Series:
        found = []
        for x, n, y, m in zip(a, a_bytes // 8, b, b_bytes // 8, strict=True):
            orders = zip(*(np.frombuffer(leads, np.uint32).reshape(ORDERS, -1) for leads in (x, y)), strict=True)
            found.append(all((100 + percent) * most_common(left, right, n, m) >= percent * (n + m) for left, right in orders))
        return pd.Series(found, dtype="bool")

    return agree


def _similar(percent: int):
    @F.pandas_udf(T.BooleanType())
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b, strict=True):
            left, right = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(left, right, assume_unique=True))
            found.append(100 * common >= percent * (len(left) + len(right) - common))
        return pd.Series(found, dtype="bool")

    return similar


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, classes: np.ndarray, percent: int) -> DataFrame:
    """The pairs (a, b) that parity maps and all orders leave and whose whole sets are similar enough."""
    maps = [sets.select(F.col("first_id").alias(c), F.col("n_shingles").alias(f"{c}_n"), F.col("parity").alias(f"{c}_map")) for c in "ab"]
    mapped = pairs.join(maps[0].hint("merge"), "a").join(maps[1].hint("merge"), "b")
    pairs = stored(mapped.where(_near(percent)("a_map", "b_map", F.col("a_n") + F.col("b_n"))).select("a", "b"), "near-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidate-ids")
    # Spark itself would decide by the size of compressed files, here and in the joins below.
    chosen = texts.join(ids.hint("broadcast" if ids.count() <= SENT_IDS else "merge"), "id", "left_semi")
    sets = stored(chosen.mapInPandas(_with_sets(words, classes, percent), "id long, shingles binary, leads binary"), "candidate-sets")
    sides = [sets.select(F.col("id").alias(c), F.col("leads").alias(f"{c}_leads"), F.octet_length("shingles").alias(f"{c}_bytes")) for c in "ab"]
    both = pairs.join(sides[0].hint("merge"), "a").join(sides[1].hint("merge"), "b")
    likely = stored(both.where(_agreeing(percent)("a_leads", "a_bytes", "b_leads", "b_bytes")).select("a", "b"), "agreeing-pairs")
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    whole = likely.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
    return stored(whole.where(_similar(percent)("a_set", "b_set")).select("a", "b").distinct(), "similar-pairs")


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _with_pivots(members: DataFrame) -> DataFrame:
    """Each token's documents with a pivot: the one that shares its tokens with the most documents.

    Of a text that was copied many times with small changes, that is the original.
    """
    sizes = stored(members.groupBy("token").agg(F.count(F.lit(1)).alias("size")), "token-sizes")
    company = members.join(sizes, "token").groupBy("id").agg(F.sum("size").alias("company"))
    ranked = members.join(stored(company, "company"), "id")
    best = ranked.groupBy("token").agg(F.max(F.struct("company", (-F.col("id")).alias("id"), "n", "at")).alias("best"))
    pivots = best.select("token", (-F.col("best.id")).alias("pivot"), F.col("best.n").alias("pivot_n"), F.col("best.at").alias("pivot_at"))
    return stored(members.join(stored(pivots, "pivots"), "token"), "with-pivots")


def _open_pairs(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """The pairs left to compare where a token's documents are not all connected through its pivot.

    Only documents outside the token's largest component meet the others, and only pairs whose
    common shingle stands early enough leave the join. Where the token before it is the same in
    both documents, they meet there already.
    """
    placed = members.join(components, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")
    placed = stored(placed, "placed")
    parts = placed.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    split = parts.groupBy("token").agg(F.max_by("component", "size").alias("main"), F.count(F.lit(1)).alias("parts"), F.sum("size").alias("size"))
    split = stored(split.where("parts > 1 and size > 2").select("token", "main"), "split-tokens")
    before = F.lag("token").over(Window.partitionBy("id", "n").orderBy("at"))
    open_ = stored(placed.join(split, "token").withColumn("before", before), "open-tokens")
    others = open_.select("token", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "at", "component", "before")])
    met = open_.where("component <> main").join(others.hint("merge"), "token")
    met = met.where("component <> other_component and id <> pivot and other_id <> pivot and (other_component = main or id < other_id)")
    met = met.where("before is null or other_before is null or before <> other_before")
    reachable = _can_reach(percent, *[F.col(c) for c in ("n", "at", "other_n", "other_at")])
    return met.where(reachable).select(*_pair("id", "other_id")).distinct()


def join_similar(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per document: the id, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest id reachable over links, its own included). No link between different texts is lost:
    every filter is a bound that similar sets cannot miss. ``similarity`` counts in whole percent.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words gives one shingle,
    all of it. A null or empty text has none and is linked with nothing. A row without an id stays,
    with a null component. Rows repeating an id count as one document. An empty table gives an empty
    result. Other columns are not read. Ids must be integers.
    """
    percent = round(100 * similarity)
    key = F.col(id_col).cast("long")
    # With a null among them, pandas would turn the ids into floats.
    texts = docs.select(F.coalesce(key, F.lit(0)).alias("id"), key.isNotNull().alias("has_id"), F.col(text_col).alias("text"))
    schema = "id long, has_id boolean, n_shingles long, set_key binary, parity binary, raised array<struct<counter: int, n: long>>"
    measured = stored(texts.mapInPandas(_measured(words), schema), "measured")
    texts = texts.where("has_id").select("id", "text")
    classes = frequency_classes(measured)
    sized = measured.where("raised is null")
    first = F.min(F.struct(F.col("id").alias("first_id"), "n_shingles", "parity")).alias("first")
    sets = stored(sized.where("has_id and set_key is not null").groupBy("set_key").agg(first).select("set_key", "first.*"), "distinct-sets")

    listed = texts.mapInPandas(_listed(words, classes, percent), "token long, tag long, n long, at long")
    listed = stored(listed, "leading-shingles")
    shared = listed.groupBy("token").agg(F.min("tag").alias("least"), F.max("tag").alias("most")).where("least <> most").select("token")
    tagged = sets.select(F.conv(F.hex(F.substring("set_key", 1, 8)), 16, -10).cast("long").alias("tag"), F.col("first_id").alias("id"))
    members = listed.join(stored(shared, "shared-tokens").hint("merge"), "token").join(tagged.hint("merge"), "tag")
    members = _with_pivots(stored(members.select("token", "id", "n", "at").distinct(), "token-members"))

    reachable = _can_reach(percent, *[F.col(c) for c in ("n", "at", "pivot_n", "pivot_at")])
    pairs = stored(members.where("id <> pivot").where(reachable).select(*_pair("id", "pivot")).distinct(), "pivot-pairs")
    components = stored(connected_components(_links(pairs, sets, texts, words, classes, percent)), "pivot-components")
    left = stored(_open_pairs(members, components, percent), "open-pairs")
    if not left.isEmpty():
        more = _links(left, sets, texts, words, classes, percent)
        stars = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = stored(connected_components(stars.unionByName(more)), "components")

    groups = sets.join(components, F.col("first_id") == F.col("node"), "left").select("set_key", F.coalesce("component", "first_id").alias("component"))
    found = sized.drop("raised", "parity").join(stored(groups, "set-components"), "set_key", "left")
    known = [F.when(F.col("has_id"), c) for c in (F.col("id"), F.coalesce("component", "id"))]
    return found.select(known[0].alias(id_col), "n_shingles", known[1].alias("component_id"))
