"""Near-duplicate documents: MinHash candidates, confirmed on full shingle sets, then grouped.

Documents are linked when their sets of word shingles have a Jaccard similarity of at least a
threshold; the connected documents form a group, of which the smallest id stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from .common import stored
from .components import connected_components

#: Minima per document are BANDS x ROWS. A pair of similarity 0.8 shares no band with
#: probability (1 - 0.8 ** 5) ** 32, about 3 in a million.
BANDS, ROWS = 32, 5
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 4096
#: Members of a bucket that are compared as one block.
BLOCK = 256
#: Bytes of shingle sets that are compared as one block.
SET_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words gives one
    shingle, all of it; a text without words gives none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashes))
    shingles = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        shingles = shingles * _MULTIPLIER + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(_mix(shingles))


def _minima(shingles: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash (a x + b, upper 32 bits) over the set."""
    parts = [(shingles[i : i + CHUNK, None] * a + b).min(axis=0) for i in range(0, len(shingles), CHUNK)]
    return np.min(parts, axis=0) >> np.uint64(32)


def _sketcher(words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws = np.random.default_rng(7)
        a = draws.integers(1, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
        b = draws.integers(0, 1 << 63, BANDS * ROWS, np.uint64)
        band_no = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                shingles = shingle_set(text, words)
                if not len(shingles):
                    rows.append((key, 0, None, None, None))
                    continue
                minima = _minima(shingles, a, b)
                bands = band_no
                for row in minima.reshape(BANDS, ROWS).T:
                    bands = _mix(bands * _MULTIPLIER + row)
                set_key = xxh3_128_digest(shingles.tobytes())
                rows.append((key, len(shingles), set_key, minima.astype(np.uint8).tobytes(), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "sketch", "bands"])

    return sketch


def _set_writer(words: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(x, words).tobytes() for x in batch["text"]]})

    return write


@F.pandas_udf(T.DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal minima: an estimate of the similarity."""
    if not len(a):
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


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


def _least_agreement(similarity: float) -> float:
    """Six standard deviations below the threshold, so that far fewer similar pairs fall below than share no band."""
    return similarity - 6 * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5


def _likely_pairs(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose minima agree in a share of at least ``least``."""
    left, right = (sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"{c}_sketch")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    return both.where(_agreement("a_sketch", "b_sketch") >= least).select("a", "b")


def _confirmed(likely: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(texts.join(ids.hint("merge"), "id", "left_semi").mapInPandas(_set_writer(words), "id long, shingles binary"), "shingle-sets")
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    # Never broadcast: Spark would decide by the size of the compressed files.
    both = likely.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
    return stored(both.where(_similar(round(100 * similarity))("a_set", "b_set")).select("a", "b"), "links")


def _with_pivots(in_bands: DataFrame) -> DataFrame:
    """(band, id, pivot) for the buckets of two or more documents.

    The pivot is the member that shares its buckets with the most documents, or else has the
    smallest id. Where a text was copied many times with small changes, the copies differ from
    each other more than from their original, but the original lies in the largest bucket of
    every band; so it is the pivot, and one comparison each links its copies.
    """
    shared = stored(in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    members = stored(in_bands.join(shared, "band"), "shared-buckets")
    company = stored(members.groupBy("id").agg(F.sum("n").alias("company")), "company")
    ranked = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", (-F.col("id")).alias("id"))).alias("best"))
    pivots = stored(ranked.select("band", (-F.col("best.id")).alias("pivot")), "pivots")
    return members.select("band", "id").join(pivots, "band")


def _unconnected(least: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs of different components whose minima agree, out of each row's list of members.

    Only as many pairs leave a list as hold its groups of likely pairs together. Where two blocks
    meet, the groups inside each are known from the block's own list, and only pairs that join
    groups of both leave.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for main, met in zip(batch["main"], batch["met"], strict=True):
                ids, component, block = (np.array([m[name] for m in met], np.int64) for name in ("id", "component", "block"))
                sketches = np.frombuffer(b"".join(m["sketch"] for m in met), np.uint8).reshape(len(met), -1)
                group = np.arange(len(met))
                two_blocks = block.min() != block.max()
                for across in (False, True) if two_blocks else (False,):
                    for i in np.flatnonzero(component != main):
                        near = np.flatnonzero((component != component[i]) & ((block != block[i]) == across) & (group != group[i]))
                        near = near[(sketches[near] == sketches[i]).mean(axis=1) >= least]
                        joined, first = np.unique(group[near], return_index=True)
                        group[np.isin(group, joined)] = group[i]
                        if across == two_blocks:
                            near = near[first]
                            found.append(np.sort(np.column_stack([np.full(len(near), ids[i]), ids[near]]), axis=1))
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return compare


def _missed_pairs(members: DataFrame, components: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    """Pairs that hold together the groups of likely pairs in shared buckets, not yet connected.

    In each bucket with several components, members outside its largest one meet the members of
    the others. Large buckets are dealt into blocks that meet two by two, so that no task holds
    more than two blocks at a time.
    """
    placed = members.join(components, F.col("id") == F.col("node"), "left")
    placed = stored(placed.select("band", "id", F.coalesce("component", "id").alias("component")), "placed")
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("band").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    split = stored(split.where("parts > 1 and n > 2").select("band", "main", blocks), "split-buckets")

    dealt = placed.join(split, "band").join(sketches.select("id", "sketch"), "id")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    met = dealt.groupBy("band", "main", *meeting).agg(F.collect_list(F.struct("id", "component", "block", "sketch")).alias("met"))
    return met.select("main", "met").mapInPandas(_unconnected(least), "a long, b long").distinct()


def _compare_sets(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pairs of components with similar members, out of each row's list of members with full sets."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for met in batch["met"]:
                component, block = (np.array([m[name] for m in met], np.int64) for name in ("component", "block"))
                sets = [np.frombuffer(m["shingles"], np.uint64) for m in met]
                sizes = np.array([len(x) for x in sets])
                every, begins = np.concatenate(sets), np.cumsum(sizes) - sizes
                across = block.min() != block.max()
                for i, own in enumerate(sets):
                    at = np.minimum(np.searchsorted(own, every), len(own) - 1)
                    common = np.add.reduceat((own[at] == every).astype(np.int64), begins)
                    near = (100 * common >= percent * (sizes + len(own) - common)) & (component < component[i])
                    near &= (block != block[i]) | (not across)
                    joined = np.unique(component[near])
                    found.append(np.column_stack([joined, np.full(len(joined), component[i])]))
            yield pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return compare


def _links_between(missed: DataFrame, components: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between different components of which likely pairs hold members together.

    Texts that share one long passage can make very many likely pairs and hardly a link. So the
    pairs are not listed with their sets: their connected groups are dealt into blocks of about
    SET_BYTES, and each set goes once to every block it must meet. All pairs inside a group are
    compared there.
    """
    clumps = stored(connected_components(missed).withColumnRenamed("component", "clump"), "clumps")
    placed = clumps.join(components.withColumnRenamed("node", "id"), F.col("node") == F.col("id"), "left")
    placed = stored(placed.select(F.col("node").alias("id"), "clump", F.coalesce("component", "node").alias("component")), "clump-members")
    sets = texts.join(placed.select("id"), "id", "left_semi").mapInPandas(_set_writer(words), "id long, shingles binary")
    sets = stored(sets.join(placed, "id"), "clump-sets")
    blocks = F.ceil(F.sum(F.octet_length("shingles")) / SET_BYTES).cast("int")
    dealt = sets.join(stored(sets.groupBy("clump").agg(blocks.alias("blocks")), "clump-sizes"), "clump")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    met = dealt.groupBy("clump", *meeting).agg(F.collect_list(F.struct("component", "block", "shingles")).alias("met"))
    return met.select("met").mapInPandas(_compare_sets(round(100 * similarity)), "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group near-duplicate documents: one row per document with its group.

    Returns the id, ``n_shingles`` (size of the document's set), ``component_id`` (smallest id
    reachable over links, its own included) and ``kept`` (the id equals component_id).

    Documents with equal sets are compared once. Each band of MinHash values puts similar
    documents into buckets, where all are compared with a pivot; members that are then still
    unconnected are compared with the others. A null or empty text has no shingles and is linked
    with nothing. A row without an id stays and is compared with nothing. Rows repeating an id
    count as one document. Other columns are not read. Ids must be integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType.fromDDL("id long, n_shingles long, set_key binary, sketch binary, bands array<long>")
    sketched = stored(texts.mapInPandas(_sketcher(words), schema), "sketches")
    with_set = sketched.where("id is not null and set_key is not null")
    classes = stored(with_set.groupBy("set_key").agg(F.min("id").alias("first_id")), "equal-sets")
    firsts = F.col("id") == F.col("first_id")
    reps = with_set.join(classes.withColumnRenamed("set_key", "class_key"), firsts & (F.col("set_key") == F.col("class_key")))
    reps = stored(reps.select("id", "sketch", "bands"), "distinct-sets")

    members = stored(_with_pivots(reps.select("id", F.explode("bands").alias("band"))), "bucket-members")

    least = _least_agreement(similarity)
    pairs = members.where("id <> pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    links = _confirmed(stored(_likely_pairs(pairs, reps, least), "likely-pairs"), texts, words, similarity)
    components = stored(connected_components(links), "components")
    groups = classes.join(components, F.col("first_id") == F.col("node"), "left")
    groups = groups.select("set_key", F.coalesce("component", "first_id").alias("component"))
    missed = stored(_missed_pairs(members, components, reps, least), "missed-pairs")
    if not missed.isEmpty():
        more = connected_components(stored(_links_between(missed, components, texts, words, similarity), "component-links"))
        joined = stored(more.withColumnRenamed("component", "joined"), "joined-components")
        groups = groups.join(joined, F.col("component") == F.col("node"), "left")
        groups = groups.select("set_key", F.coalesce("joined", "component").alias("component"))
    groups = stored(groups, "groups")
    found = sketched.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
