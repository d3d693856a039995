"""Judges URLs by lists of host and path rules, held in cascades of Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_intdigest

from .common import stored

BITS_PER_KEY, HASHES = 12, 6
#: Largest filter that is sent to the executors, in bits (128 MB): about 90 million listed keys.
MAX_BITS = 1 << 30

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _places(keys: Sequence[str], level: int, bits: int) -> np.ndarray:
    """Bit positions of each key (a row) in the filter of a level; each level hashes anew."""
    digests = b"".join(xxh3_128_intdigest(k.encode("utf-8", "surrogatepass"), level).to_bytes(16, "little") for k in keys)
    pairs = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    step = np.arange(HASHES, dtype=np.uint64)
    return (pairs[:, :1] + step * (pairs[:, 1:] | np.uint64(1))) % np.uint64(bits)


def _holds(words: np.ndarray, keys: Sequence[str], level: int) -> np.ndarray:
    at = _places(keys, level, len(words) * 64)
    return ((words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


class Cascade:
    """Exact membership for every key of the universe that the cascade was built over.

    Level 0 holds the listed keys, level 1 the other keys that level 0 takes for listed, level 2
    the listed keys that level 1 takes for those, and so on. A key is listed if an odd number of
    levels in a row hold it.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    def contains(self, keys: Sequence[str]) -> np.ndarray:
        depth, open_ = np.zeros(len(keys), int), np.arange(len(keys))
        for level, words in enumerate(self.levels):
            open_ = open_[_holds(words, [keys[i] for i in open_], level)] if len(open_) else open_
            depth[open_] += 1
        return depth % 2 == 1


def _filter_words(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """A Bloom filter of the keys: bits are set in the tasks and merged word by word."""
    bits = -(-max(64, count * BITS_PER_KEY) // 64) * 64
    if bits > MAX_BITS:
        raise ValueError(f"{count} listed keys need a filter of {bits} bits; at most {MAX_BITS} are sent to the executors")

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.unique(_places(list(batch["key"]), level, bits)) if len(batch) else np.empty(0, np.uint64)
            word, begins = np.unique(at >> np.uint64(6), return_index=True)
            ones = np.uint64(1) << (at & np.uint64(63))
            merged = np.bitwise_or.reduceat(ones, begins) if len(at) else ones
            yield pd.DataFrame({"word": word.view(np.int64), "bits": merged.view(np.int64)})

    marked = keys.mapInPandas(mark, "word long, bits long").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits"))
    words = np.zeros(bits // 64, np.uint64)
    found = marked.toPandas()
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def _passes(words: np.ndarray, level: int):
    @F.pandas_udf(T.BooleanType())
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(_holds(words, list(keys), level) if len(keys) else [], dtype="bool")

    return passes


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others in ``universe`` (columns ``key``).

    Repeated and null keys do not matter, nor do listed keys outside the universe. The filters grow
    with the number of listed keys, not with the universe. The universe is read once, through the
    first filter; only the few keys that pass it are shuffled and compared with the list.
    """
    inside, outside = stored(listed.select("key").where("key is not null").distinct(), "listed-keys"), universe.select("key").where("key is not null")
    levels: list[np.ndarray] = []
    while count := inside.count():
        level, words = len(levels), _filter_words(inside, len(levels), count)
        levels.append(words)
        passed = outside.where(_passes(words, level)("key"))
        if level == 0:
            passed = passed.distinct().join(inside, "key", "left_anti")
        inside, outside = stored(passed, "false-positives"), inside
    return Cascade(levels)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every rule that could fit: each parent domain with each leading folder of the path.

    Only domains of up to ``labels`` labels and paths of up to ``slashes`` slashes are listed, as
    no rule is longer.
    """
    names = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda n: F.array_join(F.slice(names, F.size(names) - n + 1, n), ".")
    )
    parts = F.slice(F.split(path, "/"), 1, slashes + 1)
    none = F.array().cast("array<int>")
    depths = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1)).otherwise(none)
    folders = F.transform(depths, lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.flatten(F.transform(domains, lambda d: F.transform(folders, lambda f: F.concat(d, f))))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, the longest rule that fits, and its verdict.

    ``rules`` maps a domain with a folder (``example.com/en/``) to ``allow`` or ``block``; it fits
    the domain and its subdomains below that folder. Where none fits, ``rule`` is null and the
    verdict is ``default``. Two cascades, one per verdict, are built over every rule that could
    fit any page, so their answers are exact, and pages are judged without a join.

    A null url or one without ``://`` has an empty host and path, and no rule fits it. Repeated
    rows are judged alike, rows without an id too. Other columns are not read.
    """
    for rule in rules:
        if not rule.endswith("/"):
            raise ValueError(f"a rule ends with a slash: {rule}")
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    slashes = max((r.count("/") for r in rules), default=1)
    spark = pages.sparkSession
    parsed = pages.select(F.col(id_col).cast("long").alias(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    candidates = rule_keys(F.col("host"), F.col("path"), labels, slashes)
    universe = parsed.select(F.explode(candidates).alias("key"))
    verdicts = ("allow", "block")
    listed = {v: spark.createDataFrame([(r,) for r, given in rules.items() if given == v], "key string") for v in verdicts}
    cascades = spark.sparkContext.broadcast({v: build_cascade(universe, listed[v]) for v in verdicts})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat = [k for row in batch["keys"] for k in row]
            page = np.repeat(np.arange(len(batch)), [len(row) for row in batch["keys"]])
            best: list[tuple[str | None, str]] = [(None, default)] * len(batch)
            for verdict, cascade in cascades.value.items():
                for i in np.flatnonzero(cascade.contains(flat)):
                    if len(flat[i]) > len(best[page[i]][0] or ""):
                        best[page[i]] = (flat[i], verdict)
            yield batch.drop(columns="keys").assign(rule=[r for r, _ in best], verdict=[v for _, v in best])

    columns = T.StructType([*parsed.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])
    return parsed.withColumn("keys", candidates).mapInPandas(judge, columns)
