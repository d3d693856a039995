"""Mixes the sources of a corpus: small sources are repeated, by a temperature on their shares."""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import number_rows, stored, text_or_empty

#: Tokens in a block of the mixture. Every block holds each source near its target weight.
BLOCK_TOKENS = 1 << 18
STEPS = 50


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _bisect(holds: Callable[[float], bool]) -> float:
    """The smallest exponent in 0 to 1 for which ``holds``, which must stay true above it."""
    low, high = 0.0, 1.0
    if holds(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def exponent_for_repetition(smallest: int, largest: int, limit: float) -> float:
    """The flattest exponent that repeats no source more than ``limit`` times, while the largest
    source is read once. Arguments are the token totals of the smallest and largest source."""
    return _bisect(lambda e: (smallest / largest) ** (e - 1) <= limit)


def exponent_for_budget(sources: DataFrame, limit: float, budget: int) -> float:
    """The flattest exponent at which a mixture of ``budget`` tokens repeats no source more than
    ``limit`` times, from a table of source tokens. Each step is one aggregate over the sources."""
    smallest, whole = sources.agg(F.min("tokens"), F.sum("tokens")).first()
    if whole is None:
        return 1.0
    if budget > limit * whole:
        raise ValueError(f"{budget} tokens cannot be had from {whole} without repeating a source more than {limit} times")

    def within(exponent: float) -> bool:
        weights = sources.agg(F.sum(F.pow(F.col("tokens") / smallest, F.lit(exponent)))).first()[0]
        return budget / weights <= limit * smallest

    return _bisect(within)


def exponent_for_entropy(sources: DataFrame, entropy: float) -> float:
    """The exponent whose weights have the given entropy in nats, from a table of source tokens.

    Each step is one aggregate over the sources. Where even natural shares have more entropy,
    this is 1; where equal weights have less, it is 0.
    """

    def at_most(exponent: float) -> bool:
        scaled = F.pow("share", F.lit(exponent))
        total, logs = shares.agg(F.sum(scaled), F.sum(scaled * F.log("share"))).first()
        return _entropy(total, logs, exponent) <= entropy

    whole = sources.agg(F.sum("tokens")).first()[0]
    shares = sources.select((F.col("tokens") / whole).alias("share"))
    return _bisect(at_most)


def _entropy(total: float, logs: float, exponent: float) -> float:
    """Entropy of the weights share ** exponent / total, where logs sums share ** exponent * ln share."""
    return log(total) - exponent * logs / total


def mix_sources(
    docs: DataFrame,
    max_repetition: float = 2.0,
    entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The order in which to read a corpus so that its sources meet tempered weights.

    A source's weight is its share of all tokens to the power of an exponent, made to sum to 1.
    The exponent is bisected to meet ``entropy`` (in nats) if given, else to repeat no source more
    than ``max_repetition`` times. A document counts its words and one end mark. The mixture has
    ``budget`` tokens; by default as many as let every document be read at least once. A budget that
    cannot be had within the limit is refused.

    Each reading of a source is a new permutation of its documents, laid out over blocks of
    BLOCK_TOKENS in proportion to the weights. Returns one row per document and reading: id,
    source, ``reading`` (from 0), ``block`` and ``position`` in the block (both from 0).

    A null source is a source of its own. Null and empty texts are placed like others, and so are
    rows without an id and repeated rows. An empty table gives an empty result. Other columns are
    not read.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), (word_count(text_or_empty(text_col)) + 1).cast("long").alias("tokens")
    )
    rows = stored(rows, "document-tokens")
    sources = stored(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    smallest, largest, whole = sources.agg(F.min("tokens"), F.max("tokens"), F.sum("tokens")).first()
    if whole is None:
        smallest = largest = whole = 1
    if entropy is not None:
        exponent = exponent_for_entropy(sources, entropy)
    elif budget is not None:
        exponent = exponent_for_budget(sources, max_repetition, budget)
    else:
        exponent = exponent_for_repetition(smallest, largest, max_repetition)

    weight = F.pow(F.col("tokens") / largest, F.lit(exponent))
    weights = sources.agg(F.sum(weight)).first()[0] or 1.0
    scale = largest if budget is None else budget / weights
    due = sources.select(
        F.col("source").alias("due_source"), F.col("tokens").alias("source_tokens"), F.round(weight * scale).cast("long").alias("due")
    ).where("due > 0")
    blocks = max(1, round(weights * scale / BLOCK_TOKENS))

    readings = F.sequence(F.lit(0), F.ceil(F.col("due") / F.col("source_tokens")).cast("int") - 1)
    copies = rows.join(due, F.col("source").eqNullSafe(F.col("due_source"))).withColumn("reading", F.explode(readings))
    copies = copies.withColumn("order", F.xxhash64("id", "reading", F.lit(seed)))
    laid = number_rows(copies, ["source", "reading"], "order", "id", add=["tokens"])
    start = F.col("reading") * F.col("source_tokens") + F.col("before_tokens")
    taken = laid.where(start < F.col("due")).withColumn("block", F.floor(start / F.col("due") * blocks))
    shuffled = Window.partitionBy("block").orderBy(F.xxhash64("id", "reading", F.lit(seed + 1)), "id")
    return taken.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "reading", "block", (F.row_number().over(shuffled) - 1).alias("position")
    )
