"""Rejects poor documents by a cascade of rules, cheapest rejection first."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from time import perf_counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Documents on which the rules are timed and their rejections counted.
SAMPLE_ROWS = 500


class Measures:
    """What rules ask about one text; each measure is computed when first needed.

    Words are runs of characters other than ASCII white space.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if x.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that stand at two or more places of the text."""
        n = self.n_words
        if n < 4:
            return 0
        ids: dict[bytes, int] = {}
        word = np.fromiter((ids.setdefault(w, len(ids)) for w in self.words), np.int64, n)
        _, pair = np.unique(word[:-1] * len(ids) + word[1:], return_inverse=True)
        _, window, counts = np.unique(pair[:-1] * len(ids) + word[2:], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[window] > 1)
        covered = np.zeros(n, bool)
        for i in range(3):
            covered[starts + i] = True
        return int(covered.sum())

    @cached_property
    def n_capitals(self) -> int:
        return sum(map(str.isupper, self.text))


#: Rejection rules by name. A document is kept if none holds.
RULES: Mapping[str, Callable[[Measures], bool]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > len(m.lines),
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "capitals": lambda m: 3 * m.n_capitals > m.word_chars,
    "word_length": lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words,
}
#: The rules that alone decide ``base_failed``.
BASE = ("too_short", "repeated_phrases")


def rule_order(docs: DataFrame, rules: Mapping[str, Callable[[Measures], bool]] = RULES, sample_rows: int = SAMPLE_ROWS, text_col: str = "text") -> list[str]:
    """The rules by rejections per second on a sample of ``sample_rows`` documents, best first.

    Every rule is timed on fresh measures. The order changes how long the cascade takes, never
    which documents it keeps. Rules that reject nothing come last, cheapest first.
    """

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, rule in rules.items():
                began = perf_counter()
                rejected = sum(rule(Measures(text)) for text in batch["text"])
                rows.append((name, rejected, perf_counter() - began))
            yield pd.DataFrame(rows, columns=["rule", "rejected", "seconds"])

    sample = docs.select(F.col(text_col).alias("text")).limit(sample_rows)
    trials = sample.mapInPandas(trial, "rule string, rejected long, seconds double")
    found = {r["rule"]: (r["rejected"], r["seconds"]) for r in trials.groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect()}
    rate = {name: (rejected / max(seconds, 1e-9), -seconds) for name, (rejected, seconds) in found.items()}
    return sorted(rules, key=lambda name: rate.get(name, (0.0, 0.0)), reverse=True)


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Callable[[Measures], bool]] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its measures, the first rule that rejected it, and whether it is kept.

    Returns the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ``base_failed``,
    ``rejected_by`` (null if kept; with several failing rules it depends on the order) and
    ``kept``. A null text counts as empty and is rejected as too short. Repeated rows and rows
    without an id are judged like any other; other columns are not read.
    """
    order = [(name, rules[name]) for name in rule_order(docs, rules, sample_rows, text_col)]
    base = [rules[name] for name in BASE if name in rules]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"], strict=True):
                m = Measures(text)
                failed = next((name for name, rule in order if rule(m)), None)
                base_failed = failed is not None and (failed in BASE or any(rule(m) for rule in base))
                rows.append((key, m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, base_failed, failed, failed is None))
            yield pd.DataFrame(rows, columns=columns)

    schema = (
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, rejected_by string, kept boolean"
    )
    columns = [c.split()[0] for c in schema.split(", ")]
    judged = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(judge, schema)
    return judged.withColumnRenamed("id", id_col)
