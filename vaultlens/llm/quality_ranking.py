"""Scores documents for quality by a Bradley-Terry ranking learnt from pairs of labelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import text_or_empty

#: Labelled documents that the ranking is learnt from at most, and pairs made with each of the
#: rarer label. These bound the work of fitting, which does not grow with the corpus.
TRAINING_ROWS, PAIRS_EACH = 10_000, 20
#: Strength of the penalty that keeps weights finite where the labels can be told apart fully.
PENALTY = 1e-3


def text_measures(text: Column) -> dict[str, Column]:
    """What the ranking sees of a text: shares between 0 and 1, all 0 for an empty text."""
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.greatest(F.size(words), F.lit(1))

    def part(count: Column, of: Column, scale: float) -> Column:
        return F.least(scale * count / of, F.lit(1.0))

    def found(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "symbols": part(found(r"[#*$%&|<>]"), chars, 10),
        "exclamations": part(found(r"!"), n_words, 1),
        "capitals": part(found(r"\p{Lu}"), chars, 2),
        "digits": part(found(r"[0-9]"), chars, 5),
        "echoes": part(found(r"(?<!\S)(\S++)(?=\s\1(?!\S))"), n_words, 2),
        "repeats": 1 - F.greatest(F.size(F.array_distinct(words)), F.when(text == "", 1).otherwise(0)) / n_words,
        "word_length": part(F.length(F.regexp_replace(text, r"\s+", "")), n_words, 0.05),
        "length": part(F.log1p(F.size(words)), F.lit(1.0), 0.08),
    }


@dataclass(frozen=True)
class Ranking:
    """Weights of the measures, and the ranking score that divides good from poor texts."""

    weights: dict[str, float]
    threshold: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1, and 0.5 at the threshold."""
        measures = text_measures(text)
        strength = sum((F.lit(w) * measures[name] for name, w in self.weights.items()), F.lit(-self.threshold))
        return 1 / (1 + F.exp(-strength))


def fit_pairs(good: np.ndarray, poor: np.ndarray, seed: int = 0) -> np.ndarray:
    """Weights w that make w . (good - poor) positive: logistic loss on the differences of pairs."""
    rng = np.random.default_rng(seed)
    n = max(len(good), len(poor), PAIRS_EACH * min(len(good), len(poor)))
    differences = good[rng.permutation(n) % len(good)] - poor[rng.permutation(n) % len(poor)]
    weights = np.zeros(good.shape[1])
    for _ in range(30):
        wins = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ (wins - 1) / n + PENALTY * weights
        curve = (differences * (wins * (1 - wins))[:, None]).T @ differences / n + PENALTY * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def dividing_quantile(scores: np.ndarray, quality: np.ndarray) -> float:
    """The score between two neighbours in rank that puts the fewest labels on the wrong side.

    Among equally good places it is the middle of the widest gap.
    """
    order = np.argsort(scores, kind="stable")
    ranked, good = scores[order], quality[order]
    wrong = np.cumsum(good) + (good == 0).sum() - np.cumsum(good == 0)
    gaps = np.diff(ranked)
    best = min(range(len(gaps)), key=lambda i: (wrong[i], -gaps[i]))
    return float((ranked[best] + ranked[best + 1]) / 2)


def learn_ranking(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> Ranking:
    """Learn from the documents that ``labels`` (id, quality 0 or 1) covers.

    At most ``rows`` labelled documents, chosen by a hash of the id, are measured for fitting.
    The threshold is the quantile of their scores that divides the labels best. Without both
    kinds of label every text scores 0.5, and so counts as good.
    """
    measures = text_measures(F.col("text"))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    known = labels.where("quality in (0, 1)").select(F.col(id_col).alias("id"), "quality").distinct()
    order = F.xxhash64("id"), "id", "quality"
    chosen = known.join(texts.select("id"), "id", "left_semi").orderBy(*order).limit(rows)
    measured = texts.join(F.broadcast(chosen), "id").select("id", "quality", *[c.alias(name) for name, c in measures.items()])
    sample = measured.orderBy(*order, *measures).limit(rows).collect()
    values = np.array([[r[name] for name in measures] for r in sample], float).reshape(len(sample), len(measures))
    quality = np.array([r["quality"] for r in sample], int)
    if len(set(quality.tolist())) < 2:
        return Ranking(dict.fromkeys(measures, 0.0), 0.0)
    weights = fit_pairs(values[quality == 1], values[quality == 0])
    return Ranking(dict(zip(measures, weights.tolist(), strict=True)), dividing_quantile(values @ weights, quality))


def training_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The labels that are not held out for testing."""
    return labels.where(~held_out(F.col(id_col)))


def held_out(key: Column) -> Column:
    """A third of all ids, chosen by a checksum, on which no ranking is learnt."""
    return F.crc32(key.cast("string")) % 3 == 1


def rank_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Only the text decides the score. A null text scores as an empty one. Repeated rows and rows
    without an id are scored like any other, an empty table gives an empty result, and other
    columns are not read.
    """
    ranking = learn_ranking(docs, training_labels(labels, id_col), rows, id_col, text_col)
    scored = docs.select(F.col(id_col), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"), ranking.score(text_or_empty(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose score is at least 0.5, with all their columns."""
    ranking = learn_ranking(docs, training_labels(labels, id_col), rows, id_col, text_col)
    return docs.where(ranking.score(text_or_empty(text_col)) >= 0.5)
