"""Turns raw documents into token sequences for training, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns what is left of the documents.
``run`` writes every stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultlens.llm import jobs
from vaultlens.llm.byte_pairs import BytePairs, token_count
from vaultlens.llm.common import read_table, stored
from vaultlens.llm.line_windows import remove_repeated_windows
from vaultlens.llm.mixing import mix_sources
from vaultlens.llm.near_duplicates import near_duplicates
from vaultlens.llm.quality_ranking import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return good_documents(docs, read_table(spark, root, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that stand in an earlier document, and documents of which nothing is left.

    ``n_chars`` of a shortened document is counted anew.
    """
    left = remove_repeated_windows(docs).where("lines_removed = 0 or text <> ''")
    counted = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", counted).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are similar by 0.8 or more."""
    dropped = near_duplicates(docs, words=5, similarity=0.8).where("not kept").select("doc_id")
    return docs.join(stored(dropped, "dropped-ids"), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat small sources up to twice; every document stays in at least once.

    The rows come in the order of the mixture's blocks.
    """
    order = mix_sources(docs, max_repetition=2.0).groupBy("doc_id", "reading").agg(F.min(F.struct("block", "position")).alias("_place"))
    order = stored(order.select(F.col("doc_id").alias("_id"), "_place"), "mixture")
    mixed = docs.join(order, F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixed.repartitionByRange("_place").sortWithinPartitions("_place").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers, and their number."""
    ids = BytePairs(spark, jobs.vocabulary_path()).encode("text")
    return docs.select("doc_id", "source", ids.alias("token_ids")).withColumn("n_tokens", token_count("token_ids"))


STAGES = [
    ("quality ranking", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; the result of the last one."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
