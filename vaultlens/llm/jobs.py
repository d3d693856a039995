"""Runnable corpus jobs: each takes a SparkSession and the folder holding the tables.

Documents lie in ``documents`` (doc_id, text, lang, source, n_chars), their labels in ``labels``
(doc_id, quality, toxic) and raw web pages in ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    exact_duplicates,
    fill_in_middle,
    line_windows,
    merkle_manifest,
    mixing,
    near_duplicates,
    pseudonyms,
    quality_ranking,
    quality_rules,
    sharding,
    shingle_join,
    url_filter,
)
from .byte_pairs import BytePairs, token_count
from .common import read_table

#: Which pages may be used, by domain and folder.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
VOCABULARY = "byte_bpe_50k.json"


def pseudonym_key() -> str:
    """The secret that pseudonyms depend on, from the environment variable PSEUDONYM_KEY.

    Without it a fixed key is used, which links equal values but does not protect them.
    """
    return os.environ.get("PSEUDONYM_KEY", "not secret")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def rank_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labels that are not held out."""
    return quality_ranking.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one of its exact copies that stays."""
    found = exact_duplicates.exact_duplicates(spark, f"{root}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The order in which to read the documents so that small sources count up to twice."""
    return mixing.mix_sources(read_table(spark, root, "documents"), max_repetition=2.0)


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, root, "documents"), pseudonym_key())


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages of three or more lines that stand in an earlier one."""
    return line_windows.remove_repeated_windows(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place in one of 40 shards of nearly equal bytes for every document."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), shards=40)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    pairs = BytePairs(spark, vocabulary_path())
    encoded = read_table(spark, root, "documents").select("doc_id", pairs.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(pairs.decode("ids"), 256).alias("decoded_sha256"),
    )


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates, by word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=2, similarity=0.8)


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and the verdict of the quality rules."""
    return quality_rules.apply_rules(read_table(spark, root, "documents"))


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of documents that share most of their four-word shingles."""
    return shingle_join.join_similar(read_table(spark, root, "documents"), words=4, similarity=0.85)


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Checks a copy of the documents against their manifest.

    In the copy a third of the documents, chosen by a checksum, had their text lower-cased; only
    those that this changes fail.
    """
    docs = read_table(spark, root, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle_manifest.record_digest([*fields, F.col("text")])
    claimed = F.when(altered, merkle_manifest.record_digest([*fields, lowered])).otherwise(leaf)
    proofs = merkle_manifest.prove_rows(docs, leaf, claimed)
    proof = F.col("before"), F.col("after")
    checked = proofs.withColumn("folded_root", merkle_manifest.folded(F.col("claimed"), *proof))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(*proof).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
