"""Exact duplicates found by a stream whose keyed state lives on disk and never expires."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.streams import read_stream
from .common import shared_path, stored, text_or_empty

#: State on disk. Each partition's part is small, so RocksDB need not reserve disk ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_state(
    spark: SparkSession, source: str, state: str, digest: Callable[[Column], Column] = sha256, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Run the files of ``source`` that are new since the last run through the keyed state.

    The state holds one small row per digest: the largest id, the file where that document's
    content lies, and the number of documents. It is kept in RocksDB with its checkpoints below
    ``state``, a folder on shared storage, so a later run goes on where this one ended. Returns
    all digests seen so far: digest, keep_id, file and group_size.
    """
    session = spark.newSession()
    for name, value in STATE_STORE.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    located = read_stream(session, source).select(
        digest(text_or_empty(text_col)).alias("digest"),
        F.struct(F.col(id_col).cast("long").alias("keep_id"), F.col("_metadata.file_path").alias("file")).alias("place"),
    )
    seen = located.groupBy("digest").agg(F.max("place").alias("place"), F.count(F.lit(1)).alias("group_size"))
    changes = f"{state}/changes"

    def save(batch: DataFrame, _: int) -> None:
        """A batch written twice does no harm: a digest's largest row is its latest."""
        batch.write.mode("append").parquet(changes)

    stream = seen.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint")
    stream.foreachBatch(save).trigger(availableNow=True).start().awaitTermination()
    schema = "digest string, place struct<keep_id: bigint, file: string>, group_size bigint"
    if not spark.read.parquet(source).select(id_col).isEmpty():
        changed = spark.read.schema(schema).parquet(changes)
    else:
        changed = spark.createDataFrame([], schema)
    latest = changed.groupBy("digest").agg(F.max("place").alias("place"), F.max("group_size").alias("group_size"))
    return latest.select("digest", "place.*", "group_size")


def exact_duplicates(
    spark: SparkSession,
    source: str,
    state: str | None = None,
    digest: Callable[[Column], Column] = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document of the Parquet table at ``source``: which document of its text stays.

    Returns the id, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept`` and
    ``digest``. Texts are equal when their bytes are; null counts as empty. The stream's state
    matches digests; whole texts are then compared too, and where different texts share a digest
    their groups are told apart by the text itself.

    An empty table gives an empty result. Rows that repeat an id share its verdict. A row
    without an id is kept only where no equal text has one. Other columns are not read.
    """
    groups = stored(update_state(spark, source, state or shared_path(spark, "exact"), digest, id_col, text_col), "digests")
    text = text_or_empty(text_col)
    docs = spark.read.parquet(source).select(F.col(id_col).cast("long").alias("id"), text.alias("text"), digest(text).alias("digest"))

    texts = docs.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    clashes = stored(texts.groupBy("digest").count().where("count > 1").select("digest"), "digest-clashes")

    found = docs.select("id", "digest").join(groups.select("digest", "keep_id", "group_size"), "digest")
    if not clashes.isEmpty():
        apart = docs.join(clashes, "digest").join(texts, ["digest", "text"])
        found = found.join(clashes, "digest", "left_anti").unionByName(apart.select(*found.columns))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
