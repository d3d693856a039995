"""Structured Streaming over the transaction feed.

The feed replays transactions as identical rows, original ``recorded_at`` included, and files may
arrive in any order, weeks apart. Both jobs therefore keep every distinct transaction on disk
instead of in state with a time limit: a batch's rows are compared with those already stored for
the same arrival days, and only new ones are added. No row is ever too late.

Each batch writes to folders of its own and is then entered in a list of finished batches, which
readers go by. A batch that was stopped half-way is written anew; one that was finished but not
yet checkpointed is recognised and skipped. So a restart loses nothing and repeats nothing.

Every MERGED folders of a size are merged into one of the next size, and the list starts afresh. So
a feed of any age is read from a few folders, and each transaction is rewritten a few times only.
Folders that were merged stay for readers still using them; their retention belongs to the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.text import canonical_transaction_type
from ..model import RAW_SCHEMAS
from ..sources.streams import read_stream

FEED_SCHEMA = RAW_SCHEMAS["transactions"]
STORED_SCHEMA = StructType([*FEED_SCHEMA, StructField("recorded_day", DateType())])
FINISHED_SCHEMA = "stream string, epoch long, folder string, level int"
#: Folders of one level that are merged into one of the next.
MERGED = 16
TOTALS_SCHEMA = (
    "transaction_date date, transaction_type string, txn_count long, total_amount double, inflow double, outflow double"
)


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction feed as a stream: one Parquet file, a folder of part files, or a pattern."""
    options = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    return read_stream(spark, source, FEED_SCHEMA, **options)


def _entries(spark: SparkSession, table: str, version: int) -> list[Row]:
    try:
        return spark.read.schema(FINISHED_SCHEMA).parquet(f"{table}/finished/{version}").distinct().collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _finished(spark: SparkSession, table: str) -> tuple[int, list[Row]]:
    """The newest version of the list of finished batches, and its entries.

    An entry names a folder with its level, the last epoch of a stream, or both. Versions are
    numbered without gaps, so the newest is found in a few steps, and its first entries are written
    in one file, so a version with entries is whole.
    """
    newest, step, found = 0, 1, _entries(spark, table, 0)
    while found and (later := _entries(spark, table, newest + step)):
        newest, step, found = newest + step, 2 * step, later
    while step := step >> 1:
        if later := _entries(spark, table, newest + step):
            newest, found = newest + step, later
    return newest, found


def _note(spark: SparkSession, table: str, version: int, entries: list[tuple]) -> None:
    spark.createDataFrame(entries, FINISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/finished/{version}")


def _read_folders(spark: SparkSession, table: str, part: str, schema, folders: list[str]) -> DataFrame:
    paths = [f"{table}/{part}/{folder}" for folder in folders]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _read_batches(spark: SparkSession, table: str, part: str, schema) -> DataFrame:
    return _read_folders(spark, table, part, schema, [e["folder"] for e in _finished(spark, table)[1] if e["folder"]])


def _merge_folders(spark: SparkSession, table: str) -> None:
    """Merge folders wherever MERGED of a level have gathered, and begin a new version of the list."""
    version, entries = _finished(spark, table)
    folders = [(e["folder"], e["level"]) for e in entries if e["folder"]]
    level, merged = 0, False
    while len(small := [folder for folder, at in folders if at == level]) >= MERGED:
        name = f"merged-{uuid.uuid4().hex}"
        rows = _read_folders(spark, table, "rows", STORED_SCHEMA, small)
        rows.repartitionByRange("recorded_day").sortWithinPartitions("recorded_day").write.parquet(f"{table}/rows/{name}")
        summed_totals(_read_folders(spark, table, "totals", TOTALS_SCHEMA, small)).write.parquet(f"{table}/totals/{name}")
        level, merged = level + 1, True
        folders = [f for f in folders if f[0] not in small] + [(name, level)]
    if merged:
        streams = {e["stream"] for e in entries if e["stream"]}
        latest = [(s, max(e["epoch"] for e in entries if e["stream"] == s), None, None) for s in sorted(streams)]
        _note(spark, table, version + 1, [*latest, *((None, None, folder, at) for folder, at in folders)])


def new_transactions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch's transactions that are not stored yet, each once.

    A replay keeps its original arrival time, so only the stored rows of the batch's own arrival
    days are read; there are as many such days as the calendar has.
    """
    day = F.to_date("recorded_at")
    days = [r["day"] for r in batch.select(day.alias("day")).distinct().collect()]
    known = stored.where(F.col("recorded_day").isin(days)).select("transaction_id")
    return batch.dropDuplicates(["transaction_id"]).join(known, "transaction_id", "left_anti").withColumn("recorded_day", day)


def _keep_new(table: str, stream: str) -> Callable[[DataFrame, int], None]:
    """Store a batch's new transactions and what they add to the daily totals, once."""

    def save(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        version, entries = _finished(spark, table)
        if any(e["stream"] == stream and e["epoch"] >= epoch for e in entries):
            return
        name = f"{epoch}-{uuid.uuid4().hex}"
        rows = f"{table}/rows/{name}"
        stored = _read_batches(spark, table, "rows", STORED_SCHEMA)
        fresh = new_transactions(batch, stored).withColumn("transaction_type", canonical_transaction_type("transaction_type"))
        fresh.sortWithinPartitions("recorded_day").write.parquet(rows)
        daily_totals(spark.read.schema(STORED_SCHEMA).parquet(rows)).write.parquet(f"{table}/totals/{name}")
        _note(spark, table, version, [(stream, epoch, name, 0)])
        _merge_folders(spark, table)

    return save


def start_transaction_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start adding the feed's distinct transactions to ``table``; returns the running query.

    Without ``processing_time`` it takes everything that has arrived and stops.
    """
    writer = read_feed(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.foreachBatch(_keep_new(table, checkpoint)).start()


def stored_transactions(spark: SparkSession, table: str) -> DataFrame:
    """The distinct transactions stored so far, with known types in lower case and others as written."""
    return _read_batches(spark, table, "rows", STORED_SCHEMA).select(*FEED_SCHEMA.names)


def transaction_stream_ingest(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Process everything that has arrived, stop, and return the curated table."""
    start_transaction_stream(spark, source, table, checkpoint).awaitTermination()
    return stored_transactions(spark, table)


def _sums(count, total, inflow, outflow) -> list:
    zero = F.lit(0.0)
    return [
        count.alias("txn_count"),
        F.coalesce(F.sum(total), zero).alias("total_amount"),
        F.coalesce(F.sum(inflow), zero).alias("inflow"),
        F.coalesce(F.sum(outflow), zero).alias("outflow"),
    ]


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Per value date and type (unknown types as ``other``): transactions, total, inflow and outflow."""
    kind = canonical_transaction_type("transaction_type", otherwise=F.lit("other"))
    a = F.col("amount")
    sums = _sums(F.count(F.lit(1)), a, F.when(a > 0, a), F.when(a < 0, a))
    return transactions.groupBy("transaction_date", kind.alias("transaction_type")).agg(*sums)


def summed_totals(added: DataFrame) -> DataFrame:
    """Daily totals from the parts that batches added to them."""
    sums = _sums(F.sum("txn_count"), *map(F.col, ("total_amount", "inflow", "outflow")))
    return added.groupBy("transaction_date", "transaction_type").agg(*sums)


def transaction_daily_totals(spark: SparkSession, source: str, table: str, checkpoint: str) -> DataFrame:
    """Process everything that has arrived, stop, and return the daily totals of all of it.

    Each batch stored what its new transactions add, so the totals are a sum over those few rows.
    """
    start_transaction_stream(spark, source, table, checkpoint).awaitTermination()
    return summed_totals(_read_batches(spark, table, "totals", TOTALS_SCHEMA))
