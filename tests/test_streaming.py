"""Streaming jobs: replays dropped across files and runs, same result after a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vaultlens.model import RAW_SCHEMAS
from vaultlens.streaming.transactions import (
    TOTALS_SCHEMA,
    _keep_new,
    _read_batches,
    start_transaction_stream,
    stored_transactions,
    summed_totals,
    transaction_daily_totals,
    transaction_stream_ingest,
)


def _row(i, minute, kind="deposit", amount=10.0, date=dt.date(2024, 1, 1)):
    return (f"TXN{i:04d}", f"ACC{i % 3}", date, amount, kind, dt.datetime(2024, 1, 1, 0, minute))


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["transactions"]).coalesce(1).write.parquet(os.path.join(folder, name))


def test_ingest_resumes_without_loss_or_repeat(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    first = [_row(i, i) for i in range(5)] + [_row(5, 5, " Withdrawal ", -4.0)]
    # Made-up replays: the same rows again, arriving in a later file.
    second = [_row(1, 1), _row(3, 3), _row(6, 40, "x" * 300, 1.0), _row(7, 41, "FEE", -2.0, None)]
    _write(spark, feed, "part1", first)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    run1 = transaction_stream_ingest(spark, f"{feed}/part1", out, ckpt).count()
    assert run1 == 6
    _write(spark, feed, "part2", second)
    # A fresh job over both files, run twice: the second run finds nothing new.
    ckpt2 = os.path.join(scratch, "ckpt2")
    out2 = os.path.join(scratch, "table2")
    transaction_stream_ingest(spark, f"{feed}/*", out2, ckpt2)
    done = transaction_stream_ingest(spark, f"{feed}/*", out2, ckpt2)
    rows = {r["transaction_id"]: r for r in done.collect()}
    assert len(rows) == done.count() == 8
    assert rows["TXN0005"]["transaction_type"] == "withdrawal"
    assert rows["TXN0007"]["transaction_type"] == "fee" and rows["TXN0007"]["transaction_date"] is None
    assert rows["TXN0006"]["transaction_type"] == "x" * 300


def test_daily_totals_count_each_transaction_once(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    _write(spark, feed, "part1", [_row(i, i, amount=float(i + 1)) for i in range(4)])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    transaction_daily_totals(spark, f"{feed}/*", out, ckpt)
    _write(spark, feed, "part2", [_row(2, 2, amount=3.0), _row(9, 50, "Withdrawal", -5.0, dt.date(2023, 5, 5))])
    res = transaction_daily_totals(spark, f"{feed}/*", out, ckpt)
    got = {(r["transaction_date"], r["transaction_type"]): r for r in res.collect()}
    day = got[(dt.date(2024, 1, 1), "deposit")]
    assert (day["txn_count"], day["total_amount"], day["inflow"], day["outflow"]) == (4, 10.0, 10.0, 0.0)
    late = got[(dt.date(2023, 5, 5), "withdrawal")]
    assert (late["txn_count"], late["total_amount"], late["outflow"]) == (1, -5.0, -5.0)
    assert res.where(F.col("total_amount") != F.col("inflow") + F.col("outflow")).count() == 0


def test_a_later_run_takes_files_with_an_old_time(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _write(spark, feed, "part1", [_row(1, 1)])
    transaction_stream_ingest(spark, f"{feed}/*", out, ckpt)
    _write(spark, feed, "part2", [_row(2, 2)])
    for name in os.listdir(f"{feed}/part2"):
        os.utime(f"{feed}/part2/{name}", (1_500_000_000, 1_500_000_000))
    assert transaction_stream_ingest(spark, f"{feed}/*", out, ckpt).count() == 2


def test_running_query_takes_files_as_they_arrive(spark, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    out, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _write(spark, feed, "part1", [_row(i, i) for i in range(3)])
    query = start_transaction_stream(spark, f"{feed}/*", out, ckpt, processing_time="1 second", max_files_per_trigger=1)
    try:
        query.processAllAvailable()
        # Made-up replay of TXN0001 in a later file, next to one new transaction.
        _write(spark, feed, "part2", [_row(1, 1), _row(8, 30)])
        query.processAllAvailable()
    finally:
        query.stop()
    rows = stored_transactions(spark, out).collect()
    assert sorted(r["transaction_id"] for r in rows) == ["TXN0000", "TXN0001", "TXN0002", "TXN0008"]


def _arrived(i, day, amount=1.0):
    return (f"TXN{i:04d}", "ACC1", dt.date(2024, 1, 1), amount, "fee", dt.datetime(2024, 1, 1) + dt.timedelta(days=day))


def test_no_transaction_is_too_late(spark, scratch):
    """Files weeks out of order, with made-up replays across files and runs."""
    feed, out, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    os.makedirs(feed)
    files = [[_arrived(1, 60), _arrived(2, 61)], [_arrived(3, 5), _arrived(1, 60)], [_arrived(4, 33), _arrived(3, 5), _arrived(2, 61)]]
    for i, rows in enumerate(files):
        _write(spark, feed, f"part{i}", rows)
        totals = transaction_daily_totals(spark, f"{feed}/*", out, ckpt)
    assert sorted(r["transaction_id"] for r in stored_transactions(spark, out).collect()) == [f"TXN000{i}" for i in range(1, 5)]
    assert [(r["txn_count"], r["total_amount"]) for r in totals.collect()] == [(4, 4.0)]


def test_a_finished_batch_is_not_stored_again(spark, scratch):
    """A stop after the batch was stored and before the stream noted it: the batch comes again."""
    out = os.path.join(scratch, "table")
    save = _keep_new(out, "stream")
    batch = spark.createDataFrame([_arrived(1, 0), _arrived(2, 1)], RAW_SCHEMAS["transactions"])
    save(batch, 0)
    save(batch, 0)
    assert stored_transactions(spark, out).count() == 2


def test_many_batches_are_read_from_few_folders(spark, scratch, monkeypatch):
    """Every batch repeats a transaction of the one before, and the last one comes again after a stop."""
    monkeypatch.setattr("vaultlens.streaming.transactions.MERGED", 3)
    out = os.path.join(scratch, "table")
    save = _keep_new(out, "stream")
    for epoch in range(13):
        batch = spark.createDataFrame([_arrived(epoch, epoch), _arrived(epoch + 1, epoch + 1)], RAW_SCHEMAS["transactions"])
        save(batch, epoch)
    save(spark.createDataFrame([_arrived(99, 99)], RAW_SCHEMAS["transactions"]), 12)
    stored = stored_transactions(spark, out)
    assert sorted(r["transaction_id"] for r in stored.collect()) == [f"TXN{i:04d}" for i in range(14)]
    # 13 batches: one folder of nine, one of three and one of one.
    assert len({os.path.dirname(f) for f in stored.inputFiles()}) == 3
    totals = summed_totals(_read_batches(spark, out, "totals", TOTALS_SCHEMA))
    assert [(r["txn_count"], r["total_amount"]) for r in totals.collect()] == [(14, 14.0)]


def test_feed_as_one_file_or_folder(spark, scratch):
    feed = os.path.join(scratch, "feed")
    _write(spark, scratch, "feed", [_arrived(i, i) for i in range(5)])
    part = next(os.path.join(feed, x) for x in os.listdir(feed) if x.endswith(".parquet"))
    for i, source in enumerate((feed, part)):
        got = transaction_stream_ingest(spark, source, os.path.join(scratch, f"t{i}"), os.path.join(scratch, f"c{i}"))
        assert got.count() == 5
    with pytest.raises(AnalysisException):
        transaction_stream_ingest(spark, os.path.join(scratch, "none"), os.path.join(scratch, "t9"), os.path.join(scratch, "c9"))
