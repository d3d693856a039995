"""Deduplication of the transaction feed, on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultlens.operators import cleaning


def test_a_long_feed_is_deduplicated_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    feed = spark.range(3000).select(
        F.concat(F.lit("T"), (F.col("id") % 2000).cast("string")).alias("transaction_id"),
        F.when(F.col("id") % 2000 > 9, F.lit("A1")).alias("account_id"),
        F.lit(1.0).alias("amount"),
    )
    found = cleaning.distinct_transactions(feed, ["account_id"])
    assert found.columns == ["transaction_id", "account_id"]
    assert found.rdd.getNumPartitions() == 31
    assert found.count() == 2000 and found.where("account_id is null").count() == 10


def test_rows_dealt_by_account_and_day(spark, monkeypatch):
    """The same rows remain, nulls and rows that only share an id included, and grouping needs no shuffle."""
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    feed = spark.range(3000).select(
        F.concat(F.lit("T"), (F.col("id") % 2000).cast("string")).alias("transaction_id"),
        F.when(F.col("id") % 2000 > 9, F.lit("A1")).alias("account_id"),
        F.when(F.col("id") % 7 > 0, F.date_add(F.lit("2024-01-01"), (F.col("id") % 2000 % 90).cast("int"))).alias("transaction_date"),
    )
    day = ["account_id", "transaction_date"]
    found = cleaning.distinct_transactions(feed, day, dealt_by=day)
    assert sorted(found.collect(), key=str) == sorted(feed.distinct().collect(), key=str)
    plan = found.groupBy(*day).count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "transaction_date#" in plan
