"""Integrity report, curated ingest and skew-aware joins, on small built tables."""

from __future__ import annotations

import datetime as dt

from build import D, tables
from pyspark.sql import functions as F

from vaultlens.operators import ingest
from vaultlens.operators.ingest import ingest_bank_tables, tag_rows
from vaultlens.operators.quality import check_integrity
from vaultlens.operators.skew import hot_keys, skew_join

TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def dirty(spark):
    # Made-up rows with repeats, nulls, unknown parents and odd spellings.
    return tables(
        spark,
        customers=[
            ("C1", "brasil ", "RETAIL", D(2020, 1, 1)),
            ("C1", "brasil ", "RETAIL", D(2020, 1, 1)),
            ("C2", "Peru", None, D(2021, 1, 1)),
            ("C3", "Chile", "corporate", D(2022, 1, 1)),
        ],
        accounts=[
            ("A1", "C1", " Savings", 10.004, 0.05),
            ("A2", "C2", "checking", 5.0, 0.01),
            ("A3", "C9", "checking", 7.0, 0.01),
            ("A4", "c1", "checking", 7.0, 0.01),
        ],
        loans=[("L1", "C3", "ENERGY", 100.0, 0.1, 0), ("L1", "C3", "ENERGY", 100.0, 0.1, 0), ("L2", "C1", None, 5.0, 0.1, 1)],
        transactions=[
            ("T1", "A1", D(2024, 1, 1), 1.0, "Deposit ", TS),
            ("T1", "A1", D(2024, 1, 1), 1.0, "Deposit ", TS),
            ("T2", "A2", D(2024, 1, 1), -1.0, "fee", TS),
            ("T3", "A9", D(2024, 1, 1), 2.0, "deposit", TS),
            ("T4", None, D(2024, 1, 1), 2.0, "deposit", TS),
        ],
        branches=[("B1", "Brasil", 100.0)],
        statements=[("2024-01", 1.0, 1.0, 1.0, 1.0, 0.0), ("2024-01", 1.0, 1.0, 1.0, 1.0, 0.0)],
    )


def test_integrity_report(spark):
    report = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in check_integrity(dirty(spark)).collect()}
    assert len(report) == 39
    assert report[("customers", "primary_key", "customer_id")] == 1
    assert report[("customers", "not_null", "segment")] == 1
    assert report[("accounts", "foreign_key", "customer_id")] == 2
    assert report[("loans", "primary_key", "loan_id")] == 1
    assert report[("bank_transactions", "foreign_key", "account_id")] == 1
    assert report[("bank_transactions", "not_null", "account_id")] == 1
    assert report[("financial_statements", "primary_key", "month")] == 1
    assert report[("branches", "primary_key", "branch_id")] == 0


def test_ingest_laws_and_rerun(spark, scratch):
    t = dirty(spark)
    first = {r["table_name"]: r.asDict() for r in ingest_bank_tables(t, "ingest_test_db", scratch).collect()}
    for r in first.values():
        assert r["rows_read"] == r["duplicates_dropped"] + r["rows_quarantined"] + r["rows_written"]
    assert first["customers"]["rows_written"] == 2 and first["customers"]["rows_quarantined"] == 1
    assert first["accounts"]["rows_written"] == 1
    assert first["bank_transactions"]["rows_written"] == 1
    customers = {r["customer_id"]: r for r in spark.table("ingest_test_db.customers").collect()}
    assert customers["C1"]["country"] == "Brasil" and customers["C1"]["segment"] == "retail"
    acc = spark.table("ingest_test_db.accounts").first()
    assert acc["account_type"] == "savings" and str(acc["balance"]) == "10.00"
    reasons = {(r["table_name"], r["record_key"]): r["reason"] for r in spark.table("ingest_test_db.quarantine").collect()}
    assert reasons[("accounts", "A2")] == "unknown customer_id"
    assert reasons[("customers", "C2")] == "null segment"
    assert first["customers"]["duplicates_dropped"] == 1
    again = {r["table_name"]: r.asDict() for r in ingest_bank_tables(t, "ingest_test_db", scratch).collect()}
    assert again == first


def test_ingest_reads_each_input_row_once(spark, scratch):
    t = dirty(spark)
    read = spark.sparkContext.accumulator(0)

    def counting(rows):
        for row in rows:
            read.add(1)
            yield row

    feed = spark.createDataFrame(t.transactions.rdd.mapPartitions(counting), t.transactions.schema)
    found = ingest_bank_tables(t.with_(transactions=feed), "ingest_once_db", scratch)
    assert {r["table_name"]: r["rows_read"] for r in found.collect()}["bank_transactions"] == 5
    assert read.value == 5


def test_ingest_of_empty_tables_and_null_keys(spark, scratch):
    rows = [(None, None, None, None), (None, None, None, None), ("C1", "Peru", "retail", None)]
    found = ingest_bank_tables(tables(spark, customers=rows), "ingest_empty_db", scratch).collect()
    assert {tuple(r) for r in found if r["table_name"] == "customers"} == {("customers", 3, 1, 2, 0)}
    assert len(found) == 6 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in found if r["table_name"] != "customers")


def test_ingest_shows_a_lost_row(spark, scratch, monkeypatch):
    """A fault that loses an account on its way is not reported as a duplicate."""
    monkeypatch.setattr(ingest, "tag_rows", lambda df, table, parent: tag_rows(df, table, parent).where("_copies > 1 or _reason is null"))
    found = {r["table_name"]: r for r in ingest_bank_tables(dirty(spark), "ingest_lost_db", scratch).collect()}
    r = found["accounts"]
    assert r["rows_read"] > r["duplicates_dropped"] + r["rows_quarantined"] + r["rows_written"]


def test_skew_join_equals_plain_join(spark):
    big = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 500).cast("string"))).alias("k"),
        F.col("id"),
    )
    lookup = spark.range(0, 400).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    lookup = lookup.unionByName(spark.createDataFrame([("HOT", -1)], "k string, v long"))
    assert [r["k"] for r in hot_keys(big, "k", min_share=0.01).collect()] == ["HOT"]
    for how, most_broadcast in (("left", 0), ("inner", 0), ("left", 400), ("left", 401), ("inner", 401)):
        got = skew_join(big, lookup, "k", how, most_broadcast)
        want = big.join(lookup, "k", how)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got.select(*want.columns)).count() == 0


def test_ingest_shuffles_no_row_for_the_parent_check(spark):
    """With few unknown keys, only keys are shuffled: the plan of the checked rows has no exchange by key."""
    t = dirty(spark)
    rows = ingest.curated_columns(t.transactions, "transactions")
    checked = tag_rows(rows, "transactions", t.accounts.where("account_id = 'A1'"))
    assert "hashpartitioning(account_id" not in checked._jdf.queryExecution().executedPlan().toString()
    reasons = {r["transaction_id"]: r["_reason"] for r in checked.collect()}
    assert reasons == {"T1": None, "T2": "unknown account_id", "T3": "unknown account_id", "T4": "null account_id"}
