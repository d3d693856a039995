"""Generated data: sizes, keys, distributions and independence from the partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vaultlens.generation import synthetic as g
from vaultlens.model import COUNTRIES
from vaultlens.operators.quality import check_integrity


@pytest.fixture(scope="module")
def bank(spark):
    return g.generate_dataset(spark, scale=1.0, seed=7)


def within(share, p, n, sigmas=4.0):
    return abs(share - p) <= sigmas * math.sqrt(p * (1 - p) / n)


def test_customer_generator(spark, bank):
    c = bank.customers
    n = c.count()
    assert n == 5000 and c.select("customer_id").distinct().count() == n
    counts = dict(c.groupBy("country").count().collect())
    for country, w in zip(COUNTRIES, g.COUNTRY_WEIGHTS):
        assert within(counts[country] / n, w, n)
    retail = c.where(F.col("segment") == "retail").count()
    assert within(retail / n, 0.7, n)
    lo, hi = c.agg(F.min("join_date"), F.max("join_date")).first()
    assert str(lo) >= "2018-01-01" and str(hi) <= "2024-12-31"
    assert g.generate_customers(spark, 10).count() == 10


def test_same_rows_for_any_partitioning(spark):
    a = g.generate_customers(spark, 3000, seed=3)
    b = g.generate_customers(spark, 3000, seed=3).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    acc_a = g.generate_accounts(a, seed=3)
    acc_b = g.generate_accounts(b.repartition(3), seed=3)
    assert acc_a.exceptAll(acc_b).count() == 0


def test_accounts_and_loans(spark, bank):
    n = 5000
    acc = bank.accounts
    stats = {r["account_type"]: r for r in acc.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.log("balance")).alias("mu"), F.stddev(F.log("balance")).alias("sd")
    ).collect()}
    assert stats["checking"]["n"] == n and within(stats["savings"]["n"] / n, 0.6, n)
    assert abs(stats["checking"]["mu"] - 8) < 0.4 and abs(stats["checking"]["sd"] - 1.5) < 0.075
    assert abs(stats["savings"]["mu"] - 9) < 0.45 and abs(stats["savings"]["sd"] - 1.8) < 0.09
    ids = acc.select(F.regexp_extract("account_id", r"(\d+)$", 1).cast("long").alias("k"))
    assert ids.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, acc.count(), acc.count())
    seg = dict(bank.customers.groupBy("segment").count().collect())
    assert bank.loans.count() == int(0.8 * seg["corporate"]) + int(0.3 * seg["retail"])


def test_transactions_branches_statements(spark, bank):
    tx = bank.transactions
    assert tx.count() == 50000 and tx.select("transaction_id").distinct().count() == 50000
    signs = tx.groupBy("transaction_type").agg(F.min("amount"), F.max("amount")).collect()
    for kind, lo, hi in signs:
        if kind in ("withdrawal", "fee"):
            assert hi < 0
        else:
            assert lo > 0
    br = bank.branches
    assert 30 <= br.count() <= 84
    st = bank.statements.collect()
    assert [r["month"] for r in st][:2] == ["2023-01", "2023-02"] and len(st) == 24


def test_generated_tables_are_clean(spark, bank):
    tables = bank.with_(transactions=bank.transactions.withColumn("recorded_at", F.current_timestamp()))
    report = check_integrity(tables)
    assert report.count() == 39
    assert report.where(F.col("violations") != 0).count() == 0


def test_branch_subset_keeps_ids(spark):
    every = {r["branch_id"]: r for r in g.generate_branches(spark, seed=5).collect()}
    some = g.generate_branches(spark, seed=5, countries=["Peru", "Chile"]).collect()
    assert {r["country"] for r in some} == {"Peru", "Chile"}
    assert all(every[r["branch_id"]] == r for r in some)
