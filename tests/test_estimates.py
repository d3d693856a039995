"""Approximate and learned results against exact brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from vaultlens.operators import risk, transactions
from vaultlens.operators.default_model import score_loans, train_default_model
from vaultlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_quantile_ranks_within_one_percent(t):
    est = {r["sector"]: r for r in risk.approx_loan_amount_quantiles(t).collect()}
    loans = t.loans.dropDuplicates(["loan_id"]).where(F.col("loan_amount").isNotNull())
    from vaultlens.functions.text import canonical_sector

    amounts = {}
    for r in loans.select(canonical_sector("sector").alias("s"), "loan_amount").collect():
        amounts.setdefault(r["s"], []).append(r["loan_amount"])
    for sector, values in amounts.items():
        values.sort()
        n = len(values)
        assert est[sector]["n_loans"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = est[sector][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert v in values
            assert min(abs(lo - target), abs(hi - target)) <= max(1, 0.01 * n) or lo <= target <= hi


def test_active_accounts_within_five_percent(t):
    est = dict(transactions.approx_active_accounts_by_month(t).collect())
    exact = dict(
        t.transactions.where("account_id IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy(F.date_format("transaction_date", "yyyy-MM"))
        .agg(F.count_distinct("account_id"))
        .collect()
    )
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_default_model_laws(spark, t, scratch):
    metrics = train_default_model(t, os.path.join(scratch, "model")).first()
    labelled = t.loans.dropDuplicates(["loan_id"]).where(F.col("default_flag").isin(0, 1))
    assert metrics["n_train"] + metrics["n_test"] == labelled.count()
    assert 0.1 <= metrics["n_test"] / labelled.count() <= 0.3
    assert 0.0 <= metrics["auc"] <= 1.0
    scored = score_loans(t, os.path.join(scratch, "model"))
    assert scored.count() == t.loans.select("loan_id").distinct().count()
    assert scored.where((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0
    joined = scored.join(labelled.select("loan_id", "default_flag"), "loan_id")
    mean_p, rate = joined.agg(F.avg("default_probability"), F.avg("default_flag")).first()
    assert abs(mean_p - rate) <= 0.2 * rate
