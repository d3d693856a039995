"""Laws that hold on any data: shares add up, breakdowns add up, scores stay in range."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vaultlens.functions.numeric import share_of_total
from vaultlens.operators import balance, cleaning, positions, risk, transactions
from vaultlens.plans import pages
from vaultlens.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def t(spark, request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return load_tables(spark, folder)


def test_shares_sum_to_hundred(t):
    assert risk.sector_exposure(t).agg(F.sum("exposure_pct")).first()[0] == pytest.approx(100.0)
    shares = share_of_total(positions.branch_costs(t.branches), "total_operating_cost")
    assert shares.agg(F.sum("share_pct")).first()[0] == pytest.approx(100.0)


def test_breakdowns_add_up(t):
    by_country = positions.country_performance(t).agg(F.sum("total_deposits"), F.sum("total_loans")).first()
    by_segment = positions.segment_performance(t).agg(F.sum("total_deposits"), F.sum("total_loans")).first()
    per_customer = positions.customer_positions(t).agg(F.sum("deposits"), F.sum("loan_total")).first()
    assert by_country[0] == pytest.approx(per_customer[0]) == pytest.approx(by_segment[0])
    assert by_country[1] == pytest.approx(per_customer[1]) == pytest.approx(by_segment[1])
    bank = balance.balance_sheet(t).first()
    # The bank total also counts deposit accounts of owners missing from the customer list.
    orphans = cleaning.deposit_accounts(t.accounts).join(t.customers, "customer_id", "left_anti")
    orphan_total = orphans.agg(F.coalesce(F.sum("balance"), F.lit(0.0))).first()[0]
    assert per_customer[0] + orphan_total == pytest.approx(bank["total_deposits"])


def test_scores_in_range(t):
    ov = pages.bank_overview(t).first()
    assert 0 <= ov["risk_index"] <= 100 and ov["health_score"] == pytest.approx(100 - ov["risk_index"])
    conc = risk.sector_concentration(t).first()
    assert 0 <= conc["hhi"] <= 10000 and 0 <= conc["concentration_score"] <= 10


def test_flows_add_up(t):
    acts = transactions.account_activity_summary(t)
    assert acts.where(F.abs(F.col("net_amount") - F.col("inflow") - F.col("outflow")) > 1e-6).count() == 0
    top = transactions.top_accounts_by_activity(t).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["txn_count"] >= b["txn_count"] for a, b in zip(top, top[1:]))
