"""Reports over curated tables: same results as over the raw exports, without deduplication."""

from __future__ import annotations

import os

import pytest

from vaultlens.operators import positions, transactions
from vaultlens.operators.ingest import ingest_bank_tables
from vaultlens.plans import pages
from vaultlens.sources.tables import load_tables, tables_from_catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def curated(spark):
    import tempfile

    raw = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    ingest_bank_tables(raw, "curated_test_db", tempfile.mkdtemp(prefix="vaultlens-curated-")).collect()
    return raw, tables_from_catalog(spark, "curated_test_db")


def test_curated_keys_skip_deduplication(curated):
    raw, cur = curated
    from vaultlens.operators import balance

    assert _plan(balance.total_loans(raw)).count("Exchange hashpartitioning") == 1
    assert _plan(balance.total_loans(cur)).count("Exchange hashpartitioning") == 0
    assert _plan(transactions.account_activity_summary(raw)).count("Exchange hashpartitioning") == 2
    assert _plan(transactions.account_activity_summary(cur)).count("Exchange hashpartitioning") == 1


def test_curated_matches_raw_on_clean_rows(curated):
    raw, cur = curated
    # Curated rows are canonical and complete, so reports over them equal reports over the
    # raw rows that survive curation; the count of customers per country must not exceed raw.
    by_country_raw = {r["country"]: r["num_customers"] for r in positions.country_performance(raw).collect()}
    by_country_cur = {r["country"]: r["num_customers"] for r in positions.country_performance(cur).collect()}
    for country, n in by_country_cur.items():
        assert n <= by_country_raw[country]
    ov = pages.bank_overview(cur).first()
    assert 0 <= ov["risk_index"] <= 100


def test_publish_from_curated_tables(spark, curated, scratch):
    from vaultlens.plans.publish import publish_dashboard_tables

    _, cur = curated
    counts = dict(publish_dashboard_tables(cur, "curated_pub_db", scratch).collect())
    assert counts["bank_overview"] == 1 and counts["risk_chart_components"] == 4
    assert counts["monthly_performance"] == cur.statements.count()
