"""Physical plans: no Python evaluation, no row-multiplying Expand, one scan per table,
pruned scans, and results that do not depend on the input partitioning."""

from __future__ import annotations

import os

import pytest

from vaultlens import jobs
from vaultlens.sources.tables import load_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYTIC = [
    "bank_overview",
    "risk_page",
    "financial_performance_page",
    "segment_analysis_page",
    "country_performance",
    "country_performance_fanout",
    "segment_performance_fanout",
    "sector_report",
    "top_borrowers",
    "account_activity_summary",
    "monthly_flows_by_country_segment",
    "top_accounts_by_activity",
    "approx_active_accounts_by_month",
    "check_integrity",
    "format_currency",
    "format_score",
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_in_plan(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("name", ["country_performance", "country_performance_fanout", "segment_performance"])
def test_breakdowns_have_no_expand(spark, folder, name):
    assert "Expand" not in plan_text(getattr(jobs, name)(spark, folder))


def test_overview_scans_each_table_once(spark, folder):
    text = plan_text(jobs.bank_overview(spark, folder))
    for table in ("accounts.parquet", "loans.parquet", "financial_statements.parquet"):
        assert text.count(table) == 1, table
    for table in ("customers.parquet", "bank_transactions.parquet", "branches.parquet"):
        assert table not in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan_text(jobs.total_loans(spark, folder))
    assert "ReadSchema: struct<loan_id:string,loan_amount:double,default_flag:int>" in text
    text = plan_text(jobs.approx_active_accounts_by_month(spark, folder))
    assert "ReadSchema: struct<account_id:string,transaction_date:date>" in text
    assert "IsNotNull(account_id)" in text


def test_repartitioning_changes_nothing(spark, folder):
    from vaultlens.plans import pages

    t = load_tables(spark, folder)
    shuffled = t.with_(**{name: df.repartition(5) for name, df in t.items()})
    for build in (pages.bank_overview, pages.country_report, pages.sector_report):
        a = sorted(build(t).collect(), key=str)
        b = sorted(build(shuffled).collect(), key=str)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                assert u == pytest.approx(v, rel=1e-9) if isinstance(u, float) else u == v
