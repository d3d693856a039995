"""The dashboard publisher: shared intermediates give the same pages; reruns replace the set."""

from __future__ import annotations

import os

from vaultlens.operators import risk, statements
from vaultlens.plans import pages
from vaultlens.plans.publish import PUBLISHED, dashboard_results, publish_dashboard_tables
from vaultlens.sources.tables import load_tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_pages_from_shared_intermediates(spark, data_root):
    folder = os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001")
    t = load_tables(spark, folder)
    direct = {
        "bank_overview": pages.bank_overview(t),
        "monthly_performance": statements.monthly_performance(t.statements),
        "period_summary": statements.period_summary(t.statements),
        "risk_overview": risk.risk_overview(t),
        "sector_report": pages.sector_report(t),
        "risk_chart_components": risk.risk_chart_components(t),
        "country_report": pages.country_report(t),
        "segment_report": pages.segment_report(t),
    }
    shared = dashboard_results(t)
    assert set(shared) == set(PUBLISHED)
    for name in PUBLISHED:
        assert _rows(shared[name]) == _rows(direct[name]), name


def test_publish_and_rerun(spark, data_root, scratch):
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    first = dict(publish_dashboard_tables(t, "publish_test_db", scratch).collect())
    assert first["bank_overview"] == 1 and first["risk_chart_components"] == 4 and first["period_summary"] == 1
    assert first["monthly_performance"] == t.statements.select("month").distinct().count()
    again = dict(publish_dashboard_tables(t, "publish_test_db", scratch).collect())
    assert again == first
    assert _rows(spark.table("publish_test_db.sector_report")) == _rows(pages.sector_report(t))
