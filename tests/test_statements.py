"""Trailing windows, periods and monthly ratios."""

from __future__ import annotations

import datetime as dt

from build import month_rows, tables, unit_fixture

from vaultlens.operators import balance, statements


def test_trailing_rows_skip_gaps(spark):
    months = [f"{2023 + (m // 12)}-{m % 12 + 1:02d}" for m in range(0, 26, 2)]
    t = tables(spark, statements=month_rows(months))
    kept = [r["month"] for r in statements.trailing_statements(t.statements).collect()]
    assert len(months) == 13 and sorted(kept) == sorted(months)[1:]


def test_repeated_month_counts_once(spark):
    t = tables(spark, statements=month_rows(["2024-01", "2024-01", "2024-02"]))
    assert statements.trailing_totals(t.statements).first()["net_profit"] == 600000.0


def test_mid_month_start(spark):
    t = unit_fixture(spark)
    kept = statements.filter_period(t.statements, dt.date(2024, 3, 15), dt.date(2024, 5, 1)).collect()
    assert sorted(r["month"] for r in kept) == ["2024-04", "2024-05"]
    assert statements.filter_period(t.statements, dt.date(2024, 3, 15), None).count() == 12


def test_mean_of_ratios_against_ratio_of_sums(spark):
    rows = [("2024-01", 100.0, 0.0, 0.0, 50.0, 50.0), ("2024-02", 400.0, 0.0, 0.0, 300.0, 100.0)]
    t = tables(spark, statements=rows)
    assert statements.period_summary(t.statements).first()["avg_cir"] == 62.5
    assert balance.cost_to_income(t).first()["cir"] == 70.0


def test_zero_income_month_is_left_out(spark):
    rows = [("2024-01", 100.0, 0.0, 0.0, 50.0, 50.0), ("2024-02", 0.0, 0.0, 0.0, 30.0, -30.0)]
    t = tables(spark, statements=rows)
    perf = {r["month"]: r for r in statements.monthly_performance(t.statements).collect()}
    assert perf["2024-02"]["cir"] is None and perf["2024-02"]["efficiency_status"] is None
    assert perf["2024-02"]["is_profitable"] is False
    assert statements.period_summary(t.statements).first()["avg_cir"] == 50.0


def test_empty_period(spark):
    t = unit_fixture(spark)
    s = statements.period_summary(t.statements, dt.date(2030, 1, 1), dt.date(2030, 12, 31)).first()
    assert (s["total_income"], s["operating_cost"], s["net_profit"], s["avg_cir"]) == (0.0, 0.0, 0.0, None)


def test_bad_month_fails_the_job(spark):
    import pytest

    t = tables(spark, statements=month_rows(["2024-13"]))
    with pytest.raises(Exception):
        statements.monthly_statements(t.statements).collect()
