"""Exact values of the ratios and the risk index on small, hand-checked tables."""

from __future__ import annotations

import pytest
from build import tables, unit_fixture

from vaultlens.operators import balance, risk
from vaultlens.plans import pages


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_unit_fixture_balance_sheet(spark):
    t = unit_fixture(spark)
    assert one(balance.balance_sheet(t)) == {
        "total_deposits": 300000.0,
        "total_loans": 800000.0,
        "total_assets": 1100000.0,
        "equity": pytest.approx(165000.0),
    }
    s = one(balance.financial_summary(t))
    assert [s[k] for k in ["interest_income", "interest_expense", "fee_income", "operating_cost", "net_profit"]] == [
        12e6,
        4.8e6,
        2.4e6,
        6e6,
        3.6e6,
    ]


def test_unit_fixture_ratios(spark):
    t = unit_fixture(spark)
    assert one(balance.net_interest_margin(t))["nim"] == 654.55
    assert one(balance.return_on_assets(t))["roa"] == 327.27
    assert one(balance.return_on_equity(t))["roe"] == 2181.82
    assert one(balance.cost_to_income(t))["cir"] == 41.67
    assert one(balance.loan_to_deposit(t))["ldr"] == 266.67
    assert one(risk.default_rate(t)) == {"rate_by_count": 50.0, "rate_by_value": 37.5}
    assert one(risk.npl_ratio(t))["npl_ratio"] == 37.5


def test_unit_fixture_risk(spark):
    t = unit_fixture(spark)
    sectors = {r["sector"]: r for r in risk.sector_exposure(t).collect()}
    assert sectors["Technology"]["default_rate"] == 0.0
    assert sectors["Technology"]["exposure_pct"] == pytest.approx(62.5)
    assert sectors["Retail"]["default_rate"] == 100.0
    assert sectors["Retail"]["exposure_pct"] == pytest.approx(37.5)
    assert one(risk.sector_concentration(t))["hhi"] == pytest.approx(5312.5)
    idx = one(risk.risk_index(t))
    assert idx["risk_index"] == 95.31
    assert (idx["npl_score"], idx["ldr_score"], idx["default_score"]) == (40.0, 20.0, 30.0)
    chart = {r["component"]: r["score"] for r in risk.risk_chart_components(t).collect()}
    assert chart == {"npl": 40.0, "liquidity": 20.0, "default": 30.0, "concentration": 10.0}
    ov = one(pages.bank_overview(t))
    assert (ov["risk_level"], ov["health_status"], ov["efficiency_status"]) == ("high", "needs_attention", "satisfactory")


def test_empty_tables_score_thirty(spark):
    t = tables(spark)
    ov = one(pages.bank_overview(t))
    assert ov["risk_index"] == 30.0
    assert (ov["risk_level"], ov["health_status"]) == ("medium", "excellent")
    assert (ov["total_assets"], ov["roa"], ov["roe"], ov["nim"], ov["cir"]) == (0.0, 0.0, 0.0, 0.0, 0.0)
    assert risk.sector_exposure(t).count() == 0
    c = one(risk.sector_concentration(t))
    assert c["hhi"] is None and c["concentration_score"] == 10.0


def test_uncapped_risk(spark):
    t = tables(
        spark,
        accounts=[("A1", "C1", "checking", 1000.0, 0.01)],
        loans=[
            ("L1", "C1", "Energy", 588.0, 0.1, 0),
            ("L2", "C1", "Energy", 12.0, 0.1, 1),
            ("L3", "C1", "Retail", 600.0, 0.1, 0),
        ],
    )
    idx = one(risk.risk_index(t))
    assert (idx["npl_score"], idx["ldr_score"], idx["default_score"]) == (10.0, 10.0, 3.0)
    assert idx["concentration_score"] == pytest.approx(5.0)
    assert idx["risk_index"] == 28.0
    chart = {r["component"]: r["score"] for r in risk.risk_chart_components(t).collect()}
    assert chart == {"npl": 10.0, "liquidity": 15.0, "default": 3.0, "concentration": 10.0}


@pytest.mark.parametrize("ldr,score", [(40, 20.0), (79, 0.5), (80, 0.0), (100, 0.0), (101, 0.5), (140, 20.0)])
def test_liquidity_band(spark, ldr, score):
    t = tables(
        spark, accounts=[("A1", "C1", "savings", 100.0, 0.01)], loans=[("L1", "C1", "Energy", float(ldr), 0.1, 0)]
    )
    assert one(risk.risk_index(t))["ldr_score"] == score


def test_zero_amounts_give_no_concentration(spark):
    t = tables(spark, loans=[("L1", "C1", "Energy", 0.0, 0.1, 0)])
    c = one(risk.sector_concentration(t))
    assert c["hhi"] == 0.0 and c["concentration_score"] == 0.0


def test_repeats_and_dirty_categories(spark):
    # Made-up rows: one loan exported twice, a sector in odd case with blanks, a null flag.
    t = tables(
        spark,
        accounts=[
            ("A1", "C1", " Checking ", 50.0, 0.01),
            ("A2", "C1", "loan", -500.0, 0.1),
            ("A3", "C9", "SAVINGS", -10.0, 0.05),
            ("A4", "C1", "checking", None, 0.01),
        ],
        loans=[
            ("L1", "C1", "  real   ESTATE ", 100.0, 0.1, 1),
            ("L1", "C1", "  real   ESTATE ", 100.0, 0.1, 1),
            ("L2", "C2", "Energy", 300.0, 0.1, None),
        ],
    )
    assert one(balance.total_deposits(t))["total_deposits"] == 40.0
    assert one(balance.total_loans(t))["total_loans"] == 400.0
    assert one(risk.default_rate(t)) == {"rate_by_count": 50.0, "rate_by_value": 25.0}
    sectors = {r["sector"]: r["loan_count"] for r in risk.sector_exposure(t).collect()}
    assert sectors == {"Real Estate": 1, "Energy": 1}


def test_rate_bands_use_whole_basis_points(spark):
    from build import D

    t = tables(
        spark,
        customers=[("C1", "Peru", "retail", D(2020, 1, 1))],
        loans=[
            ("L1", "C1", "Retail", 10.0, 0.12, 1),
            ("L2", "C1", "Retail", 10.0, 0.1399, 0),
            ("L3", "C1", "Retail", 10.0, 0.14, 0),
            ("L4", "C9", "Retail", 10.0, None, 0),
        ],
    )
    rows = {(r["segment"], r["rate_band_pct"]): (r["num_loans"], r["default_rate"]) for r in
            risk.default_rate_by_rate_band(t).collect()}
    assert rows == {("retail", 12.0): (2, 50.0), ("retail", 14.0): (1, 0.0), (None, None): (1, 0.0)}


def test_params_change_the_definitions(spark):
    from vaultlens.model import Params

    t = unit_fixture(spark)
    six = one(pages.bank_overview(t, Params(trailing_months=6, cir_target=40.0)))
    assert six["net_profit"] == 1.8e6
    assert six["cir"] == 41.67 and six["efficiency_status"] == "improvable"
    assert one(balance.balance_sheet(t, Params(equity_share=0.1)))["equity"] == pytest.approx(110000.0)
