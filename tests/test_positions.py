"""Customer positions and the country and segment breakdowns, with and without the fan-out."""

from __future__ import annotations

import pytest
from build import D, tables

from vaultlens.operators import positions


def fanout_fixture(spark):
    customers = [(c, "Peru", "retail", D(2020, 1, 1)) for c in ("C1", "C2", "C3")]
    accounts = [
        ("A1", "C1", "checking", 100.0, 0.01),
        ("A2", "C1", "savings", 200.0, 0.05),
        ("A3", "C2", "checking", 60.0, 0.01),
    ]
    loans = [
        ("L1", "C1", "Retail", 1000.0, 0.1, 1),
        ("L2", "C1", "Retail", 2000.0, 0.1, 0),
        ("L3", "C1", "Retail", 3000.0, 0.1, 0),
    ]
    return tables(spark, customers=customers, accounts=accounts, loans=loans)


@pytest.mark.parametrize(
    "fanout,expected",
    [
        (False, dict(num_customers=3, num_accounts=3, total_deposits=360.0, avg_deposit=120.0, total_loans=6000.0,
                     avg_loan=2000.0, defaulted_loans=1)),
        (True, dict(num_customers=3, num_accounts=3, total_deposits=960.0, avg_deposit=960.0 / 7, total_loans=12000.0,
                    avg_loan=2000.0, defaulted_loans=2)),
    ],
)
def test_fanout(spark, fanout, expected):
    t = fanout_fixture(spark)
    seg = positions.segment_performance(t, fanout=fanout).first().asDict()
    for k, v in expected.items():
        assert seg[k] == pytest.approx(v), k
    assert seg["default_rate"] == pytest.approx(100 / 3)
    assert seg["defaults_per_100_lent"] == pytest.approx(1 / 60)
    country = positions.country_performance(t, fanout=fanout).first()
    assert country["total_operating_cost"] == 0.0


def test_positions_keep_customers_without_anything(spark):
    t = fanout_fixture(spark)
    rows = {r["customer_id"]: r for r in positions.customer_positions(t).collect()}
    assert rows["C3"]["num_accounts"] == 0 and rows["C3"]["deposits"] == 0.0 and rows["C3"]["num_loans"] == 0


def test_filters_and_branch_costs(spark):
    # Made-up customers: a decomposed accent, a repeated row and a null country.
    customers = [
        ("C1", " colômbia", "RETAIL ", D(2020, 1, 1)),
        ("C2", "Colômbia", "corporate", D(2020, 1, 1)),
        ("C2", "Colômbia", "corporate", D(2020, 1, 1)),
        ("C3", None, "retail", D(2020, 1, 1)),
    ]
    branches = [("BR1", "Colômbia", 10.0), ("BR2", "Colômbia", 5.0), ("BR3", "Uruguai", 7.0)]
    t = tables(spark, customers=customers, branches=branches)
    kept = positions.country_performance(t, country="COLÔMBIA", segment="retail").collect()
    assert [(r["country"], r["num_customers"], r["total_operating_cost"]) for r in kept] == [("Colômbia", 1, 15.0)]
    costs = {r["country"]: r["total_operating_cost"] for r in positions.country_branch_costs(t).collect()}
    assert costs == {"Colômbia": 15.0, None: 0.0}
    assert [r["country"] for r in positions.list_countries(t.customers).collect()] == ["Colômbia"]


def test_filter_matches_any_country_in_both_unicode_forms(spark):
    from vaultlens.operators.cleaning import filter_customers

    composed, decomposed = "Cura\u00e7ao", "Curac\u0327ao"
    customers = tables(spark, customers=[("C1", composed, "retail", None), ("C2", f" {decomposed.upper()}", "retail", None), ("C3", "Curacao", "retail", None)]).customers
    for given in (composed, decomposed):
        assert {r["customer_id"] for r in filter_customers(customers, country=given).collect()} == {"C1", "C2"}
