"""Default rates by loan vintage, with hand-computed values."""

from __future__ import annotations

from build import D, tables

from vaultlens.operators.risk import loan_vintage_default_rates


def test_vintages_by_hand(spark):
    repeated = ("L1", "C1", "energy ", 100.0, 0.1, 1)
    t = tables(
        spark,
        customers=[("C1", "Peru", "retail", D(2020, 5, 1)), ("C1", "Peru", "retail", D(2020, 5, 1)), ("C2", "Peru", "retail", None)],
        loans=[repeated, repeated, ("L2", "C1", "Energy", 300.0, 0.1, 0), ("L3", "C2", "Energy", None, 0.1, None), ("L4", "C9", None, 50.0, 0.1, 1)],
    )
    started = spark.createDataFrame([("L1", D(2019, 1, 1)), ("L1", D(2019, 1, 1)), ("L2", D(2019, 9, 9)), ("L3", None)], "loan_id string, origination_date date")
    got = {tuple(r) for r in loan_vintage_default_rates(t, started).collect()}
    assert got == {
        (2019, 2020, "Energy", 2, 1, 50.0, 400.0, 100.0, 25.0),
        (None, None, "Energy", 1, 0, 0.0, 0.0, 0.0, 0.0),
        (None, None, None, 1, 1, 100.0, 50.0, 50.0, 100.0),
    }
