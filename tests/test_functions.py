"""Formatting, labels and canonical spellings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaultlens.functions import (
    canonical_country,
    efficiency_status,
    format_currency,
    format_id,
    format_percentage,
    format_score,
    health_status,
    is_profitable,
    risk_level,
    round2,
    sector_risk_band,
)


def values(spark, column, data, type_="double"):
    df = spark.createDataFrame([(v,) for v in data], f"x {type_}")
    return [r[0] for r in df.select(column(F.col("x"))).collect()]


def test_format_currency(spark):
    got = values(spark, format_currency, [999.5, 1000.0, 999999.0, 1e6, 2.5e9, -2.5e6, None])
    assert got == ["$999.50", "$1.00K", "$1000.00K", "$1.00M", "$2.50B", "$-2500000.00", "$0.00"]


def test_format_percentage_and_score(spark):
    assert values(spark, format_percentage, [5.25, 10.0, None, 0.125]) == ["5.25%", "10.00%", "0.00%", "0.12%"]
    assert values(spark, format_score, [95.31, 30.0]) == ["95.3/100", "30.0/100"]


def test_round_half_even_on_binary_value(spark):
    assert values(spark, round2, [2.675, 0.125, 1.005, -0.125]) == [2.68, 0.12, 1.0, -0.12]


def test_band_edges(spark):
    assert values(spark, risk_level, [30.0, 50.0, 60.0, 29.99]) == ["medium", "medium", "high", "low"]
    assert values(spark, lambda c: health_status(F.lit(100.0) - c), [30.0, 50.0, 60.0]) == [
        "excellent",
        "good",
        "needs_attention",
    ]
    assert values(spark, efficiency_status, [60.0, 59.99]) == ["improvable", "satisfactory"]
    assert values(spark, sector_risk_band, [2.0, 5.0, 5.01]) == ["low", "medium", "high"]
    assert values(spark, is_profitable, [0.0, 0.01]) == [False, True]


def test_canonical_country_spellings(spark):
    # Made-up spellings: other case, blanks and a decomposed accent (o + combining circumflex).
    raw = ["  brasil", "COLÔMBIA", "Colômbia", "méxico ", "Uruguai ", None]
    assert values(spark, canonical_country, raw, "string") == [
        "Brasil",
        "Colômbia",
        "Colômbia",
        "México",
        "Uruguai",
        None,
    ]


def test_format_id_grows_past_width(spark):
    df = spark.createDataFrame([(7,), (1234567,)], "n long")
    assert [r[0] for r in df.select(format_id("CUST", F.col("n"), 6)).collect()] == ["CUST000007", "CUST1234567"]


@pytest.mark.parametrize("x,expected", [(float("nan"), "$0.00")])
def test_nan_formats_as_zero(spark, x, expected):
    assert values(spark, format_currency, [x]) == [expected]


def _currency_rule(v):
    """The display rule written out in plain Python, for comparison."""
    import math

    import numpy as np

    if v is None or math.isnan(v):
        v = 0.0
    for scale, suffix in ((1e9, "B"), (1e6, "M"), (1e3, "K")):
        if v >= scale:
            return "$" + "%.2f" % (np.rint(v / scale * 100) / 100) + suffix
    return "$" + "%.2f" % (np.rint(v * 100) / 100)


def test_format_currency_matches_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    seen = []

    @settings(max_examples=300, deadline=None)
    @given(st.one_of(st.none(), st.floats(min_value=-1e13, max_value=1e13, allow_nan=False)))
    def collect(v):
        seen.append(v)

    collect()
    got = values(spark, format_currency, seen)
    assert got == [_currency_rule(v) for v in seen]
