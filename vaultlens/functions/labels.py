"""Classification labels of the overview, risk and financial pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import DEFAULT_PARAMS, Params


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_level(index, p: Params = DEFAULT_PARAMS) -> Column:
    """``low`` below 30, ``medium`` below 60, else ``high``; NULL stays NULL."""
    x = _col(index)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < p.risk_medium_from, "low")
        .when(x < p.risk_high_from, "medium")
        .otherwise("high")
    )


def health_score(index) -> Column:
    """The inverse of the risk index: ``100 - index``."""
    return F.lit(100.0) - _col(index)


def health_status(score, p: Params = DEFAULT_PARAMS) -> Column:
    """``excellent`` from 70, ``good`` from 50, else ``needs_attention``."""
    x = _col(score)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x >= p.health_excellent_from, "excellent")
        .when(x >= p.health_good_from, "good")
        .otherwise("needs_attention")
    )


def efficiency_status(cir, p: Params = DEFAULT_PARAMS) -> Column:
    """``satisfactory`` when cost-to-income is below the target, else ``improvable``."""
    x = _col(cir)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x < p.cir_target, "satisfactory")
        .otherwise("improvable")
    )


def sector_risk_band(rate, p: Params = DEFAULT_PARAMS) -> Column:
    """``high`` above 5 %, ``medium`` above 2 %, else ``low``."""
    x = _col(rate)
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(x > p.sector_high_above, "high")
        .when(x > p.sector_medium_above, "medium")
        .otherwise("low")
    )


def is_profitable(net_profit) -> Column:
    """True only for a profit above 0; break-even is not profitable."""
    return _col(net_profit) > 0
