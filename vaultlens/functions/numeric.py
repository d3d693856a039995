"""Numeric column expressions shared by every ratio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_missing(c) -> Column:
    """A double that is 0 where the input is NULL or NaN."""
    x = _col(c).cast("double")
    return F.coalesce(F.nanvl(x, F.lit(None).cast("double")), F.lit(0.0))


def safe_pct(numerator, denominator) -> Column:
    """``(n / d) * 100`` as a double; NULL or NaN operands count as 0 and a 0 divisor gives 0."""
    n = zero_if_missing(numerator)
    d = zero_if_missing(denominator)
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d) * 100.0)


def pct_or_null(numerator, denominator) -> Column:
    """``(n / d) * 100``, NULL when the divisor is 0 or NULL (no guess for an undefined share)."""
    d = _col(denominator).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        F.try_divide(_col(numerator).cast("double"), d) * 100.0
    )


def round2(c) -> Column:
    """Round to 2 places, ties to even on the binary value (NumPy's rule)."""
    return F.rint(_col(c).cast("double") * 100.0) / 100.0


def round1(c) -> Column:
    """Round to 1 place, ties to even on the binary value."""
    return F.rint(_col(c).cast("double") * 10.0) / 10.0


def share_of_total(df: DataFrame, column: str, alias: str = "share_pct") -> DataFrame:
    """Add each row's value as a percent of the column total; NULL when the total is 0.

    The total is a window over the whole frame, so this belongs on aggregated rows only
    (a handful of sectors or countries), never on raw fact rows.
    """
    total = F.sum(F.col(column)).over(Window.partitionBy())
    return df.withColumn(alias, pct_or_null(F.col(column), total))
