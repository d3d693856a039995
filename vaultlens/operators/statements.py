"""Monthly P&L statements: trailing windows, periods and monthly ratios.

The statement table holds one row per month and does not grow with the data set, so these
operators are cheap; they still run as ordinary lazy Spark plans so they compose with the
large-table aggregates in a single job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.labels import efficiency_status, is_profitable
from ..functions.numeric import pct_or_null
from .cleaning import distinct_statements

MEASURES = ["interest_income", "interest_expense", "fee_income", "operating_cost", "net_profit"]


def trailing_statements(statements: DataFrame, months: int = 12) -> DataFrame:
    """The latest ``months`` distinct months by month text, whatever today's date.

    Gaps are not filled and a short history is not scaled up. Planned as a top-k
    (``TakeOrderedAndProject``), never a full sort.
    """
    return (
        distinct_statements(statements)
        .orderBy(F.desc("month"))
        .limit(months)
        .select("month", *MEASURES)
    )


def trailing_totals(statements: DataFrame, months: int = 12) -> DataFrame:
    """One row: the sum of each stored measure over the trailing months (0 with no statements).

    net_profit is summed as stored, never recomputed from the other measures.
    """
    return trailing_statements(statements, months).agg(
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES]
    )


def monthly_statements(statements: DataFrame) -> DataFrame:
    """Every distinct month in ascending order with the month parsed to its first day."""
    return (
        distinct_statements(statements)
        .select("month", month_start("month").alias("month_start"), *MEASURES)
        .orderBy("month")
    )


def period_bounds(statements: DataFrame) -> DataFrame:
    """First and last statement month (both NULL for an empty table)."""
    return statements.agg(F.min("month").alias("min_month"), F.max("month").alias("max_month"))


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def filter_period(statements: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct months whose first day lies in ``[start, end]``; every month unless both are given.

    A start of 15 March therefore drops March.
    """
    df = distinct_statements(statements)
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None:
        df = df.where(month_start("month").between(F.lit(start), F.lit(end)))
    return df.select("month", *MEASURES)


def monthly_performance(statements: DataFrame, start=None, end=None) -> DataFrame:
    """Months of the period with total income, monthly cost-to-income, efficiency and profit flags.

    cir is unrounded and NULL for a month without income, so it never poisons an average.
    """
    income = F.col("interest_income") + F.col("fee_income")
    return (
        filter_period(statements, start, end)
        .withColumns(
            {
                "month_start": month_start("month"),
                "total_income": income,
                "cir": pct_or_null(F.col("operating_cost"), income),
            }
        )
        .withColumns(
            {
                "efficiency_status": efficiency_status("cir"),
                "is_profitable": is_profitable("net_profit"),
            }
        )
        .select(
            "month",
            "month_start",
            *MEASURES,
            "total_income",
            "cir",
            "efficiency_status",
            "is_profitable",
        )
        .orderBy("month")
    )


def period_summary(statements: DataFrame, start=None, end=None) -> DataFrame:
    """One row over the period: income, cost and profit sums and the mean of monthly cost-to-income.

    avg_cir is a mean of monthly ratios (months without income skipped), unlike the trailing
    cost-to-income, which is a ratio of sums. An empty period gives sums of 0 and no mean.
    """
    income = F.col("interest_income") + F.col("fee_income")
    return filter_period(statements, start, end).agg(
        F.coalesce(F.sum(income), F.lit(0.0)).alias("total_income"),
        F.coalesce(F.sum("operating_cost"), F.lit(0.0)).alias("operating_cost"),
        F.coalesce(F.sum("net_profit"), F.lit(0.0)).alias("net_profit"),
        F.avg(pct_or_null(F.col("operating_cost"), income)).alias("avg_cir"),
    )
