"""Dashboard pages as tables: the overview, risk, financial and breakdown pages.

Each page is one lazy plan. A page with side outputs returns a ``Page``: the main result plus
named DataFrames that a caller can show or store (``publish_dashboard_tables`` stores them all).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from ..functions.labels import efficiency_status, health_score, health_status, risk_level, sector_risk_band
from ..functions.text import format_currency, format_percentage, format_score
from ..model import DEFAULT_PARAMS, Params, Tables
from ..operators.balance import cir_expr, deposit_totals, nim_expr, roa_expr, roe_expr, with_balance_sheet
from ..operators.combine import side_by_side
from ..operators.positions import country_performance, segment_performance
from ..operators.risk import (
    ldr_expr,
    loan_book,
    npl_expr,
    rate_by_value_expr,
    risk_chart_components,
    risk_overview,
    sector_exposure,
    with_risk_index,
)
from ..operators.statements import monthly_performance, period_summary, trailing_totals


@dataclass
class Page:
    """A page's main table and its side outputs.

    Side outputs are built on first access, so a caller that needs only the main table does
    not pay for planning the others.
    """

    main: DataFrame
    builders: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    @property
    def side(self) -> dict[str, DataFrame]:
        return {name: build() for name, build in self.builders.items()}


def _overview_row(t: Tables, p: Params) -> DataFrame:
    return _overview_row_from(
        deposit_totals(t.accounts), loan_book(t, p), trailing_totals(t.statements, p.trailing_months), p
    )


def _overview_row_from(deposits: DataFrame, book: DataFrame, trailing: DataFrame, p: Params) -> DataFrame:
    base = side_by_side(deposits, book, trailing)
    return with_risk_index(
        with_balance_sheet(base, p).withColumns(
            {"npl": npl_expr(), "ldr": ldr_expr(), "rate_by_value": rate_by_value_expr()}
        ),
        p,
    )


def bank_overview(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Executive overview in one row: assets, deposits, trailing profit, ROA, ROE, NIM,
    cost-to-income, the risk index and the risk, health and efficiency labels.

    One plan with three scans (accounts, loans, statements), each reduced to one row.
    """
    return overview_from_row(_overview_row(t, p), p)


def bank_overview_from(deposits: DataFrame, book: DataFrame, trailing: DataFrame, p: Params = DEFAULT_PARAMS):
    """The overview from the one-row deposit total, loan book and trailing P&L totals."""
    return overview_from_row(_overview_row_from(deposits, book, trailing, p), p)


def overview_from_row(row: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    cir = cir_expr()
    health = health_score("risk_index")
    return row.select(
        "total_assets",
        "total_deposits",
        "net_profit",
        roa_expr().alias("roa"),
        roe_expr().alias("roe"),
        nim_expr().alias("nim"),
        cir.alias("cir"),
        "risk_index",
        risk_level("risk_index", p).alias("risk_level"),
        health.alias("health_score"),
        health_status(health, p).alias("health_status"),
        efficiency_status(cir, p).alias("efficiency_status"),
    )


def score_texts(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The risk index and health score with their one-decimal ``/100`` display text."""
    return (
        _overview_row(t, p)
        .select("risk_index", health_score("risk_index").alias("health_score"))
        .withColumns(
            {
                "risk_index_text": format_score("risk_index"),
                "health_score_text": format_score("health_score"),
            }
        )
    )


def sector_report(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Sector exposure for display: counts, exposure, default rate, share, text and a risk band."""
    return sector_report_from(sector_exposure(t), p)


def sector_report_from(exposure: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The display table from sector exposure rows."""
    return exposure.select(
        "sector",
        "loan_count",
        "total_exposure",
        "defaulted_count",
        "default_rate",
        "exposure_pct",
        format_currency("total_exposure").alias("formatted_exposure"),
        format_percentage("default_rate").alias("formatted_default_rate"),
        format_percentage("exposure_pct").alias("formatted_exposure_pct"),
        sector_risk_band("default_rate", p).alias("risk_band"),
    )


def country_report(
    t: Tables, country: str | None = None, segment: str | None = None, fanout: bool = False
) -> DataFrame:
    """The country breakdown for display, money and rates also as text, largest deposits first."""
    return country_report_from(country_performance(t, country, segment, fanout))


def country_report_from(performance: DataFrame) -> DataFrame:
    """The display table from country breakdown rows."""
    return performance.select(
        "country",
        "num_customers",
        "num_accounts",
        "total_deposits",
        "total_loans",
        "default_rate",
        "total_operating_cost",
        format_currency("total_deposits").alias("formatted_deposits"),
        format_currency("total_loans").alias("formatted_loans"),
        format_percentage("default_rate").alias("formatted_default_rate"),
        format_currency("total_operating_cost").alias("formatted_operating_cost"),
    )


def segment_report(
    t: Tables, country: str | None = None, segment: str | None = None, fanout: bool = False
) -> DataFrame:
    """The segment breakdown for display; a missing average prints as ``$0.00``."""
    return segment_report_from(segment_performance(t, country, segment, fanout))


def segment_report_from(performance: DataFrame) -> DataFrame:
    """The display table from segment breakdown rows."""
    return performance.select(
        "segment",
        "num_customers",
        "num_accounts",
        "total_deposits",
        "avg_deposit",
        "total_loans",
        "avg_loan",
        "default_rate",
        format_currency("total_deposits").alias("formatted_deposits"),
        format_currency("avg_deposit").alias("formatted_avg_deposit"),
        format_currency("total_loans").alias("formatted_loans"),
        format_currency("avg_loan").alias("formatted_avg_loan"),
        format_percentage("default_rate").alias("formatted_default_rate"),
    )


def financial_performance_page(t: Tables, start=None, end=None) -> Page:
    """Monthly P&L of the chosen period, with the period summary row as a side output."""
    return Page(
        monthly_performance(t.statements, start, end),
        {"period_summary": lambda: period_summary(t.statements, start, end)},
    )


def risk_page(t: Tables, p: Params = DEFAULT_PARAMS) -> Page:
    """Headline credit-risk row, with the sector report and the charted components as side outputs."""
    return Page(
        risk_overview(t, p),
        {"sector_report": lambda: sector_report(t, p), "risk_chart_components": lambda: risk_chart_components(t, p)},
    )


def segment_analysis_page(t: Tables, country: str | None = None, segment: str | None = None) -> Page:
    """Country report rows under optional filters, with the segment report as a side output."""
    return Page(
        country_report(t, country, segment, fanout=False),
        {"segment_report": lambda: segment_report(t, country, segment, fanout=False)},
    )
