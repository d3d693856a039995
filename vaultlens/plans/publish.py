"""Precomputed dashboard tables, so viewers read stored results instead of raw data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import DEFAULT_PARAMS, Params, Tables
from ..operators.balance import deposit_totals
from ..operators.positions import country_performance_from, positions_detail, segment_performance_from
from ..operators.risk import (
    book_from_sectors,
    chart_from,
    ordered_sectors,
    risk_inputs_from,
    risk_overview_from,
    sector_rows,
)
from ..operators.statements import monthly_performance, period_summary, trailing_totals
from ..sources.catalog import ensure_database, point_table, write_version
from .pages import bank_overview_from, country_report_from, sector_report_from, segment_report_from

PUBLISHED = (
    "bank_overview",
    "monthly_performance",
    "period_summary",
    "risk_overview",
    "sector_report",
    "risk_chart_components",
    "country_report",
    "segment_report",
)


def dashboard_results(t: Tables, p: Params = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """Every page's result with no filters, the full period and no fan-out.

    The pages share four intermediate results: the sector rows of the loan book, the deposit
    total, the trailing P&L totals and the per-customer positions. Each is computed once and
    checkpointed to the shared folder, so the loans, accounts and customers are scanned and
    deduplicated once for all eight pages, and a lost executor recomputes from the
    checkpoint rather than from the raw tables.
    """
    sectors = sector_rows(t.loans).checkpoint()
    deposits = deposit_totals(t.accounts).checkpoint()
    trailing = trailing_totals(t.statements, p.trailing_months).checkpoint()
    detail = positions_detail(t).checkpoint()
    book = book_from_sectors(sectors, p)
    inputs = risk_inputs_from(deposits, book)
    return {
        "bank_overview": bank_overview_from(deposits, book, trailing, p),
        "monthly_performance": monthly_performance(t.statements),
        "period_summary": period_summary(t.statements),
        "risk_overview": risk_overview_from(inputs, p),
        "sector_report": sector_report_from(ordered_sectors(sectors), p),
        "risk_chart_components": chart_from(inputs, p),
        "country_report": country_report_from(country_performance_from(detail, t.branches)),
        "segment_report": segment_report_from(segment_performance_from(detail)),
    }


def publish_dashboard_tables(t: Tables, database: str, location: str) -> DataFrame:
    """Write the eight page tables into ``database`` and report table_name and row_count.

    All eight new versions are written completely before any catalog entry moves, so a stop
    during the writes leaves the previous set untouched, and a rerun rewrites all eight.
    """
    spark = t.customers.sparkSession
    ensure_database(spark, database, location)
    results = dashboard_results(t)
    versions = {name: write_version(results[name], location, name) for name in PUBLISHED}
    for name in PUBLISHED:
        point_table(spark, database, name, versions[name])
    counts = [
        spark.table(f"{database}.{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in PUBLISHED
    ]
    return reduce(DataFrame.unionByName, counts)
