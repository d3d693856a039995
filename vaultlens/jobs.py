"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

These are the entry points a scheduler calls. Each opens the tables with their fixed schemas
and returns the lazy result; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import numeric
from .functions.dates import month_start as _month_start
from .functions.text import format_currency as _format_currency
from .functions.text import format_percentage as _format_percentage
from .generation import initialize, synthetic
from .model import RAW_NAMES, Tables
from .operators import (
    attrition,
    balance,
    behaviour,
    cleaning,
    default_model,
    earnings,
    history,
    ingest,
    losses,
    positions,
    quality,
    risk,
    shifts,
    statements,
    surveillance,
    transactions,
)
from .plans import choices, pages, publish
from .session import shared_dir
from .sources import catalog
from .sources import sql as sql_source
from .sources.tables import load_tables, table_profile
from .streaming import transactions as feed


def _t(spark: SparkSession, root: str):
    return load_tables(spark, root)


# Breakdowns by customer country and segment.
def customer_positions(spark, root) -> DataFrame:
    return positions.customer_positions(_t(spark, root))


def country_performance(spark, root) -> DataFrame:
    return positions.country_performance(_t(spark, root))


def country_performance_fanout(spark, root) -> DataFrame:
    return positions.country_performance(_t(spark, root), fanout=True)


def segment_performance(spark, root) -> DataFrame:
    return positions.segment_performance(_t(spark, root))


def segment_performance_fanout(spark, root) -> DataFrame:
    return positions.segment_performance(_t(spark, root), fanout=True)


def attach_branch_costs(spark, root) -> DataFrame:
    return positions.country_branch_costs(_t(spark, root))


def country_report(spark, root, country=None, segment=None) -> DataFrame:
    return pages.country_report(_t(spark, root), country=country, segment=segment)


def segment_report(spark, root, country=None, segment=None) -> DataFrame:
    return pages.segment_report(_t(spark, root), country=country, segment=segment)


def group_default_rates(spark, root) -> DataFrame:
    return positions.group_default_rates(_t(spark, root))


def filter_customers(spark, root, country=None, segment=None) -> DataFrame:
    return cleaning.filter_customers(_t(spark, root).customers, country, segment)


def list_countries(spark, root) -> DataFrame:
    return positions.list_countries(_t(spark, root).customers)


def branch_costs(spark, root) -> DataFrame:
    return positions.branch_costs(_t(spark, root).branches)


def share_of_total(spark, root) -> DataFrame:
    return numeric.share_of_total(positions.branch_costs(_t(spark, root).branches), "total_operating_cost", "share_pct")


# Formatting applied to whole tables.
def month_start(spark, root) -> DataFrame:
    s = _t(spark, root).statements.select("month").distinct()
    return s.select("month", _month_start("month").alias("month_start"))


def format_currency(spark, root) -> DataFrame:
    a = _t(spark, root).accounts
    return a.select("account_id", "balance", _format_currency("balance").alias("formatted"))


def format_percentage(spark, root) -> DataFrame:
    loans = cleaning.distinct_loans(_t(spark, root).loans, ["interest_rate"])
    return loans.select(
        "loan_id", "interest_rate", _format_percentage(F.col("interest_rate") * 100.0).alias("formatted")
    )


def format_score(spark, root) -> DataFrame:
    return pages.score_texts(_t(spark, root))


# Balance sheet and ratios.
def deposit_accounts(spark, root) -> DataFrame:
    return cleaning.deposit_accounts(_t(spark, root).accounts)


def total_deposits(spark, root) -> DataFrame:
    return balance.total_deposits(_t(spark, root))


def total_loans(spark, root) -> DataFrame:
    return balance.total_loans(_t(spark, root))


def balance_sheet(spark, root) -> DataFrame:
    return balance.balance_sheet(_t(spark, root))


def financial_summary(spark, root) -> DataFrame:
    return balance.financial_summary(_t(spark, root))


def net_interest_margin(spark, root) -> DataFrame:
    return balance.net_interest_margin(_t(spark, root))


def return_on_assets(spark, root) -> DataFrame:
    return balance.return_on_assets(_t(spark, root))


def return_on_equity(spark, root) -> DataFrame:
    return balance.return_on_equity(_t(spark, root))


def cost_to_income(spark, root) -> DataFrame:
    return balance.cost_to_income(_t(spark, root))


def loan_to_deposit(spark, root) -> DataFrame:
    return balance.loan_to_deposit(_t(spark, root))


# Credit risk.
def default_rate(spark, root) -> DataFrame:
    return risk.default_rate(_t(spark, root))


def npl_ratio(spark, root) -> DataFrame:
    return risk.npl_ratio(_t(spark, root))


def sector_exposure(spark, root) -> DataFrame:
    return risk.sector_exposure(_t(spark, root))


def sector_concentration(spark, root) -> DataFrame:
    return risk.sector_concentration(_t(spark, root))


def risk_index(spark, root) -> DataFrame:
    return risk.risk_index(_t(spark, root))


def risk_chart_components(spark, root) -> DataFrame:
    return risk.risk_chart_components(_t(spark, root))


def risk_overview(spark, root) -> DataFrame:
    return risk.risk_overview(_t(spark, root))


def sector_report(spark, root) -> DataFrame:
    return pages.sector_report(_t(spark, root))


def top_borrowers(spark, root) -> DataFrame:
    return risk.top_borrowers(_t(spark, root))


def approx_loan_amount_quantiles(spark, root) -> DataFrame:
    return risk.approx_loan_amount_quantiles(_t(spark, root))


# Statements.
def filter_period(spark, root, start=None, end=None) -> DataFrame:
    return statements.filter_period(_t(spark, root).statements, start, end)


def monthly_performance(spark, root) -> DataFrame:
    return statements.monthly_performance(_t(spark, root).statements)


def trailing_statements(spark, root) -> DataFrame:
    return statements.trailing_statements(_t(spark, root).statements)


def monthly_statements(spark, root) -> DataFrame:
    return statements.monthly_statements(_t(spark, root).statements)


def period_bounds(spark, root) -> DataFrame:
    return statements.period_bounds(_t(spark, root).statements)


def period_summary(spark, root, start=None, end=None) -> DataFrame:
    return statements.period_summary(_t(spark, root).statements, start, end)


def trailing_totals(spark, root) -> DataFrame:
    return statements.trailing_totals(_t(spark, root).statements)


# Pages.
def bank_overview(spark, root) -> DataFrame:
    return pages.bank_overview(_t(spark, root))


def _stored_page(spark, name: str, page: pages.Page) -> DataFrame:
    """Store a page's side outputs as tables ``vaultlens_pages.<page>_<side>``; return its main table."""
    location = _out(spark, f"pages/{name}")
    catalog.ensure_database(spark, "vaultlens_pages", _out(spark, "pages"))
    for side, result in page.side.items():
        catalog.replace_table(result, "vaultlens_pages", f"{name}_{side}", location)
    return page.main


def financial_performance_page(spark, root, start=None, end=None) -> DataFrame:
    """Monthly P&L of the period; the period summary is stored beside it."""
    return _stored_page(spark, "financial_performance", pages.financial_performance_page(_t(spark, root), start, end))


def risk_page(spark, root) -> DataFrame:
    """Headline credit risk; the sector report and the charted components are stored beside it."""
    return _stored_page(spark, "risk", pages.risk_page(_t(spark, root)))


def segment_analysis_page(spark, root, country=None, segment=None) -> DataFrame:
    """Country report; the segment report is stored beside it."""
    return _stored_page(spark, "segment_analysis", pages.segment_analysis_page(_t(spark, root), country, segment))


# Sources.
def load_tables_profile(spark, root) -> DataFrame:
    return table_profile(_t(spark, root))


# Transaction feed.
def account_activity_summary(spark, root) -> DataFrame:
    return transactions.account_activity_summary(_t(spark, root))


def monthly_flows_by_country_segment(spark, root) -> DataFrame:
    return transactions.monthly_flows_by_country_segment(_t(spark, root))


def top_accounts_by_activity(spark, root) -> DataFrame:
    return transactions.top_accounts_by_activity(_t(spark, root))


def approx_active_accounts_by_month(spark, root) -> DataFrame:
    return transactions.approx_active_accounts_by_month(_t(spark, root))


# Data quality.
def check_integrity(spark, root) -> DataFrame:
    return quality.check_integrity(_t(spark, root))


# Sinks. Output goes below the cluster's shared folder (spark.checkpoint.dir).
def _out(spark, job: str) -> str:
    return f"{shared_dir(spark)}/vaultlens/{job}"


def create_tables(spark, root) -> DataFrame:
    """Create the catalog tables for a data set, after checking that its six exports conform to
    the declared schemas (their footers are read, none of their rows)."""
    for _, table in _t(spark, root).items():
        table.schema
    return catalog.create_tables(spark, "vaultlens_bank", _out(spark, "catalog"))


def write_tables(spark, root) -> DataFrame:
    return catalog.write_tables(_t(spark, root), "vaultlens_copy", _out(spark, "write_tables"))


def write_clustered(spark, root) -> DataFrame:
    return catalog.write_clustered(_t(spark, root), "vaultlens_clustered", _out(spark, "write_clustered"))


def run_sql(spark, root, segment: str = "corporate") -> DataFrame:
    """Example of caller SQL: deposits and loans of one segment's customers per country.

    Repeated rows count once, and accounts and loans are summed per customer before they meet.
    """
    t = _t(spark, root)
    clean = Tables(
        customers=cleaning.filter_customers(t.customers),
        accounts=cleaning.deposit_accounts(t.accounts),
        loans=cleaning.distinct_loans(t.loans, ["customer_id", "loan_amount"]),
        transactions=t.transactions,
        branches=t.branches,
        statements=t.statements,
    )
    query = (
        "WITH a AS (SELECT customer_id, count(*) AS accounts, sum(balance) AS deposits FROM accounts GROUP BY customer_id), "
        "l AS (SELECT customer_id, count(*) AS loans, sum(loan_amount) AS lent FROM loans GROUP BY customer_id) "
        "SELECT c.country, count(*) AS customers, coalesce(sum(accounts), 0) AS accounts, coalesce(sum(deposits), 0) AS deposits, "
        "coalesce(sum(loans), 0) AS loans, coalesce(sum(lent), 0) AS lent "
        "FROM customers c LEFT JOIN a USING (customer_id) LEFT JOIN l USING (customer_id) "
        "WHERE c.segment = ? GROUP BY c.country"
    )
    return sql_source.run_sql(clean, query, [segment])


def ingest_bank_tables(spark, root) -> DataFrame:
    return ingest.ingest_bank_tables(_t(spark, root), "vaultlens_curated", _out(spark, "curated"))


# Synthetic data, sized from the given customers table (5000 customers = scale 1).
def _scale(spark, root) -> float:
    return max(1, _t(spark, root).customers.count()) / 5000.0


def generate_customers(spark, root) -> DataFrame:
    return synthetic.generate_customers(spark, _t(spark, root).customers.count(), seed=42)


def generate_branches(spark, root) -> DataFrame:
    """Branches for the bank's countries that have customers in the given data."""
    present = [r["country"] for r in positions.list_countries(_t(spark, root).customers).collect()]
    return synthetic.generate_branches(spark, seed=42, countries=present)


def generate_statements(spark, root) -> DataFrame:
    """Monthly statements covering the months of the given transaction feed."""
    first, last = _t(spark, root).transactions.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    if first is None:
        return synthetic.generate_statements(spark, seed=42)
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    return synthetic.generate_statements(spark, seed=42, start=f"{first.year:04d}-{first.month:02d}", months=months)


def initialize_bank_database(spark, root) -> DataFrame:
    return initialize.initialize_bank_database(spark, "vaultlens_generated", _out(spark, "generated"), scale=_scale(spark, root), seed=42)


# Streaming over the transaction feed. State lives below the shared folder, one folder per
# source, so a rerun on the same feed resumes and different feeds never mix.
def _stream_dir(spark, root, job: str) -> str:
    import hashlib

    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return _out(spark, f"streaming/{job}/{tag}")


def transaction_stream_ingest(spark, root) -> DataFrame:
    d = _stream_dir(spark, root, "transaction_stream_ingest")
    return feed.transaction_stream_ingest(spark, _feed_path(root), f"{d}/table", f"{d}/checkpoint")


def transaction_daily_totals(spark, root) -> DataFrame:
    d = _stream_dir(spark, root, "transaction_daily_totals")
    return feed.transaction_daily_totals(spark, _feed_path(root), f"{d}/table", f"{d}/checkpoint")


def _feed_path(root: str) -> str:
    return f"{root.rstrip('/')}/{RAW_NAMES['transactions']}.parquet"


# Loan-default model, kept below the shared folder per data set.
def _model_path(spark, root) -> str:
    import hashlib

    return _out(spark, f"models/default/{hashlib.sha1(root.encode()).hexdigest()[:12]}")


def default_model_training(spark, root) -> DataFrame:
    return default_model.train_default_model(_t(spark, root), _model_path(spark, root))


def default_model_scoring(spark, root) -> DataFrame:
    t = _t(spark, root)
    path = _model_path(spark, root)
    try:
        return default_model.score_loans(t, path)
    except Exception as missing:
        if "does not exist" not in str(missing) and "PATH_NOT_FOUND" not in str(missing):
            raise
        default_model.train_default_model(t, path)
        return default_model.score_loans(t, path)


def publish_dashboard_tables(spark, root) -> DataFrame:
    return publish.publish_dashboard_tables(_t(spark, root), "vaultlens_dashboard", _out(spark, "dashboard"))


# Further views of the same data.
def active_account_sketches(spark, root) -> DataFrame:
    return transactions.active_account_sketches(_t(spark, root))


def default_rate_by_rate_band(spark, root) -> DataFrame:
    return risk.default_rate_by_rate_band(_t(spark, root))


def loan_vintage_default_rates(spark, root) -> DataFrame:
    return risk.loan_vintage_default_rates(_t(spark, root), spark.read.parquet(f"{root}/loan_originations.parquet"))


def customer_cohorts(spark, root) -> DataFrame:
    return positions.customer_cohorts(_t(spark, root))


def monthly_net_flows_by_type(spark, root) -> DataFrame:
    return transactions.monthly_net_flows_by_type(_t(spark, root))


def branch_cost_per_customer(spark, root) -> DataFrame:
    return positions.branch_cost_per_customer(_t(spark, root))


def _extra(spark, root: str, name: str) -> DataFrame:
    """A table beside the six main ones."""
    return spark.read.parquet(f"{root}/{name}.parquet")


# Review lists over the transaction feed.
def unusual_transactions(spark, root) -> DataFrame:
    return surveillance.unusual_transactions(_t(spark, root))


def structured_deposits(spark, root) -> DataFrame:
    return surveillance.structured_deposits(_t(spark, root))


def dormant_accounts(spark, root) -> DataFrame:
    return surveillance.dormant_accounts(_t(spark, root))


def net_flow_shifts(spark, root) -> DataFrame:
    return shifts.net_flow_shifts(_t(spark, root))


# Past month ends, earnings and expected losses.
def month_end_balances(spark, root) -> DataFrame:
    return history.month_end_balances(_t(spark, root))


def profitability_trend(spark, root) -> DataFrame:
    return history.profitability_trend(_t(spark, root), _extra(spark, root, "loan_originations"))


def customer_profitability(spark, root) -> DataFrame:
    return earnings.customer_profitability(_t(spark, root))


def branch_performance(spark, root) -> DataFrame:
    return earnings.branch_performance(_t(spark, root), _extra(spark, root, "customer_branches"))


def credit_loss_distribution(spark, root) -> DataFrame:
    return losses.credit_loss_distribution(_t(spark, root))


def publish_filtered_pages(spark, root) -> DataFrame:
    return choices.publish_filtered_pages(_t(spark, root), "vaultlens_choices", _out(spark, "choices"))


# What customers do, and what they will probably do. Asking for the shared folder sets one on a local master.
def customer_attrition_scores(spark, root) -> DataFrame:
    shared_dir(spark)
    return attrition.attrition_scores(_t(spark, root))


def customer_behaviour_groups(spark, root) -> DataFrame:
    shared_dir(spark)
    return behaviour.behaviour_groups(_t(spark, root))
