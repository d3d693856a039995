"""Balance-sheet totals and the profitability and liquidity ratios.

Every ratio is one expression over at most three base aggregates: the deposit total (accounts),
the loan totals (distinct loans) and the trailing P&L totals (statements). Each base aggregate
is a single partial-then-final hash aggregate over one scan, so a ratio costs one pass over each
table it reads, and the one-row results are placed side by side without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round2, safe_pct
from ..functions.text import is_deposit_type
from ..model import DEFAULT_PARAMS, Params, Tables
from .cleaning import distinct_loans
from .combine import side_by_side
from .statements import trailing_totals


def deposit_totals(accounts: DataFrame) -> DataFrame:
    """One row: total_deposits, the sum of non-null balances of checking and savings accounts.

    Overdrawn (negative) balances count, loan accounts do not; 0 when there is nothing to sum.
    """
    return accounts.agg(
        F.coalesce(F.sum(F.when(is_deposit_type("account_type"), F.col("balance"))), F.lit(0.0)).alias(
            "total_deposits"
        )
    )


def loan_totals(loans: DataFrame) -> DataFrame:
    """One row over distinct loans: principal, defaulted principal and their counts."""
    bad = F.col("default_flag") == 1
    return distinct_loans(loans, ["loan_amount", "default_flag"]).agg(
        F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_loans"),
        F.coalesce(F.sum(F.when(bad, F.col("loan_amount"))), F.lit(0.0)).alias("defaulted_amount"),
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(bad).alias("defaulted_count"),
    )


def total_deposits(t: Tables) -> DataFrame:
    return deposit_totals(t.accounts)


def total_loans(t: Tables) -> DataFrame:
    """One row: principal of the whole book, defaulted loans and unknown borrowers included."""
    return loan_totals(t.loans).select("total_loans")


def with_balance_sheet(df: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Add total_assets (deposits + loans, deposits counted as assets by this report's
    definition) and equity, a flat share of assets."""
    assets = F.col("total_deposits") + F.col("total_loans")
    return df.withColumn("total_assets", assets).withColumn("equity", assets * p.equity_share)


def balance_sheet(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: total_deposits, total_loans, total_assets and equity."""
    both = side_by_side(deposit_totals(t.accounts), loan_totals(t.loans).select("total_loans"))
    return with_balance_sheet(both, p).select("total_deposits", "total_loans", "total_assets", "equity")


def _sheet_and_pnl(t: Tables, p: Params) -> DataFrame:
    both = side_by_side(
        deposit_totals(t.accounts),
        loan_totals(t.loans).select("total_loans"),
        trailing_totals(t.statements, p.trailing_months),
    )
    return with_balance_sheet(both, p)


def financial_summary(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Eight unrounded headline values: assets, deposits, loans and the trailing P&L totals."""
    return _sheet_and_pnl(t, p).select(
        "total_assets",
        "total_deposits",
        "total_loans",
        "interest_income",
        "interest_expense",
        "fee_income",
        "operating_cost",
        "net_profit",
    )


def nim_expr():
    return round2(safe_pct(F.col("interest_income") - F.col("interest_expense"), F.col("total_assets")))


def roa_expr():
    return round2(safe_pct(F.col("net_profit"), F.col("total_assets")))


def roe_expr():
    return round2(safe_pct(F.col("net_profit"), F.col("equity")))


def cir_expr():
    return round2(safe_pct(F.col("operating_cost"), F.col("interest_income") + F.col("fee_income")))


def ldr_expr():
    return round2(safe_pct(F.col("total_loans"), F.col("total_deposits")))


def net_interest_margin(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Trailing net interest income as a percent of total assets (the snapshot, not an average)."""
    return _sheet_and_pnl(t, p).select(nim_expr().alias("nim"))


def return_on_assets(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Trailing net profit as a percent of total assets."""
    return _sheet_and_pnl(t, p).select(roa_expr().alias("roa"))


def return_on_equity(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Trailing net profit as a percent of equity, from unrounded inputs."""
    return _sheet_and_pnl(t, p).select(roe_expr().alias("roe"))


def cost_to_income(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Trailing operating cost as a percent of interest plus fee income (a ratio of sums)."""
    return trailing_totals(t.statements, p.trailing_months).select(cir_expr().alias("cir"))


def loan_to_deposit(t: Tables) -> DataFrame:
    """Total loans as a percent of total deposits."""
    both = side_by_side(deposit_totals(t.accounts), loan_totals(t.loans).select("total_loans"))
    return both.select(ldr_expr().alias("ldr"))
