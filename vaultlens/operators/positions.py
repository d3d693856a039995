"""Customer positions and the country and segment breakdowns built on them.

Everything here aggregates below the joins: accounts and loans are first reduced to one row
per customer, then joined to the customer list. All three sides are hash-partitioned on
customer_id, so the joins need no further exchange, and no customer ever produces an
account x loan cross product. The legacy report's fan-out (each balance repeated per loan,
each loan per account) is reproduced exactly from per-customer counts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import pct_or_null, safe_pct
from ..functions.text import canonical_country, is_deposit_type
from ..model import Tables
from .cleaning import distinct_customers, distinct_loans, filter_customers

POSITION_COLUMNS = [
    "customer_id",
    "country",
    "segment",
    "num_accounts",
    "num_deposit_accounts",
    "deposits",
    "num_loans",
    "loan_total",
    "defaulted_loans",
]


def account_positions(accounts: DataFrame) -> DataFrame:
    """Per owner: accounts of any type, deposit accounts, deposit sum and non-null deposit balances."""
    dep = is_deposit_type("account_type")
    return accounts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_accounts"),
        F.count_if(dep).alias("num_deposit_accounts"),
        F.coalesce(F.sum(F.when(dep, F.col("balance"))), F.lit(0.0)).alias("deposits"),
        F.count(F.when(dep, F.col("balance"))).alias("num_deposit_balances"),
    )


def loan_positions(loans: DataFrame) -> DataFrame:
    """Per borrower over distinct loans: loans, principal, non-null amounts and defaults."""
    return (
        distinct_loans(loans, ["customer_id", "loan_amount", "default_flag"])
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("num_loans"),
            F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("loan_total"),
            F.count("loan_amount").alias("num_loan_amounts"),
            F.count_if(F.col("default_flag") == 1).alias("defaulted_loans"),
        )
    )


def positions_detail(t: Tables, country: str | None = None, segment: str | None = None) -> DataFrame:
    """Kept customers (with join_date) and every per-customer measure the breakdowns need,
    0 where absent."""
    zero = {
        "num_accounts": 0,
        "num_deposit_accounts": 0,
        "deposits": 0.0,
        "num_deposit_balances": 0,
        "num_loans": 0,
        "loan_total": 0.0,
        "num_loan_amounts": 0,
        "defaulted_loans": 0,
    }
    return (
        filter_customers(t.customers, country, segment)
        .join(account_positions(t.accounts), "customer_id", "left")
        .join(loan_positions(t.loans), "customer_id", "left")
        .fillna(zero)
    )


def customer_positions(t: Tables, country: str | None = None, segment: str | None = None) -> DataFrame:
    """One row per kept customer with account, deposit and loan positions; holders of nothing stay."""
    return positions_detail(t, country, segment).select(*POSITION_COLUMNS)


def _weights(fanout: bool) -> tuple[Column, Column]:
    """How often each balance (per loan) and each loan (per account) repeats in the legacy join."""
    if not fanout:
        return F.lit(1), F.lit(1)
    per_loan = F.greatest(F.col("num_loans"), F.lit(1))
    per_account = F.greatest(F.col("num_accounts"), F.lit(1))
    return per_loan, per_account


def _group_measures(fanout: bool) -> list[Column]:
    wl, wa = _weights(fanout)
    return [
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("num_accounts").alias("num_accounts"),
        F.sum(F.col("num_loans") * wa).alias("num_loans"),
        F.sum(F.col("deposits") * wl).alias("total_deposits"),
        F.sum(F.col("num_deposit_balances") * wl).alias("_deposit_balances"),
        F.sum(F.col("loan_total") * wa).alias("total_loans"),
        F.sum(F.col("num_loan_amounts") * wa).alias("_loan_amounts"),
        F.sum(F.col("defaulted_loans") * wa).alias("defaulted_loans"),
    ]


def with_default_rates(grouped: DataFrame) -> DataFrame:
    """Add the true default rate by count and the legacy defaults-per-100-lent figure.

    The legacy figure divides a count of defaults by an amount of money (a 0 divisor is
    taken as 1); it is kept for comparison with old reports, the rate by count is the
    meaningful one.
    """
    lent = F.col("total_loans").cast("double")
    divisor = F.when(lent == 0, F.lit(1.0)).otherwise(lent)
    return grouped.withColumns(
        {
            "default_rate": safe_pct(F.col("defaulted_loans"), F.col("num_loans")),
            "defaults_per_100_lent": F.try_divide(F.col("defaulted_loans").cast("double"), divisor) * 100.0,
        }
    )


def branch_costs(branches: DataFrame) -> DataFrame:
    """Branch operating cost summed per branch country, countries as stored."""
    return branches.groupBy("country").agg(F.sum("operating_cost").alias("total_operating_cost"))


def attach_branch_costs(by_country: DataFrame, branches: DataFrame) -> DataFrame:
    """Add each country's branch cost, 0 where the bank has no branch (and for a NULL country).

    Both sides are already one row per country; the join strategy (broadcast or sort-merge)
    is left to adaptive execution, which measures the real sizes at run time.
    """
    return by_country.join(branch_costs(branches), "country", "left").withColumn(
        "total_operating_cost", F.coalesce(F.col("total_operating_cost"), F.lit(0.0))
    )


def customer_countries(customers: DataFrame) -> DataFrame:
    """Distinct canonical customer countries, NULL included."""
    return customers.select(canonical_country("country").alias("country")).distinct()


def list_countries(customers: DataFrame) -> DataFrame:
    """Distinct non-null canonical customer countries, ascending: the country filter's choices."""
    return customer_countries(customers).where(F.col("country").isNotNull()).orderBy("country")


def country_branch_costs(t: Tables) -> DataFrame:
    """Customer countries (NULL included) with their branch operating cost, 0 where none."""
    return attach_branch_costs(customer_countries(t.customers), t.branches)


COUNTRY_COLUMNS = [
    "country",
    "num_customers",
    "num_accounts",
    "num_loans",
    "total_deposits",
    "total_loans",
    "defaulted_loans",
    "default_rate",
    "defaults_per_100_lent",
    "total_operating_cost",
]

SEGMENT_COLUMNS = [
    "segment",
    "num_customers",
    "num_accounts",
    "num_loans",
    "total_deposits",
    "avg_deposit",
    "total_loans",
    "avg_loan",
    "defaulted_loans",
    "default_rate",
    "defaults_per_100_lent",
]


def country_performance(
    t: Tables, country: str | None = None, segment: str | None = None, fanout: bool = False
) -> DataFrame:
    """Per canonical customer country: customers, accounts, loans, deposits, lending, defaults,
    default rates and branch operating cost, largest deposits first.

    ``fanout=True`` reproduces the legacy report, whose account and loan joins repeated each
    balance per loan and each loan per account; it is computed from per-customer counts.
    The segment filter never reduces the branch cost.
    """
    return country_performance_from(positions_detail(t, country, segment), t.branches, fanout)


def country_performance_from(detail: DataFrame, branches: DataFrame, fanout: bool = False) -> DataFrame:
    """The country breakdown from per-customer positions (``positions_detail``)."""
    grouped = detail.groupBy("country").agg(*_group_measures(fanout))
    return (
        attach_branch_costs(with_default_rates(grouped), branches)
        .select(*COUNTRY_COLUMNS)
        .orderBy(F.desc("total_deposits"), F.asc_nulls_first("country"))
    )


def segment_performance(
    t: Tables, country: str | None = None, segment: str | None = None, fanout: bool = False
) -> DataFrame:
    """Per canonical customer segment: the country measures plus average deposit (per deposit
    account with a balance) and average loan (per loan with an amount), NULL when empty."""
    return segment_performance_from(positions_detail(t, country, segment), fanout)


def segment_performance_from(detail: DataFrame, fanout: bool = False) -> DataFrame:
    """The segment breakdown from per-customer positions (``positions_detail``)."""
    grouped = detail.groupBy("segment").agg(*_group_measures(fanout))
    return with_default_rates(grouped).withColumns(
        {
            "avg_deposit": F.try_divide(F.col("total_deposits"), F.col("_deposit_balances").cast("double")),
            "avg_loan": F.try_divide(F.col("total_loans"), F.col("_loan_amounts").cast("double")),
        }
    ).select(*SEGMENT_COLUMNS)


def group_default_rates(t: Tables) -> DataFrame:
    """Per canonical customer country: loans, defaults, principal, the default rate by count and
    the legacy defaults-per-100-lent figure. Loans of unknown customers are left out."""
    customers = distinct_customers(t.customers).select(
        "customer_id", canonical_country("country").alias("country")
    )
    grouped = (
        customers.join(loan_positions(t.loans), "customer_id", "left")
        .fillna({"num_loans": 0, "defaulted_loans": 0, "loan_total": 0.0})
        .groupBy("country")
        .agg(
            F.sum("num_loans").alias("num_loans"),
            F.sum("defaulted_loans").alias("defaulted_loans"),
            F.sum("loan_total").alias("total_loans"),
        )
    )
    return with_default_rates(grouped).select(
        "country", "num_loans", "defaulted_loans", "total_loans", "default_rate", "defaults_per_100_lent"
    )


def customer_cohorts(t: Tables) -> DataFrame:
    """Per join year: customers, accounts, deposits, loans, principal and the default rate by
    count, to follow how newer customers perform. Customers without a join date form a NULL
    cohort. Built on the per-customer positions, so accounts and loans are aggregated per
    customer before the join."""
    detail = positions_detail(t).withColumn("join_year", F.year("join_date"))
    grouped = detail.groupBy("join_year").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.sum("num_accounts").alias("num_accounts"),
        F.sum("deposits").alias("total_deposits"),
        F.sum("num_loans").alias("num_loans"),
        F.sum("loan_total").alias("total_loans"),
        F.sum("defaulted_loans").alias("defaulted_loans"),
    )
    return grouped.withColumn("default_rate", safe_pct(F.col("defaulted_loans"), F.col("num_loans"))).orderBy(
        F.asc_nulls_first("join_year")
    )


def branch_cost_per_customer(t: Tables) -> DataFrame:
    """Per canonical customer country: branch operating cost, customers and deposits, with the
    cost per customer and per 100 of deposits (NULL where there are none). The efficiency view
    of the branch network; countries with branches but no customers are absent."""
    detail = positions_detail(t).groupBy("country").agg(
        F.count(F.lit(1)).alias("num_customers"), F.sum("deposits").alias("total_deposits")
    )
    costed = attach_branch_costs(detail, t.branches)
    return costed.select(
        "country",
        "num_customers",
        "total_deposits",
        "total_operating_cost",
        F.try_divide(F.col("total_operating_cost"), F.col("num_customers").cast("double")).alias("cost_per_customer"),
        pct_or_null(F.col("total_operating_cost"), F.col("total_deposits")).alias("cost_per_100_deposits"),
    )
