"""Transaction-feed analytics: account activity, monthly flows, heavy hitters.

The feed is the largest table and is skewed: one settlement account carries a large share of
all rows. Every operator here first removes replays by hashing on transaction_id (evenly
spread), then aggregates with a partial aggregate before any shuffle on account_id, so the
hot account contributes one row per map task instead of all its rows to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of
from ..functions.numeric import pct_or_null
from ..model import Tables
from .cleaning import distinct_transactions, filter_customers
from .combine import attach_total


def _flows(amount: str = "amount"):
    a = F.col(amount)
    return {
        "inflow": F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)),
        "outflow": F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0.0)),
        "net_amount": F.coalesce(F.sum(a), F.lit(0.0)),
    }


def account_activity_summary(t: Tables) -> DataFrame:
    """Per account id as written (unknown accounts included): distinct transactions, inflow,
    outflow, net flow and the first and last value dates."""
    f = _flows()
    return (
        distinct_transactions(
            t.transactions.where(F.col("account_id").isNotNull()), ["account_id", "amount", "transaction_date"]
        )
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            f["inflow"].alias("inflow"),
            f["outflow"].alias("outflow"),
            f["net_amount"].alias("net_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def monthly_flows_by_country_segment(t: Tables) -> DataFrame:
    """Per month, canonical customer country and segment: distinct transactions, active
    accounts and net flow, following each transaction to its account's owner.

    Transactions are reduced to one row per (account, month) before meeting the accounts and
    customers, so the joins carry account-months, not raw rows, and a hot account is no hot key.
    """
    per_account_month = (
        distinct_transactions(
            t.transactions.where(F.col("transaction_date").isNotNull() & F.col("account_id").isNotNull()),
            ["account_id", "transaction_date", "amount"],
        )
        .groupBy("account_id", month_of("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("net_amount"))
    )
    owners = t.accounts.select("account_id", "customer_id")
    customers = filter_customers(t.customers).select("customer_id", "country", "segment")
    return (
        per_account_month.join(owners, "account_id", "inner")
        .join(customers, "customer_id", "inner")
        .groupBy("month", "country", "segment")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count(F.lit(1)).alias("active_accounts"),
            F.coalesce(F.sum("net_amount"), F.lit(0.0)).alias("net_amount"),
        )
    )


def top_accounts_by_activity(t: Tables, k: int = 10) -> DataFrame:
    """The k accounts with the most distinct transactions (ties by account id) and their share
    of all distinct transactions with an account. A top-k, never a full sort."""
    txns = distinct_transactions(t.transactions.where(F.col("account_id").isNotNull()), ["account_id"])
    per = txns.groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"))
    top = per.orderBy(F.desc("txn_count"), F.asc("account_id")).limit(k)
    total = per.agg(F.sum("txn_count").alias("total"))
    ranked = attach_total(top, total, "total").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("txn_count"), F.asc("account_id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "account_id",
        "txn_count",
        pct_or_null(F.col("txn_count"), F.col("total")).alias("share_pct"),
    ).orderBy("rank")


def active_account_sketches(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Per month: a HyperLogLog sketch of the accounts with any transaction.

    Repeated rows cannot change a distinct count, so no deduplication shuffle is needed; each
    map task keeps one fixed-size sketch per month. Sketches of different periods or data
    sets merge with ``hll_union_agg``, so they can be stored and rolled up later.
    """
    return (
        t.transactions.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.hll_sketch_agg("account_id", lg_config_k).alias("sketch"))
    )


def approx_active_accounts_by_month(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Per month: an estimate of distinct active accounts (relative standard error about
    1.04 / sqrt(2 ** lg_config_k), 0.8 % at the default)."""
    return active_account_sketches(t, lg_config_k).select(
        "month", F.hll_sketch_estimate("sketch").alias("approx_active_accounts")
    )


def monthly_net_flows_by_type(t: Tables) -> DataFrame:
    """Per value month and transaction type (unknown types as ``other``): distinct transactions,
    inflow, outflow and net flow. The batch counterpart of the streaming daily totals, rolled
    up by month; transactions without a value date form a NULL month."""
    from ..functions.text import canonical_transaction_type

    kind = canonical_transaction_type("transaction_type", otherwise=F.lit("other"))
    f = _flows()
    return (
        distinct_transactions(t.transactions, ["transaction_date", "transaction_type", "amount"])
        .groupBy(month_of("transaction_date").alias("month"), kind.alias("transaction_type"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            f["inflow"].alias("inflow"),
            f["outflow"].alias("outflow"),
            f["net_amount"].alias("net_amount"),
        )
    )
