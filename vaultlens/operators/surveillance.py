"""Review lists over the transaction feed: unusual amounts, split deposits and dormant accounts.

One account can hold a large share of the feed, so transactions are first reduced to one row per
account and day. However busy an account is, its days are bounded by the calendar, and the windows
over them stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import folded
from ..model import Tables
from .cleaning import deposit_accounts, distinct_transactions

#: Transaction types that the bank posts itself; they are no sign of a customer's activity.
BANK_POSTED = ("fee", "interest")


def customer_activity(transactions: DataFrame) -> DataFrame:
    """The transactions with an account and a value date that are neither fee nor interest."""
    posted = F.coalesce(folded("transaction_type").isin(*BANK_POSTED), F.lit(False))
    return transactions.where(F.col("transaction_date").isNotNull() & F.col("account_id").isNotNull() & ~posted)


def size_histories(transactions: DataFrame) -> DataFrame:
    """Per account and day with earlier days: how many transactions those hold, and their usual size.

    Takes distinct transactions (account_id, transaction_date, size). Returns ``history_count``, the
    mean ``usual_size``, the population standard ``deviation`` and the ``largest`` size of the day
    itself. Sizes are measured from the mean of the account's first day, which is part of every
    history, so nearly equal large amounts lose no precision.
    """
    days = transactions.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean"), F.var_pop("size").alias("variance"), F.max("size").alias("largest")
    )
    order = Window.partitionBy("account_id").orderBy("transaction_date")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    shifted = days.withColumn("origin", F.first("mean").over(order)).withColumn("shift", F.col("mean") - F.col("origin"))
    summed = shifted.select(
        "account_id",
        "transaction_date",
        "largest",
        "origin",
        F.sum("n").over(earlier).alias("history_count"),
        F.sum(F.col("n") * F.col("shift")).over(earlier).alias("total"),
        F.sum(F.col("n") * (F.col("variance") + F.col("shift") * F.col("shift"))).over(earlier).alias("squares"),
    ).where("history_count > 0")
    offset = F.col("total") / F.col("history_count")
    variance = F.greatest(F.col("squares") / F.col("history_count") - offset * offset, F.lit(0.0))
    return summed.select(
        "account_id", "transaction_date", "largest", "history_count", (F.col("origin") + offset).alias("usual_size"), F.sqrt(variance).alias("deviation")
    )


def unusual_transactions(t: Tables, min_history: int = 10, deviations: float = 4.0) -> DataFrame:
    """Transactions far larger than their account's earlier ones, for fraud and money-laundering review.

    A transaction's size is its amount without sign. It is unusual if it exceeds the mean size of all
    the account's transactions on earlier days by more than ``deviations`` population standard
    deviations, given at least ``min_history`` of them. Transactions without an account, date or
    amount are left out; accounts that the bank does not list count too.

    Days whose largest transaction is not unusual drop out before the feed meets the limits, so few
    rows of limits are joined.
    """
    known = t.transactions.where("account_id is not null and transaction_date is not null and amount is not null")
    day = ["account_id", "transaction_date"]
    rows = distinct_transactions(known, [*day, "amount"], dealt_by=day)
    size = F.abs("amount")
    limits = size_histories(rows.withColumn("size", size)).where(F.col("history_count") >= min_history)
    limits = limits.withColumn("size_limit", F.col("usual_size") + deviations * F.col("deviation")).where("largest > size_limit")
    return (
        rows.join(limits, day)
        .where(size > F.col("size_limit"))
        .select("transaction_id", "account_id", "transaction_date", "amount", "history_count", "usual_size", "size_limit")
    )


def structured_deposits(t: Tables, limit: float = 10_000.0, days: int = 7) -> DataFrame:
    """Customers whose deposits each stay below the reporting limit but together reach it within ``days`` days.

    One row per customer and day with a deposit below ``limit``, if such deposits on that day and the
    ``days`` - 1 days before, on all the customer's accounts, add up to the limit: their number, the
    accounts they went to, and their total in cents. Deposits on unlisted accounts are left out.

    An account counts from each of its deposit days until its next one, or until it leaves the
    window. So the accounts in a window are a running sum, and no list of them is kept.
    """
    amount = F.col("amount")
    small = t.transactions.where((folded("transaction_type") == "deposit") & (amount > 0) & (amount < limit))
    small = distinct_transactions(small.where("transaction_date is not null and account_id is not null"), ["account_id", "transaction_date", "amount"])
    daily = small.groupBy("account_id", F.col("transaction_date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    leaves = F.least(F.date_add("day", days), F.lead("day").over(Window.partitionBy("account_id").orderBy("day")))
    steps = F.array(
        F.struct("day", "n", "total", F.lit(1).alias("accounts")),
        F.struct(leaves.alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"), F.lit(-1).alias("accounts")),
    )
    owned = daily.select("account_id", steps.alias("steps")).join(t.accounts.select("account_id", "customer_id"), "account_id")
    by_day = owned.select("customer_id", F.inline("steps")).groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in ("n", "total", "accounts")])

    customer = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    window = customer.rangeBetween(1 - days, 0)
    found = by_day.select(
        "customer_id",
        F.col("day").alias("window_end"),
        "n",
        F.sum("n").over(window).alias("num_deposits"),
        F.sum("accounts").over(customer).alias("num_accounts"),
        F.round(F.sum("total").over(window), 2).alias("total_amount"),
    )
    return found.where((F.col("n") > 0) & (F.col("total_amount") >= limit)).drop("n")


def dormant_accounts(t: Tables, min_days: int = 180) -> DataFrame:
    """Stretches of at least ``min_days`` days without customer activity on deposit accounts.

    A stretch runs from one active day to the next, or from the last one to the latest value date in
    the feed; ``reactivated`` is null while it lasts. An account that never was active has one row
    without dates. Fees and interest are no activity.
    """
    days = customer_activity(t.transactions).select("account_id", F.col("transaction_date").alias("last_active")).distinct()
    latest = t.transactions.agg(F.max("transaction_date")).scalar()
    following = F.lead("last_active").over(Window.partitionBy("account_id").orderBy("last_active"))
    steps = days.withColumn("reactivated", following)
    steps = steps.withColumn("dormant_days", F.datediff(F.coalesce("reactivated", latest), "last_active"))
    # Every active account keeps its last step at least, which tells it from one without any activity.
    steps = steps.where((F.col("dormant_days") >= min_days) | F.col("reactivated").isNull())
    joined = deposit_accounts(t.accounts).join(steps, "account_id", "left")
    return joined.where((F.col("dormant_days") >= min_days) | F.col("last_active").isNull()).select(
        "account_id", "customer_id", "last_active", "reactivated", "dormant_days", "balance"
    )
