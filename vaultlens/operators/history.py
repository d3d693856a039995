"""Balances and ratios at past month ends, worked back from today's balances.

The accounts hold current balances only. What was posted after a month end is taken off again. The
feed is summed per account and month first, so a busy account is a few rows in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of
from ..functions.numeric import round2
from ..functions.text import is_deposit_type
from ..model import Tables
from .cleaning import distinct_loans, distinct_rows, distinct_statements, distinct_transactions
from .statements import MEASURES


def _utc_month(moment: str) -> Column:
    """The month of a timestamp in UTC, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "yyyy-MM")


def monthly_postings(transactions: DataFrame) -> DataFrame:
    """Per account and month: the amounts dated in the month, and those recorded in it."""
    known = transactions.where("account_id is not null and amount is not null")
    rows = distinct_transactions(known, ["account_id", "transaction_date", "recorded_at", "amount"])
    sides = F.array(
        F.struct(month_of("transaction_date").alias("month"), F.col("amount").alias("dated"), F.lit(0.0).alias("recorded")),
        F.struct(_utc_month("recorded_at").alias("month"), F.lit(0.0).alias("dated"), F.col("amount").alias("recorded")),
    )
    split = rows.select("account_id", F.inline(sides)).where("month is not null")
    return split.groupBy("account_id", "month").agg(F.sum("dated").alias("dated"), F.sum("recorded").alias("recorded"))


def month_end_balances(t: Tables) -> DataFrame:
    """Each account's balance at the end of every statement month, seen in two ways.

    ``value_balance`` leaves out what is dated after the month, ``booked_balance`` what was recorded
    after it. They differ by late postings. Both are null where the balance is, else in whole cents.
    Transactions without a value date always count as earlier.
    """
    months = t.statements.agg(F.sort_array(F.collect_set("month"))).scalar()
    # An account has at most one entry per calendar month here.
    postings = monthly_postings(t.transactions).groupBy("account_id").agg(F.collect_list(F.struct("month", "dated", "recorded")).alias("postings"))
    rows = t.accounts.select("account_id", "balance").join(postings, "account_id", "left").withColumn("month", F.explode(months))

    def balance(kind: str) -> Column:
        later = F.transform("postings", lambda p: F.when(p["month"] > F.col("month"), p[kind]).otherwise(0.0))
        return round2(F.col("balance") - F.coalesce(F.aggregate(later, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))

    known = F.col("balance").isNotNull()
    return rows.select(
        "account_id", "month", F.when(known, balance("dated")).alias("value_balance"), F.when(known, balance("recorded")).alias("booked_balance")
    )


def _changes(t: Tables, originations: DataFrame) -> DataFrame:
    """(month, deposits, loans): what was added in each month, by value and origination date.

    The row without a month holds what has no date, and the deposits as they are today.
    """
    accounts = t.accounts.where(is_deposit_type("account_type") & F.col("balance").isNotNull())
    known = t.transactions.where("account_id is not null and transaction_date is not null and amount is not null")
    posted = distinct_transactions(known, ["account_id", "transaction_date", "amount"]).groupBy("account_id", month_of("transaction_date").alias("month"))
    posted = posted.agg(F.sum("amount").alias("amount")).join(accounts.select("account_id"), "account_id").groupBy("month").agg(F.sum("amount").alias("deposits"))
    today = accounts.agg(F.lit(None).cast("string").alias("month"), F.sum("balance").alias("deposits"))
    begun = distinct_rows(originations, "loan_id", ["origination_date"])
    lent = distinct_loans(t.loans, ["loan_amount"]).join(begun, "loan_id", "left").groupBy(month_of("origination_date").alias("month"))
    return posted.unionByName(today).unionByName(lent.agg(F.sum("loan_amount").alias("loans")), allowMissingColumns=True)


def profitability_trend(t: Tables, originations: DataFrame, months: int = 12) -> DataFrame:
    """Profitability ratios month by month, over up to ``months`` statement months and their average assets.

    Deposits and loans are those at each month's end. ``originations`` holds an origination_date per
    loan_id; loans without one always counted. Income, cost and profit are summed over the months
    and not annualised. A ratio with a divisor of 0 is 0.

    Everything is summed by month before it meets the statements, so the windows run over one row
    per calendar month.
    """
    changes = _changes(t, originations).groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("deposits", "loans")])
    by_month = distinct_statements(t.statements).withColumn("stated", F.lit(True)).join(changes.where("month is not null"), "month", "full")
    undated = changes.where("month is null")
    after = Window.partitionBy().orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    upto = Window.partitionBy().orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0.0)
    held = by_month.withColumn("deposits", F.coalesce(undated.select("deposits").scalar(), zero) - F.coalesce(F.sum("deposits").over(after), zero))
    held = held.withColumn("loans", F.coalesce(undated.select("loans").scalar(), zero) + F.coalesce(F.sum("loans").over(upto), zero))
    held = held.where("stated").withColumn("total_assets", F.col("deposits") + F.col("loans"))

    window = Window.partitionBy().orderBy("month").rowsBetween(1 - months, 0)
    sums = [F.sum(c).over(window).alias(f"sum_{c}") for c in MEASURES]
    covered = held.select("*", F.count(F.lit(1)).over(window).alias("months_covered"), F.avg("total_assets").over(window).alias("avg_assets"), *sums)

    def percent(part: Column, whole: Column) -> Column:
        return F.when(whole == 0, 0.0).otherwise(F.try_divide(100 * part, whole))

    income, expense, fees, cost, profit = (F.col(f"sum_{c}") for c in MEASURES)
    assets = F.col("avg_assets")
    return covered.select(
        "month",
        "deposits",
        "loans",
        "total_assets",
        "months_covered",
        "avg_assets",
        percent(income - expense, assets).alias("nim"),
        percent(profit, assets).alias("roa"),
        percent(profit, 0.15 * assets).alias("roe"),
        percent(cost, income + fees).alias("cir"),
    )
