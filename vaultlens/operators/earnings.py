"""What single customers and branches bring and cost the bank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_pct
from ..functions.text import folded
from ..model import Tables
from .cleaning import distinct_loans, distinct_rows, distinct_transactions, filter_customers
from .positions import positions_detail


def customer_profitability(t: Tables, year: int = 2024) -> DataFrame:
    """Per customer: a year's loan interest and fees, less the interest paid on the customer's accounts.

    Defaulted loans earn no interest. Fees and interest are those dated in ``year``. Customers who
    hold nothing have zeros. The feed is summed per account before it meets the owners, so a busy
    account is one row in the joins.
    """
    performing = F.coalesce(F.col("default_flag") != 1, F.lit(True))
    loans = distinct_loans(t.loans, ["customer_id", "loan_amount", "interest_rate", "default_flag"]).where(performing)
    lent = loans.groupBy("customer_id").agg(F.sum(F.col("loan_amount") * F.col("interest_rate")).alias("loan_interest"))

    dated = t.transactions.where((F.year("transaction_date") == year) & F.col("account_id").isNotNull())
    kinds = distinct_transactions(dated, ["account_id", "amount", "transaction_type"]).withColumn("kind", folded("transaction_type"))
    charged = kinds.where("kind in ('fee', 'interest')").groupBy("account_id").agg(
        F.sum(F.when(F.col("kind") == "fee", -F.col("amount"))).alias("fees"), F.sum(F.when(F.col("kind") == "interest", F.col("amount"))).alias("interest_paid")
    )
    owners = t.accounts.select("account_id", "customer_id")
    charged = charged.join(owners, "account_id").groupBy("customer_id").agg(F.sum("fees").alias("fees"), F.sum("interest_paid").alias("interest_paid"))

    found = filter_customers(t.customers).join(lent, "customer_id", "left").join(charged, "customer_id", "left").fillna(0.0, ["loan_interest", "fees", "interest_paid"])
    contribution = F.col("loan_interest") + F.col("fees") - F.col("interest_paid")
    return found.select("customer_id", "country", "segment", "loan_interest", "fees", "interest_paid", contribution.alias("contribution"))


def branch_performance(t: Tables, customer_branches: DataFrame) -> DataFrame:
    """Customers, accounts, deposits, lending, defaults and operating cost of each branch.

    ``customer_branches`` names the home branch of each customer_id. Every branch has a row.
    Customers without a branch, or with one that the bank no longer lists, share one more row with a
    null branch_id. A customer may live in another country than the branch.
    """
    homes = distinct_rows(customer_branches, "customer_id", ["branch_id"])
    branches = t.branches.select("branch_id", "country", "operating_cost")
    listed = branches.select("branch_id", F.lit(True).alias("listed"))
    placed = positions_detail(t).drop("country").join(homes, "customer_id", "left").groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("num_customers"),
        *[F.sum(c).alias(c) for c in ("num_accounts", "num_loans", "defaulted_loans")],
        F.sum("deposits").alias("total_deposits"),
        F.sum("loan_total").alias("total_loans"),
    )
    measures = ["num_customers", "num_accounts", "num_loans", "total_deposits", "total_loans", "defaulted_loans"]
    by_branch = placed.join(listed, "branch_id", "left").groupBy(F.when(F.col("listed"), F.col("branch_id")).alias("branch_id"))
    found = by_branch.agg(*[F.sum(c).alias(c) for c in measures]).join(branches, "branch_id", "full").fillna(0, measures)
    return found.select(
        "branch_id",
        "country",
        *measures,
        safe_pct("defaulted_loans", "num_loans").alias("default_rate"),
        "operating_cost",
        F.try_divide("operating_cost", F.col("num_customers").cast("double")).alias("cost_per_customer"),
    )
