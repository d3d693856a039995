"""Which active customers will probably stop using their accounts, learned from past activity.

The model looks back from several dates. At each it describes the customers who were active then by
how much and how lately they used their accounts, and sees who went on in the three months after.
What it learned is applied to the customers who are active at the cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import Tables
from .cleaning import distinct_transactions
from .surveillance import customer_activity

#: Months from one date to the next, and in which a customer who stops shows no activity.
AHEAD = 3
#: Dates before the cutoff from which the model learns.
LOOKS = 3
#: A customer with activity in this many days before a date is active then.
ACTIVE_DAYS = 180
FEATURES = ["log_year", "log_half", "log_quarter", "idle_share", "accounts_used"]


def _recorded_before(day: Column) -> Column:
    """Whether a transaction was in the books when ``day`` began in UTC."""
    return F.col("recorded_at") < F.to_timestamp(F.concat(day.cast("string"), F.lit("T00:00:00Z")))


def activity_at(t: Tables, cutoff: str) -> DataFrame:
    """One row per customer and date at which the customer was active, with the activity up to then.

    The dates are ``cutoff`` and LOOKS earlier ones. Each sees only what was in the books by then;
    ``left`` tells, from what was in the books at the cutoff, whether the customer stopped in the
    AHEAD months after the date. It is null for the cutoff itself.

    The feed is read once and reduced to one row per account before accounts meet their owners.
    """
    last = F.lit(cutoff).cast("date")
    known = customer_activity(t.transactions).where((F.col("transaction_date") < last) & _recorded_before(last))
    use = distinct_transactions(known, ["account_id", "transaction_date", "recorded_at"])
    day = F.col("transaction_date")
    measures, looks = [], []
    for i in range(LOOKS + 1):
        start = F.add_months(last, -AHEAD * i)
        before = (day < start) & _recorded_before(start)
        found = {
            "year": F.count_if(before & (day >= F.date_sub(start, 365))),
            "half": F.count_if(before & (day >= F.date_sub(start, ACTIVE_DAYS))),
            "quarter": F.count_if(before & (day >= F.date_sub(start, 90))),
            "last_use": F.max(F.when(before, day)),
            "later": F.count_if((day >= start) & (day < F.add_months(start, AHEAD))),
        }
        measures += [column.alias(f"{name}_{i}") for name, column in found.items()]
        looks.append(F.struct(start.alias("day"), *[F.col(f"{name}_{i}").alias(name) for name in found]))
    accounts = use.groupBy("account_id").agg(*measures).select("account_id", F.inline(F.array(*looks)))
    owned = accounts.join(t.accounts.select("account_id", "customer_id"), "account_id")
    sums = [F.sum(c).alias(c) for c in ("year", "half", "quarter", "later")]
    customers = owned.groupBy("customer_id", "day").agg(*sums, F.max("last_use").alias("last_use"), F.count_if(F.col("year") > 0).alias("accounts_used"))
    active = customers.where("half > 0").join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return active.select(
        "customer_id",
        F.when(F.col("day") < last, (F.col("later") == 0).cast("double")).alias("left"),
        *[F.log(c).alias(f"log_{c}") for c in ("year", "half")],
        F.log1p("quarter").alias("log_quarter"),
        (F.datediff("day", "last_use") / ACTIVE_DAYS).alias("idle_share"),
        F.col("accounts_used").cast("double").alias("accounts_used"),
    )


def attrition_scores(t: Tables, cutoff: str = "2024-10-01") -> DataFrame:
    """The probability that each customer active before ``cutoff`` has no activity in the three months from then on.

    Activity is any transaction but fees and interest on one of the customer's accounts. Nothing
    recorded from the cutoff on plays a part. Where the feed holds no earlier date to learn from,
    every probability is 0.5.
    """
    rows = activity_at(t, cutoff).checkpoint()
    past, now = rows.where("left is not null"), rows.where("left is null")
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("attrition_probability"))
    learner = LogisticRegression(featuresCol="features", labelCol="left", regParam=0.0001, maxIter=50)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), learner]).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("attrition_probability"))
