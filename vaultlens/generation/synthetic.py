"""Synthetic bank data generated on the cluster, reproducibly from a seed.

Distributions follow the bank's demo data set: country and segment weights, log-normal
balances and loan amounts, sector default probabilities, transaction type weights and
monthly P&L trends. Rows are made from ``spark.range`` and hashed draws, so any size can be
generated in parallel and the same seed gives the same rows on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round2
from ..functions.text import format_id
from ..model import COUNTRIES, SECTORS, Tables
from .draws import choice, id_number, integer_below, lognormal, running_offset, uniform, uniform_between

COUNTRY_WEIGHTS = (0.40, 0.15, 0.15, 0.10, 0.10, 0.10)
SEGMENT_WEIGHTS = (("retail", 0.7), ("corporate", 0.3))
# Default probability of a corporate loan by sector, in the order of SECTORS.
SECTOR_DEFAULT_PROBABILITY = (0.02, 0.04, 0.05, 0.06, 0.02, 0.03, 0.02, 0.07)
RETAIL_DEFAULT_PROBABILITY = 0.05
TRANSACTION_TYPE_WEIGHTS = (
    ("deposit", 0.25),
    ("withdrawal", 0.25),
    ("transfer", 0.20),
    ("fee", 0.15),
    ("interest", 0.15),
)
BRANCH_BASE_COST = {"Brasil": 500000.0}
BRANCH_OTHER_COST = 300000.0


def _round4(c):
    return F.rint(c * 10000.0) / 10000.0


def generate_customers(spark: SparkSession, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly n customers ``CUST000001`` ... with weighted country and segment and a join date
    uniform over 2018-01-01 .. 2024-12-31."""
    first, last = dt.date(2018, 1, 1), dt.date(2024, 12, 31)
    days = (last - first).days + 1
    ids = spark.range(1, n + 1).withColumnRenamed("id", "n")
    return ids.select(
        format_id("CUST", F.col("n"), 6).alias("customer_id"),
        choice(seed, "country", F.col("n"), COUNTRIES, COUNTRY_WEIGHTS).alias("country"),
        choice(seed, "segment", F.col("n"), [s for s, _ in SEGMENT_WEIGHTS], [w for _, w in SEGMENT_WEIGHTS]).alias(
            "segment"
        ),
        F.date_add(F.lit(first), integer_below(seed, "join_date", F.col("n"), days).cast("int")).alias("join_date"),
    )


def generate_accounts(customers: DataFrame, seed: int = 42) -> DataFrame:
    """One checking account per customer and, with probability .6, a savings account.

    Account ids are gap-free from 1 in customer order, checking before savings.
    """
    c = customers.select("customer_id", id_number("customer_id").alias("_n"))
    has_savings = uniform(seed, "savings", F.col("_n")) < 0.6
    c = c.withColumn("_k", F.when(has_savings, 2).otherwise(1))
    c = running_offset(c, "_n", F.col("_k"))
    slots = c.withColumn("_slot", F.explode(F.sequence(F.lit(1), F.col("_k"))))
    checking = F.col("_slot") == 1
    bal = F.when(checking, lognormal(seed, "checking.balance", F.col("_n"), 8.0, 1.5)).otherwise(
        lognormal(seed, "savings.balance", F.col("_n"), 9.0, 1.8)
    )
    rate = F.when(checking, uniform_between(seed, "checking.rate", F.col("_n"), 0.01, 0.05)).otherwise(
        uniform_between(seed, "savings.rate", F.col("_n"), 0.05, 0.12)
    )
    return slots.select(
        format_id("ACC", F.col("_offset") + F.col("_slot"), 6).alias("account_id"),
        "customer_id",
        F.when(checking, "checking").otherwise("savings").alias("account_type"),
        round2(bal).alias("balance"),
        _round4(rate).alias("interest_rate"),
    )


def _segment_counts(customers: DataFrame) -> dict[str, int]:
    row = customers.agg(
        F.count_if(F.col("segment") == "corporate").alias("corporate"),
        F.count_if(F.col("segment") == "retail").alias("retail"),
    ).first()
    return {"corporate": int(row["corporate"]), "retail": int(row["retail"])}


def generate_loans(customers: DataFrame, seed: int = 42) -> DataFrame:
    """floor(.8 x corporate) corporate loans (any sector) then floor(.3 x retail) retail loans
    (sector Retail), borrowers drawn uniformly with replacement within their segment.

    Borrowers are found by an equi-join on a drawn ordinal within the segment, so no list of
    customers is ever gathered in one place. Sizing the draws needs one small count.
    """
    spark = customers.sparkSession
    counts = _segment_counts(customers)
    n_corp = int(0.8 * counts["corporate"])
    n_ret = int(0.3 * counts["retail"])
    ordinals = running_offset(
        customers.select("customer_id", "segment", id_number("customer_id").alias("_n")), "_n", groups=("segment",)
    ).select("customer_id", "segment", F.col("_offset").alias("_ord"))

    loans = spark.range(1, n_corp + n_ret + 1).withColumnRenamed("id", "n")
    corporate = F.col("n") <= n_corp
    seg = F.when(corporate, "corporate").otherwise("retail")
    size = F.when(corporate, F.lit(counts["corporate"])).otherwise(F.lit(counts["retail"]))
    sector = F.when(
        corporate, choice(seed, "sector", F.col("n"), SECTORS, [1 / len(SECTORS)] * len(SECTORS))
    ).otherwise(F.lit("Retail"))
    p_default = F.lit(RETAIL_DEFAULT_PROBABILITY)
    for s, p in zip(SECTORS, SECTOR_DEFAULT_PROBABILITY):
        p_default = F.when(corporate & (F.col("sector") == s), F.lit(p)).otherwise(p_default)
    drawn = loans.select(
        "n",
        seg.alias("segment"),
        integer_below(seed, "borrower", F.col("n"), size).alias("_ord"),
        sector.alias("sector"),
        F.when(corporate, lognormal(seed, "corporate.amount", F.col("n"), 12.0, 1.2))
        .otherwise(lognormal(seed, "retail.amount", F.col("n"), 9.0, 1.0))
        .alias("_amount"),
        F.when(corporate, uniform_between(seed, "corporate.rate", F.col("n"), 0.08, 0.15))
        .otherwise(uniform_between(seed, "retail.rate", F.col("n"), 0.12, 0.25))
        .alias("_rate"),
    ).withColumn("_p", p_default)
    return drawn.join(ordinals, ["segment", "_ord"]).select(
        format_id("LOAN", F.col("n"), 6).alias("loan_id"),
        "customer_id",
        "sector",
        round2(F.col("_amount")).alias("loan_amount"),
        _round4(F.col("_rate")).alias("interest_rate"),
        (uniform(seed, "default", F.col("n")) < F.col("_p")).cast("int").alias("default_flag"),
    )


def generate_transactions(accounts: DataFrame, n: int = 50000, seed: int = 42) -> DataFrame:
    """Exactly n transactions ``TXN00000001`` ... on accounts drawn uniformly, dated uniformly over
    2023 and 2024, with weighted types and signed amounts. Balances are not updated."""
    spark = accounts.sparkSession
    ordinals = running_offset(
        accounts.select("account_id", id_number("account_id").alias("_n")), "_n"
    ).select("account_id", F.col("_offset").alias("_ord"))
    n_accounts = accounts.count()
    first, last = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    days = (last - first).days + 1
    key = F.col("n")
    types = [t for t, _ in TRANSACTION_TYPE_WEIGHTS]
    kind = F.col("transaction_type")
    flow = lognormal(seed, "amount.flow", key, 6.0, 1.5)
    amount = (
        F.when(kind.isin("deposit", "transfer"), flow)
        .when(kind == "withdrawal", -flow)
        .when(kind == "fee", -uniform_between(seed, "amount.fee", key, 5.0, 50.0))
        .otherwise(uniform_between(seed, "amount.interest", key, 10.0, 500.0))
    )
    drawn = (
        spark.range(1, n + 1)
        .withColumnRenamed("id", "n")
        .select(
            "n",
            integer_below(seed, "account", key, max(n_accounts, 1)).alias("_ord"),
            F.date_add(F.lit(first), integer_below(seed, "date", key, days).cast("int")).alias("transaction_date"),
            choice(seed, "type", key, types, [w for _, w in TRANSACTION_TYPE_WEIGHTS]).alias("transaction_type"),
        )
    )
    return drawn.join(ordinals, "_ord").select(
        format_id("TXN", F.col("n"), 8).alias("transaction_id"),
        "account_id",
        "transaction_date",
        round2(amount).alias("amount"),
        "transaction_type",
    )


def generate_branches(spark: SparkSession, seed: int = 42, countries=COUNTRIES) -> DataFrame:
    """5 to 14 branches per country, ``BR`` + 2-digit country + 3-digit branch number, with a
    yearly cost uniform on .8 to 1.2 times the country's base cost.

    Countries are numbered by their place in the bank's country list, so a subset keeps the
    same branch ids and draws.
    """
    wanted = set(countries)
    numbered = [(i, c) for i, c in enumerate(COUNTRIES, start=1) if c in wanted]
    countries = spark.createDataFrame(numbered, "c long, country string")
    k = F.lit(5) + integer_below(seed, "branches", F.col("c"), 10)
    base = F.lit(BRANCH_OTHER_COST)
    for name, cost in BRANCH_BASE_COST.items():
        base = F.when(F.col("country") == name, F.lit(cost)).otherwise(base)
    rows = countries.withColumn("b", F.explode(F.sequence(F.lit(1).cast("long"), k)))
    key = F.col("c") * 1000 + F.col("b")
    return rows.select(
        F.format_string("BR%02d%03d", F.col("c"), F.col("b")).alias("branch_id"),
        "country",
        round2(uniform_between(seed, "branch.cost", key, 0.8, 1.2) * base).alias("operating_cost"),
    )


def generate_statements(spark: SparkSession, seed: int = 42, start: str = "2023-01", months: int = 24) -> DataFrame:
    """Monthly P&L from ``start``: income growing 1 % a month, expense 30-50 % of income, fees,
    cost growing .5 % a month, and net profit taken from the unrounded values."""
    m = F.col("m")
    g = F.lit(1.0) + F.lit(0.01) * m
    income = uniform_between(seed, "interest_income", m, 8e6, 12e6) * g
    expense = income * uniform_between(seed, "interest_expense", m, 0.3, 0.5)
    fees = uniform_between(seed, "fee_income", m, 2e6, 4e6) * g
    cost = uniform_between(seed, "operating_cost", m, 5e6, 7e6) * (F.lit(1.0) + F.lit(0.005) * m)
    first = F.to_date(F.lit(start + "-01"))
    return (
        spark.range(months)
        .withColumnRenamed("id", "m")
        .select(
            F.date_format(F.add_months(first, m.cast("int")), "yyyy-MM").alias("month"),
            round2(income).alias("interest_income"),
            round2(expense).alias("interest_expense"),
            round2(fees).alias("fee_income"),
            round2(cost).alias("operating_cost"),
            round2(income - expense + fees - cost).alias("net_profit"),
        )
    )


def generate_dataset(spark: SparkSession, scale: float = 1.0, seed: int = 42) -> Tables:
    """A whole bank: 5000 x scale customers and 50000 x scale transactions, under one seed."""
    customers = generate_customers(spark, max(1, int(round(5000 * scale))), seed)
    accounts = generate_accounts(customers, seed)
    return Tables(
        customers=customers,
        accounts=accounts,
        loans=generate_loans(customers, seed),
        transactions=generate_transactions(accounts, max(1, int(round(50000 * scale))), seed),
        branches=generate_branches(spark, seed),
        statements=generate_statements(spark, seed),
    )
