"""The dashboard's figures for every choice of its filters, stored so that a filtered page scans nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct_or_null, safe_pct
from ..model import SEGMENTS, Tables
from ..operators.cleaning import distinct_statements
from ..operators.positions import branch_costs, positions_detail
from ..sources.catalog import ensure_database, point_table, write_version

ALL = "all"


def _with_all(choice: Column) -> Column:
    """The choices that a value counts for: its own, unless it is null, and the one for all."""
    return F.explode(F.array_compact(F.array(F.lit(ALL), choice)))


def figures_by_choice(t: Tables) -> DataFrame:
    """One row per country choice and segment choice, also where no customer fits.

    ``all`` sets no condition. Customers without a country, or with another segment than those of the
    filter, count there only. The branch cost depends on the country choice alone; for ``all`` it is
    that of the countries with customers.
    """
    sums = ("num_accounts", "num_loans", "deposits", "num_deposit_balances", "loan_total", "num_loan_amounts", "defaulted_loans")
    # The positions are reduced to a row per country and segment once; the choices only add those up.
    groups = positions_detail(t).groupBy("country", "segment").agg(F.count(F.lit(1)).alias("num_customers"), *[F.sum(c).alias(c) for c in sums])
    groups = groups.checkpoint()
    segment = F.when(F.col("segment").isin(*SEGMENTS), F.col("segment"))
    counted = groups.withColumn("country_choice", _with_all(F.col("country"))).withColumn("segment_choice", _with_all(segment))
    counted = counted.groupBy("country_choice", "segment_choice").agg(*[F.sum(c).alias(c) for c in ("num_customers", *sums)])

    countries = groups.select("country").distinct().join(branch_costs(t.branches), "country", "left")
    costs = countries.select(_with_all(F.col("country")).alias("country_choice"), "total_operating_cost").groupBy("country_choice")
    costs = costs.agg(F.coalesce(F.sum("total_operating_cost"), F.lit(0.0)).alias("total_operating_cost"))
    if groups.isEmpty():
        costs = t.customers.sparkSession.createDataFrame([(ALL, 0.0)], costs.schema)
    choices = costs.withColumn("segment_choice", F.explode(F.array(*map(F.lit, (ALL, *SEGMENTS)))))
    found = choices.join(counted, ["country_choice", "segment_choice"], "left").fillna(0, ["num_customers", *sums])
    return found.select(
        "country_choice",
        "segment_choice",
        "num_customers",
        "num_accounts",
        "num_loans",
        F.col("deposits").alias("total_deposits"),
        F.try_divide("deposits", F.col("num_deposit_balances").cast("double")).alias("avg_deposit"),
        F.col("loan_total").alias("total_loans"),
        F.try_divide("loan_total", F.col("num_loan_amounts").cast("double")).alias("avg_loan"),
        "defaulted_loans",
        safe_pct("defaulted_loans", "num_loans").alias("default_rate"),
        "total_operating_cost",
    )


def figures_by_period(statements: DataFrame) -> DataFrame:
    """The period summary for every pair of a first and a last statement month.

    Each first month is paired with the months from it on and summed up to each of them, so nothing
    is subtracted. There are few months, whatever the size of the bank.
    """
    income = F.col("interest_income") + F.col("fee_income")
    month = F.struct("month", income.alias("income"), F.col("operating_cost").alias("cost"), F.col("net_profit").alias("profit"))
    onwards = Window.partitionBy().orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    months = distinct_statements(statements).select(F.col("month").alias("first_month"), F.collect_list(month).over(onwards).alias("months"))
    pairs = months.select("first_month", F.explode("months").alias("at"))
    upto = Window.partitionBy("first_month").orderBy("at.month")
    sums = {"total_income": "at.income", "operating_cost": "at.cost", "net_profit": "at.profit"}
    return pairs.select(
        "first_month",
        F.col("at.month").alias("last_month"),
        *[F.sum(c).over(upto).alias(name) for name, c in sums.items()],
        F.avg(pct_or_null(F.col("at.cost"), F.col("at.income"))).over(upto).alias("avg_cir"),
    )


def publish_filtered_pages(t: Tables, database: str, location: str) -> DataFrame:
    """Store the figures of all filter choices as ``customer_choices`` and ``period_choices`` in ``database``.

    Both tables are written whole before either replaces its earlier version. Returns the first one
    as stored.
    """
    spark = t.customers.sparkSession
    ensure_database(spark, database, location)
    results = {"customer_choices": figures_by_choice(t), "period_choices": figures_by_period(t.statements)}
    versions = {name: write_version(df.coalesce(1), location, name) for name, df in results.items()}
    for name, version in versions.items():
        point_table(spark, database, name, version)
    return spark.table(f"{database}.customer_choices")
