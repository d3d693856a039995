"""Create and fill the six bank tables with a generated data set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import CURATED_NAMES, CURATED_SCHEMAS, TABLE_ORDER
from ..sources.catalog import create_tables, replace_table
from .synthetic import generate_dataset


def initialize_bank_database(
    spark: SparkSession, database: str, location: str, scale: float = 1.0, seed: int = 42
) -> DataFrame:
    """Generate a bank of ``scale`` (5000 x scale customers, 50000 x scale transactions), create
    the six tables if missing and replace each whole in dependency order.

    Each table is written, then read back from the catalog for its children, so a child's
    plan starts from stored rows instead of regenerating its parents. Returns table_name
    and row_count per table, counted from the stored tables.
    """
    create_tables(spark, database, location)
    t = generate_dataset(spark, scale, seed)
    stored: dict[str, DataFrame] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        schema = CURATED_SCHEMAS[name]
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        replace_table(typed, database, CURATED_NAMES[name], location)
        stored[name] = spark.table(f"{database}.{CURATED_NAMES[name]}")
        return stored[name]

    from .synthetic import (
        generate_accounts,
        generate_branches,
        generate_loans,
        generate_statements,
        generate_transactions,
    )

    customers = store("customers", t.customers)
    accounts = store("accounts", generate_accounts(customers, seed))
    store("loans", generate_loans(customers, seed))
    store("transactions", generate_transactions(accounts, max(1, int(round(50000 * scale))), seed))
    store("branches", generate_branches(spark, seed))
    store("statements", generate_statements(spark, seed))
    counts = [
        stored[name].agg(F.lit(CURATED_NAMES[name]).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in TABLE_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)
