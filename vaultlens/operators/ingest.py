"""Curating the raw exports: deduplicate, canonicalise, round, validate and quarantine.

Tables are written in dependency order (customers before accounts and loans, accounts before
transactions) and each child is validated against its parent *as written*, read back from the
catalog, so the lineage of a child never re-runs its parent's pipeline. Only the distinct keys
of a child meet its parent. Its rows are then joined with the keys that have no parent: usually
few enough for a broadcast, so that the rows are not shuffled again. If there are many, the rows
of very busy keys (such as a settlement account) are still kept out of a single shuffle task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical
from ..model import (
    ACCOUNT_TYPES,
    COUNTRIES,
    CURATED_NAMES,
    CURATED_SCHEMAS,
    PRIMARY_KEYS,
    RAW_NAMES,
    SECTORS,
    SEGMENTS,
    TRANSACTION_TYPES,
    Tables,
)
from ..sources.catalog import ensure_database, replace_table, stored
from .skew import skew_join

# Category columns and their canonical spellings; values matching none are kept trimmed.
_CATEGORY = {
    ("customers", "country"): COUNTRIES,
    ("customers", "segment"): SEGMENTS,
    ("accounts", "account_type"): ACCOUNT_TYPES,
    ("loans", "sector"): SECTORS,
    ("transactions", "transaction_type"): TRANSACTION_TYPES,
    ("branches", "country"): COUNTRIES,
}

# (child, column) -> (parent, column)
_PARENTS = {
    "accounts": ("customer_id", "customers", "customer_id"),
    "loans": ("customer_id", "customers", "customer_id"),
    "transactions": ("account_id", "accounts", "account_id"),
}

#: So many keys without a parent are broadcast at most: a few megabytes, whatever the input.
MOST_BROADCAST = 100_000

INGEST_ORDER = ("customers", "branches", "statements", "accounts", "loans", "transactions")


def curated_columns(df: DataFrame, table: str, *extra: str) -> DataFrame:
    """Canonical category text and exact types: money to cents, rates to 4 places.

    The columns in ``extra`` are passed on as they are.
    """
    schema = CURATED_SCHEMAS[table]
    cols = []
    for f in schema.fields:
        c: Column = F.col(f.name)
        vocabulary = _CATEGORY.get((table, f.name))
        if vocabulary is not None:
            c = canonical(c, vocabulary)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, *extra)


def _null_reason(df: DataFrame) -> Column:
    """Name of the first NULL column, or NULL when the row is complete."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in df.columns], F.lit(None))


def tag_rows(df: DataFrame, table: str, parent: DataFrame | None) -> DataFrame:
    """Curated rows with ``_reason``: why a row is rejected, or NULL for a row to write."""
    reason = _null_reason(df)
    if parent is not None:
        col, _, pcol = _PARENTS[table]
        keys = df.where(F.col(col).isNotNull()).select(col).distinct()
        unknown = stored(keys.join(parent.select(F.col(pcol).alias(col)), col, "left_anti"), f"unknown-keys-{table}")
        df = skew_join(df, unknown.withColumn("_unknown", F.lit(True)), col, "left", MOST_BROADCAST)
        reason = F.coalesce(reason, F.when(F.col("_unknown"), F.lit(f"unknown {col}")))
    return df.withColumn("_reason", reason).drop("_unknown")


def quarantine_rows(tagged: DataFrame, table: str) -> DataFrame:
    """Rejected rows as (table_name, record_key, reason, record as JSON)."""
    return tagged.where(F.col("_reason").isNotNull()).select(
        F.lit(RAW_NAMES[table]).alias("table_name"),
        F.col(PRIMARY_KEYS[table]).cast("string").alias("record_key"),
        F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[c for c in tagged.columns if c not in ("_reason", "_copies")])).alias("record"),
    )


def ingest_bank_tables(t: Tables, database: str, location: str) -> DataFrame:
    """Curate the six raw tables into ``database`` and quarantine rejected rows.

    A row repeated whole is kept once; a remaining row is quarantined (with a reason) when a
    column is NULL or its customer or account is not among the written parent rows. Returns
    per input table: rows_read, duplicates_dropped, rows_quarantined, rows_written, where
    rows_read = duplicates_dropped + rows_quarantined + rows_written. Each is counted from the
    data, so a lost row shows as a difference. Rerunning replaces the curated tables and the
    quarantine whole.

    Each table is read and deduplicated once, which shuffles its rows once. The distinct rows are
    stored in their curated form in the shared folder, and the parent check, the curated table and
    the quarantine read them from there. Each stored row knows its number of copies, so the rows
    read and the repeats are counted there too.
    """
    spark = t.customers.sparkSession
    ensure_database(spark, database, location)
    rejected, counts = [], []
    for tb in INGEST_ORDER:
        parent = None
        if tb in _PARENTS:
            parent = spark.table(f"{database}.{CURATED_NAMES[_PARENTS[tb][1]]}")
        raw = getattr(t, tb)
        once = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        rows = stored(curated_columns(once, tb, "_copies"), f"distinct-{tb}")
        tagged = tag_rows(rows, tb, parent)
        accepted = tagged.where(F.col("_reason").isNull()).drop("_reason", "_copies")
        replace_table(accepted, database, CURATED_NAMES[tb], location)
        rejected.append(quarantine_rows(tagged, tb))
        counts.append(
            rows.agg(
                F.lit(RAW_NAMES[tb]).alias("table_name"),
                F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"),
                F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicates_dropped"),
                F.lit(spark.table(f"{database}.{CURATED_NAMES[tb]}").count()).alias("rows_written"),
            )
        )
    replace_table(reduce(DataFrame.unionByName, rejected), database, "quarantine", location)
    quarantined = spark.table(f"{database}.quarantine").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_quarantined")
    )
    report = reduce(DataFrame.unionByName, counts).join(quarantined, "table_name", "left")
    return report.fillna({"rows_quarantined": 0}).select(
        "table_name",
        "rows_read",
        "duplicates_dropped",
        "rows_quarantined",
        "rows_written",
    )
