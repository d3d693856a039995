"""Deduplicated, canonical views of the raw tables that every report starts from.

The raw exports repeat some rows whole. Where a table promises that rows sharing a key are
copies, deduplicating on that key alone is enough and shuffles only by the key's hash, which
spreads evenly even when one customer or account is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    canonical_country,
    canonical_sector,
    canonical_segment,
    folded,
    is_deposit_type,
    canonical_account_type,
)


UNIQUE_KEY = "vaultlens.unique_key"

#: Transactions that one task deduplicates in memory. A longer feed gets more tasks, not larger ones.
ROWS_PER_TASK = 1_000_000


def has_unique_key(df: DataFrame, key: str) -> bool:
    """Whether the key column is marked as unique (curated tables carry the mark)."""
    return bool(df.schema[key].metadata.get(UNIQUE_KEY, False))


def mark_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Mark ``key`` as holding no repeats, so deduplication of this frame is skipped."""
    return df.withMetadata(key, {**df.schema[key].metadata, UNIQUE_KEY: True})


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer_id (repeated rows are copies).

    Deduplicated on the key alone: the result comes out clustered and sorted by customer_id,
    which is what the joins to per-customer account and loan positions need next.
    """
    if has_unique_key(customers, "customer_id"):
        return customers
    return customers.dropDuplicates(["customer_id"])


def distinct_rows(df: DataFrame, key: str, columns=None) -> DataFrame:
    """One row per ``key``, keeping only ``columns`` (all when omitted).

    Rows sharing a key are copies, so the distinct (key, columns) rows are exactly the
    deduplicated rows. Deduplicating on those columns alone keeps the Parquet scan pruned to
    what the caller needs and runs as a hash aggregate with no sort. A frame whose key is
    marked unique (a curated table) is only projected: no shuffle at all.
    """
    cols = [key] + [c for c in (columns or df.columns) if c != key]
    if has_unique_key(df, key):
        return df.select(*cols)
    return df.select(*cols).distinct()


def distinct_loans(loans: DataFrame, columns=None) -> DataFrame:
    """One row per loan_id (repeated rows are copies)."""
    return distinct_rows(loans, "loan_id", columns)


def distinct_statements(statements: DataFrame) -> DataFrame:
    """One row per month (a month exported twice is two identical rows)."""
    return distinct_rows(statements, "month")


def distinct_transactions(transactions: DataFrame, columns=None, dealt_by=None) -> DataFrame:
    """One row per transaction_id (replays are identical rows).

    The rows are counted first: a task holds its share of them in memory, so a long feed is dealt
    over as many tasks as it needs, whatever number of shuffle partitions the session has.

    Replays agree in every column, so the rows can also be dealt by ``dealt_by``, some of
    ``columns``. A grouping or join by these needs no further shuffle then. It runs in the same tasks
    and holds rows too, so each task gets half as many. All rows that agree in these columns meet in
    one task: an account alone will not do, as one can hold a large share of the feed.
    """
    if not has_unique_key(transactions, "transaction_id"):
        tasks = transactions.count() // (ROWS_PER_TASK // 2 if dealt_by else ROWS_PER_TASK) + 1
        if tasks > 1:
            needed = dict.fromkeys(["transaction_id", *(columns or transactions.columns)])
            transactions = transactions.select(*needed).repartition(tasks, *(dealt_by or ["transaction_id"]))
    return distinct_rows(transactions, "transaction_id", columns)


def _same_text(c, value: str):
    """Row value equals ``value`` ignoring case, blanks and Unicode composition."""
    row, given = (F.collate(folded(canonical_country(x)), "UNICODE_CI") for x in (F.col(c), F.lit(value)))
    return row == given


def filter_customers(customers: DataFrame, country: str | None = None, segment: str | None = None) -> DataFrame:
    """Customers matching an optional country and an optional segment (both when both are given).

    Matching ignores case, outer and repeated blanks and Unicode composition. The output has
    one row per customer_id, country in canonical spelling, segment in lower case. A NULL
    country or segment never matches a given value but passes when that condition is absent.
    The condition is applied before deduplication so the shuffle carries only kept rows.
    """
    df = customers
    if country is not None:
        df = df.where(F.coalesce(_same_text("country", country), F.lit(False)))
    if segment is not None:
        df = df.where(F.coalesce(folded(canonical_segment("segment")) == folded(F.lit(segment)), F.lit(False)))
    df = df.select(
        "customer_id",
        canonical_country("country").alias("country"),
        canonical_segment("segment").alias("segment"),
        "join_date",
    )
    return distinct_customers(df)


def deposit_accounts(accounts: DataFrame) -> DataFrame:
    """Checking and savings accounts, type in lower case; negative and NULL balances stay in.

    A pure filter: it runs inside the scan stage, with no shuffle.
    """
    return accounts.where(is_deposit_type("account_type")).select(
        "account_id",
        "customer_id",
        canonical_account_type("account_type").alias("account_type"),
        "balance",
        "interest_rate",
    )


def canonical_loans(loans: DataFrame) -> DataFrame:
    """Distinct loans with the sector in its canonical spelling."""
    return distinct_loans(loans).withColumn("sector", canonical_sector("sector"))
