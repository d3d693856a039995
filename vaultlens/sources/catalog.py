"""Sinks: catalog tables with fixed schemas, whole-table replacement and clustered layouts.

A table is replaced by writing a complete new version into a fresh folder and then pointing
the catalog entry at it (``ALTER TABLE ... SET LOCATION``, one metastore update). Readers see
the old version or the new one, never a mix, and a job stopped half-way leaves the old
version in place; rerunning it writes a new version from scratch. Old version folders are
kept for readers still using them; their retention belongs to the storage lifecycle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import CURATED_NAMES, CURATED_SCHEMAS, RAW_NAMES, TABLE_ORDER, Tables
from ..session import shared_dir
from .tables import table_profile


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location.rstrip('/')}/database'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the six bank tables with fixed schemas if absent, and list their columns.

    Each table is a Parquet table in its own folder below ``location``; a table that exists
    (in the catalog, or as a folder left by an earlier session) keeps its rows. Returns one
    row per table and column: table_name, column_name, ordinal (1-based) and data_type.
    """
    ensure_database(spark, database, location)
    rows = []
    for t in TABLE_ORDER:
        name = CURATED_NAMES[t]
        schema = CURATED_SCHEMAS[t]
        folder = f"{location.rstrip('/')}/tables/{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet LOCATION '{folder}'"
        )
        for i, c in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, c.name, i, c.dataType))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")


def write_version(df: DataFrame, location: str, name: str) -> str:
    """Write ``df`` completely into a new version folder of table ``name``; returns the folder."""
    version = f"{location.rstrip('/')}/versions/{name}/v_{uuid.uuid4().hex}"
    df.write.mode("error").format("parquet").save(version)
    return version


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder as Parquet and read it back.

    Later steps read only the columns they need, and Spark knows the size of the result.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, shared_dir(df.sparkSession), name))


def point_table(spark: SparkSession, database: str, name: str, version: str) -> None:
    """Make ``database.name`` read the given version folder (one catalog update)."""
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database)
    table = f"`{database}`.`{name}`"
    exists = spark.catalog.tableExists(f"{database}.{name}")
    if exists and _columns(spark.table(table)) != _columns(spark.read.parquet(version)):
        # A catalog entry keeps its columns when it is moved. For other columns it is made anew;
        # the tables are external, so this touches no data.
        spark.sql(f"DROP TABLE {table}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def content_checksum(df: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for equal rows in any order, repeats counted."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def replace_table(df: DataFrame, database: str, name: str, location: str, check: bool = False) -> str:
    """Replace ``database.name`` whole with ``df``; returns the new version's folder.

    With ``check`` the written version is compared with ``df`` first, and the table keeps its old
    version if they differ.
    """
    version = write_version(df, location, name)
    if check and content_checksum(df) != content_checksum(df.sparkSession.read.schema(df.schema).parquet(version)):
        raise RuntimeError(f"the new version of {database}.{name} differs from its input: {version}")
    point_table(df.sparkSession, database, name, version)
    return version


def write_tables(t: Tables, database: str, location: str, names: dict[str, str] | None = None) -> DataFrame:
    """Replace each of the six tables whole (repeats and NULLs included) and read them back.

    Returns, from the tables as read back, table_name, row_count and money_total per table.
    """
    names = names or RAW_NAMES
    spark = t.customers.sparkSession
    ensure_database(spark, database)
    for tb, df in t.items():
        replace_table(df, database, names[tb], location, check=True)
    back = Tables(**{tb: spark.table(f"{database}.{names[tb]}") for tb in TABLE_ORDER})
    return table_profile(back, names)


# Sort keys that serve each table's usual lookups. Columns with few values come first, so that
# inside each of their values a file holds a narrow range of customers or accounts: a lookup by
# any of the columns skips files. Range partitioning on these keys (ending in the row's own key)
# keeps a huge customer or account from landing in a single file.
CLUSTER_KEYS = {
    "customers": ["country", "segment", "customer_id"],
    "accounts": ["account_type", "customer_id", "account_id"],
    "loans": ["default_flag", "sector", "customer_id", "loan_id"],
    "transactions": ["trunc(transaction_date, 'month')", "account_id", "transaction_date", "transaction_id"],
    "branches": ["country", "branch_id"],
    "statements": ["month"],
}


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Range-partition on the keys (SQL expressions) and sort each file by them, so Parquet
    min/max statistics let lookups skip whole files and row groups."""
    order = [F.expr(k).asc_nulls_first() for k in keys]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_clustered(t: Tables, database: str, location: str, names: dict[str, str] | None = None) -> DataFrame:
    """Write every row of the six tables laid out for their lookup columns, replacing earlier
    output, and report the rows read back per table (table_name, rows_written)."""
    names = names or RAW_NAMES
    spark = t.customers.sparkSession
    ensure_database(spark, database)
    counts = []
    for tb, df in t.items():
        replace_table(clustered(df, CLUSTER_KEYS[tb]), database, names[tb], location)
        back = spark.table(f"{database}.{names[tb]}")
        counts.append(back.agg(F.lit(names[tb]).alias("table_name"), F.count(F.lit(1)).alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
