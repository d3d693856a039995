"""Sinks: fixed-schema tables, whole-table replacement and clustered layouts round-trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vaultlens.model import RAW_NAMES
from vaultlens.sources import catalog
from vaultlens.sources.tables import SchemaMismatch, conform, load_tables, table_profile


def test_create_tables_is_idempotent(spark, scratch):
    first = catalog.create_tables(spark, "sink_test_db", scratch).collect()
    spark.sql("INSERT INTO sink_test_db.branches VALUES ('BR1', 'Peru', 1.00)")
    second = catalog.create_tables(spark, "sink_test_db", scratch).collect()
    assert first == second and len(first) == 29
    assert spark.table("sink_test_db.branches").count() == 1
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in first}
    assert types[("loans", "loan_amount")] == "decimal(18,2)" and types[("loans", "default_flag")] == "int"


@pytest.fixture(scope="module")
def small(spark):
    return load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def test_write_tables_round_trip(spark, small, scratch):
    out = catalog.write_tables(small, "sink_copy_db", scratch)
    again = catalog.write_tables(small, "sink_copy_db", scratch)
    assert sorted(out.collect()) == sorted(table_profile(small).collect()) == sorted(again.collect())
    for t, df in small.items():
        back = spark.table(f"sink_copy_db.{RAW_NAMES[t]}").select(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_write_clustered_round_trip(spark, small, scratch):
    out = {r["table_name"]: r["rows_written"] for r in catalog.write_clustered(small, "sink_clu_db", scratch).collect()}
    for t, df in small.items():
        assert out[RAW_NAMES[t]] == df.count()
        back = spark.table(f"sink_clu_db.{RAW_NAMES[t]}").select(*df.columns)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_clustered_files_can_be_skipped_by_every_lookup(spark):
    rows = spark.range(6000).selectExpr(
        "concat('C', lpad(id % 997, 4, '0')) AS customer_id",
        "concat('A', lpad(id % 997, 4, '0')) AS account_id",
        "if(id % 2 = 0, 'checking', 'savings') AS account_type",
        "if(id % 3 = 0, 'Retail', 'Energy') AS sector",
        "cast(id % 5 = 0 AS int) AS default_flag",
        "date_add(date'2024-01-01', cast(id % 90 AS int)) AS transaction_date",
        "id AS loan_id",
        "id AS transaction_id",
    )
    lookups = {
        "accounts": {"customer_id": "'C0500'", "account_type": "'savings'"},
        "loans": {"customer_id": "'C0500'", "sector": "'Energy'", "default_flag": "1"},
        "transactions": {"account_id": "'A0500'", "transaction_date": "date'2024-02-10'"},
    }
    changed = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        for table, values in lookups.items():
            files = catalog.clustered(rows, catalog.CLUSTER_KEYS[table]).groupBy(F.spark_partition_id())
            for column, value in values.items():
                spans = files.agg(F.min(column).alias("low"), F.max(column).alias("high"))
                read = spans.where(f"{value} BETWEEN low AND high").count()
                assert 0 < read <= 0.75 * spans.count(), (table, column, read)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_missing_or_mistyped_column_fails(spark):
    from vaultlens.model import RAW_SCHEMAS

    wrong = spark.createDataFrame([("B1", "Peru", "lots")], "branch_id string, country string, operating_cost string")
    with pytest.raises(SchemaMismatch):
        conform(wrong, RAW_SCHEMAS["branches"], "branches")
    with pytest.raises(SchemaMismatch):
        conform(wrong.drop("country"), RAW_SCHEMAS["branches"], "branches")
    ok = conform(wrong.withColumn("operating_cost", F.lit(1).cast("int")), RAW_SCHEMAS["branches"], "branches")
    assert dict(ok.dtypes)["operating_cost"] == "double"


def test_run_sql_with_parameters(spark, small):
    from vaultlens.sources.sql import run_sql

    got = run_sql(small, "SELECT count(*) AS n FROM loans WHERE default_flag = ? AND loan_amount > ?", [1, 0.0])
    assert got.first()["n"] == small.loans.where("default_flag = 1 AND loan_amount > 0").count()
    empty = run_sql(small, "SELECT * FROM branches WHERE country = ?", ["nowhere"])
    assert empty.count() == 0
