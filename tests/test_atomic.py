"""A replacement that fails part-way leaves the previous table, or the previous set, in place."""

from __future__ import annotations

import pytest
from build import month_rows, tables, unit_fixture
from pyspark.sql import functions as F

from vaultlens.plans.publish import publish_dashboard_tables
from vaultlens.sources.catalog import replace_table


def test_failed_replacement_keeps_old_rows(spark, scratch):
    old = spark.range(10).withColumn("v", F.col("id") * 2)
    replace_table(old, "atomic_db", "numbers", scratch)
    failing = spark.range(1000).withColumn(
        "v", F.when(F.col("id") == 777, F.raise_error(F.lit("stopped mid-write"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception):
        replace_table(failing, "atomic_db", "numbers", scratch)
    back = spark.table("atomic_db.numbers")
    assert back.count() == 10 and back.agg(F.sum("v")).first()[0] == 90
    replace_table(spark.range(3).withColumn("v", F.lit(1)), "atomic_db", "numbers", scratch)
    assert spark.table("atomic_db.numbers").count() == 3


def test_failed_publish_keeps_previous_set(spark, scratch):
    good = unit_fixture(spark)
    before = dict(publish_dashboard_tables(good, "atomic_pub_db", scratch).collect())
    # A made-up malformed month makes one page fail while the set is being written.
    broken = good.with_(statements=tables(spark, statements=month_rows(["2024-01", "2024-1x"])).statements)
    with pytest.raises(Exception):
        publish_dashboard_tables(broken, "atomic_pub_db", scratch).collect()
    after = {name: spark.table(f"atomic_pub_db.{name}").count() for name in before}
    assert after == before
    assert spark.table("atomic_pub_db.monthly_performance").count() == 12
