"""Jobs as a scheduler runs them: filters, stored side tables and the SQL example."""

from __future__ import annotations

import os

from build import unit_fixture

from vaultlens import jobs
from vaultlens.model import RAW_NAMES
from vaultlens.sources.catalog import replace_table


def _folder(spark, scratch, **changed) -> str:
    t = unit_fixture(spark)
    for name, df in t.items():
        changed.get(name, df).write.parquet(os.path.join(scratch, "bank", f"{RAW_NAMES[name]}.parquet"))
    return os.path.join(scratch, "bank")


def test_pages_store_their_side_tables(spark, scratch):
    root = _folder(spark, scratch)
    assert jobs.financial_performance_page(spark, root, start="2024-02-01", end="2024-04-30").count() == 3
    assert spark.table("vaultlens_pages.financial_performance_period_summary").count() == 1
    jobs.risk_page(spark, root)
    exposure = {r["sector"] for r in spark.table("vaultlens_pages.risk_sector_report").collect()}
    assert exposure == {"Technology", "Retail"}


def test_sql_example_counts_a_repeated_customer_once(spark, scratch):
    t = unit_fixture(spark)
    row = ("CUST001", " peru ", "Corporate", None)
    root = _folder(spark, scratch, customers=spark.createDataFrame([row, row], t.customers.schema))
    got = [tuple(r) for r in jobs.run_sql(spark, root).collect()]
    assert got == [("Peru", 1, 2, 300000.0, 1, 500000.0)]


def test_replacing_a_table_by_other_columns(spark, scratch):
    replace_table(spark.range(3).toDF("a"), "columns_db", "changed", scratch, check=True)
    replace_table(spark.range(2).selectExpr("id AS b", "id + 1 AS c"), "columns_db", "changed", scratch, check=True)
    assert sorted(map(tuple, spark.table("columns_db.changed").collect())) == [(0, 1), (1, 2)]
