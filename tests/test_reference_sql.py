"""Every job with reference SQL returns what DuckDB computes from the same Parquet tables."""

from __future__ import annotations

import os

import pytest
from compare import duckdb_result, same_rows

from vaultlens import jobs
from vaultlens.sql import reference_names, reference_sql

ORDERED = {"list_countries", "monthly_statements", "monthly_performance", "financial_performance_page"}
JOB = {"load_tables": "load_tables_profile"}


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, JOB.get(name, name))(spark, path)
    ref = duckdb_result(path, reference_sql(name))
    assert df.columns == list(ref.columns)
    ok, msg = same_rows([tuple(r) for r in df.collect()], ref, ordered=name in ORDERED)
    assert ok, msg
