"""Small bank tables built in the tests, with the raw schemas."""

from __future__ import annotations

import datetime as dt

from vaultlens.model import RAW_SCHEMAS, Tables


def tables(spark, customers=(), accounts=(), loans=(), transactions=(), branches=(), statements=()) -> Tables:
    def df(name, rows):
        return spark.createDataFrame(list(rows), RAW_SCHEMAS[name])

    return Tables(
        customers=df("customers", customers),
        accounts=df("accounts", accounts),
        loans=df("loans", loans),
        transactions=df("transactions", transactions),
        branches=df("branches", branches),
        statements=df("statements", statements),
    )


def month_rows(months, income=1_000_000.0, expense=400_000.0, fees=200_000.0, cost=500_000.0, profit=300_000.0):
    return [(m, income, expense, fees, cost, profit) for m in months]


def unit_fixture(spark) -> Tables:
    """Twelve identical months of 2024, two deposit accounts and two loans (one defaulted)."""
    return tables(
        spark,
        accounts=[
            ("ACC001", "CUST001", "checking", 100000.0, 0.02),
            ("ACC002", "CUST001", "savings", 200000.0, 0.05),
        ],
        loans=[
            ("LOAN001", "CUST001", "Technology", 500000.0, 0.10, 0),
            ("LOAN002", "CUST002", "Retail", 300000.0, 0.12, 1),
        ],
        statements=month_rows([f"2024-{m:02d}" for m in range(1, 13)]),
    )


D = dt.date
