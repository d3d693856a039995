"""Data model: table schemas, the bundle of bank tables and the report parameters.

Raw tables arrive as exports of the core banking systems: money is a double in USD,
rates are fractions, ids are text. Curated tables (what ``create_tables`` declares and
``ingest_bank_tables`` writes) carry money as ``decimal(18,2)`` and rates as
``decimal(6,4)`` so that sums over them do not depend on partition order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Canonical category spellings used by the bank's reports.
COUNTRIES = ("Brasil", "Argentina", "Chile", "Colômbia", "México", "Peru")
SEGMENTS = ("retail", "corporate")
DEPOSIT_ACCOUNT_TYPES = ("checking", "savings")
ACCOUNT_TYPES = ("checking", "savings", "loan")
SECTORS = (
    "Technology",
    "Manufacturing",
    "Retail",
    "Real Estate",
    "Healthcare",
    "Energy",
    "Financial Services",
    "Agriculture",
)
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer", "fee", "interest")

# Logical table name -> file or catalog name of the raw export.
RAW_NAMES = {
    "customers": "customers",
    "accounts": "accounts",
    "loans": "loans",
    "transactions": "bank_transactions",
    "branches": "branches",
    "statements": "financial_statements",
}


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "decimal(18,2)": T.DecimalType(18, 2),
    "decimal(6,4)": T.DecimalType(6, 4),
}


def _schema(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` with the types of ``_TYPES``."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", spec):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Raw exports, as the analytics jobs receive them.
RAW_SCHEMAS = {
    "customers": _schema("customer_id string, country string, segment string, join_date date"),
    "accounts": _schema(
        "account_id string, customer_id string, account_type string, balance double, interest_rate double"
    ),
    "loans": _schema(
        "loan_id string, customer_id string, sector string, loan_amount double, "
        "interest_rate double, default_flag int"
    ),
    "transactions": _schema(
        "transaction_id string, account_id string, transaction_date date, amount double, "
        "transaction_type string, recorded_at timestamp"
    ),
    "branches": _schema("branch_id string, country string, operating_cost double"),
    "statements": _schema(
        "month string, interest_income double, interest_expense double, fee_income double, "
        "operating_cost double, net_profit double"
    ),
}

# Curated bank tables with fixed, exact types (the catalog layout).
CURATED_NAMES = {
    "customers": "customers",
    "accounts": "accounts",
    "loans": "loans",
    "transactions": "transactions",
    "branches": "branches",
    "statements": "financial_statements",
}

CURATED_SCHEMAS = {
    "customers": _schema("customer_id string, country string, segment string, join_date date"),
    "accounts": _schema(
        "account_id string, customer_id string, account_type string, balance decimal(18,2), "
        "interest_rate decimal(6,4)"
    ),
    "loans": _schema(
        "loan_id string, customer_id string, sector string, loan_amount decimal(18,2), "
        "interest_rate decimal(6,4), default_flag int"
    ),
    "transactions": _schema(
        "transaction_id string, account_id string, transaction_date date, amount decimal(18,2), "
        "transaction_type string"
    ),
    "branches": _schema("branch_id string, country string, operating_cost decimal(18,2)"),
    "statements": _schema(
        "month string, interest_income decimal(18,2), interest_expense decimal(18,2), "
        "fee_income decimal(18,2), operating_cost decimal(18,2), net_profit decimal(18,2)"
    ),
}

# Primary key (first column) and the money column of each table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "accounts": "account_id",
    "loans": "loan_id",
    "transactions": "transaction_id",
    "branches": "branch_id",
    "statements": "month",
}
MONEY_COLUMNS = {
    "customers": None,
    "accounts": "balance",
    "loans": "loan_amount",
    "transactions": "amount",
    "branches": "operating_cost",
    "statements": "net_profit",
}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("transactions", "account_id", "accounts", "account_id"),
)

TABLE_ORDER = ("customers", "accounts", "loans", "transactions", "branches", "statements")


def _table(name: str):
    def get(self) -> DataFrame:
        frame = self._frames.get(name)
        if frame is None:
            if self._opener is None:
                raise AttributeError(f"table {name} was not given")
            frame = self._frames[name] = self._opener(name)
        return frame

    return property(get, doc=f"The {name} table.")


class Tables:
    """The six bank tables as DataFrames, under their logical names.

    Tables can be given directly or opened on first use through ``opener(name)``, so a job
    that reads two tables never opens the other four.
    """

    def __init__(self, customers=None, accounts=None, loans=None, transactions=None, branches=None,
                 statements=None, opener=None):
        given = dict(customers=customers, accounts=accounts, loans=loans, transactions=transactions,
                     branches=branches, statements=statements)
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._opener = opener
        if opener is None and len(self._frames) != len(TABLE_ORDER):
            missing = sorted(set(TABLE_ORDER) - set(self._frames))
            raise TypeError(f"missing tables: {missing}")

    customers = _table("customers")
    accounts = _table("accounts")
    loans = _table("loans")
    transactions = _table("transactions")
    branches = _table("branches")
    statements = _table("statements")

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_ORDER]

    def with_(self, **changes) -> "Tables":
        """A copy with some tables replaced; the others are still opened on first use."""
        frames = {**self._frames, **changes}
        return Tables(**frames, opener=self._opener)


@dataclass(frozen=True)
class Params:
    """Report parameters; the defaults are the bank's published definitions."""

    equity_share: float = 0.15
    trailing_months: int = 12
    risk_medium_from: float = 30.0
    risk_high_from: float = 60.0
    health_excellent_from: float = 70.0
    health_good_from: float = 50.0
    cir_target: float = 60.0
    sector_medium_above: float = 2.0
    sector_high_above: float = 5.0
    npl_slope: float = 10.0
    npl_cap: float = 40.0
    ldr_low: float = 80.0
    ldr_high: float = 100.0
    ldr_slope: float = 0.5
    ldr_cap: float = 20.0
    ldr_chart_ideal: float = 90.0
    default_slope: float = 3.0
    default_cap: float = 30.0
    concentration_cap: float = 10.0


DEFAULT_PARAMS = Params()
