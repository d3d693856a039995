"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

``reference_sql(name)`` is the shared canonical views followed by the query's own SELECT; it
runs over views named like the raw tables (customers, accounts, loans, bank_transactions,
branches, financial_statements).
"""

from __future__ import annotations

from importlib import resources


def _text(file: str) -> str:
    return resources.files(__package__).joinpath(file).read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = [f.name for f in resources.files(__package__).iterdir() if f.name.endswith(".sql")]
    return sorted(f[: -len(".sql")] for f in files if f != "canonical_views.sql")


def reference_sql(name: str) -> str:
    """The complete reference statement of query ``name``."""
    return _text("canonical_views.sql") + "\n" + _text(f"{name}.sql")
