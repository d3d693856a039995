"""Integrity checks: primary keys, NOT NULL columns and foreign keys of the raw tables.

Parquet enforces none of these, so they are measured as a report with one row per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import FOREIGN_KEYS, PRIMARY_KEYS, RAW_NAMES, TABLE_ORDER, Tables


def _table_rules(df: DataFrame, table: str, name: str) -> DataFrame:
    """Primary-key and NOT NULL violations of one table in a single aggregate.

    The key's distinct count is a two-phase aggregate on the key's hash, evenly spread. The
    per-column checks are generated as SQL text, one expression per column.
    """
    pk = PRIMARY_KEYS[table]
    stats = df.selectExpr(
        "count(1) AS `_rows`",
        f"count(DISTINCT `{pk}`) AS `_keys`",
        *[f"count_if(`{c}` IS NULL) AS `_null_{c}`" for c in df.columns],
    )
    rules = [f"'primary_key', '{pk}', `_rows` - `_keys`"]
    rules += [f"'not_null', '{c}', `_null_{c}`" for c in df.columns]
    return stats.selectExpr(
        f"'{name}' AS table_name",
        f"stack({len(rules)}, {', '.join(rules)}) AS (rule, column_name, violations)",
    ).selectExpr("table_name", "rule", "column_name", "CAST(violations AS BIGINT) AS violations")


def _foreign_key_rule(child: DataFrame, col: str, parent: DataFrame, pcol: str, name: str) -> DataFrame:
    """Rows whose non-null reference matches no parent key exactly.

    Child rows are first counted per referenced key (a partial aggregate, so a hot key costs
    one row per map task), then anti-joined with the distinct parent keys.
    """
    refs = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_ref")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    keys = parent.select(F.col(pcol).alias("_ref")).distinct()
    orphans = refs.join(keys, "_ref", "left_anti")
    return orphans.agg(
        F.lit(name).alias("table_name"),
        F.lit("foreign_key").alias("rule"),
        F.lit(col).alias("column_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"),
    )


def check_integrity(t: Tables, names: dict[str, str] | None = None) -> DataFrame:
    """One row per rule (39 for the six tables): table_name, rule, column_name, violations.

    Rules are reported even with no violations. Foreign keys match exactly (case and blanks
    matter); NULL references are counted only by the NOT NULL rules.
    """
    names = names or RAW_NAMES
    parts = [_table_rules(getattr(t, tb), tb, names[tb]) for tb in TABLE_ORDER]
    parts += [
        _foreign_key_rule(getattr(t, c), cc, getattr(t, p), pc, names[c]) for c, cc, p, pc in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)
