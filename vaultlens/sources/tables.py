"""Opening the six raw bank tables with their fixed schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import MONEY_COLUMNS, RAW_NAMES, RAW_SCHEMAS, TABLE_ORDER, Tables

# Source types that are read losslessly (or by plain widening) as each declared type.
_READABLE = {
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.DateType: (T.DateType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
    T.DecimalType: (T.DecimalType,),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds a type that cannot be read as declared."""


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Fails on a missing column or an unreadable type instead of yielding silent NULLs.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in schema.fields:
        src = actual.get(field.name.lower())
        if src is None:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        allowed = _READABLE.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(src.dataType, allowed):
            raise SchemaMismatch(
                f"{table}.{field.name}: {src.dataType.simpleString()} cannot be read as "
                f"{field.dataType.simpleString()}"
            )
        if src.dataType == field.dataType and src.name == field.name:
            out.append(f"`{field.name}`")
        else:
            out.append(f"CAST(`{src.name}` AS {field.dataType.simpleString()}) AS `{field.name}`")
    return df.selectExpr(*out)


def read_table(spark: SparkSession, path: str, table: str, format: str = "parquet") -> DataFrame:
    """One raw table, ``{path}/{file name}.{format}``, conformed to its declared schema."""
    name = RAW_NAMES[table]
    df = spark.read.format(format).load(f"{path.rstrip('/')}/{name}.{format}")
    return conform(df, RAW_SCHEMAS[table], name)


def load_tables(spark: SparkSession, path: str, format: str = "parquet") -> Tables:
    """The six raw tables under ``path``, each opened (and its schema checked) on first use.

    Nothing is cleaned or deduplicated here.
    """
    return Tables(opener=lambda t: read_table(spark, path, t, format))


def tables_from_catalog(
    spark: SparkSession, database: str, names: dict[str, str] | None = None, unique_keys: bool = True
) -> Tables:
    """The six tables from a catalog database (curated names by default), conformed to the raw
    schemas and opened on first use.

    Curated tables hold each key once, so with ``unique_keys`` their key columns are marked
    unique and the reports skip the deduplication shuffle they need on raw exports.
    """
    from ..model import CURATED_NAMES, PRIMARY_KEYS
    from ..operators.cleaning import mark_unique_key

    names = names or CURATED_NAMES

    def open_table(t: str):
        df = spark.table(f"{database}.{names[t]}")
        if t == "transactions" and "recorded_at" not in [c.lower() for c in df.columns]:
            df = df.withColumn("recorded_at", F.lit(None).cast("timestamp"))
        df = conform(df, RAW_SCHEMAS[t], names[t])
        return mark_unique_key(df, PRIMARY_KEYS[t]) if unique_keys else df

    return Tables(opener=open_table)


def table_profile(tables: Tables, names: dict[str, str] | None = None) -> DataFrame:
    """Per table: row count (repeats included) and the sum of its non-null money column.

    Six independent one-row aggregates stacked with a union: each table is scanned once,
    reading only its money column.
    """
    names = names or RAW_NAMES
    rows = []
    for t in TABLE_ORDER:
        df = getattr(tables, t)
        money = MONEY_COLUMNS[t]
        total = F.sum(F.col(money).cast("double")) if money else F.lit(None).cast("double")
        rows.append(
            df.agg(
                F.lit(names[t]).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                total.alias("money_total"),
            )
        )
    return reduce(DataFrame.unionByName, rows)
