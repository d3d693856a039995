"""Reading a Parquet table as a stream, however it is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Spark skips files that are older than the newest one by more than this; no file is too late here.
MAX_FILE_AGE = "36500d"


def read_stream(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Stream the table at ``path``, a single Parquet file or a folder of part files.

    Spark's file stream takes a plain path for a folder. Written as a pattern (here with the
    last character in brackets) the path may name a file too; a path that is a pattern stays. A path where nothing lies is an
    error, which the batch reader raises while it looks up the schema.
    """
    found = spark.read.parquet(path).schema
    path = path.rstrip("/")
    if not set("*?[{") & set(path):
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema or found).options(**{"maxFileAge": MAX_FILE_AGE} | options).parquet(path)
