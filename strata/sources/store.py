"""Tables that jobs write: collections, quarantines and model tables.

A written table is a parquet folder.  Appends are idempotent on a key: rows
whose key is already present are left out, so loading the same input twice
does not duplicate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with a declared schema unless it exists."""
    if not _exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table the job owns (a fresh folder of this run) and return it read back.

    Reading it back also cuts the lineage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and return it read back.

    Cuts the lineage of data that several later steps read (each of them
    would otherwise recompute it), and pins values that must not change
    between those reads.
    """
    from strata.context import work_path

    return write_table(df, work_path(df.sparkSession, name))


def append_new(df: DataFrame, path: str, key: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Append rows whose key is not yet in the table; returns the whole table."""
    spark = df.sparkSession
    schema = schema or df.schema
    create_table(spark, path, schema)
    existing = spark.read.schema(schema).parquet(path).select(*key)
    fresh = df.to(schema).join(existing, list(key), "left_anti")
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
