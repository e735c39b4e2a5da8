"""The standard layout: one parquet dataset per table below a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"
