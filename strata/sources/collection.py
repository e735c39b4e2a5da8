"""Document collections from any Spark source.

A collection is whatever ``spark.read.format(fmt)`` can load: a parquet or
JSON dataset, or a search index through its connector.  A native query string
(``query``) is handed to the connector as an option, so the source filters
before Spark sees the documents; predicates written as DataFrame filters are
pushed down by Catalyst wherever the source supports it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_collection(
    spark: SparkSession,
    resource: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    query: str | None = None,
    query_option: str = "query",
) -> DataFrame:
    """Load a collection; ``query`` goes to the connector under ``query_option``."""
    opts = dict(options or {})
    if query is not None:
        opts[query_option] = query
    return spark.read.format(fmt).options(**opts).load(resource)


def write_collection(
    df: DataFrame, resource: str, fmt: str = "parquet", mode: str = "append", options: dict[str, str] | None = None
) -> None:
    """Append (or otherwise write) documents to a collection through any Spark sink."""
    df.write.format(fmt).mode(mode).options(**(options or {})).save(resource)


def copy_new(df: DataFrame, resource: str, key: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Append the documents whose ``key`` the collection lacks; returns it read back with the schema of ``df``."""
    reader = df.sparkSession.read.format(fmt).schema(df.schema).options(**(options or {}))
    try:
        df = df.join(reader.load(resource).select(key), key, "left_anti")
    except AnalysisException:  # nothing was written yet
        pass
    write_collection(df, resource, fmt, options=options)
    return reader.load(resource)
