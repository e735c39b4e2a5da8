"""Broker records as a stream: ``topic, kpartition, offset, key, value, ts``.

``format="kafka"`` subscribes to a broker (topic list or pattern) and renames
Kafka's ``partition``/``timestamp`` columns; any file format reads a landing
folder of record files instead.  Either way the result is a streaming
DataFrame whose progress is tracked by the query's checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic string, kpartition int, offset bigint, key string, value binary, ts timestamp"


def topic_stream(
    spark: SparkSession,
    location: str,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of records from ``topics`` (exact names) or topics matching ``pattern`` (whole name).

    For files, ``location`` is a folder of record files or one file; a single
    file is read through its folder with a file-name filter.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
        if pattern is not None:
            reader = reader.option("subscribePattern", pattern)
        else:
            reader = reader.option("subscribe", ",".join(topics or []))
        raw = reader.options(**options).load()
        return raw.select(
            "topic", F.col("partition").alias("kpartition"), "offset",
            F.col("key").cast("string").alias("key"), "value", F.col("timestamp").alias("ts"),
        )
    reader = spark.readStream.schema(TOPIC_SCHEMA).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = location.rstrip("/")
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.load(path)
    if pattern is not None:
        return df.where(F.regexp_like(F.col("topic"), F.lit(f"^(?:{pattern})$")))
    if topics is not None:
        return df.where(F.col("topic").isin(list(topics)))
    return df


def start_topic_sink(
    records: DataFrame,
    location: str,
    checkpoint: str,
    topic: str | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    options: dict[str, str] | None = None,
):
    """Write a stream of ``key``/``value`` records to a topic (Kafka) or a landing folder.

    The checkpoint makes the write resume after a stop without duplicates
    (the file sink commits each batch once; Kafka gets at-least-once delivery
    keyed by ``key``, as the Kafka sink guarantees).
    """
    w = records.writeStream.option("checkpointLocation", checkpoint).options(**(options or {}))
    w = w.trigger(**(trigger or {"availableNow": True}))
    if fmt == "kafka":
        return w.format("kafka").option("kafka.bootstrap.servers", location).option("topic", topic).start()
    return w.format(fmt).start(location)
