"""Starting checkpointed queries and reading what they wrote."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Trigger = dict  # keyword arguments of DataStreamWriter.trigger, e.g. {"processingTime": "15 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def start_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch under a checkpoint."""
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.foreachBatch(handler).trigger(**(trigger or AVAILABLE_NOW)).start()


def _attempt() -> str:
    """A token that sorts by creation time, unique per write."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write the output of one batch attempt to its own folder and return the folder.

    Nothing is overwritten: a batch replayed after a failure writes a new
    attempt, and readers keep only the latest attempt of each batch.  An
    attempt that died before its write committed leaves no data files.
    """
    path = f"{folder}/batch_id={batch_id}/attempt={_attempt()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The latest attempt of every batch output in a folder, with ``batch_id``; empty when nothing ran.

    The list of attempts, one row a batch, goes to the rows: dealt by batch, a batch would
    be read by one task.
    """
    try:
        rows = spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    latest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_last_batch(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What the latest batch wrote, for queries that write their whole result with each batch."""
    written = read_batches(spark, folder, schema)
    latest = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(F.broadcast(latest), "batch_id", "left_semi").drop("batch_id")


def finish(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` or ``once`` trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
