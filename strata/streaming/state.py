"""Running counts and sketches kept across micro-batches.

Two kinds of state are used:

* Spark's own state store, through streaming aggregations in update mode
  (exact counts per value, the HyperLogLog union).  Each batch writes the
  rows it changed; the current value of a key is its row from the latest batch.
* Tables for state that a batch must read back while it runs: snapshots of the
  Count-Min sketch, whose size is fixed, and running counts, of which a batch
  writes those it changed.  Batch ``b`` reads what batches before ``b`` wrote, so a
  replay of ``b`` finds the same state and writes the same.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.streaming.runner import read_batches, write_batch


def latest_by_key(batches: DataFrame, key: str | list[str], value: str) -> DataFrame:
    """Current value per key from per-batch update rows."""
    return batches.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


class Snapshots:
    """Per-batch snapshots of a small table below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema
        self._last: tuple[int, str] | None = None

    def before(self, batch_id: int) -> DataFrame | None:
        """The latest snapshot written by a batch before ``batch_id``, if any."""
        if self._last is not None and self._last[0] < batch_id:
            return self.spark.read.schema(self.schema).parquet(self._last[1])
        snaps = read_batches(self.spark, self.folder, self.schema).where(F.col("batch_id") < batch_id)
        ids = snaps.agg(F.max("batch_id").alias("b")).collect()
        b = ids[0]["b"] if ids else None
        if b is None:
            # no earlier batch wrote a non-empty snapshot
            return None
        return snaps.where(F.col("batch_id") == b).drop("batch_id")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        path = write_batch(df, self.folder, batch_id)
        self._last = (batch_id, path)
        return self.spark.read.schema(self.schema).parquet(path)


class RunningCounts:
    """Counts per value since the stream began, below ``folder``.

    A batch writes only the counts it changes.  Every ``compact`` batches all counts
    are written together, so that a batch reads few files.
    """

    SCHEMA = "valu string, count bigint"

    def __init__(self, spark: SparkSession, folder: str, compact: int = 50):
        self.spark, self.folder, self.compact = spark, folder, compact

    def before(self, batch_id: int) -> DataFrame:
        full = read_batches(self.spark, f"{self.folder}/full", self.SCHEMA).where(F.col("batch_id") < batch_id)
        start = full.agg(F.max("batch_id")).first()[0]
        start = -1 if start is None else start
        changed = read_batches(self.spark, f"{self.folder}/changed", self.SCHEMA)
        changed = changed.where((F.col("batch_id") < batch_id) & (F.col("batch_id") > start))
        return latest_by_key(full.where(F.col("batch_id") == start).unionByName(changed), "valu", "count")

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's counts and return the new totals of its values."""
        before = self.before(batch_id).withColumnRenamed("count", "known")
        totals = counts.join(before, "valu", "left").select("valu", (F.col("count") + F.coalesce("known", F.lit(0))).alias("count"))
        path = write_batch(totals, f"{self.folder}/changed", batch_id)
        if (batch_id + 1) % self.compact == 0:
            write_batch(self.before(batch_id + 1), f"{self.folder}/full", batch_id)
        return self.spark.read.schema(self.SCHEMA).parquet(path)


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(width, depth) = (ceil(e / eps), ceil(ln(1 / delta)))."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def count_min_cells(classes: DataFrame, width: int, depth: int, seed: int = 1) -> DataFrame:
    """Sketch ``row, col, count`` of ``classes(clas, count)``; the cell (-1, 0) holds the total."""
    rows = F.explode(F.sequence(F.lit(-1), F.lit(depth - 1))).alias("row")
    e = classes.select("clas", "count", rows)
    col = F.when(F.col("row") < 0, F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.lit(seed), F.col("row"), F.col("clas")), F.lit(width)).cast("int")
    )
    return e.groupBy(F.col("row").cast("int").alias("row"), col.alias("col")).agg(F.sum("count").alias("count"))


def count_min_estimates(sketch: DataFrame, classes: DataFrame, width: int, depth: int, seed: int = 1) -> DataFrame:
    """``clas, estimate`` = minimum over hash rows of the class's cells.

    The sketch holds at most ``width * depth + 1`` rows whatever the stream
    size, so it is broadcast to the class list.
    """
    probes = classes.select("clas", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")).select(
        "clas", F.col("row").cast("int").alias("row"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("row"), F.col("clas")), F.lit(width)).cast("int").alias("col"),
    )
    cells = F.broadcast(sketch.where(F.col("row") >= 0).select("row", "col", "count"))
    return (
        probes.join(cells, ["row", "col"], "left")
        .groupBy("clas")
        .agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("estimate"))
    )
