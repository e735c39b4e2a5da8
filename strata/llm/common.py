"""What the text operators share: word boundaries, written tables and blocks of documents.

A word is a run of characters other than the six ASCII white-space characters.
On text columns that is the pattern ``WORDS``; on UTF-8 bytes it is exactly
``bytes.split()``, which the operators that run in Python use.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import work_path
from strata.sources.store import materialize, write_table

WORDS = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, SPACES), lambda w: w != F.lit(""))


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


@contextmanager
def _files_of_shuffles_go(spark: SparkSession) -> Iterator[None]:
    """Spark drops the shuffle files of a query as soon as it ends."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Its shuffle files go with the end of the write, so a job of several
    written steps needs the disk of its largest step only.
    """
    with _files_of_shuffles_go(df.sparkSession):
        return materialize(df, name)


class Steps:
    """Tables that one job writes on its way, emptied as soon as nothing reads them any more."""

    def __init__(self) -> None:
        self._paths: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """:func:`written`, remembered for :meth:`clear`."""
        path = work_path(df.sparkSession, name)
        with _files_of_shuffles_go(df.sparkSession):
            table = write_table(df, path)
        self._paths.append((table, path))
        return table

    def clear(self, *tables: DataFrame) -> None:
        """Give up the disk of tables that this object wrote; nothing may read them afterwards."""
        for table, path in self._paths:
            if any(table is t for t in tables):
                table.sparkSession.createDataFrame([], table.schema).write.mode("overwrite").parquet(path)
        self._paths = [x for x in self._paths if not any(x[0] is t for t in tables)]


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that tell ids which ``ids(doc_id)`` lacks from those it may hold, without a shuffle of what they are looked up in.

    There are 16 bits an id and 16 MB at most, so few other ids pass, unless there are
    very many; whoever needs none has to join as well.
    """
    size = 1 << min(27, max(12, (16 * ids.count()).bit_length()))
    slot = ids.select((F.xxhash64("doc_id").bitwiseAND(F.lit(size - 1))).alias("slot"))
    words = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def passes(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The rows that an :func:`id_filter` lets pass by the batch's last column, the ``xxhash64`` of their ids; without that column."""
    slot = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64) & np.uint64(len(bits) * 64 - 1)
    held = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return batch.select(batch.schema.names[:-1]).filter(pa.array(held))


def maybe_in(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The rows whose ``doc_id`` is in an :func:`id_filter`, and few others."""
    hashed = docs.withColumn(unused(docs, "id_hash"), F.xxhash64("doc_id"))
    return hashed.mapInArrow(lambda batches: (passes(batch, bits) for batch in batches), docs.schema)


def slices(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts add up to about ``most`` bytes."""
    lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(lengths) // most
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, rows: int) -> DataFrame:
    """``(block, doc_id, text)``: documents dealt by id into blocks of about ``rows`` documents.

    A block is what one Python call works on: its size stays the same however
    many documents there are.  Several steps of one plan that start from these
    rows share a single shuffle of the texts.
    """
    blocks = max(1, -(-docs.count() // rows))
    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    ).repartition(shuffle_partitions(docs.sparkSession), "block")
