"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words.  Whole copies that the target holds
in full are certain; the rest is sampled without replacement: each document
draws a fixed random number, its odds are divided by the document's inclusion
odds, and documents are taken in that order until the words of the source are
used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.common import WORDS, text_or_empty, unused, written
from strata.sources.tables import read_table

#: Slices of the sampling order of a source; only the slice that holds the cut is sorted.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target words per source: ``(source, source_size, target)``.

    ``sizes`` has a row ``(source, size)`` per document.  Sources in code-point
    order, null last, take ``weights`` in turn and share ``share`` times all
    words.  No target exceeds ``most`` times its source; what is cut off is
    shared by the other sources by weight.  Ordering the sources by the share at
    which they fill up makes that a running sum.  One row per source is left
    when the windows run.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = by_source.select(
        "source",
        "source_size",
        (most * F.col("source_size")).alias("cap"),
        F.get(cycle, ((F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)).cast("int")).alias("weight"),
        (share * F.sum("source_size").over(W.partitionBy())).alias("budget"),
    )
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        order.rowsBetween(0, W.unboundedFollowing)
    )
    # the share per weight once the sources before this one are full; it is final at the first that doesn't fill up
    filled = weighed.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    final = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(W.partitionBy())
    return filled.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", final["level"] * F.col("weight"))).alias("target"),
    )


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["of"])


def cuts(ranked: DataFrame) -> DataFrame:
    """The slice in which each source reaches the words it has ``left`` to sample, and the words before it: ``(of, cut, before)``.

    A source with nothing left has no cut, as none of its rows need sorting.
    """
    slices = ranked.where("left > 0").groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    up_to = F.sum("words").over(W.partitionBy("source").orderBy("slice"))
    return (
        slices.withColumn("before", up_to - F.col("words"))
        .where(F.col("before") + F.col("words") > F.col("left"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.min(F.struct("slice", "before")).alias("cut"))
        .select("of", F.col("cut.slice").alias("cut"), "cut.before")
    )


def mix(sized: DataFrame, targets: DataFrame, odds: Column | None = None, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to every row of ``sized``.

    ``sized`` has ``doc_id``, ``source`` and ``size`` (words); ``odds`` is a
    document's multiple of its source's inclusion odds (default 1; 0: only taken
    when nothing else is left).  The draw depends on ``doc_id``, ``size`` and
    ``seed`` alone, so reruns agree.  After the cut, the untaken document whose
    size fits the remaining gap best is added if that brings the source nearer
    to its target.  Documents without words are never sampled.  Rows that are
    equal in everything are interchangeable.
    """
    odds = F.lit(1.0) if odds is None else F.coalesce(odds.cast("double"), F.lit(0.0))
    goals = targets.select(F.col("source").alias("of"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    part = F.col("rate") - F.col("whole")
    inclusion = odds * part / (1 - part)
    ranked = (
        sized.withColumn("row", F.monotonically_increasing_id())
        .join(goals, sized["source"].eqNullSafe(goals["of"]), "left")
        .drop("of")
        .withColumn("rate", rate)
        .withColumn("whole", F.floor("rate").cast("double"))
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
        # q / (1 + q) keeps the order of the ratio q of odds and lies in 0..1
        .withColumn("rank", F.when((part > 0) & (odds > 0), draw / (draw + (1 - draw) * inclusion)).otherwise(F.lit(1.0)))
        .withColumn("slice", F.least(F.floor(F.col("rank") * SLICES), F.lit(SLICES - 1)).cast("int"))
    )
    ranked = written(ranked, "mix_order")

    cut = cuts(ranked)
    placed = ranked.join(cut, _same_source(ranked, cut), "left").drop("of")
    sliced = placed.where("slice = cut").withColumn(
        "sum", F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("rank", "doc_id", "size", "row").rowsBetween(W.unboundedPreceding, 0))
    )
    kept = written(
        placed.where("cut is null or slice <> cut")
        .withColumn("taken", F.col("cut").isNull() | (F.col("slice") < F.col("cut")))
        .unionByName(sliced.withColumn("taken", F.col("sum") <= F.col("left")).drop("sum"))
        .withColumn("taken", F.col("taken") & (F.col("left") > 0) & (F.col("size") > 0)),
        "mix_taken",
    )

    gaps = kept.groupBy(F.col("source").alias("of")).agg(
        (F.first("left") - F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))).alias("gap")
    )
    rest = kept.where("not taken and size > 0")
    fitting = rest.join(gaps, _same_source(rest, gaps)).where(F.abs(F.col("size") - F.col("gap")) < F.col("gap"))
    last = fitting.groupBy("of").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "rank", "row")).alias("last")).select(F.col("last.row").alias("row"), F.lit(True).alias("last"))
    copies = (F.col("whole") + (F.col("taken") | F.coalesce("last", F.lit(False))).cast("int")).cast("int")
    return kept.join(last, "row", "left").withColumn("copies", copies).select(*sized.columns, "source_size", "target", "copies")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Every document with its size in words and the copies the mix takes.

    Fragments of under 100 words have inclusion odds in proportion to their
    length.  A null text has size 0.  Other columns of ``docs`` are left out.
    """
    sized = written(
        docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORDS)).cast("long").alias("size")), "mix_sizes"
    )
    return mix(sized, source_targets(sized, weights, share, most), F.least(F.col("size"), F.lit(100)) / 100.0)


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with every document as often as the mix takes it; rows of equal id are taken alike."""
    of, n = unused(docs, "taken_id"), unused(docs, "copies")
    copies = mix_documents(docs).groupBy(F.col("doc_id").alias(of)).agg(F.max("copies").alias(n)).where(F.col(n) > 0)
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(copies[of]))
    return taken.withColumn(of, F.explode(F.sequence(F.lit(1), F.col(n)))).select(*[docs[c] for c in docs.columns])


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, at 150% of all words."""
    mixed = mix_documents(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
