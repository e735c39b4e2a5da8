"""Most frequent classes of sliding time windows, from one summary an hour.

The summary of an hour is a frequent-items sketch.  It holds a bounded number of classes
whatever passes by, and summaries merge, so 24 of them give a window and a record is
counted once, not once for each window that it lies in.  Counts are never too small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = "hour bigint, summary struct<total:bigint,top:struct<sketch:binary,maxItemsTracked:int,itemDataType:bigint,itemDataTypeDDL:string>>"
WINDOW = "start bigint, top array<struct<less:bigint,clas:bigint>>"


def hourly_summaries(classes: DataFrame, tracked: int = 10_000) -> DataFrame:
    """``hour, summary`` of ``classes(hour, clas)``; with 10,000 classes tracked, counts are at most 0.03% of all records too large."""
    return classes.groupBy("hour").agg(
        F.struct(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k_accumulate(clas, {tracked})").alias("top")).alias("summary")
    )


def windows_of(hour: str, hours: int) -> Column:
    """The starts of the windows that an hour lies in, one a row."""
    return F.explode(F.sequence(F.col(hour) - (hours - 1), F.col(hour))).alias("start")


def frequent_classes(summaries: DataFrame, changed: DataFrame, k: int, share: float, hours: int = 24, tracked: int = 10_000) -> DataFrame:
    """``start, top`` of every window with an hour in ``changed(hour)``: up to ``k`` classes that hold at least ``share`` of its records.

    Fewer than ``2 / share`` classes can reach that share, so that many are read from a
    merged summary before ties are settled in favour of smaller classes.
    """
    touched = changed.select(windows_of("hour", hours)).distinct()
    merged = summaries.select(windows_of("hour", hours), "summary").join(touched, "start", "left_semi").groupBy("start").agg(
        F.sum("summary.total").alias("total"), F.expr(f"approx_top_k_combine(summary.top, {tracked})").alias("top")
    )
    counts = merged.select("start", "total", F.expr(f"approx_top_k_estimate(top, {min(tracked, round(2 / share))})").alias("items"))
    enough = F.filter("items", lambda i: i["count"] >= share * F.col("total"))
    # ascending order of the negative count, then of the class
    best = F.slice(F.array_sort(F.transform(enough, lambda i: F.struct((-i["count"]).alias("less"), i["item"].alias("clas")))), 1, k)
    return counts.select("start", best.alias("top"))
