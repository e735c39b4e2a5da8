"""Click-count conversion model: histograms, Bayes' rule and nearest-count scoring.

Input is one row per session with ``total`` (hit count) and ``flowstatus``;
converted means status 2.  All tables here shrink to one row per distinct click
count right after the first aggregation, so the later steps work on a few
thousand rows at most, whatever the number of sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def converted_flag(status: DataFrame) -> DataFrame:
    return status.withColumn("converted", (F.col("flowstatus") == 2).cast("int"))


def click_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per (click count, converted)."""
    return (
        converted_flag(sessions)
        .groupBy("total", "converted")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def conversion_counts(sessions: DataFrame) -> DataFrame:
    """Sessions per converted flag."""
    return converted_flag(sessions).groupBy("converted").agg(F.count(F.lit(1)).alias("sessions"))


def click_counts(sessions: DataFrame) -> DataFrame:
    """Per click count: all sessions and the converted ones (``n``, ``n1``)."""
    return sessions.groupBy("total").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("flowstatus") == 2).alias("converted"),
    )


def conversion_model(sessions: DataFrame) -> DataFrame:
    """P(converted | clicks) = P(c | conv) P(conv) / P(c), which reduces to n1 / n."""
    c = click_counts(sessions)
    return c.select("total", (F.col("converted") / F.col("sessions")).cast("double").alias("probability"))


def conversion_report(sessions: DataFrame) -> DataFrame:
    """Per click count: sessions, converted sessions and the model probability."""
    c = click_counts(sessions)
    return c.select(
        "total", "sessions", "converted", (F.col("converted") / F.col("sessions")).cast("double").alias("probability")
    )


def conversion_model_reciprocal(sessions: DataFrame) -> DataFrame:
    """The literal variant: n0*N0 / (n0*N0 + n1*N1) for counts with n1 > 0.

    NULL where a class is empty at that count or overall.  Class totals come
    from a window over the per-count table, which holds one row per distinct
    click count.
    """
    c = click_counts(sessions).select(
        "total", F.col("converted").alias("n1"), (F.col("sessions") - F.col("converted")).alias("n0")
    )
    everything = Window.partitionBy()
    c = c.select("*", F.sum("n1").over(everything).alias("all1"), F.sum("n0").over(everything).alias("all0"))
    a = F.col("n0").cast("double") * F.col("all0")
    b = F.col("n1").cast("double") * F.col("all1")
    return c.where(F.col("n1") > 0).select(
        "total",
        F.when((F.col("n0") == 0) | (F.col("all0") == 0) | (F.col("all1") == 0), F.lit(None))
        .otherwise(a / (a + b))
        .cast("double")
        .alias("probability"),
    )


def score_clicks(model: DataFrame, clicks: DataFrame, col: str = "clicks") -> DataFrame:
    """Attach the probability of the nearest trained click count (ties to the smaller).

    The distinct click values of the input and the trained counts are merged
    into one ordered list; the nearest count below and above each value come
    from two running windows (an as-of lookup in both directions).  Both
    sides hold one row per distinct count, and the result is joined back to
    every input row.
    """
    values = clicks.select(F.col(col).cast("bigint").alias("v")).distinct()
    probes = values.select("v", F.lit(None).cast("bigint").alias("m"), F.lit(None).cast("double").alias("p"))
    trained = model.select(F.col("total").alias("v"), F.col("total").alias("m"), F.col("probability").alias("p"))
    merged = probes.unionByName(trained)
    # Trained rows sort before probes of the same value, so "below" includes an exact match.
    order = [F.col("v"), F.col("m").isNull()]
    below = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    above = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    trained_point = F.when(F.col("m").isNotNull(), F.struct("m", "p"))
    lo = F.last(trained_point, ignorenulls=True).over(below)
    hi = F.first(trained_point, ignorenulls=True).over(above)
    near = (
        merged.select("v", "m", lo.alias("lo"), hi.alias("hi")).where(F.col("m").isNull())
    )
    # lo / hi are NULL only when no trained count exists on that side
    lo_m, hi_m = F.col("lo.m"), F.col("hi.m")
    pick_lo = hi_m.isNull() | (lo_m.isNotNull() & ((F.col("v") - lo_m) <= (hi_m - F.col("v"))))
    near = near.select(
        F.col("v"),
        F.when(pick_lo, lo_m).otherwise(hi_m).alias("nearest_total"),
        F.when(pick_lo, F.col("lo.p")).otherwise(F.col("hi.p")).alias("probability"),
    ).dropDuplicates(["v"])
    return clicks.join(near, clicks[col].cast("bigint") == near.v, "left").drop("v")
