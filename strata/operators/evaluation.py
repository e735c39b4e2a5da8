"""How well recommendations foresee what users rate later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import materialize


def popularity_ranks(ratings: DataFrame) -> DataFrame:
    """``item, place``: items by number of users, most first, from 1; ties to the smaller item.

    Items are sorted over all tasks.  An item's place is its place within its part of the
    order plus the sizes of the parts before, so no task has to see all items.
    """
    users = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    ordered = materialize(users.orderBy(F.col("users").desc(), "item").select("item", F.monotonically_increasing_id().alias("id")), "popularity")
    parts = ordered.groupBy(F.shiftright("id", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return ordered.join(before, F.shiftright("id", 33) == F.col("part")).select("item", (F.col("before") + within + 1).alias("place"))


def popular_hits(ratings: DataFrame, held_out: DataFrame) -> DataFrame:
    """``user, item, rank``: the rank of each held-out pair in the user's list of popular items they haven't rated.

    Lists are never made: an item's rank is its place among all items less the number of
    items before it that the user has rated.
    """
    rated = ratings.join(held_out.select("user").distinct(), "user", "left_semi").select("user", "item", F.lit(1).alias("rated"))
    both = rated.unionByName(held_out.select("user", "item", F.lit(0).alias("rated"))).join(popularity_ranks(ratings), "item")
    so_far = Window.partitionBy("user").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("rank", F.col("place") - F.sum("rated").over(so_far)).where("rated = 0").select("user", "item", "rank")


def list_quality(ratings: DataFrame, held_out: DataFrame, listed: DataFrame, k: int = 10) -> DataFrame:
    """``k, users, hits, popular_hits, precision, recall`` of lists cut after 1 to ``k`` items.

    ``ratings`` and ``held_out`` have one row per user and item and share none; ``listed``
    holds ``user, rank, item``.  Users without ratings or without held-out pairs take no part.
    """
    held_out = materialize(held_out.join(ratings.select("user").distinct(), "user", "left_semi").select("user", "item"), "held_out")
    users, pairs = held_out.agg(F.countDistinct("user"), F.count(F.lit(1))).first()
    taking_part = listed.join(held_out.select("user").distinct(), "user", "left_semi")
    found = taking_part.join(held_out.withColumn("hit", F.lit(1)), ["user", "item"], "left").select(
        F.col("rank").cast("long").alias("rank"), F.lit(1).alias("listed"), F.coalesce("hit", F.lit(0)).alias("hit"), F.lit(0).alias("popular")
    )
    popular = popular_hits(ratings, held_out).select("rank", F.lit(0).alias("listed"), F.lit(0).alias("hit"), F.lit(1).alias("popular"))
    by_rank = found.unionByName(popular).where(F.col("rank") <= k).groupBy("rank").agg(*[F.sum(c).alias(c) for c in ("listed", "hit", "popular")])
    by_cut = by_rank.select(F.explode(F.sequence("rank", F.lit(k).cast("long"))).alias("k"), "listed", "hit", "popular")
    cuts = ratings.sparkSession.range(1, k + 1).select(F.col("id").alias("k"))
    sums = cuts.join(by_cut, "k", "left").groupBy("k").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("listed", "hit", "popular")])
    return sums.select(
        F.col("k").cast("int").alias("k"), F.lit(users).cast("long").alias("users"), F.col("hit").alias("hits"), F.col("popular").alias("popular_hits"),
        F.try_divide("hit", "listed").alias("precision"), F.try_divide(F.col("hit"), F.lit(pairs)).alias("recall"),
    )
