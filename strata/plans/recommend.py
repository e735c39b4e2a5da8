"""Recommendation jobs over ``baskets`` (transactions) and ``ratings`` (explicit ratings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import work_path
from strata.operators import ratings as rt
from strata.operators import similarity as sim
from strata.operators.evaluation import list_quality
from strata.sources.store import write_table
from strata.sources.tables import read_table


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return rt.transactions(read_table(spark, base, "baskets"))


def _kept_ratings(spark: SparkSession, base: str) -> DataFrame:
    return rt.validate_ratings(read_table(spark, base, "ratings"))[0]


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned rating table and the quarantine; return the cleaned table."""
    good, bad = rt.validate_ratings(read_table(spark, base, "ratings"))
    root = work_path(spark, "clean_ratings")
    write_table(bad, f"{root}/quarantine")
    return write_table(good, f"{root}/ratings")


def clean_baskets(spark: SparkSession, base: str) -> DataFrame:
    lines, quarantine = rt.clean_baskets(read_table(spark, base, "baskets"))
    root = work_path(spark, "clean_baskets")
    write_table(quarantine, f"{root}/quarantine")
    return write_table(lines, f"{root}/lines")


def user_transaction_counts(spark: SparkSession, base: str) -> DataFrame:
    return rt.transaction_counts(read_table(spark, base, "baskets"))


def user_item_support(spark: SparkSession, base: str) -> DataFrame:
    return rt.user_item_support(_txns(spark, base))


def user_item_preference(spark: SparkSession, base: str) -> DataFrame:
    return rt.user_item_preference(_txns(spark, base))


def item_max_preference(spark: SparkSession, base: str) -> DataFrame:
    return rt.item_max_preference(rt.user_item_preference(_txns(spark, base)))


def implicit_ratings(spark: SparkSession, base: str) -> DataFrame:
    return rt.implicit_ratings(rt.user_item_preference(_txns(spark, base)))


def implicit_rating_build(spark: SparkSession, base: str) -> DataFrame:
    """Derive implicit ratings from baskets and store them as a rating table."""
    return write_table(implicit_ratings(spark, base), work_path(spark, "implicit_ratings"))


def ratings_from_documents(spark: SparkSession, base: str, user: str = "userid", item: str = "pageurl") -> DataFrame:
    """Implicit ratings from any documents that name a user and items, here visitors and pages; stored."""
    txns = rt.document_transactions(read_table(spark, base, "pageviews"), "hit_id", user, item)
    return write_table(rt.implicit_ratings(rt.user_item_preference(txns)), work_path(spark, "document_ratings"))


def item_cooccurrence_lift(spark: SparkSession, base: str) -> DataFrame:
    return sim.bought_together(rt.clean_baskets(read_table(spark, base, "baskets"))[0])


def item_support(spark: SparkSession, base: str) -> DataFrame:
    return sim.item_support(_kept_ratings(spark, base))


def corated_pairs(spark: SparkSession, base: str) -> DataFrame:
    return sim.corated_pairs(_kept_ratings(spark, base))


def pair_statistics(spark: SparkSession, base: str) -> DataFrame:
    return sim.pair_statistics(_kept_ratings(spark, base))


def _model(spark: SparkSession, base: str) -> DataFrame:
    return sim.similarity_model(sim.pair_statistics(_kept_ratings(spark, base)))


def item_pearson(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).select("item1", "item2", "n", "corr")


def item_regularized_corr(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).select("item1", "item2", "n", "reg_corr")


def item_cosine(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).select("item1", "item2", "n", "cosine")


def item_jaccard(spark: SparkSession, base: str) -> DataFrame:
    return _model(spark, base).select("item1", "item2", "n", "jaccard")


def item_similarity_build(spark: SparkSession, base: str) -> DataFrame:
    """Build the similarity model from explicit ratings and store it."""
    return write_table(_model(spark, base), work_path(spark, "item_similarity"))


def recommend_items(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return sim.nearest_items(_kept_ratings(spark, base), k)


def recommend_items_literal(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return sim.nearest_items(_kept_ratings(spark, base), k, symmetric=False, ascending=True)


def most_rated_item(ratings: DataFrame) -> str | None:
    """The item with the most ratings, ties to the smaller code."""
    row = (
        ratings.groupBy("item").agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.col("c").desc(), F.col("item").asc()).limit(1).collect()
    )
    return row[0]["item"] if row else None


def recommend_one_item(spark: SparkSession, base: str, k: int = 10, item: str | None = None) -> DataFrame:
    r = _kept_ratings(spark, base)
    item = item if item is not None else most_rated_item(r)
    return sim.recommend_for_item(r, item if item is not None else "", k)


def user_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Model from all ratings (stored) -> the best unrated items of every user (stored)."""
    root = work_path(spark, "user_recommendations")
    ratings = write_table(_kept_ratings(spark, base), f"{root}/ratings")
    model = write_table(sim.similarity_model(sim.pair_statistics(ratings)), f"{root}/similarity")
    return write_table(sim.recommend_for_users(ratings, model, k), f"{root}/recommendations")


def recommendation_quality(spark: SparkSession, base: str, cut: str = "2026-02-22T00:00:00Z", k: int = 10) -> DataFrame:
    """Hits, precision and recall of recommendations made from ratings before ``cut`` on what users rated first after it."""
    valid = read_table(spark, base, "ratings").where(F.col("rating").between(0, 5))
    before = F.col("rated_at") < F.lit(cut).cast("timestamp")
    root = work_path(spark, "recommendation_quality")
    known = write_table(rt.validate_ratings(valid.where(before))[0], f"{root}/ratings")
    later = valid.where(~before).select("user", "item").distinct().join(known, ["user", "item"], "left_anti")
    model = write_table(sim.similarity_model(sim.pair_statistics(known)), f"{root}/similarity")
    return list_quality(known, later, sim.recommend_for_users(known, model, k), k)


def item_recommendations_from_baskets(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Baskets -> implicit ratings (stored) -> similarity model (stored) -> top-k neighbours."""
    root = work_path(spark, "basket_recommendations")
    ratings = write_table(implicit_ratings(spark, base), f"{root}/ratings")
    model = write_table(sim.similarity_model(sim.pair_statistics(ratings)), f"{root}/similarity")
    return sim.recommend(model, k)
