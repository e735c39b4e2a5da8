"""Transactions and ratings: cleaning, implicit ratings from baskets.

Implicit ratings follow the preference model ``pref = ln(1 + support / total)``
where ``total`` counts a customer's transactions and ``support`` those holding
the item; ``rating = floor(5 * pref / max_pref(item) + 0.5)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import split_tokens


def transactions(baskets: DataFrame, keep_created: bool = False) -> DataFrame:
    """One row per distinct transaction with a customer: ``txn_id, user, items`` (and ``created``).

    Re-delivered transactions are identical rows and are removed by ``distinct``.
    ``items`` are the line's tokens (split on runs of spaces and tabs, empty
    tokens dropped, case kept) in line order, repeats included.  ``created``
    is read only when asked for, so the scan stays narrow.
    """
    extra = ["created"] if keep_created else []
    return (
        baskets.where(F.col("user").isNotNull())
        .select("txn_id", "user", "line", *extra)
        .distinct()
        .select("txn_id", "user", split_tokens(F.col("line")).alias("items"), *extra)
    )


def document_transactions(docs: DataFrame, key: str, user: str, items: str) -> DataFrame:
    """Every distinct document as one transaction ``txn_id, user, items`` of the user it names.

    ``user`` and ``items`` name its fields; documents without a user are left out.
    """
    return (
        docs.where(F.col(user) != "")
        .select(F.col(key).alias("txn_id"), F.col(user).alias("user"), F.col(items).alias("line"))
        .distinct()
        .select("txn_id", "user", split_tokens(F.col("line")).alias("items"))
    )


def clean_baskets(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(normalised lines, quarantine).

    Normalised: one row per transaction and distinct item with its quantity.
    Quarantine: transactions without customer or without any item, with a reason.
    """
    t = baskets.select("txn_id", "user", "line", "created").distinct().select(
        "txn_id", "user", "line", split_tokens(F.col("line")).alias("items"), "created"
    )
    reason = F.when(F.col("user").isNull(), F.lit("missing customer")).when(
        F.size("items") == 0, F.lit("no items")
    )
    flagged = t.withColumn("reason", reason)
    quarantine = flagged.where(F.col("reason").isNotNull()).select("txn_id", "user", "line", "created", "reason")
    good = flagged.where(F.col("reason").isNull())
    lines = (
        good.select("txn_id", "user", "created", F.explode("items").alias("item"))
        .groupBy("txn_id", "user", "item", "created")
        .agg(F.count(F.lit(1)).alias("quantity"))
        .select("txn_id", "user", "item", "created", "quantity")
    )
    return lines, quarantine


def user_transaction_counts(txns: DataFrame) -> DataFrame:
    """Transactions per customer (lines without items still count)."""
    return txns.groupBy("user").agg(F.count(F.lit(1)).alias("total"))


def transaction_counts(baskets: DataFrame) -> DataFrame:
    """Transactions per customer straight from baskets, reading only ids and customers."""
    return user_transaction_counts(
        baskets.where(F.col("user").isNotNull()).select("txn_id", "user").distinct()
    )


def user_item_support(txns: DataFrame) -> DataFrame:
    """Transactions of each customer holding each item (an item counts once per transaction)."""
    return (
        txns.select("user", F.explode(F.array_distinct("items")).alias("item"))
        .groupBy("user", "item")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def user_item_preference(txns: DataFrame) -> DataFrame:
    """``pref = ln(1 + support / total)`` per customer and item."""
    totals = user_transaction_counts(txns)
    support = user_item_support(txns)
    return support.join(totals, "user").select(
        "user", "item", F.log(1 + F.col("support") / F.col("total")).alias("pref")
    )


def item_max_preference(prefs: DataFrame) -> DataFrame:
    """Highest preference of any customer per item."""
    return prefs.groupBy("item").agg(F.max("pref").alias("max_pref"))


def implicit_ratings(prefs: DataFrame) -> DataFrame:
    """Integer ratings 0..5 scaled by each item's highest preference."""
    maxima = item_max_preference(prefs)
    return prefs.join(maxima, "item").select(
        "user", "item", F.floor(F.lit(5) * F.col("pref") / F.col("max_pref") + F.lit(0.5)).cast("int").alias("rating")
    )


def validate_ratings(ratings: DataFrame, low: int = 0, high: int = 5) -> tuple[DataFrame, DataFrame]:
    """(one rating per user and item, quarantine of invalid rows).

    Invalid: NULL rating or outside ``low..high``.  Among valid rows, the
    latest ``rated_at`` wins per (user, item), ties to the larger rating.
    """
    ok = F.col("rating").isNotNull() & F.col("rating").between(low, high)
    bad = ratings.where(~ok | F.col("rating").isNull()).select(
        "user", "item", "rating", "rated_at",
        F.when(F.col("rating").isNull(), F.lit("missing rating")).otherwise(F.lit("rating out of range")).alias("reason"),
    )
    best = (
        ratings.where(ok)
        .groupBy("user", "item")
        .agg(F.max(F.struct("rated_at", "rating")).alias("w"))
        .select("user", "item", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at"))
    )
    return best, bad
