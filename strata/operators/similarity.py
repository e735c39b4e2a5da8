"""Item-to-item similarity from ratings, and nearest-neighbour lists.

For an item pair (``item1 < item2`` in string order), ``x`` and ``y`` are the
ratings of the ``n`` users who rated both.  The pair statistics
``n, Sxy, Sx, Sy, Sxx, Syy`` are exact long sums; Pearson, regularised
correlation, cosine (norms over co-raters) and Jaccard (supports over all
raters) are column arithmetic on them, with NULL for a zero denominator.

Co-rated pairs are quadratic per user.  A customer who rated very many items
(a reseller) would put all of their pairs into one task, so the ratings of a user
with more than ``chunk`` are dealt into blocks by item hash, and every two blocks
are paired by themselves: about ``chunk`` squared pairs at a time, however many
ratings there are.  Input size does not reveal this skew (the output does), which
is why it is handled explicitly rather than left to adaptive skew-join handling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.store import materialize

SUMS = "i bigint, j bigint, n bigint, sum_xy bigint, x bigint, y bigint, xx bigint, yy bigint"


def item_support(ratings: DataFrame) -> DataFrame:
    """Each rating with ``support`` = number of ratings of its item."""
    counts = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    return ratings.join(counts, "item").select("user", "item", "rating", "support")


def item_dictionary(ratings: DataFrame) -> DataFrame:
    """``item, iid, support``: a long id per item that follows the items' string order.

    Ids come from ``monotonically_increasing_id`` over the range-sorted items,
    so they increase with the string order, and the table is written once so
    every use sees the same ids.  Pairing and aggregating on fixed-width ids
    keeps the quadratic stage's rows small.
    """
    return materialize(
        ratings.groupBy("item")
        .agg(F.count(F.lit(1)).alias("support"))
        .orderBy("item")
        .select("item", F.monotonically_increasing_id().alias("iid"), "support"),
        "item_dictionary",
    )


def _encoded_pairs(ratings: DataFrame, dictionary: DataFrame, chunk: int) -> DataFrame:
    """``user, i1, i2, rating1, rating2`` over item ids with ``i1 < i2``."""
    r = ratings.select("user", "item", "rating").join(dictionary.select("item", "iid"), "item").select(
        "user", "iid", "rating"
    )
    per_user = r.groupBy("user").agg(F.count(F.lit(1)).alias("m"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("m") / F.lit(chunk))).cast("int")
    r = r.join(per_user.select("user", blocks.alias("nb")), "user").withColumn("block", F.pmod(F.xxhash64("iid"), F.col("nb")).cast("int"))
    left = r.select(
        "user", F.col("iid").alias("ia"), F.col("rating").alias("ra"), F.col("block").alias("a"),
        F.explode(F.sequence(F.col("block"), F.col("nb") - 1)).alias("b"),
    )
    right = r.select(
        "user", F.col("iid").alias("ib"), F.col("rating").alias("rb"),
        F.explode(F.sequence(F.lit(0), F.col("block"))).alias("a"), F.col("block").alias("b"),
    )
    in_order = F.col("ia") < F.col("ib")
    return left.join(right, ["user", "a", "b"]).where((F.col("a") < F.col("b")) | in_order).select(
        "user", F.least("ia", "ib").alias("i1"), F.greatest("ia", "ib").alias("i2"),
        F.when(in_order, F.col("ra")).otherwise(F.col("rb")).alias("rating1"),
        F.when(in_order, F.col("rb")).otherwise(F.col("ra")).alias("rating2"),
    )


def corated_pairs(ratings: DataFrame, chunk: int = 2000) -> DataFrame:
    """Per user, every item pair with ``item1 < item2``: ``user, item1, item2, rating1, rating2``.

    Requires one rating per (user, item).
    """
    d = item_dictionary(ratings)
    pairs = _encoded_pairs(ratings, d, chunk)
    n1 = d.select(F.col("iid").alias("i1"), F.col("item").alias("item1"))
    n2 = d.select(F.col("iid").alias("i2"), F.col("item").alias("item2"))
    return pairs.join(n1, "i1").join(n2, "i2").select("user", "item1", "item2", "rating1", "rating2")


def _company(ratings: DataFrame, dictionary: DataFrame, chunk: int, parts: int) -> DataFrame:
    """``part, own, others, ys``: for each part of a user's items, all items that come after the first of them, and their ratings.

    ``own`` holds the items of the part as ``start, i, x``, with the place in ``others`` from
    which on they are paired.  Items come in order of support, so every pair is made with the
    rarer of the two.  A list holds ``chunk`` items at most.
    """
    r = ratings.join(dictionary.select("item", "iid", "support"), "item").select("user", "iid", "support", F.coalesce(F.col("rating").cast("bigint"), F.lit(0)).alias("x"))
    place = F.row_number().over(Window.partitionBy("user").orderBy("support", "iid")) - 1
    last = F.floor((F.count(F.lit(1)).over(Window.partitionBy("user")) - 1) / chunk).cast("int")
    r = r.select("user", "iid", "x", place.alias("place"), last.alias("last")).withColumn("block", F.floor(F.col("place") / chunk).cast("int"))
    lists = r.groupBy("user", "block").agg(F.sort_array(F.collect_list(F.struct("place", "iid", "x"))).alias("list"))
    lists = lists.select("user", F.col("block").alias("b"), F.col("list.iid").alias("others"), F.col("list.x").alias("ys"))
    each = r.select("user", "iid", "x", "place", "block", F.explode(F.sequence("block", "last")).alias("b"))
    start = F.when(F.col("block") == F.col("b"), F.col("place") % chunk + 2).otherwise(1).cast("int")
    part = F.pmod(F.xxhash64("iid"), F.lit(parts)).cast("int")
    own = each.groupBy("user", "b", part.alias("part")).agg(F.collect_list(F.struct(start.alias("start"), F.col("iid").alias("i"), "x")).alias("own"))
    first = F.array_min("own.start")
    after = lambda c: F.slice(c, first, F.lit(chunk)).alias(c)
    moved = F.transform("own", lambda o: F.struct((o["start"] - first + 1).alias("start"), o["i"].alias("i"), o["x"].alias("x")))
    return own.join(lists, ["user", "b"]).select("part", moved.alias("own"), after("others"), after("ys")).where(F.size("others") > 0)


def _pair_sums(step: int):
    """What sums the lists of a part, item by item, for ``mapInArrow``: rows of ``SUMS``.

    Lists are kept as numbers until the part has ended.  The sums of one item with all others
    are held at a time, and about ``step`` pairs are made at once.
    """

    def flat(lists: pa.Array) -> np.ndarray:
        return lists.flatten().to_numpy(zero_copy_only=False)

    def small(x: np.ndarray) -> np.ndarray:
        return x.astype(np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(x.max())))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, others, ys, held = [], [], [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = pc.list_value_length(batch["others"]).to_numpy()
            stops, each = held + np.cumsum(lengths, dtype=np.int64), pc.list_value_length(batch["own"]).to_numpy()
            start, i, x = (c.to_numpy(zero_copy_only=False) for c in batch["own"].flatten().flatten())
            own.append((i, x, np.repeat(stops - lengths, each) + start - 1, np.repeat(stops, each)))
            others.append(flat(batch["others"]))
            ys.append(small(flat(batch["ys"])))
            held = int(stops[-1])
        if not held:
            return
        items, xs, starts, stops = (np.concatenate(c) for c in zip(*own))
        ids = np.unique(np.concatenate([np.unique(o) for o in others]))
        others, ys = np.concatenate([np.searchsorted(ids, o).astype(np.int32) for o in others]), np.concatenate(ys)
        order = np.argsort(items, kind="stable")
        order = order[stops[order] > starts[order]]
        sums, rows, ready = np.zeros((6, len(ids)), np.int64), [], 0
        for entries in np.split(order, np.flatnonzero(np.diff(items[order])) + 1) if len(order) else ():
            lengths = stops[entries] - starts[entries]
            steps = np.cumsum(lengths) // max(step, len(ids))
            for e, n in ((entries[steps == k], lengths[steps == k]) for k in np.unique(steps)):
                at = np.arange(n.sum()) + np.repeat(starts[e] - np.cumsum(n) + n, n)
                j, x, y = others[at], np.repeat(xs[e], n), ys[at].astype(np.int64)
                for total, value in zip(sums, (1, x * y, x, y, x * x, y * y)):
                    np.add.at(total, j, value)
            # few pairs are sorted, as looking through all items would cost more
            met = np.flatnonzero(sums[0]) if lengths.sum() > len(ids) // 16 else np.unique(j)
            other = met[ids[met] != items[entries[0]]]
            rows.append((np.full(len(other), items[entries[0]]), ids[other], *sums[:, other]))
            sums[:, met] = 0
            ready += len(other)
            if ready > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)
                rows, ready = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)

    names = SUMS.replace(" bigint", "").split(", ")
    return summed


def _encoded_statistics(ratings: DataFrame, dictionary: DataFrame, chunk: int, most: int = 48, share: int = 1_000_000) -> DataFrame:
    """Counts and sums per co-rated pair ``i1, i2`` of item ids.

    Items are dealt into parts, and a user's list is shuffled once to each part that has
    items of it, instead of with each item or as pairs.  Pairs are made and summed where
    all lists of a part meet, so no pair is shuffled, sorted or spilled.  Long lists go to
    every part, so there are ``most`` parts at most, or one for each ``share`` ratings if
    these are more: a part has to fit a task's memory.
    """
    total = dictionary.agg(F.sum("support")).first()[0] or 0
    parts = max(min(most, int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))), -(-total // share))
    lists = _company(ratings, dictionary, chunk, parts).repartitionById(parts, F.col("part"))
    sums = lists.select("own", "others", "ys").mapInArrow(_pair_sums(chunk * chunk), SUMS)
    first = lambda a, b: F.when(F.col("i") < F.col("j"), F.col(a)).otherwise(F.col(b))
    return sums.select(
        first("i", "j").alias("i1"), first("j", "i").alias("i2"), "n", "sum_xy",
        first("x", "y").alias("sum_x"), first("y", "x").alias("sum_y"), first("xx", "yy").alias("sum_xx"), first("yy", "xx").alias("sum_yy"),
    )


def _at_hand(items: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A written table with a row per item, sent to every task unless it is long: pairs needn't be shuffled to meet it."""
    return F.broadcast(items) if items.count() <= most else items


def _contenders(pairs: DataFrame, item: str, other: str, score: str, k: int) -> DataFrame:
    """``pairs`` without most of those that can't be among the ``k`` of highest score of their item.

    Ranking sorts its rows, and all pairs are too many for that.  The others of an item are
    dealt into groups: ``k`` of them score at least as high as the ``k``-th best group does.
    """
    group = F.pmod(F.xxhash64(other), F.lit(2 * k))
    best = pairs.where(F.col(score).isNotNull()).groupBy(item, group.alias("group")).agg(F.max(score).alias("best"))
    least = best.groupBy(item).agg(F.get(F.sort_array(F.collect_list("best"), asc=False), F.lit(k - 1)).alias("least")).where("least is not null")
    least = _at_hand(materialize(least, "least_scores"))
    return pairs.join(least, item, "left").where(F.col("least").isNull() | (F.col(score) >= F.col("least"))).drop("least")


def _named(pairs: DataFrame, dictionary: DataFrame, first: str = "item1", second: str = "item2") -> DataFrame:
    """Pairs ``i1, i2`` with the names of both items and their supports."""
    dictionary = _at_hand(dictionary)
    s1 = dictionary.select(F.col("iid").alias("i1"), F.col("item").alias(first), F.col("support").alias("support1"))
    s2 = dictionary.select(F.col("iid").alias("i2"), F.col("item").alias(second), F.col("support").alias("support2"))
    return pairs.join(s1, "i1").join(s2, "i2")


def pair_statistics(ratings: DataFrame, chunk: int = 2000) -> DataFrame:
    """Sufficient statistics per co-rated pair, plus both item supports."""
    d = item_dictionary(ratings)
    return _named(_encoded_statistics(ratings, d, chunk), d).select(
        "item1", "item2", "n", "sum_xy", "sum_x", "sum_y", "sum_xx", "sum_yy", "support1", "support2"
    )


def nearest_items(ratings: DataFrame, k: int = 10, symmetric: bool = True, ascending: bool = False, chunk: int = 2000) -> DataFrame:
    """What :func:`recommend` returns, straight from ratings.

    Items are ranked by their ids, which follow the names' order, so only the ``k`` rows
    left of each item are joined to names and supports.
    """
    d = item_dictionary(ratings)
    scored = _encoded_statistics(ratings, d, chunk).select("i1", "i2", "n", pearson().alias("corr"), cosine().alias("cosine")).where("corr is not null")
    if symmetric:
        # one pass over the pairs, each turned both ways
        ways = F.array(F.struct(F.col("i1").alias("a"), F.col("i2").alias("b")), F.struct(F.col("i2").alias("a"), F.col("i1").alias("b")))
        scored = scored.select(F.explode(ways).alias("way"), "n", "corr", "cosine").select(F.col("way.a").alias("i1"), F.col("way.b").alias("i2"), "n", "corr", "cosine")
    scored = _contenders(scored.withColumn("score", -F.col("cosine") if ascending else F.col("cosine")), "i1", "i2", "score", k)
    order = F.col("score").desc_nulls_last()
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("i1").orderBy(order, "i2"))).where(F.col("rank") <= k)
    return _named(best, d, "item", "neighbour").select(
        "item", "rank", "neighbour", "corr", regularized(F.col("corr")).alias("reg_corr"), "cosine", jaccard().alias("jaccard")
    )


def bought_together(lines: DataFrame, chunk: int = 2000) -> DataFrame:
    """Support, confidence and lift of every item pair, from transaction lines ``txn_id, item``."""
    lines = materialize(lines.select(F.col("txn_id").alias("user"), "item", F.lit(1).alias("rating")).distinct(), "basket_items")
    total = F.lit(lines.select("user").distinct().count())
    d = item_dictionary(lines)
    pairs = _encoded_pairs(lines, d, chunk).groupBy("i1", "i2").agg(F.count(F.lit(1)).alias("n"))
    first = d.select(F.col("iid").alias("i1"), F.col("item").alias("item1"), F.col("support").alias("n1"))
    second = d.select(F.col("iid").alias("i2"), F.col("item").alias("item2"), F.col("support").alias("n2"))
    n, n1, n2 = F.col("n"), F.col("n1"), F.col("n2")
    return pairs.join(first, "i1").join(second, "i2").select(
        "item1", "item2", "n", (n / total).alias("support"), (n / n1).alias("confidence12"), (n / n2).alias("confidence21"),
        (n.cast("double") * total / (n1.cast("double") * n2)).alias("lift"),
    )


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def pearson() -> Column:
    n, sxy, sx, sy = F.col("n"), F.col("sum_xy"), F.col("sum_x"), F.col("sum_y")
    sxx, syy = F.col("sum_xx"), F.col("sum_yy")
    num = (n * sxy - sx * sy).cast("double")
    den = F.sqrt((n * sxx - sx * sx).cast("double")) * F.sqrt((n * syy - sy * sy).cast("double"))
    return _safe_div(num, den)


def regularized(corr: Column, virtual_count: float = 10.0, prior: float = 0.0) -> Column:
    w = F.col("n") / (F.col("n") + F.lit(virtual_count))
    return F.when(corr.isNotNull(), w * corr + (F.lit(1.0) - w) * F.lit(prior))


def cosine() -> Column:
    den = F.sqrt(F.col("sum_xx").cast("double")) * F.sqrt(F.col("sum_yy").cast("double"))
    return _safe_div(F.col("sum_xy").cast("double"), den)


def jaccard() -> Column:
    return _safe_div(
        F.col("n").cast("double"), (F.col("support1") + F.col("support2") - F.col("n")).cast("double")
    )


def similarity_model(stats: DataFrame, virtual_count: float = 10.0, prior: float = 0.0) -> DataFrame:
    """``item1, item2, n, corr, reg_corr, cosine, jaccard`` from pair statistics."""
    return stats.select("item1", "item2", "n", pearson().alias("corr"), cosine().alias("cosine"), jaccard().alias("jaccard")).select(
        "item1", "item2", "n", "corr", regularized(F.col("corr"), virtual_count, prior).alias("reg_corr"), "cosine", "jaccard"
    )


SCORES = ("corr", "reg_corr", "cosine", "jaccard")


def neighbours(model: DataFrame, symmetric: bool = True) -> DataFrame:
    """``item, neighbour`` and the four scores, for pairs whose correlation is defined."""
    m = model.where(F.col("corr").isNotNull())
    fwd = m.select(F.col("item1").alias("item"), F.col("item2").alias("neighbour"), *SCORES)
    if not symmetric:
        return fwd
    back = m.select(F.col("item2").alias("item"), F.col("item1").alias("neighbour"), *SCORES)
    return fwd.unionByName(back)


def recommend(model: DataFrame, k: int = 10, symmetric: bool = True, ascending: bool = False) -> DataFrame:
    """Top ``k`` neighbours per item by cosine (ties to the smaller neighbour, NULL last).

    ``row_number() <= k`` lets Spark keep only ``k`` rows per item in each
    partition before the shuffle (window group limit).
    """
    nb = neighbours(model, symmetric)
    order = F.col("cosine").asc_nulls_last() if ascending else F.col("cosine").desc_nulls_last()
    w = Window.partitionBy("item").orderBy(order, F.col("neighbour").asc())
    return (
        nb.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("item", "rank", "neighbour", *SCORES)
    )


def recommend_for_users(ratings: DataFrame, model: DataFrame, k: int = 10, near: int = 10) -> DataFrame:
    """The ``k`` best items that each user has not rated: ``user, rank, item, score``.

    A rated item speaks for its ``near`` nearest items, by rating times cosine.
    Cosines are rounded to decimals first, so that sums don't depend on their order.
    """
    alike = neighbours(model).where(F.col("cosine").isNotNull()).select(
        "item", "neighbour", F.round("cosine", 9).cast("decimal(10,9)").alias("sim")
    )
    nearest = Window.partitionBy("item").orderBy(F.col("sim").desc(), "neighbour")
    alike = _contenders(alike, "item", "neighbour", "sim", near).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= near).drop("rank")
    votes = ratings.select("user", "item", "rating").join(alike, "item").groupBy("user", F.col("neighbour").alias("item")).agg(
        F.sum(F.col("rating") * F.col("sim")).cast("double").alias("score")
    )
    fresh = votes.where(F.col("score") > 0).join(ratings.select("user", "item"), ["user", "item"], "left_anti")
    best = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user", "rank", "item", "score")


def recommend_for_item(ratings: DataFrame, item: Column | str, k: int = 10,
                       virtual_count: float = 10.0, prior: float = 0.0) -> DataFrame:
    """The ``k`` nearest neighbours of one item, both directions, by cosine.

    Only the users who rated the item take part in the pairing, so the work
    is linear in their ratings instead of quadratic in everything.
    """
    target = ratings.where(F.col("item") == (F.lit(item) if isinstance(item, str) else item))
    t = target.select("user", F.col("item").alias("item_t"), F.col("rating").alias("rt"))
    others = ratings.select("user", F.col("item").alias("item_o"), F.col("rating").alias("ro"))
    pairs = t.join(others, "user").where(F.col("item_o") != F.col("item_t"))
    first = F.col("item_t") < F.col("item_o")
    x = F.when(first, F.col("rt")).otherwise(F.col("ro")).cast("bigint")
    y = F.when(first, F.col("ro")).otherwise(F.col("rt")).cast("bigint")
    stats = pairs.select(
        F.least("item_t", "item_o").alias("item1"), F.greatest("item_t", "item_o").alias("item2"),
        "item_t", "item_o", x.alias("x"), y.alias("y"),
    ).groupBy("item1", "item2", "item_t", "item_o").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("x") * F.col("y")).alias("sum_xy"),
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"),
        F.sum(F.col("x") * F.col("x")).alias("sum_xx"), F.sum(F.col("y") * F.col("y")).alias("sum_yy"),
    )
    supports = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    stats = stats.join(supports.select(F.col("item").alias("item1"), F.col("support").alias("support1")), "item1").join(
        supports.select(F.col("item").alias("item2"), F.col("support").alias("support2")), "item2"
    )
    scored = stats.select(
        F.col("item_o").alias("neighbour"), pearson().alias("corr"), cosine().alias("cosine"), jaccard().alias("jaccard"), "n"
    ).select("neighbour", "corr", regularized(F.col("corr"), virtual_count, prior).alias("reg_corr"), "cosine", "jaccard")
    top = scored.where(F.col("corr").isNotNull()).orderBy(F.col("cosine").desc_nulls_last(), F.col("neighbour").asc()).limit(k)
    w = Window.orderBy(F.col("cosine").desc_nulls_last(), F.col("neighbour").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "neighbour", *SCORES)
