"""Exact Jaccard join of texts on word n-grams, by pivots in a metric space.

One minus the Jaccard similarity is a metric.  Pivots drawn at random can't divide
texts, since unrelated ones all lie at distance one from each other, so pivots are
elected where texts already agree: the n-grams of a text are dealt into so many
parts that two similar texts agree on all of one, and of each group that
agrees the one with the most company is its pivot.  All that share a pivot form its
region, in which every similar pair meets.

A text within the radius of its pivot is linked with it.  For the others the triangle
inequality leaves a window of distances to compare.  What two texts differ in follows
from what each differs in from the pivot, so a region is joined on these differences
alone.  Regions too large for one task are divided: texts near the border of a window
are copied to both sides, two similar texts in a window must share one of their first
differences, and the groups that do elect pivots of their own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.common import Steps, id_filter, passes, shuffle_partitions, slices, text_or_empty, unused, written
from strata.llm.components import components, stars
from strata.llm.hashing import WordHashes, mixed, runs
from strata.sources.tables import read_table


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct runs of ``n`` words; a shorter text is one run as a whole, an empty one has none."""
    return np.unique(runs(words, min(n, len(words)))) if len(words) else words


def size_class(size: int) -> int:
    """Texts are compared within classes of size, each half as wide again as the one before."""
    return int(math.log(size + 0.5) / math.log(1.5))


def parts_of(number: int, percent: int) -> tuple[int, int]:
    """Parts for a size class, and how many may be empty.

    Two sets that are similar enough differ in at most ``k`` elements, so of
    ``k + 1 + spare`` parts at least ``1 + spare`` are equal, and one of those
    has elements unless more than ``spare`` parts are empty.
    """
    low, high = max(1, math.ceil(1.5**number - 0.5)), math.ceil(1.5 ** (number + 1) - 0.5)
    k = 2 * high * (100 - percent) // (100 + percent)
    empties = lambda spare: (k + 1 + spare) * math.exp(-low / (k + 1 + spare))
    spare = next((s for s in range(k + 3) if empties(s) + 3 * math.sqrt(empties(s)) <= s + 0.5), 1)
    return k + 1 + spare, spare


def signatures(items: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two similar sets share at least one.

    Usually these are the parts of the set.  A set with too many empty parts
    gives every element, which any similar set has to share.
    """
    out = []
    for number in range(size_class(len(items)), size_class(len(items) * 100 // percent) + 1):
        parts, spare = parts_of(number, percent)
        part = (items >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], np.diff(part[order]) > 0]))
        sums = np.add.reduceat(mixed(items[order]), starts) + part[order][starts] * np.uint64(0x9E3779B9)
        out.append(mixed(sums + np.uint64(number)))
        if parts - len(starts) > spare:
            out.append(mixed(items ^ np.uint64(number + 1)))
    return np.concatenate(out)


def parities(items: np.ndarray) -> bytes:
    """One bit for each number below a power of two: whether an odd count of elements is it by their last bits.

    Elements that two sets share cancel out, so the sets differ in as many elements at
    least as their bits do.
    """
    size = max(64, 1 << (len(items) - 1).bit_length()) if len(items) else 64
    return np.packbits((np.bincount((items & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(bool)).tobytes()


def _shingle_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each batch, a few MB of text at a time, with the n-grams of its texts."""
    hashes = WordHashes()
    for batch in (part for whole in batches for part in slices(whole)):
        if len(hashes) > 100_000:
            hashes = WordHashes()
        yield batch, [shingles(hashes.of([text.lower().split()])[0], n) for text in batch["text"].cast(pa.binary()).to_pylist()]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))


def _digests(docs: DataFrame, n: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, sketch)``: what tells equal sets of n-grams, and how far others differ at least."""

    def read(batches):
        for batch, sets in _shingle_sets(batches, n):
            sizes, digests = [len(x) for x in sets], [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(map(parities, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "sketch"])

    return _texts(docs).mapInArrow(read, "doc_id long, n_shingles long, digest binary, sketch binary")


def _shingled(docs: DataFrame, ids: np.ndarray, n: int, percent: int | None = None) -> DataFrame:
    """``(doc_id, items)``: signatures, or the n-grams themselves without ``percent``.

    Only documents that pass the :func:`id_filter` ``ids`` are read.  They are picked where
    their n-grams are made, as each further Python step of a task is a process with its own memory.
    """

    def read(batches):
        for batch, sets in _shingle_sets((passes(batch, ids) for batch in batches), n):
            items = [(x if percent is None or not len(x) else signatures(x, percent)).view(np.int64) for x in sets]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, items)]).astype(np.int32), np.concatenate([*items, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "items"])

    return _texts(docs).withColumn("id_hash", F.xxhash64("doc_id")).mapInArrow(read, "doc_id long, items array<long>")


def _ranked(shared: DataFrame) -> DataFrame:
    """Rows ``(key, place, settled, mixed)`` from ``shared(key, id, n)``, ``n`` being the size of the key's group.

    A ``place`` is ``(-popularity, id)``, popularity being the size of all groups
    of an id.  It orders sets for good: those that the others are copies of come
    first, which makes them pivots that most of their group lies near to.
    """
    places = shared.groupBy("id").agg((-F.sum("n")).alias("rank")).select("id", F.struct("rank", "id").alias("place"))
    return shared.join(places, "id").select("key", "place", F.lit(False).alias("settled"), F.lit(False).alias("mixed"))


def _with_pivots(keyed: DataFrame) -> DataFrame:
    """Pairs ``(place, pivot, company)`` from rows ``(key, place, settled, mixed)``: each member with the first of its group.

    ``company`` tells whether any group that brings both together has a third member.
    Settled members are linked with one pivot already.  A group needs another, and a
    mixed one, which is there to bring the two kinds together, needs both.
    """
    groups = keyed.groupBy("key").agg(F.min("place").alias("pivot"), F.min("settled").alias("all"), F.max("settled").alias("any"), F.max("mixed").alias("mixed"), F.count(F.lit(1)).alias("n"))
    groups = groups.where("not all and (any or not mixed)").select("key", "pivot", (F.col("n") > 2).alias("company"))
    return keyed.join(groups, "key").where("pivot < place").groupBy("place", "pivot").agg(F.max("company").alias("company"))


def has_partner(size: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to another one of the list, as far as their parities tell; none is missed."""
    out, limit = np.zeros(len(size), bool), (100 - percent) / (100 + percent)
    length = np.array([len(x) for x in sketches])
    bits = {k: np.frombuffer(b"".join(x for x in sketches if len(x) == k), np.uint64).reshape(-1, k // 8) for k in np.unique(length)}
    for a, left in bits.items():
        rows = np.flatnonzero(length == a)
        for b, right in bits.items():
            if b < a or 200 * a <= percent * b:  # the other order has been seen to, or one is too small
                continue
            others = np.flatnonzero(length == b)
            while right.shape[1] > left.shape[1]:
                right = right[:, : right.shape[1] // 2] ^ right[:, right.shape[1] // 2 :]
            step = max(1, 2_000_000 // right.size)
            for i in range(0, len(rows), step):
                differ = np.bitwise_count(left[i : i + step, None] ^ right[None]).sum(axis=2, dtype=np.int64)
                may = (differ <= limit * (size[rows[i : i + step]][:, None] + size[others]) + 1e-6) & (rows[i : i + step][:, None] != others)
                out[rows[i : i + step]] |= may.any(axis=1)
                out[others] |= may.any(axis=0)
    return out


def _plausible(pairs: DataFrame, sized: DataFrame, percent: int, most: int, steps: Steps) -> DataFrame:
    """``pairs`` without those whose member can't be similar to its pivot nor to anyone else of the region.

    ``sized`` has ``doc_id``, ``n_shingles`` and ``sketch``.  Regions of more than
    ``most`` members stay as they are.
    """
    pairs = steps.write(pairs, "pivot_pairs")
    counted = pairs.join(pairs.groupBy("pivot").agg(F.count(F.lit(1)).alias("members")), "pivot")
    read = lambda name: sized.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col("sketch").alias(f"{name}_sketch"))
    small = counted.where(F.col("members") <= most).select("place.*", "company", F.col("pivot.rank").alias("pivot_rank"), F.col("pivot.id").alias("pivot"))
    small = small.join(read("member"), F.col("id") == F.col("member")).drop("member").join(read("center"), F.col("pivot") == F.col("center")).drop("center")
    small = steps.write(small, "region_sketches")
    blocks = max(1, -(-(small.agg(F.sum(F.length("member_sketch") + F.length("center_sketch") + 100)).first()[0] or 0) // (16 << 20)))

    def keep(table: pa.Table) -> pa.Table:
        table = table.sort_by("pivot").combine_chunks()
        pivot, company, size = (table[c].to_numpy() for c in ("pivot", "company", "member_size"))
        own, center = table["member_sketch"].to_pylist(), table["center_sketch"].to_pylist()
        near = [has_partner(np.array(s), [a, b], percent)[0] for s, a, b in zip(zip(size, table["center_size"].to_pylist()), own, center)]
        company = company.copy()
        starts = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]]))
        for i, j in zip(starts, [*starts[1:], len(pivot)]):
            at = i + np.flatnonzero(company[i:j])
            company[at] = has_partner(size[at], [own[k] for k in at], percent) if len(at) > 1 else False
        kept = table.select(["rank", "id", "pivot_rank", "pivot"]).append_column("company", pa.array(company))
        return kept.filter(pa.array(company | np.array(near)))

    dealt = small.withColumn("block", F.pmod(F.xxhash64("pivot"), F.lit(blocks))).repartition(min(blocks, 8 * shuffle_partitions(pairs.sparkSession)), "block")
    found = dealt.groupBy("block").applyInArrow(keep, "rank long, id long, pivot_rank long, pivot long, company boolean")
    found = found.select(F.struct("rank", "id").alias("place"), F.struct(F.col("pivot_rank").alias("rank"), F.col("pivot").alias("id")).alias("pivot"), "company")
    kept = steps.write(found.unionByName(counted.where(F.col("members") > most).drop("members")), "plausible_pairs")
    steps.clear(pairs, small)
    return kept


def region_links(size: np.ndarray, near: np.ndarray, differences: list[np.ndarray], center: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the members of one pivot's region that connect what similar pairs connect.

    Members near the pivot are linked with it already, so each pair has one that isn't.
    How much two sets differ follows from what each differs in from the pivot, and only
    members whose distances to it are close enough can be similar.
    """
    apart = np.array([len(d) for d in differences])
    distance = 2 * apart / np.maximum(1, size + center + apart)
    order = np.argsort(distance, kind="stable")
    size, near, apart, distance = size[order], near[order], apart[order], distance[order]
    row = np.repeat(np.arange(len(order)), apart)
    _, column, n = np.unique(np.concatenate([differences[i] for i in order]), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    number = np.cumsum(n > 1) - 1
    row, column, width = row[shared], number[column[shared]], int((n > 1).sum())
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    found, radius = [np.zeros((2, 0), np.int64)], (100 - percent) / 100 + 1e-9
    open_ = np.flatnonzero(~near)
    for start in range(0, len(open_), 512):
        own = open_[start : start + 512]
        low, high = np.searchsorted(distance, [distance[own[0]] - radius, distance[own[-1]] + radius])
        common = np.zeros((len(own), high - low), np.float32)
        for first in range(0, width, 2_048):
            i, j = np.searchsorted(column, [first, first + 2_048])
            part = np.zeros((len(order), min(2_048, width - first)), np.float32)
            part[row[i:j], column[i:j] - first] = 1
            common += part[own] @ part[low:high].T
        differ = apart[own][:, None] + apart[None, low:high] - 2 * common.astype(np.int64)
        both = size[own][:, None] + size[None, low:high]
        x, y = np.nonzero(100 * (both - differ) >= percent * (both + differ))
        found.append(np.stack([own[x], low + y]))
    a, b = np.concatenate(found, axis=1)
    other = a != b
    return stars(order[a[other]], order[b[other]]) if other.any() else (a[other], b[other])


def _joined(regions: DataFrame, percent: int, elements: int = 4_000_000) -> DataFrame:
    """Links ``(a, b)`` inside regions ``(pivot, id, near, size, center, differences)``, many small ones to a call."""
    blocks = max(1, -(-(regions.agg(F.sum(F.size("differences") + 20)).first()[0] or 0) // elements))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("pivot").combine_chunks()
        pivot, ids = table["pivot"].to_numpy(), table["id"].to_numpy()
        size, near, center = (table[c].to_numpy() for c in ("size", "near", "center"))
        lists = table["differences"].combine_chunks()
        flat, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], pivot[1:] != pivot[:-1]]))
        out = [np.zeros((2, 0), np.int64)]
        for i, j in zip(starts, [*starts[1:], len(pivot)]):
            a, b = region_links(size[i:j], near[i:j], [flat[ends[k] : ends[k + 1]] for k in range(i, j)], center[i], percent)
            out.append(np.stack([ids[i:j][a], ids[i:j][b]]))
        a, b = np.concatenate(out, axis=1)
        return pa.table({"a": a, "b": b})

    dealt = regions.withColumn("block", F.pmod(F.xxhash64("pivot"), F.lit(blocks)))
    return dealt.repartition(min(blocks, 8 * shuffle_partitions(regions.sparkSession)), "block").groupBy("block").applyInArrow(join, "a long, b long")


def similar_pairs(docs: DataFrame, sized: DataFrame, shared: DataFrame, n: int, percent: int, steps: Steps, most: int) -> DataFrame | None:
    """Links ``(a, b)`` that connect all sets which similar pairs connect, None if there are none.

    ``shared`` has the signatures ``(key, id, n)`` that ``n`` sets each have in common,
    ``sized`` their sizes and parities.
    A region of up to ``most`` members is joined at once.  A larger one is divided by
    windows of distance and by what its members differ in, and each part elects a
    pivot of its own.
    """
    pairs = _plausible(_with_pivots(_ranked(shared)), sized, percent, most, steps)
    steps.clear(shared)
    members = pairs.select(F.col("place.id").alias("doc_id")).union(pairs.select("pivot.id")).distinct()
    rows = _texts(docs).where("doc_id is not null")
    sets = _shingled(rows, id_filter(members), n)
    if not rows.groupBy("doc_id").count().where("count > 1").isEmpty():
        sets = sets.dropDuplicates(["doc_id"])
    sets = steps.write(sets, "pivot_sets")
    links = None
    while not pairs.isEmpty():
        # Members that met their pivot alone have nobody else to be compared with.
        counted = pairs.join(pairs.where("company").groupBy("pivot").agg(F.count(F.lit(1)).alias("members")), "pivot", "left")
        counted = counted.withColumn("members", F.when(F.col("company"), F.col("members")).otherwise(1))
        # Both sides read the sets alike, so that they are shuffled once.
        both = counted.join(sets.alias("member"), F.col("place.id") == F.col("member.doc_id")).join(sets.alias("pivots"), F.col("pivot.id") == F.col("pivots.doc_id"))
        both = both.select("place", "pivot", "members", F.col("member.items").alias("items"), F.col("pivots.items").alias("center"))
        own, missed = F.array_except("items", "center"), F.array_except("center", "items")
        measured = both.select("place", "pivot", "members", F.size("center").alias("center"), F.size("items").alias("size"), own.alias("own"), missed.alias("missed"))
        measured = measured.withColumn("shared", F.col("size") - F.size("own"))
        union = F.col("shared") + F.size("own") + F.size("missed")
        measured = steps.write(
            measured.select(
                "place", "pivot", "members", "size", "center", (100 * F.col("shared") >= percent * union).alias("near"),
                F.floor((1 - F.col("shared") / union) / ((100 - percent) / 100 + 1e-9)).cast("int").alias("window"),
                F.when(F.col("members") > 1, F.concat("own", "missed")).alias("differences"),
            ),
            "pivot_distances",
        )
        near = steps.write(measured.where("near").select(F.col("place.id").alias("a"), F.col("pivot.id").alias("b")), "links")
        links = near if links is None else links.unionByName(near)
        regions = measured.where("members > 1").groupBy("pivot").agg(F.min("near").alias("done"), F.max("near").alias("both")).where("not done").select("pivot", "both")
        inside = measured.where("members > 1").join(regions, "pivot")
        small = inside.where(F.col("members") <= most).select(F.col("pivot.id").alias("pivot"), F.col("place.id").alias("id"), "near", "size", "center", "differences")
        links = links.unionByName(steps.write(_joined(small, percent), "region_links"))
        before, pairs = pairs, _plausible(_with_pivots(_divided(inside.where(F.col("members") > most), percent)), sized, percent, most, steps)
        steps.clear(before, measured)
    steps.clear(sets)
    return links


def _divided(inside: DataFrame, percent: int) -> DataFrame:
    """Groups ``(key, place, settled, mixed)`` in which the similar pairs of large regions meet again."""
    # Similar sets of sizes a and b differ in at most limit * (a + b) elements.  So what x differs in from the pivot,
    # any similar set differs in too, but for that many: they share one of the first ``most + 1`` such elements in
    # any order.  Sets that aren't near the pivot differ from it in more than limit * (b + c), so x and such a set
    # share over half of what x differs in, which is the stronger bound where x is near the pivot itself.
    limit, apart = (100 - percent) / (100 + percent), F.size("differences")
    half = F.floor((apart + limit * (F.col("center") - F.col("size"))) / 2 - 1e-9) + 1
    most = F.floor(limit * F.col("size") * (100 + percent) / percent + 1e-9)
    first = lambda least: F.slice("differences", F.lit(1), F.greatest(F.lit(0), apart - F.greatest(F.lit(1), least) + 1).cast("int"))
    few = first(F.greatest(half, apart - most))
    inside = inside.withColumn("window", F.explode(F.array("window", F.col("window") + 1)))
    keys = lambda rows, mixed, which: rows.select("place", F.col("near").alias("settled"), F.lit(mixed).alias("mixed"), "pivot", "window", F.explode(which).alias("difference"))
    keyed = (
        keys(inside.where("not near"), False, few)
        .unionByName(keys(inside.where("near"), True, few))
        .unionByName(keys(inside.where("not near and both"), True, first(apart - most)))
    )
    return keyed.select(F.xxhash64("pivot.id", "window", "difference", "mixed").alias("key"), "place", "settled", "mixed")


def similar_texts(docs: DataFrame, n: int, percent: int, most: int = 2_000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents link when their distinct ``n``-word shingles, A-Z in lower case,
    have ``percent`` of their union in common; the component is the smallest id
    that links reach.  Texts shorter than ``n`` words are one shingle; texts
    without words, null ones included, link with nothing, and so do null ids.
    Up to ``most`` texts around a pivot are compared in one task; the result doesn't
    depend on it.
    """
    steps = Steps()
    rows = steps.write(_digests(docs, n), "text_digests")
    classes = rows.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id"))
    # Most signatures belong to one text only.  They are made on the way into the one shuffle that finds the others,
    # never written, and the bit filter keeps copies out without a shuffle of their own.
    signed = _shingled(_texts(docs).where("doc_id is not null"), id_filter(firsts), n, percent)
    keyed = signed.select(F.explode("items").alias("key"), F.col("doc_id").alias("id"))
    repeated = keyed.withColumn("n", F.count(F.lit(1)).over(W.partitionBy("key"))).where("n > 1")
    shared = steps.write(repeated.join(firsts.withColumnRenamed("doc_id", "id"), "id", "left_semi").select("key", "id", "n"), "shared_signatures")
    sized = rows.join(firsts, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    links = similar_pairs(docs, sized, shared, n, percent, steps, most)
    if links is not None:
        groups = components(links)
        classes = classes.join(groups, classes["first"] == groups["id"], "left").select("digest", F.coalesce("component_id", "first").alias("component_id"))
    else:
        classes = classes.withColumnRenamed("first", "component_id")
    some = rows.where("n_shingles > 0 and doc_id is not null").select("doc_id", "n_shingles", "digest").join(classes, "digest")
    none = rows.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.select("doc_id", "n_shingles", "component_id").unionByName(none)


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id, with the columns of ``docs``.

    Rows of equal id are one document.  Rows without id are told apart by their
    text and only stay when no document with an id is like them.
    """
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2)
    key, number = unused(docs, "key"), unused(docs, "number")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), unnamed))
    groups = similar_texts(keyed.select(F.col(key).alias("doc_id"), "text"), n, percent)
    others = written(groups.where("component_id <> doc_id").select(F.col("doc_id").alias(key)).distinct(), "near_copies")
    kept = keyed.join(others, key, "left_anti")
    # only rows of repeated ids are shuffled with their texts
    repeated = written(keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), "repeated_ids")
    first = F.row_number().over(W.partitionBy(key).orderBy(F.xxhash64("text")))
    one_of_each = kept.join(repeated, key, "left_semi").withColumn(number, first).where(F.col(number) == 1).drop(number)
    return kept.join(repeated, key, "left_anti").unionByName(one_of_each).select(*docs.columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return similar_texts(read_table(spark, sf_dir, "documents"), 3, 90)
