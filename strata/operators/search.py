"""Full-text search of documents, many searches at a time, ranked by BM25.

Terms are the longest runs of letters and decimal digits, lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fence
from strata.sources.store import materialize


def terms_of(text: Column) -> Column:
    """The terms of a text in order, repeats included; none for NULL."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(runs, lambda t: F.lower(t))


def form_value(raw: Column) -> Column:
    """A web form value decoded: ``+`` is a space; NULL unless every ``%`` starts a byte and the bytes are UTF-8."""
    mark = "�"
    decoded = F.try_url_decode(raw)
    # bytes that aren't UTF-8 come out as this mark, which a value may also hold itself
    damaged = decoded.contains(mark) & ~(raw.contains(mark) | F.upper(raw).contains("%EF%BF%BD"))
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})") & ~damaged, decoded)


def typed_searches(urls: DataFrame, url: str = "pageurl", path: str = "/search?q=") -> DataFrame:
    """``search, terms`` of every distinct search in page addresses: its distinct terms in order."""
    raw = F.regexp_extract(F.substr(url, F.lit(len(path) + 1)), "^([^&#]*)", 1)
    typed = urls.where(F.col(url).startswith(path)).select(raw.alias("raw")).distinct()
    terms = F.array_sort(F.array_distinct(terms_of(form_value(F.col("raw")))))
    return fence(typed.select(terms.alias("terms"))).where(F.size("terms") > 0).distinct().select(F.array_join("terms", " ").alias("search"), "terms")


def _block_best(docs: pa.Table, searches: pa.Table, k: int) -> pa.Table:
    """``search, doc_id, score`` of the ``k`` best of ``docs(doc_id, terms, parts)`` for each of ``searches(search, terms, least)``.

    Parts are counted in 1e-15, scores and the ``least`` that is worth returning in 1e-9.
    """
    docs = docs.take(pc.sort_indices(docs, sort_keys=[("doc_id", "ascending")], null_placement="at_start")).combine_chunks()
    lists = docs["terms"].combine_chunks()
    term, part = lists.flatten().to_numpy(), docs["parts"].combine_chunks().flatten().to_numpy()
    doc = np.repeat(np.arange(len(docs)), pc.list_value_length(lists).to_numpy())
    order = np.argsort(term, kind="stable")
    term, part, doc = term[order], part[order], doc[order]
    names, starts = np.unique(term, return_index=True)
    having = {t: slice(i, j) for t, i, j in zip(names.tolist(), starts.tolist(), [*starts[1:].tolist(), len(term)])}
    sums, found = np.zeros(len(docs), np.int64), []
    for number, (terms, least) in enumerate(zip(searches["terms"].to_pylist(), searches["least"].to_pylist())):
        rows = [having[t] for t in terms if t in having]
        if not rows:
            continue
        # sums of more parts than this might not fit 64 bits
        total = sums if len(rows) <= 100 else np.zeros(len(docs), object)
        for r in rows:
            total[doc[r]] += part[r]
        some = np.concatenate([doc[r][total[doc[r]] >= least * 1_000_000 - 500_000] for r in rows])
        some = np.unique(some) if len(rows) > 1 else some
        score = ((total[some] + 500_000) // 1_000_000).astype(np.int64)
        if len(some) > k:
            some, score = (x[score >= np.partition(score, -k)[-k]] for x in (some, score))
            best = np.argsort(-score, kind="stable")[:k]
            some, score = some[best], score[best]
        found.append((np.full(len(some), number), some, score))
        for r in rows:
            total[doc[r]] = 0
    number, some, score = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
    return pa.table({"search": searches["search"].take(pa.array(number)), "doc_id": docs["doc_id"].take(pa.array(some)), "score": pa.array(score)})


def best_documents(
    texts: DataFrame, searches: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75, postings: int = 3_000_000, together: int = 20_000,
) -> DataFrame:
    """``search, rank, doc_id, score``: the ``k`` best of ``texts(doc_id, text)`` for ``searches(search, terms)``.

    A document counts if it has any term of the search; ties go to the smaller id.  Only
    terms that somebody searched for are counted.  Scores are summed as whole numbers, so
    that they don't depend on the order of the rows.

    Documents with about ``postings`` terms meet a block of searches in one task, which
    returns the best only.  There is a block for every ``together`` searches, but no more
    than 32, so that documents are copied no more often.  A search has ``k`` documents at least as good as the ``k``-th
    best for any one of its terms, so documents below that are left out at once.
    """
    docs = materialize(texts.select("doc_id", terms_of(F.col("text")).alias("terms")), "search_documents")
    total, mean = docs.agg(F.count(F.lit(1)), F.avg(F.size("terms"))).first()
    wanted = materialize(searches.select("search", F.explode("terms").alias("term")), "searches")
    counts = (
        docs.select("doc_id", F.size("terms").alias("len"), F.explode("terms").alias("term"))
        .join(wanted.select("term").distinct(), "term", "left_semi")
        .groupBy("doc_id", "len", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    counts = materialize(counts, "search_terms")
    spread = materialize(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumn("number", F.monotonically_increasing_id()), "term_numbers")
    rarity = F.log(1 + (total - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = (k1 + 1) * F.col("tf") / (F.col("tf") + k1 * (1 - b + b * F.col("len") / F.lit(mean or 1.0)))
    part = ((rarity * weight).cast("decimal(20,15)") * F.lit(10**15)).cast("long")
    parts = counts.join(spread, "term").select("doc_id", "number", part.alias("part")).repartition("doc_id").groupBy("doc_id", "number").agg(F.sum("part").alias("part"))
    parts = parts.groupBy("doc_id").agg(F.collect_list(F.struct("number", "part")).alias("parts"))
    parts = materialize(parts.select("doc_id", F.col("parts.number").alias("terms"), F.col("parts.part").alias("parts")), "search_parts")

    each = parts.select(F.explode(F.arrays_zip("terms", "parts")).alias("p")).select(F.col("p.terms").alias("number"), F.col("p.parts").alias("part"))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.col("part").desc()))
    kth = each.withColumn("place", place).where(F.col("place") == k).select("number", F.floor((F.col("part") + 500_000) / 1_000_000).alias("least"))
    asked = wanted.join(spread.join(kth, "number", "left"), "term").groupBy("search").agg(
        F.collect_list("number").alias("terms"), F.coalesce(F.max("least"), F.lit(0)).cast("long").alias("least")
    )
    asked = materialize(asked, "search_numbers")

    across = max(1, -(-(parts.agg(F.sum(F.size("terms"))).first()[0] or 0) // postings))
    down = min(32, max(1, -(-asked.count() // together)))
    cells = lambda own, others: F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(own)
    left = parts.select("*", F.pmod(F.xxhash64("doc_id"), F.lit(across)).cast("int").alias("x"), cells("y", down))
    right = asked.select("*", F.pmod(F.xxhash64("search"), F.lit(down)).cast("int").alias("y"), cells("x", across))
    types = f"search string, doc_id {texts.schema['doc_id'].dataType.simpleString()}, score long"
    scored = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(lambda d, s: _block_best(d, s, k), types)
    best = Window.partitionBy("search").orderBy(F.col("score").desc(), "doc_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("search", "rank", "doc_id", (F.col("score") / 1e9).alias("score"))
