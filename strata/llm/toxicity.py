"""Toxic passages: maximal scoring segments over word log-odds, calibrated by extreme values.

Words are weighed by how much more often labelled toxic texts use them (log-odds
with a Dirichlet prior, less its error).  A scan that is linear in the text
finds every maximal segment of positive total.  How high segments score by
chance in a text of that length is known from extreme-value theory, which turns
the segments of a document into one score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

_MARKS = ".,;:!?|\"'()[]{}*_-"

#: What every word without a weight takes from a segment.
GAP = 0.5


#: Words are also weighed by their first letters, for forms that the labelled texts lack.
STEM = 4


def _words(text: str | None) -> list[str]:
    return [w.strip(_MARKS) for w in (text or "").lower().split()]


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = set()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = ["", *_words(text), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                context = zlib.crc32(f"{before} {after}".encode())
                seen.add((toxic, word, context))
                if len(word) > STEM:
                    seen.add((toxic, word[:STEM] + "*", context))
        rows = list(zip(*seen)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[0], pa.int32()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.int64())],
            ["toxic", "word", "context"],
        )


def learn_words(docs: DataFrame, labels: DataFrame, max_docs: int = 5_000, max_words: int = 5_000, prior: float = 0.02, least: float = 3.0) -> dict[str, tuple[float, float]]:
    """Weights and background shares of the words that mark toxic texts: ``{word: (weight, share)}``.

    A word that ends in ``*`` stands for all longer words that begin so.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored).  At most
    ``max_docs`` labelled documents of each class are read, chosen by a hash of
    their ids, and at most ``max_words`` words of weight ``least`` or more are
    returned, so the model has a fixed size.  A word counts once per neighbourhood, its two adjacent words:
    copies of a document add nothing.  ``prior`` is the weight of the Dirichlet
    prior, the word shares of both classes together, as a part of all counts.
    """
    order = F.xxhash64("doc_id")
    sample = [labels.where(F.col("toxic") == c).select("doc_id", F.lit(c).alias("toxic")).distinct().orderBy(order, "doc_id").limit(max_docs) for c in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id").select("text", "toxic")
    seen = chosen.mapInArrow(_contexts, "toxic int, word string, context long").distinct().where("word <> ''")
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("y"), F.sum(1 - F.col("toxic")).alias("n"))
    total = counts.agg(F.sum("y").alias("all_y"), F.sum("n").alias("all_n"))
    alpha = prior * (F.col("y") + F.col("n"))
    beta = prior * (F.col("all_y") + F.col("all_n"))
    log_odds = lambda k, all_k: F.log((F.col(k) + alpha) / (F.col(all_k) + beta - F.col(k) - alpha))
    error = F.sqrt(1 / (F.col("y") + alpha) + 1 / (F.col("n") + alpha))
    weighed = counts.where("y > 1").crossJoin(total).select(  # a single row of totals
        "word", (log_odds("y", "all_y") - log_odds("n", "all_n") - 1.645 * error).alias("weight"), ((F.col("n") + alpha) / (F.col("all_n") + beta)).alias("share"),
    )
    best = weighed.where(F.col("weight") > least).orderBy(F.desc("weight"), "word").limit(max_words).collect()
    return {r.word: (r.weight, r.share) for r in best}


def chance_rate(weights: dict[str, tuple[float, float]]) -> float:
    """The rate at which chance segments thin out with their score: the root of ``sum(share * exp(rate * score)) = 1``."""
    rest = 1 - sum(share for _, share in weights.values())
    excess = lambda x: rest * math.exp(-GAP * x) + sum(s * math.exp(min(700, w * x)) for w, s in weights.values()) - 1
    low, high = 1e-9, 1.0
    while weights and excess(high) < 0:
        high *= 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return low


def maximal_segments(scored: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` of a text, in linear time.

    ``scored`` lists the positions that have a positive weight; all others cost ``GAP``.
    """
    stack: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, nearest with a lower start
    total, done = 0.0, 0
    for at, weight in scored:
        before = total - GAP * (at - done)
        total, done = before + weight, at + 1
        first, low = at, before
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= low:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= total:
                break
            first, low = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((first, at, low, total, j))
    return [(first, last, after - before) for first, last, before, after, _ in stack]


def toxic_passages(docs: DataFrame, weights: dict[str, tuple[float, float]], level: float = 0.5) -> DataFrame:
    """``(doc_id, score, passages)`` of every document: how surely it is toxic, and where.

    ``passages`` are the segments ``(first, last, score)`` in word positions that
    chance would not produce in the text.  Each lowers the expected number E of
    chance findings; the score is ``level / (level + E)``, 0 without passages.  Null
    and empty texts score 0.  One pass, no shuffle.
    """
    rate = chance_rate(weights)
    known = {w: s for w, (s, _) in weights.items() if not w.endswith("*")}
    stems = {w[:-1]: s for w, (s, _) in weights.items() if w.endswith("*")}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, passages = [], []
            for text in batch["text"].to_pylist():
                words = _words(text)
                found = [(i, known[w] if w in known else stems[w[:STEM]]) for i, w in enumerate(words) if w in known or w[:STEM] in stems]
                limit = math.log(len(words) + 1)
                kept = [s for s in maximal_segments(found) if rate * s[2] > limit]
                surprise = sum(rate * s[2] - limit for s in kept)
                scores.append(level / (level + math.exp(-surprise)) if kept else 0.0)
                passages.append([{"first": a, "last": b, "score": s} for a, b, s in kept])
            spans = pa.array(passages, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(scores, pa.float64()), spans], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double, passages array<struct<first:int,last:int,score:double>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, told by their ids, that no weight is learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from weights learned on the labelled documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    weights = learn_words(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return toxic_passages(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )
