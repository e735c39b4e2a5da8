"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are mined in the manner of Toivonen.  A sample of the documents
proposes phrases.  One pass over all documents then counts these exactly, and with
them their negative border: every phrase that wasn't proposed itself while all shorter
phrases in it were.  Where a phrase of the border turns out to be frequent, the sample
has missed it, and a further pass counts what that phrase opens, until no pass finds
anything new.  No phrase that is frequent can be missed that way, whatever the sample
holds; a poor sample costs passes only.

The set of proposed phrases is kept as a bit filter of fixed size, so what the tasks
get doesn't grow with the corpus.  A filter may take a phrase for a proposed one by
mistake; then more is counted than needed and nothing else changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.common import text_or_empty, written
from strata.llm.hashing import WordHashes, mixed, runs
from strata.sources.tables import read_table

#: ``.`` stands for all characters that end a piece, a space for both that end a word.
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b".......... ")

_COUNTS = "lang string, size int, phrase string, n long"
_GROUP_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def _in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter holds; each sets two bits."""
    found = np.ones(len(hashes), bool)
    for slot in _slots(hashes, len(bits) * 64):
        found &= (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found


def _slots(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(size - 1), (hashes >> np.uint64(32)) & np.uint64(size - 1)


def _phrase_hashes(words: np.ndarray, size: int, lang: str) -> np.ndarray:
    """Hash of the phrase of ``size`` words at each position that has so many left."""
    return mixed(runs(words, size) ^ np.uint64(WordHashes()[lang.encode()]))


class _Vocabulary(dict):
    """Numbers of words from 1; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b".": 0})
        self.words, self.hashes = [b"."], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def _distinct(ids: np.ndarray, limit: int, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One start of each different run of ``size`` ids (below ``limit``) among those at ``starts``, and how many are equal."""
    codes, bound = ids[starts], limit
    for k in range(1, size):
        if bound * limit >= 1 << 63:
            different, codes = np.unique(codes, return_inverse=True)
            bound = len(different)
        codes, bound = codes * limit + ids[starts + k], bound * limit
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    return starts[order[first]], np.diff(np.append(first, len(codes)))


def _counted(texts: list[bytes], lang: str, numbers: _Vocabulary, longest: int, before: np.ndarray | None, now: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of some texts of one language.

    A phrase of two words and more counts if ``now`` holds all shorter phrases in it
    and ``before`` doesn't; without ``now`` all phrases count.  Words count unless
    there is a ``before``, and their number comes as the phrase of size 0.
    """
    tokens = b" . ".join(t.lower().translate(_BREAKS).replace(b".", b" . ") for t in texts).split()
    ids = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    words, word_hashes = pa.array(numbers.words, pa.binary()).cast(pa.string()), np.array(numbers.hashes, np.uint64)

    def held(bits: np.ndarray, size: int) -> np.ndarray:
        """Whether a filter holds the phrase of ``size`` words at each position."""
        if size == 1:
            return _in(bits, _phrase_hashes(word_hashes, 1, lang))[ids]
        return _in(bits, _phrase_hashes(word_hashes[ids], size, lang))

    def rows(size: int, starts: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(starts), 100_000):
            at, part = starts[i : i + 100_000], n[i : i + 100_000]
            phrase = pc.binary_join_element_wise(*(words.take(pa.array(ids[at + k])) for k in range(size)), " ")
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(np.full(len(at), size, np.int32)), phrase, pa.array(part)], ["lang", "size", "phrase", "n"])

    starts, known = np.flatnonzero(ids), np.ones(len(ids), bool)
    if before is None and len(starts):
        yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([0], pa.int32()), pa.array([""]), pa.array([len(starts)], pa.int64())], ["lang", "size", "phrase", "n"])
        yield from rows(1, *_distinct(ids, len(words), starts, 1))
    for size in range(2, longest + 1):
        starts = starts[starts + size <= len(ids)]
        starts = starts[ids[starts + size - 1] > 0]
        new = np.ones(len(starts), bool)
        if now is not None:
            inside = held(now, size - 1)
            starts = starts[inside[starts] & inside[starts + 1]]
            new = np.ones(len(starts), bool)
            if before is not None:
                # A filter may hold a phrase by mistake and lack a word of it, so each size builds on the one before.
                inside = held(before, size - 1)
                known[starts] &= inside[starts] & inside[starts + 1]
                new = ~known[starts]
        yield from rows(size, *_distinct(ids, len(words), starts[new], size))


def _counts(docs: DataFrame, longest: int, before: np.ndarray | None = None, now: np.ndarray | None = None, chunk_bytes: int = 8 << 20) -> DataFrame:
    """``(lang, size, phrase, n)`` of all documents, see :func:`_counted`."""

    def read(batches):
        numbers, waiting, size = _Vocabulary(), {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                waiting.setdefault(lang, []).append(text.as_py())
                size += len(waiting[lang][-1])
                if size >= chunk_bytes:
                    for lang, texts in waiting.items():
                        yield from _counted(texts, lang, numbers, longest, before, now)
                    numbers, waiting, size = numbers if len(numbers) < 300_000 else _Vocabulary(), {}, 0
        for lang, texts in waiting.items():
            yield from _counted(texts, lang, numbers, longest, before, now)

    # The tasks have summed up what they read, so there is little left to combine before the shuffle.
    return docs.mapInArrow(read, _COUNTS).repartition("lang", "size", "phrase").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def _filter(phrases: DataFrame, size: int) -> np.ndarray:
    """Bit filter of ``size`` bits that holds all ``phrases``; the driver gets its set words only."""

    def read(batches):
        known = WordHashes()
        for batch in batches:
            phrases = [p.split(b" ") for p in batch["phrase"].cast(pa.binary()).to_pylist()]
            words, sizes = known.of(phrases)
            starts, langs = np.cumsum(sizes) - sizes, np.array(batch["lang"].to_pylist())
            hashes = [np.zeros(0, np.uint64)]
            for k in np.unique(sizes):
                for lang in np.unique(langs[sizes == k]):
                    hashes.append(_phrase_hashes(words, int(k), str(lang))[starts[(sizes == k) & (langs == lang)]])
            bits = np.unique(np.concatenate(_slots(np.concatenate(hashes), size)))
            word, first = np.unique(bits >> np.uint64(6), return_index=True)
            value = np.bitwise_or.reduceat(np.uint64(1) << (bits & np.uint64(63)), first) if len(word) else bits
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(value.view(np.int64))], ["word", "bits"])

    found = phrases.select("lang", "phrase").mapInArrow(read, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(size // 64, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, sample_share: float = 0.1, filter_bits: int = 26) -> DataFrame:
    """``(lang, size, phrase, n)``: all phrases of up to ``longest`` words that occur ``least`` times in a language.

    ``docs`` has ``lang`` and ``text``; texts without language count as ``und``, null
    texts as empty.  A-Z is lower-cased, words are divided by spaces and tabs, and no
    phrase reaches over ``. , ; : ! ?`` or a line break.  The phrase of size 0 is the
    number of all words of a language.  ``sample_share`` of the documents propose
    phrases and ``2 ** filter_bits`` bits remember them; neither changes the result.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(10_000)) < int(sample_share * 10_000))
    # A sample holds the expected number of times or more only half of the time, so that less must do.
    proposed = _counts(sample, longest - 1).where((F.col("size") > 0) & (F.col("n") >= max(2, int(least * sample_share / 2))))
    now, before, found = _filter(proposed, 1 << filter_bits), None, None
    while True:
        counted = written(_counts(rows, longest, before, now).where((F.col("n") >= least) | (F.col("size") == 0)), "phrase_counts")
        found = counted if found is None else found.unionByName(counted)
        more = now | _filter(counted.where((F.col("size") > 0) & (F.col("size") < longest)), 1 << filter_bits)
        if (more == now).all():
            return found
        before, now = now, more


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2_000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language by score.

    Cutting a phrase that occurs ``a`` times in two leaves parts that occur ``l`` and
    ``r`` times and a score of ``floor(1000000 * a * a / (l * r))``; the cut that
    scores lowest counts, the first of equal ones.  A phrase goes if it lies inside a
    longer frequent one that has ``contained`` percent of its occurrences.  Ties in
    the order go to the larger ``a``, then to the smaller phrase.  Empty tables and
    texts without words give no rows; see :func:`frequent_phrases` for what counts.
    """
    found = frequent_phrases(docs, longest, least)
    parts = found.where("size > 0")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    first = F.expr("substring_index(phrase, ' ', cut)")
    cuts = (
        phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumn("first", first)
        .withColumn("rest", F.substr("phrase", F.char_length("first") + 2))
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")).cast("decimal(31,0)")).withColumn("under", exact("l") * exact("r"))
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("best")).select("lang", "phrase", "a", "best.score", "best.l", "best.r")

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: F.array_join(F.slice(words, i, k), " "))))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < contained * F.col("a"), F.lit(True)))

    ranked = kept.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    spark = docs.sparkSession
    limit = spark.conf.get(_GROUP_LIMIT)
    spark.conf.set(_GROUP_LIMIT, str(top))  # each task then sends on its best rows of a language only
    try:
        best = written(ranked, "collocations")
    finally:
        spark.conf.set(_GROUP_LIMIT, limit)
    totals = found.where("size = 0").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
