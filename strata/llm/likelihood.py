"""Likelihood of texts over all their subword segmentations.

A unigram model over the pieces of an existing vocabulary gives every way to cut
a word into pieces a probability.  A forward recursion in log space sums over all
of them, so a text gets its marginal probability and not just that of its best
segmentation.  Pieces never cross words, so each distinct word is scored once for
the whole corpus and the texts only add up their words.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import in_blocks, written
from strata.sources.tables import read_table

#: Stands before every word, where the vocabulary has its mark for a word start; words have no spaces.
_START = b" "


def load_pieces(spark: SparkSession, path: str) -> dict[bytes, float]:
    """Pieces of a vocabulary with their scores as log probabilities, from any file system that Spark reads.

    Scores of merge-based vocabularies are negative ranks; a piece of rank r
    starts at a share in proportion to 1 / (r + 10).  Every single byte is a piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=bytes(spark.read.format("binaryFile").load(path).first().content))
    ranks = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            ranks.setdefault(bytes([int(model.id_to_piece(i)[3:5], 16)]), 100_000.0)
        elif not (model.is_control(i) or model.is_unknown(i)):
            ranks[model.id_to_piece(i).replace("▁", " ").encode()] = -model.get_score(i)
    total = sum(1 / (r + 10) for r in ranks.values())
    return {p: -math.log((r + 10) * total) for p, r in ranks.items()}


class Lattice:
    """All segmentations of words into pieces with log probabilities."""

    def __init__(self, pieces: dict[bytes, float]):
        self.scores = np.array(list(pieces.values()))
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        self.next = np.zeros((len(children), 256), np.int32)
        for node, below in enumerate(children):
            for byte, child in below.items():
                self.next[node, byte] = child
        self.piece = np.full(len(children), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def _edges(self, words: list[bytes]):
        """Edges ``(from, to, piece)`` of the lattices of all words, by distance from the word's start, then length."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(_START + (b"\xff" + _START).join(words) + b"\xff", np.uint8)
        place = np.arange(len(text)) - np.repeat(starts, sizes + 1)
        at = np.flatnonzero(place < np.repeat(sizes, sizes + 1))
        node, left, right, piece, length = np.zeros(len(at), np.int32), [], [], [], 0
        while len(at):
            node = self.next[node, text[at + length]]
            on = node > 0
            at, node = at[on], node[on]
            length += 1
            found = self.piece[node]
            whole = found >= 0
            left.append(at[whole])
            right.append(at[whole] + length)
            piece.append(found[whole])
        left, right, piece = np.concatenate(left), np.concatenate(right), np.concatenate(piece)
        key = place[right] * 256 + (right - left)
        order = np.argsort(key, kind="stable")
        key = key[order]
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])) if len(key) else np.zeros(1, np.int64)
        return starts, sizes, len(text), left[order], right[order], piece[order], cuts

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, summed over its segmentations."""
        starts, sizes, n, left, right, piece, cuts = self._edges(words)
        return self._forward(starts, n, left, right, self.scores[piece], cuts)[starts + sizes]

    @staticmethod
    def _forward(starts, n, left, right, score, cuts) -> np.ndarray:
        alpha = np.full(n, -np.inf)
        alpha[starts] = 0.0
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            to = right[a:b]  # within a run of equal distance and length no node occurs twice
            alpha[to] = np.logaddexp(alpha[to], alpha[left[a:b]] + score[a:b])
        return alpha

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times."""
        starts, sizes, n, left, right, piece, cuts = self._edges(words)
        score = self.scores[piece]
        alpha = self._forward(starts, n, left, right, score, cuts)
        beta = np.full(n, -np.inf)
        beta[starts + sizes] = np.log(counts) - alpha[starts + sizes]
        for a, b in zip(cuts[-2::-1].tolist(), cuts[:0:-1].tolist()):
            at = left[a:b]
            beta[at] = np.logaddexp(beta[at], beta[right[a:b]] + score[a:b])
        return np.bincount(piece, np.exp(alpha[left] + score + beta[right]), len(self.scores))


def learn_pieces(words: DataFrame, pieces: dict[bytes, float], ends: int, steps: int = 3) -> tuple[dict[bytes, float], float]:
    """Fit piece probabilities to ``words(word, c)`` by expectation maximisation; also that of the end of a text.

    Each step sums expected counts, one row per piece and task, so what reaches
    the driver is bounded by the vocabulary.
    """
    end = 0.0
    for _ in range(steps):

        def count(batches):
            lattice, total = Lattice(pieces), 0
            for batch in batches:
                total = total + lattice.expected(batch["word"].to_pylist(), batch["c"].to_numpy())
            if not isinstance(total, int):
                some = np.flatnonzero(total > 0)
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["piece", "n"])

        sums = {r.piece: r.n for r in words.where("c > 0").mapInArrow(count, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        smooth = 0.01
        total = sum(sums.values()) + smooth * len(pieces) + ends + 1
        pieces = {p: math.log((sums.get(i, 0.0) + smooth) / total) for i, p in enumerate(pieces)}
        end = math.log((ends + 1) / total)
    return pieces, end


def score_texts(docs: DataFrame, held_out: Column, pieces: dict[bytes, float], rows: int = 2000) -> DataFrame:
    """Scores of every document under models learned from those that aren't ``held_out``, a condition on ``doc_id``.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    Tokens are the words, A-Z in lower case, and one end per text.  ``base_score``
    is the log10 probability under add-one counts of whole tokens, ``score`` the
    marginal one over all segmentations.  A null text has an end only.
    """
    blocks = in_blocks(docs.select("doc_id", "text"), rows)
    flagged = blocks.withColumn("held_out", F.coalesce(held_out, F.lit(False)))

    def distinct(table: pa.Table) -> pa.Table:
        counts: dict[bytes, int] = {}
        for text, out in zip(table["text"].cast(pa.binary()).to_pylist(), table["held_out"].to_pylist()):
            step = 0 if out else 1
            for word in text.lower().split():
                counts[word] = counts.get(word, 0) + step
        block = pa.array([table["block"][0].as_py()] * len(counts), pa.int32())
        return pa.table({"block": block, "word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    used = written(flagged.groupBy("block").applyInArrow(distinct, "block int, word binary, n long"), "block_words")
    words = written(used.groupBy("word").agg(F.sum("n").alias("c")), "corpus_words")
    ends = docs.where(~F.coalesce(held_out, F.lit(False))).count()
    known = words.where("c > 0").agg(F.count(F.lit(1)).alias("v"), F.coalesce(F.sum("c"), F.lit(0)).alias("n")).first()
    n_all, n_distinct = known.n + ends, known.v + (ends > 0)
    pieces, end = learn_pieces(words, pieces, ends)

    def weigh(batches):
        lattice = Lattice(pieces)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lattice.forward(batch["word"].to_pylist()))], ["word", "c", "score"])

    scored = words.mapInArrow(weigh, "word binary, c long, score double")
    told = used.select("block", "word").join(scored, "word").select("block", "word", "c", "score")

    def add_up(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = [t.lower().split() for t in table["text"].cast(pa.binary()).to_pylist()]
        place = {w: i for i, w in enumerate(told["word"].to_pylist())}
        c, score = told["c"].to_numpy(), told["score"].to_numpy()
        base = np.log10((c + 1) / (n_all + n_distinct + 1))
        out = []
        for words in texts:
            at = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            out.append((len(words) + 1, int((c[at] > 0).sum()) + (ends > 0), float(base[at].sum()), float(score[at].sum())))
        n_tokens, n_known, base_score, marginal = (np.array(x) for x in zip(*out)) if out else (np.zeros(0),) * 4
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([n_all] * len(out), pa.int64()),
            "base_score": pa.array(base_score + math.log10((ends + 1) / (n_all + n_distinct + 1)), pa.float64()),
            "score": pa.array((marginal + end) / math.log(10), pa.float64()),
        })

    return flagged.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def likelihood_report(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents; a seventh of them, told by their ids, is held out.

    ``vocabulary`` is the path of a subword model, by default the 32k one in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return score_texts(read_table(spark, sf_dir, "documents"), held_out, load_pieces(spark, path))
