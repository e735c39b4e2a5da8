"""Byte-level BPE encoding and decoding with a queue of merge ranks.

The pieces of many texts are laid out as one linked list of tokens.  Positions
whose next merge has rank r wait in bucket r; a two-level bitmap marks the
buckets in use, and its lowest set bit is the next rank to merge.  All positions
of a bucket are merged at once, whatever piece they belong to, since merges of
different pieces don't touch.  An entry whose pair has changed since it was
queued is stale and is skipped.  The work per merge doesn't depend on the length
of a piece, which suits very long ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType

from strata.llm.common import slices
from strata.sources.tables import read_table


class _Ranks:
    """A set of ranks in use: Python integers as words of a bitmap, one summary word above them."""

    WIDTH = 256

    def __init__(self, n: int):
        self.words = [0] * (n // self.WIDTH + 1)
        self.summary = 0

    def add(self, rank: int) -> None:
        word, bit = divmod(rank, self.WIDTH)
        self.words[word] |= 1 << bit
        self.summary |= 1 << word

    def pop_first(self) -> int:
        """Remove and return the lowest rank (find first set, level by level)."""
        word = (self.summary & -self.summary).bit_length() - 1
        bits = self.words[word]
        low = bits & -bits
        self.words[word] = bits ^ low
        if bits == low:
            self.summary &= self.summary - 1
        return word * self.WIDTH + low.bit_length() - 1


class BytePairs:
    """Merge ranks of a vocabulary, given as the lines of a rank file: ``base64(token) rank``."""

    def __init__(self, rank_lines: Sequence[str]):
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, rank_lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = sorted(
            (ranks[token[:i]] * len(self.tokens) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pair_keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.array([r for _, r in pairs] + [-1])

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, -1 if the vocabulary has none."""
        keys = left * len(self.tokens) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of every piece, each encoded on its own, and the ids of all, one after another."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(ends) else 0
        ids = np.full(n + 2, -1, np.int64)
        ids[1 : n + 1] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after, before = np.arange(1, n + 3), np.arange(-1, n + 1)
        # the rank at which a position merges with the next one; -1 at the end of a piece
        rank = np.full(n + 2, -1, np.int64)
        rank[1:n] = self._rank_of(ids[1:n], ids[2 : n + 1]) if n > 1 else -1
        rank[ends] = -1
        rank[0] = -1
        last = np.zeros(n + 2, bool)
        last[ends] = True
        last[0] = last[n + 1] = True

        merged = np.zeros(n + 2, bool)
        used, buckets = _Ranks(len(self.tokens)), {}

        def queue(at: np.ndarray) -> None:
            at = at[rank[at] >= 0]
            if not len(at):
                return
            ranks = rank[at]
            if len(at) > 1:
                order = np.argsort(ranks, kind="stable")
                at, ranks = at[order], ranks[order]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                starts = [0, *cuts.tolist(), len(at)]
            else:
                starts = [0, 1]
            firsts = ranks[starts[:-1]].tolist()
            for r, a, b in zip(firsts, starts, starts[1:]):
                if r in buckets:
                    buckets[r].append(at[a:b])
                else:
                    buckets[r] = [at[a:b]]
                    used.add(r)

        queue(np.arange(1, n + 1))
        while used.summary:
            r = used.pop_first()
            waiting = buckets.pop(r)
            at = waiting[0]
            if len(waiting) > 1:
                at = np.sort(np.concatenate(waiting))
                at = at[np.concatenate([[True], at[1:] != at[:-1]])]
            at = at[rank[at] == r]  # others are stale
            if not len(at):
                continue
            follows = after[at]
            if len(at) > 1:
                # in a run such as aaaa the pairs overlap: every other one merges, from the left
                chained = np.flatnonzero(follows[:-1] == at[1:])
                if len(chained):
                    linked = np.zeros(len(at), bool)
                    linked[chained + 1] = True
                    index = np.arange(len(at))
                    run = index - np.maximum.accumulate(np.where(linked, 0, index))
                    at, follows = at[run % 2 == 0], follows[run % 2 == 0]
            beyond = after[follows]
            ids[at] = r
            ids[follows] = -1
            rank[follows] = -1
            after[at] = beyond
            before[beyond] = at
            last[at] = last[follows]
            right = ~last[at]
            rank[at] = -1
            rank[at[right]] = self._rank_of(ids[at[right]], ids[beyond[right]])
            left = before[at]
            open_left = ~last[left]
            left = left[open_left]
            rank[left] = self._rank_of(ids[left], ids[after[left]])
            merged[at] = True
            queue(np.sort(np.concatenate([at, left[~merged[left]]])))
            merged[at] = False
        kept = ids[1 : n + 1] >= 0
        return _sums(kept.astype(np.int64), sizes), ids[1 : n + 1][kept].astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


#: Where a text is split before merging: contractions, letters, numbers, other marks, white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: A space between two characters that aren't white space always starts a new piece.
_SINGLE_SPACE = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
_OTHER_SPACE = re.compile(r"^ | $|\s | \s")


class TextEncoder:
    """Encodes texts by chunks, the parts between single spaces, which split and merge on their own.

    What a chunk becomes is kept for later batches, up to ``keep`` chunks.
    """

    def __init__(self, pairs: BytePairs, keep: int = 200_000):
        self.pairs, self.keep = pairs, keep
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # a chunk that follows a space, without it, and its place below
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode_pieces(self, split: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of each list of pieces; equal pieces are merged once."""
        place: dict[str, int] = {}
        codes = np.fromiter((place.setdefault(p, len(place)) for x in split for p in x), np.int64)
        sizes, ids = self.pairs.encode([p.encode() for p in place])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        return _sums(sizes[codes], counts), _gather(ids, sizes, codes)

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(sizes, ids)``: the number of tokens of each text, and the ids of all texts one after another."""
        if len(self.known) > self.keep:
            self._forget()
        known = self.known
        chunks = [(_SINGLE_SPACE.split(t) if _OTHER_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
        first = [c[0] if c else "" for c in chunks]
        rest = [c[1:] for c in chunks]
        new = list(set(chain.from_iterable(rest)).difference(known))
        split = [[" " + c] if c.isalpha() else SPLIT.findall(" " + c) for c in new]
        sizes, ids = self._encode_pieces(split + [SPLIT.findall(c) for c in first])
        known.update(zip(new, range(len(known), len(known) + len(new))))
        cut = int(sizes[: len(new)].sum())
        self.sizes = np.concatenate([self.sizes, sizes[: len(new)]])
        self.ids = np.concatenate([self.ids, ids[:cut]])

        # the first chunks of this batch stand behind the known ones
        counts = np.fromiter(map(len, rest), np.int64, len(rest)) + 1
        codes = np.empty(int(counts.sum()), np.int64)
        starts = np.cumsum(counts) - counts
        at_start = np.zeros(len(codes), bool)
        at_start[starts] = True
        codes[at_start] = np.arange(len(self.sizes), len(self.sizes) + len(first))
        codes[~at_start] = np.fromiter(map(known.__getitem__, chain.from_iterable(rest)), np.int64, len(codes) - len(first))
        all_sizes = np.concatenate([self.sizes, sizes[len(new) :]])
        return _sums(all_sizes[codes], counts), _gather(np.concatenate([self.ids, ids[cut:]]), all_sizes, codes)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``counts`` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _gather(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids of the lists that ``codes`` name, one after another."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[codes]
    shift = starts[codes] - (np.cumsum(taken) - taken)
    return ids[np.repeat(shift, taken) + np.arange(int(taken.sum()))]


def byte_pairs(spark: SparkSession, path: str) -> BytePairs:
    """The vocabulary of a rank file, from any file system that Spark reads."""
    return BytePairs([r.value for r in spark.read.text(path).collect()])


def _encode(pairs: BytePairs, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(pairs)
    for batch in batches:
        for part in slices(batch):
            sizes, ids = encoder.encode_batch(pc.fill_null(part["text"], "").to_pylist())
            tokens = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids.astype(np.int32))
            rest = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, tokens], [*rest.schema.names, "token_ids"])


def encode_texts(docs: DataFrame, pairs: BytePairs) -> DataFrame:
    """Replace ``text`` by ``token_ids`` (``array<int>``); a null text has none.  One pass, no shuffle."""
    docs = docs.drop("token_ids")
    rest = StructType([f for f in docs.schema if f.name != "text"])
    return docs.mapInArrow(lambda batches: _encode(pairs, batches), rest.add("token_ids", ArrayType(IntegerType())))


def token_report(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the bytes that they decode to.

    ``vocabulary`` is the path of a rank file, by default the 50k byte-level one in ``$TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pairs = byte_pairs(spark, path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decimal = list(map(str, range(len(pairs.tokens))))
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for part in _encode(pairs, batches):
            ids, ends = part["token_ids"].values.to_numpy(), part["token_ids"].offsets.to_numpy()
            each = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].cast(pa.int64()),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([sha(" ".join(map(decimal.__getitem__, x)).encode()) for x in each]),
                    pa.array([sha(pairs.decode(x)) for x in each]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
