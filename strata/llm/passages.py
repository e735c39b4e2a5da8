"""Remove passages that an earlier document has, by fixed-block anchors.

Each document is cut into non-overlapping blocks of half a window; their hashes
are the anchors.  Every rolling run of that length probes them.  Since a window
of ``width`` words always holds one whole anchor of any document that shares it,
only windows around a hit need a closer look; those are compared as wholes, which
extends the hits to the maximal repeats.

Hashes travel packed, one row per task group and hash range, and the texts are
shuffled once, although three steps read them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import in_blocks, shuffle_partitions
from strata.llm.hashing import WordHashes, runs
from strata.sources.tables import read_table

_LOW = np.uint64((1 << 18) - 1)


class _Block:
    """The words of a block of documents, as hashes."""

    def __init__(self, table: pa.Table):
        self.texts = [t.split() for t in table["text"].cast(pa.binary()).to_pylist()]
        self.hashes, self.sizes = WordHashes().of(self.texts)
        self.ids = pc.fill_null(table["doc_id"], np.iinfo(np.int64).max).to_numpy()
        self.ends = np.cumsum(self.sizes)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.doc)) - (self.ends - self.sizes)[self.doc]

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``n`` words within a document."""
        hashes = runs(self.hashes, n)
        starts = np.flatnonzero(self.place[: len(hashes)] + n <= self.sizes[self.doc[: len(hashes)]])
        return starts, hashes[starts]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order that brings equal keys together, and where each group starts in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)


def _pack(codes: np.ndarray) -> np.ndarray:
    """The six low bytes of each value."""
    return np.ascontiguousarray(codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _unpack(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _by_part(parts: np.ndarray, *columns: np.ndarray):
    """``(part, column slices as bytes)`` for each part that occurs."""
    order, starts = _groups(parts)
    columns = [c[order] for c in columns]
    for a, b in zip(starts, [*starts[1:], len(parts)]):
        yield int(parts[order[a]]), [c[a:b].tobytes() for c in columns]


def without_repeats(docs: DataFrame, width: int = 13, rows: int = 1000) -> DataFrame:
    """``(doc_id, n_words, n_removed, passages, text)``: documents without what an earlier one has.

    A word goes if it lies in a window of ``width`` words that also starts in a
    document with a smaller id; the others are joined by single spaces.
    ``passages`` are the removed stretches ``(first, last)``, in word positions of
    the input.  A null text has no words; documents of equal id keep what they
    share, and a null id counts as the largest.
    """
    anchor = (width + 1) // 2
    parts = np.uint64(min(shuffle_partitions(docs.sparkSession), int(_LOW)))
    blocks = in_blocks(docs, rows)

    def probe(table: pa.Table) -> pa.Table:
        """Every rolling run once per block: its hash, if it is an anchor, if several documents have it."""
        block = _Block(table)
        starts, hashes = block.windows(anchor)
        order, first = _groups(hashes)
        doc, is_anchor = block.doc[starts][order], (block.place[starts] % anchor == 0)[order]
        last = np.concatenate([first[1:], [len(order)]]) - 1 if len(first) else first
        flags = np.maximum.reduceat(is_anchor, first).astype(np.uint64) * np.uint64(2) + (doc[first] != doc[last]) if len(first) else np.zeros(0, np.uint64)
        keys = hashes[order[first]] if len(first) else np.zeros(0, np.uint64)
        out = [(p, codes) for p, (codes,) in _by_part((keys & _LOW) % parts, _pack((keys >> np.uint64(18)) << np.uint64(2) | flags.astype(np.uint64)))]
        return pa.table({"part": pa.array([p for p, _ in out], pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(out), pa.int32()), "codes": pa.array([c for _, c in out], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        """The probes that hit an anchor of another document, back to the blocks that sent them."""
        codes = [_unpack(c) for c in table["codes"].to_pylist()]
        sender = np.repeat(np.arange(len(codes)), list(map(len, codes)))
        codes = np.concatenate(codes)
        order, first = _groups(codes >> np.uint64(2))
        flags = (codes & np.uint64(3))[order]
        documents = np.add.reduceat(1 + (flags & np.uint64(1)).astype(np.int64), first)
        hit = (documents > 1) & (np.maximum.reduceat(flags, first) > 1)
        hits = order[np.repeat(hit, np.diff(np.append(first, len(order))))]
        blocks, part = table["block"].to_pylist(), table["part"][0].as_py()
        out = [(blocks[s], c) for s, (c,) in _by_part(sender[hits], _pack(codes[hits] >> np.uint64(2)))]
        return pa.table({"block": pa.array([b for b, _ in out], pa.int32()), "part": pa.array([part] * len(out), pa.int32()), "codes": pa.array([c for _, c in out], pa.binary())})

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        """The windows around hits, with the smallest document of the block that has each."""
        out = []
        if len(table) and len(hits):
            block = _Block(table)
            starts, hashes = block.windows(anchor)
            found = np.concatenate([_unpack(c) << np.uint64(18) | np.uint64(p) for p, c in zip(hits["part"].to_pylist(), hits["codes"].to_pylist())])
            found.sort()
            keys = hashes >> np.uint64(18) << np.uint64(18) | (hashes & _LOW) % parts
            at = np.minimum(np.searchsorted(found, keys), len(found) - 1)
            hit = np.zeros(len(block.hashes) + width, np.int64)
            hit[starts[found[at] == keys]] = 1
            before = np.concatenate([[0], np.cumsum(hit)])
            starts, hashes = block.windows(width)
            near = before[starts + width - anchor + 1] > before[starts]
            starts, hashes = starts[near], hashes[near]
            if len(starts):
                order, first = _groups(hashes)
                low = np.minimum.reduceat(block.ids[block.doc[starts]][order], first)
                keys = hashes[order[first]]
                out = list(_by_part(keys % parts, keys, low))
        return pa.table({
            "part": pa.array([p for p, _ in out], pa.int32()), "block": pa.array([table["block"][0].as_py() if len(table) else 0] * len(out), pa.int32()),
            "windows": pa.array([c[0] for _, c in out], pa.binary()), "lowest": pa.array([c[1] for _, c in out], pa.binary()),
        })

    def earliest(table: pa.Table) -> pa.Table:
        """For each block, the windows that a smaller document of another block has, and that document."""
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        windows, lowest = read("windows", np.uint64), read("lowest", np.int64)
        sender = np.repeat(np.arange(len(windows)), list(map(len, windows)))
        windows, lowest = np.concatenate(windows), np.concatenate(lowest)
        order, first = _groups(windows)
        low = np.empty(len(order), np.int64)
        low[order] = np.repeat(np.minimum.reduceat(lowest[order], first), np.diff(np.append(first, len(order))))
        told = np.flatnonzero(low < lowest)
        blocks = table["block"].to_pylist()
        out = [(blocks[s], c) for s, c in _by_part(sender[told], windows[told], low[told])]
        return pa.table({"block": pa.array([b for b, _ in out], pa.int32()), "windows": pa.array([c[0] for _, c in out], pa.binary()), "lowest": pa.array([c[1] for _, c in out], pa.binary())})

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({f: [] for f in ("doc_id", "n_words", "n_removed", "passages", "text")}, schema=arrow)
        block = _Block(table)
        starts, hashes = block.windows(width)
        low = np.full(len(starts), np.iinfo(np.int64).max)
        if len(starts):
            order, first = _groups(hashes)
            lowest = np.minimum.reduceat(block.ids[block.doc[starts]][order], first)
            if len(known):
                windows = np.concatenate([np.frombuffer(x, np.uint64) for x in known["windows"].to_pylist()])
                others = np.concatenate([np.frombuffer(x, np.int64) for x in known["lowest"].to_pylist()])
                at = np.searchsorted(hashes[order[first]], windows)
                lowest[at] = np.minimum(lowest[at], others)
            low[order] = np.repeat(lowest, np.diff(np.append(first, len(order))))
        repeated = starts[low < block.ids[block.doc[starts]]]
        change = np.zeros(len(block.hashes) + 1, np.int64)
        change[repeated] += 1
        np.subtract.at(change, repeated + width, 1)
        gone = np.cumsum(change)[:-1] > 0
        removed, passages, texts = [], [], []
        for words, end in zip(block.texts, block.ends.tolist()):
            mask = gone[end - len(words) : end]
            n = int(mask.sum())
            removed.append(n)
            if n:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
                passages.append([{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])])
                words = [w for w, m in zip(words, mask.tolist()) if not m]
            else:
                passages.append([])
            texts.append(b" ".join(words))
        columns = [table["doc_id"], pa.array(block.sizes), pa.array(removed, pa.int64()), pa.array(passages, arrow.field("passages").type), pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.table(columns, schema=arrow)

    arrow = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
        ("passages", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("text", pa.string()),
    ])
    by_block = blocks.groupBy("block")
    probes = by_block.applyInArrow(probe, "part int, block int, codes binary")
    hits = probes.groupBy("part").applyInArrow(match, "block int, part int, codes binary")
    windows = by_block.cogroup(hits.groupBy("block")).applyInArrow(extend, "part int, block int, windows binary, lowest binary")
    known = windows.groupBy("part").applyInArrow(earliest, "block int, windows binary, lowest binary")
    return by_block.cogroup(known.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, passages array<struct<first:int,last:int>>, text string"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier document has in windows of 13, and a digest of the rest."""
    kept = without_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
