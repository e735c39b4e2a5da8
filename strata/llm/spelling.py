"""Spelling variants: words of a vocabulary that one edit turns into each other.

The vocabulary is kept as a minimised finite-state acceptor ``A``.  Composing it with
a transducer ``E`` of exactly one edit and with itself again gives a machine whose
accepted pairs are the words one inserted, deleted or replaced letter apart.

The machine is enumerated by initial states.  If two words are one edit apart, the
first halves of both are equal or the last halves are, so each word enters the
partition of its first half and, read backwards, that of its last half.  A partition
starts where its half has been read, and only edits behind that are left.  Partitions
are dealt into blocks of about equal size; a block is one call, however large the
vocabulary is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import shuffle_partitions, written
from strata.llm.hashing import mixed


def letter_runs(text: Column, least: int = 1) -> Column:
    """The longest runs of Latin letters (to U+00FF) in a text that have ``least`` letters; null gives none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))


def _spread(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``n`` members each: the group of every member, and its number in the group."""
    group = np.repeat(np.arange(len(n)), n)
    return group, np.arange(len(group)) - (np.cumsum(n) - n)[group]


class Acceptor:
    """Minimised acceptor of the rows of ``letters``: a start in the first column, then a word, then zeros.

    Rows are sorted and differ.  States are numbered; the arcs of a state lie together,
    ordered by letter, and the letter 0 ends a word.  ``skip`` of an arc is the number of
    words that leave its state by earlier arcs, so that the skips along a word add up to
    its row.  ``starts`` has row and state of each start.
    """

    def __init__(self, letters: np.ndarray) -> None:
        rows, width = letters.shape
        fork = np.ones(rows, int) * -1  # the first column in which a row differs from the one before
        different = letters[1:] != letters[:-1]
        fork[1:] = different.argmax(axis=1)
        spelled = np.concatenate([letters[:, 1:] != 0, np.zeros((rows, 1), bool)], axis=1)
        # From the last letters on: two nodes are one state if their arcs agree in letters and states.
        hashes, nodes, arcs = [np.zeros((1, 2), np.uint64)], 1, []
        below_row, below_node = np.zeros(0, int), np.zeros(0, int)
        for depth in range(width - 1, -1, -1):
            alive = np.ones(rows, bool) if depth == 0 else letters[:, depth] != 0
            row = np.flatnonzero(alive & (fork <= depth))
            ends = row[~spelled[row, depth]]
            child_row = np.concatenate([ends, below_row])
            letter = np.concatenate([np.zeros(len(ends), np.uint32), letters[below_row, min(depth + 1, width - 1)]])
            child = np.concatenate([np.zeros(len(ends), int), below_node])
            order = np.lexsort((letter, child_row))
            child_row, letter, child = child_row[order], letter[order], child[order]
            parent = np.searchsorted(row, child_row, side="right") - 1
            if len(row):
                below = np.where(child[:, None] > 0, hashes[-1][np.maximum(0, child - (nodes - len(hashes[-1])))], np.uint64(0))
                arc_hash = np.stack([mixed(below[:, i] + mixed(letter + np.uint64(77 + i))) for i in (0, 1)], axis=1)
                hashes.append(np.add.reduceat(arc_hash, np.searchsorted(parent, np.arange(len(row))), axis=0))
                arcs.append((nodes + parent, letter, child, child_row - row[parent]))
            below_row, below_node = row, nodes + np.arange(len(row))
            nodes += len(row)
        of, letter, child, skip = (np.concatenate(x) for x in zip(*arcs))
        hashed = np.concatenate(hashes)
        order = np.lexsort((hashed[:, 1], hashed[:, 0]))
        state = np.empty(nodes, int)
        state[order] = np.cumsum(np.concatenate([[False], (hashed[order][1:] != hashed[order][:-1]).any(axis=1)]))
        of, child = state[of], state[child]
        order = np.lexsort((letter, of))
        order = order[np.concatenate([[True], (of[order][1:] != of[order][:-1]) | (letter[order][1:] != letter[order][:-1])])]
        self.letter, self.target, self.skip = letter[order].astype(np.int64), child[order], skip[order]
        self.first = np.searchsorted(of[order], np.arange(state.max() + 2))
        self._code = of[order] * (1 << 21) + self.letter
        self.starts = below_row, state[below_node]

    def arcs(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs of each state: the position in ``state``, and the arc."""
        group, i = _spread(self.first[state + 1] - self.first[state])
        return group, self.first[state][group] + i

    def arc(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The arc of each state with a letter, -1 where there is none."""
        code = state * (1 << 21) + letter
        at = np.minimum(np.searchsorted(self._code, code), len(self._code) - 1)
        return np.where(self._code[at] == code, at, -1)


def composed(a: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``(x, y)``, ``x < y``, of words with the same start that exactly one edit turns into each other.

    A state of the composition is a state of each acceptor and whether the edit is
    done.  All of them advance together, a letter at a time.
    """
    row, state = a.starts
    x = y = p = q = np.zeros(0, np.int64)
    found = []
    while len(row) or len(x):
        # after the edit both read the same letters
        group, arc = a.arcs(p)
        other = a.arc(q[group], a.letter[arc])
        both = other >= 0
        group, arc, other = group[both], arc[both], other[both]
        x, y, p, q = x[group] + a.skip[arc], y[group] + a.skip[other], a.target[arc], a.target[other]
        over = a.letter[arc] == 0
        found.append(np.stack([np.minimum(x, y)[over], np.maximum(x, y)[over]]))
        x, y, p, q = (z[~over] for z in (x, y, p, q))
        # before it both are in the same state
        group, arc = a.arcs(state)
        own = a.letter[arc] > 0
        group, arc = group[own], arc[own]
        later = np.searchsorted(group, group, side="right") - np.arange(len(group)) - 1
        one, i = _spread(later)
        two = one + i + 1
        here, there = row[group] + a.skip[arc], a.target[arc]
        # replaced: two letters of one state; inserted: one side stays behind
        x, y = np.concatenate([x, here[one], row[group]]), np.concatenate([y, here[two], here])
        p, q = np.concatenate([p, there[one], state[group]]), np.concatenate([q, there[two], there])
        row, state = here, there
    pairs = np.unique(np.concatenate(found, axis=1), axis=1)
    return pairs[0], pairs[1]


def _near(words: list[str], backwards: list[bool], shorter: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that are one edit apart, where the shorter one has ``shorter`` letters.

    Only pairs of equal direction and number count, read backwards those whose first
    halves differ, as the others are found forwards.
    """
    found = [np.zeros((2, 0), np.int64)]
    classes = np.array([n.bit_length() for n in shorter])
    for c in np.unique(classes):  # so that long words don't widen the rows of short ones
        at = np.flatnonzero(classes == c)
        starts, fronts, rest = {}, {}, []
        start, front = np.zeros(len(at), np.uint32), np.zeros(len(at), np.int64)
        for i, k in enumerate(at):
            word, n = words[k], shorter[k]
            half = n // 2
            front[i] = fronts.setdefault(word[:half], len(fronts)) if backwards[k] else -1 - i
            if backwards[k]:
                word, half = word[::-1], n - half
            start[i] = starts.setdefault((backwards[k], n, word[:half]), len(starts))
            rest.append(word[half:])
        several = np.bincount(start)[start] > 1
        if not several.any():
            continue
        at, start, front = at[several], start[several], front[several]
        rest = np.array(rest)[several]
        letters = np.concatenate([start[:, None], rest.view(np.uint32).reshape(len(rest), -1)], axis=1)
        order = np.lexsort(letters.T[::-1])
        x, y = composed(Acceptor(letters[order]))
        x, y = order[x], order[y]
        size, n = np.array([len(words[k]) for k in at]), np.array([shorter[k] for k in at])
        own = (np.minimum(size[x], size[y]) == n[x]) & (front[x] != front[y])
        found.append(np.stack([at[x[own]], at[y[own]]]))
    pairs = np.concatenate(found, axis=1)
    return pairs[0], pairs[1]


def near_words(counted: DataFrame, block: int = 60_000) -> DataFrame:
    """``(word, n_near, best)`` for each word of ``counted(word, n)`` that has others one edit away.

    ``best`` is the one of them with the largest ``n``, the smallest of equal ones, as
    ``(-n, word)``.  Words differ and have two letters at least.
    """
    size = F.char_length("word")
    keyed = (
        counted.withColumn("shorter", F.explode(F.array(size, size - 1))).where("shorter > 1")
        .withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True))))
    )
    half = F.floor(F.col("shorter") / 2).cast("int")
    start = F.when(F.col("backwards"), F.right("word", F.col("shorter") - half)).otherwise(F.left("word", half))
    blocks = max(1, -(-4 * counted.count() // block))
    keyed = keyed.withColumn("block", F.pmod(F.xxhash64("backwards", "shorter", start), F.lit(blocks)))

    def pair(table: pa.Table) -> pa.Table:
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        a, b = _near(words, table["backwards"].to_pylist(), table["shorter"].to_pylist())
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        by_word = np.argsort(np.array(words, object))
        place = np.empty(len(words), np.int64)
        place[by_word[np.argsort(-n[by_word], kind="stable")]] = np.arange(len(words))
        order = np.lexsort((place[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])[: len(a)])
        best = pa.StructArray.from_arrays([pa.array(-n[b[first]]), table["word"].combine_chunks().take(pa.array(b[first]))], ["less", "word"])
        return pa.table({"word": table["word"].take(pa.array(a[first])), "n_near": pa.array(np.diff(np.append(first, len(a)))), "best": best})

    pairs = (
        keyed.repartition(min(blocks, 8 * shuffle_partitions(counted.sparkSession)), "block").groupBy("block")
        .applyInArrow(pair, "word string, n_near long, best struct<less: long, word: string>")
    )
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def variants(words: DataFrame, letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for the vocabulary of ``words(word)``, a row for each occurrence.

    Words of fewer than ``letters`` letters or ``least`` occurrences are left out, null
    ones too.  The ``form`` of a word is the most frequent word one edit away, the
    smallest of equal ones, if it has ``ratio`` times the occurrences; ``root`` is
    where the forms of forms lead, the word itself if it has none.
    """
    counted = written(words.where(F.char_length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "vocabulary")
    near = counted.join(near_words(counted), "word", "left")
    has_form = -F.col("best.less") >= ratio * F.col("n")
    out = written(
        near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")),
        "forms",
    )
    # Each round doubles the steps that a root lies ahead; counts grow by ratio with each step, so there are few.
    roots = out.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return out.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
