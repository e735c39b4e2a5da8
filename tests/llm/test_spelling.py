"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

import pytest

from strata.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(words, letters, least, ratio):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= letters and c >= least}
    out, form = {}, {}
    for w in n:
        close = [v for v in n if near(w, v)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
        out[w] = [n[w], len(close), form[w], n[form[w]] if form[w] else None]
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w].append(root)
    return {w: tuple(r) for w, r in out.items()}


@pytest.mark.parametrize("letters,alphabet,sizes", [(7, "ab", (7, 11)), (7, "abcdeé", (6, 9)), (2, "abz", (1, 6)), (4, "ÿb𝒳", (3, 8))])
def test_variants(spark, letters, alphabet, sizes):
    rnd = random.Random(letters * len(alphabet))
    words = []
    for _ in range(260):
        word = "".join(rnd.choices(alphabet, k=rnd.randint(*sizes)))
        words += [word] * rnd.choice([1, 2, 2, 3, 25, 300])
        for _ in range(2):  # a misspelling, and one of that
            i = rnd.randrange(len(word))
            word = rnd.choice([word[:i] + word[i + 1 :], word[:i] + rnd.choice(alphabet) + word[i:], word[:i] + rnd.choice(alphabet) + word[i + 1 :]])
            words += [word] * rnd.choice([2, 2, 20]) if word else []
            word = word or "a"
    words += [None, "", None]
    got = spelling.variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int").select("word"), letters)
    rows = got.collect()
    want = brute(words, letters, 2, 10)
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == want
    assert len(rows) == len(want) and sum(w[1] > 0 for w in want.values()) > 50


def test_long_and_few_words(spark):
    words = ["z" * 3_000, "z" * 2_999, "z" * 3_001, "onlyone", "y" * 700 + "x" + "y" * 700, "y" * 1_400] * 2
    got = {r.word: (r.n, r.n_near, r.form) for r in spelling.variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {w: (2, k, None) for w, k in zip(words, [2, 1, 1, 0, 1, 1])}
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0


def test_states_are_shared():
    import numpy as np

    words = sorted(a + b for a in ("bak", "mak", "tak") for b in ("e", "er", "ing"))
    letters = np.array(words).view(np.uint32).reshape(len(words), -1)
    acceptor = spelling.Acceptor(np.concatenate([np.zeros((len(words), 1), np.uint32), letters], axis=1))
    # the end, the start, then what follows b m t, a, k, e, i, n and last r or g
    assert len(acceptor.first) - 1 == 9


def test_letter_runs(spark):
    row = spark.createDataFrame([("Été-ab1cd  ×xāy",), (None,)], "text string")
    assert [r[0] for r in row.select(spelling.letter_runs(row["text"], 2)).collect()] == [["Été", "ab", "cd", "×x"], []]
