"""Collocations against plain counting, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import phrases
from strata.llm.hashing import WordHashes


def brute(rows, longest, least, contained, top):
    f, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        hidden = {p[i : i + k] for p, b in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * b >= contained * candidates[p[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in hidden:
                score, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    vocabulary = ["the", "of", "and", "Le", "é", "𝒳y", "a\x1cb", "日本", "\x85"] + ["".join(rnd.choices("abcdeou", k=rnd.randint(2, 6))) for _ in range(60)]
    idioms = ["new york city", "red herring", "Ad Hoc", "one of the best kept"]
    rows = [(rnd.choice(["en", "fr", None, "und", ""]), "".join(rnd.choice(vocabulary + idioms) + rnd.choice([" ", " ", " ", "\t", ", ", ".", "\n", " ; "]) for _ in range(rnd.choice([2, 30, 200])))) for _ in range(150)]
    return rows + [("en", None), (None, ""), ("de", " \t. "), ("en", "very long text indeed " * 3_000)] + [("fr", "the same row again")] * 12


@pytest.mark.parametrize("longest,least,contained,top,filter_bits,share", [(3, 10, 50, 2000, 20, 0.1), (3, 4, 80, 7, 10, 0.9), (4, 5, 50, 2000, 16, 0.0), (2, 3, 50, 50, 6, 0.3)])
def test_collocations(spark, texts, monkeypatch, longest, least, contained, top, filter_bits, share):
    found = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, longest, least: found(docs, longest, least, share, filter_bits))
    rows = spark.createDataFrame([(lang, text, "clash", 1, 2) for lang, text in texts], "lang string, text string, phrase string, n int, size int")
    got = [tuple(r) for r in phrases.collocations(rows, longest, least, contained, top).collect()]
    want = brute(texts, longest, least, contained, top)
    assert sorted(got) == want and len(want) > 10


def test_counts_beyond_64_bits(spark, monkeypatch):
    a = 4 * 10**12
    counts = [("en", 0, "", 10 * a), ("en", 1, "x", a + 7), ("en", 1, "y", 2 * a), ("en", 2, "x y", a)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(counts, "lang string, size int, phrase string, n long"))
    row = phrases.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row.score == 10**6 * a * a // ((a + 7) * 2 * a) and row.n == 10 * a


def test_no_phrases(spark):
    for rows in ([], [(None, None)], [("en", "")]):
        assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


def test_filter_that_holds_a_phrase_by_mistake():
    """A phrase is counted in one pass even if a filter held both of its halves before all of its words."""

    def filter_of(*held):
        bits = np.zeros(1 << 10, np.uint64)
        for phrase in held:
            words, _ = WordHashes().of([phrase.encode().split()])
            for slot in np.concatenate(phrases._slots(phrases._phrase_hashes(words, len(words), "en"), len(bits) * 64)):
                bits[slot >> np.uint64(6)] |= np.uint64(1) << (slot & np.uint64(63))
        return bits

    first = filter_of("b", "c", "a b", "b c")
    second = first | filter_of("a")
    counted = Counter()
    for before, now in ((None, first), (first, second)):
        for batch in phrases._counted([b"a b c"] * 2, "en", phrases._Vocabulary(), 3, before, now):
            counted.update({r["phrase"]: r["n"] for r in batch.to_pylist() if r["size"] > 1})
    assert counted == {"a b": 2, "b c": 2, "a b c": 2}
