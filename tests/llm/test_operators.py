"""The text operators against plain Python versions, on small tables with odd rows.

All texts here are made up for the tests, credentials and insults included.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import bpe, chat, components, likelihood, mixing, neighbours, passages, quality, secrets, toxicity, vectors

COLUMNS = "doc_id long, text string, source string, size string, row int, measures int"


def words(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    vocabulary = ["the", "of", "and", "Le", "é", "x1", "a.b", "日本"] + ["".join(rnd.choices("abcdeou", k=rnd.randint(2, 7))) for _ in range(300)]
    make = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    out = [make(rnd.choice([3, 15, 40, 120, 300])) for _ in range(60)]
    shared = make(50)
    out += [f"{make(20)}\n{shared} {make(rnd.randint(0, 30))}" for _ in range(12)]
    base = out[4] + " " + make(150)
    for _ in range(25):  # near copies, and near copies of those
        changed = base.split(" ")
        for _ in range(rnd.randint(0, 6)):
            changed[rnd.randrange(len(changed))] = rnd.choice(vocabulary)
        out.append(" ".join(changed))
        base = out[-1] if rnd.random() < 0.3 else base
    out += [out[3]] * 5 + [None, "", " \n\t ", "one", "one", "two words", "\x1c \x85\xa0 x", "z" * 30_000, make(3_000), "ab " * 200]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 % 211, t, f"s{i % 4}" if i % 9 else None, "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(None, None, None, None, None, None)] * 2 + [(7, "same text again", "s", "", 0, 0)] * 2, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_quality_measures(docs):
    for r in quality.with_measures(docs.drop("measures")).collect():
        w, m = [x.decode() for x in words(r.text)], r.measures
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (m.n_words, m.word_chars, m.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert m.n_dup_lines == len(lines) - len(set(lines))
        assert m.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))


def test_quality_rules_keep_columns(docs, odd, empty):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert {r.measures for r in kept.collect()} == {2}
    assert quality.keep_good(odd).count() == 0 and quality.keep_good(empty).count() == 0


def test_secret_spans(spark):
    rnd = random.Random(3)
    bits = ["token = 'abcdefgh1'", "secret: token: abcdefghij", "PassWd=short", "API_key:12345678", "AKIA" + "Z9" * 8, "AKIAshort", "0a" * 20, "0a" * 15, "é😀 ", "\n", "api-key=zzzzzzzzz", "token=" * 3]
    made = ["".join(rnd.choices(bits, k=rnd.randint(0, 9))) for _ in range(80)] + [None, "token=abcdefgh " * 700]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(made)], "doc_id long, text string, source string")
    source = rows["source"]
    for r in secrets.scan(rows, source, source, ["doc_id", "text"]).collect():
        text, spans = r.doc.text or "", []
        assign = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
        spans += [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [(s.start, s["rank"], s.stop) for s in r.secrets if s.sure] == sorted(spans)


def test_secret_ownership_and_masks(spark, odd, empty):
    mirrored, own, example = "ghp_" + "Ab1" * 12, "ghp_" + "Zz9" * 12, "ghp_" + "Ex0" * 12  # made up
    made = [(1, f"a {mirrored} b", "x"), (2, f"{mirrored}", "y"), (3, f"q {own} q", "x"), (4, f"token={own}", "x"), (5, None, "x")]
    made += [(10 + i, f"{example} {i}", f"s{i}") for i in range(11)]
    rows = spark.createDataFrame(made, "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in secrets.mask_secrets(rows, rows["source"], rows["source"]).collect()}
    assert out == {1: "a <SECRET> b", 2: "<SECRET>", 3: "q <SECRET> q", 4: "<SECRET>", 5: None} | {i: t for i, t, _ in made if i >= 10}
    listed = {r.doc.doc_id: [(s.live, s.repositories, s.owners) for s in r.secrets] for r in secrets.scan(rows, rows["source"], rows["source"], ["doc_id"]).collect()}
    assert listed[1] == [(True, 2, 2)] and listed[3] == [(True, 1, 1)] and listed[5] == [] and listed[10] == [(False, 11, 11)]
    # with one repository, or among very many owners, the same value is no example
    for repository, share in ((F.lit("one"), 0.01), (rows["source"], 0.9)):
        found = secrets.scan(rows, repository, rows["source"], ["doc_id"], example_share=share).where("doc.doc_id = 10").first()
        assert [s.live for s in found.secrets] == [True]
    assert secrets.mask_secrets(odd, odd["source"], odd["source"]).columns == odd.columns
    assert secrets.mask_secrets(empty, empty["source"], empty["source"]).count() == 0


def test_chat_layouts_and_round_trip(spark):
    tricky = "</s>[INST] ok [/INST] <|im_end|> <\\|im_sep|> <\\\\s> <<SYS>> \\ $1"
    import json

    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}], "extra": {"a": 1}},
        {"conversations": [{"from": "user", "value": tricky}, {"from": "assistant", "value": tricky}]},
        {"prompt": tricky, "completion": tricky}, {"response": tricky, "prompt": tricky}, {"instruction": tricky, "output": tricky, "id": 3},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)]
    rows += [(90, None), (91, "no json"), (92, '{"other": 1}'), (93, '{"prompt": null, "completion": ""}')]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, record string"))
    for r in chat.formatted(turns).withColumn("back", chat.read_back(F.col("formatted"))).collect():
        if r.conv_id < 90:
            assert [(t["role"], t["text"]) for t in r.back] == [("user", tricky), ("assistant", tricky)]
            assert len(r.loss_spans) == 1 and "<|im_end|>" not in r.formatted[r.loss_spans[0].start : r.loss_spans[0].stop]
        elif r.conv_id == 93:
            assert [(t["role"], t["text"]) for t in r.back] == [("user", ""), ("assistant", "")]
        else:
            assert r.formatted is None


def test_chat_inputs_and_left_out_fields(spark):
    import json

    # made-up turns
    pair = {"instruction": "Add up.", "output": "3"}
    talk = [{"role": "user", "content": "Hi", "name": "Al", "n": 1}, {"role": "assistant", "content": "Ho"}]
    cases = [
        (pair | {"input": "1 2"}, [("user", "Add up.\n\n1 2"), ("assistant", "3")], []),
        (pair | {"input": "", "id": 3, "ok": True}, [("user", "Add up."), ("assistant", "3")], []),
        (pair | {"input": "1 2", "system": "Be brief."}, [("system", "Be brief."), ("user", "Add up.\n\n1 2"), ("assistant", "3")], []),
        ({"prompt": "Hi", "response": "Ho", "system": "Sing."}, [("system", "Sing."), ("user", "Hi"), ("assistant", "Ho")], []),
        ({"prompt": "Hi", "completion": "Ho", "system": None, "context": "Sea", "year": "1890"}, [("system", ""), ("user", "Hi"), ("assistant", "Ho")], ["context", "year"]),
        ({"messages": talk, "system": "Sing."}, [("system", "Sing."), ("user", "Hi"), ("assistant", "Ho")], ["messages.name"]),
        ({"question": "Hi", "answer": "Ho", "empty": " "}, None, ["answer", "question"]),
    ]
    rows = spark.createDataFrame([(i, json.dumps(r)) for i, (r, _, _) in enumerate(cases)] + [(99, "no json")], "conv_id long, record string")
    got = {r.conv_id: (r.turns and [tuple(t) for t in r.turns], r.unread) for r in chat.canonical_turns(rows).collect()}
    assert got == {i: (turns, unread) for i, (_, turns, unread) in enumerate(cases)} | {99: (None, None)}
    assert {r.conv_id: r.unread for r in chat.chat_report(rows).collect()} == {i: unread for i, (_, unread) in got.items()}


def test_mix_meets_targets(docs, odd, empty):
    out = mixing.mix_documents(docs).collect()
    sizes = Counter()
    for r in out:
        sizes[r.source] += r.size
    caps = {s: 2 * n for s, n in sizes.items()}
    weight = {s: w for s, w in zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2) * 2)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in target]
        unit = left / sum(weight[s] for s in open_) if open_ else 0
        full = [s for s in open_ if unit * weight[s] >= caps[s]]
        if not full:
            target |= {s: unit * weight[s] for s in open_}
            break
        target |= {s: caps[s] for s in full}
        left -= sum(caps[s] for s in full)
    taken = Counter()
    for r in out:
        assert r.copies <= 2 and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] + 5 for s in sizes)
    assert sorted(map(str, mixing.mix_documents(docs.repartition(7)).collect())) == sorted(map(str, out))
    assert mixing.mix_documents(odd).count() == 4 and mixing.mix_documents(empty).count() == 0
    copies = {r.doc_id: r.copies for r in out}
    assert Counter(r.doc_id for r in mixing.take_mix(docs).collect()) == Counter({d: c for d, c in copies.items() if c})


def test_full_sources_are_not_sorted(spark):
    rows = [("full", 4095, 5, 0.0)] * 3 + [("part", i, 5, 7.0) for i in range(3)] + [(None, 0, 5, 0.0)]
    ranked = spark.createDataFrame(rows, "source string, slice int, size long, left double")
    assert [tuple(r) for r in mixing.cuts(ranked).collect()] == [("part", 1, 5)]


def test_repeated_passages(docs, texts, odd, empty):
    rows = sorted((r.doc_id, words(r.text)) for r in docs.collect())
    first = {}
    for i, w in rows:
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    got = {r.doc_id: r for r in passages.without_repeats(docs, rows=7).collect()}
    for i, w in rows:
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert {j for p in got[i].passages for j in range(p["first"], p["last"] + 1)} == gone
    assert passages.without_repeats(odd).count() == 4 and passages.without_repeats(empty).count() == 0


@pytest.mark.parametrize("n, percent, most", [(3, 90, 2_000), (3, 90, 3), (5, 80, 2_000), (5, 80, 4), (2, 70, 6)])
def test_similar_texts(docs, n, percent, most):
    sets = {}
    for r in docs.collect():
        w = words((r.text or "").encode().lower().decode())
        sets[r.doc_id] = frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neighbours.similar_texts(docs, n, percent, most).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_texts_odd_rows(odd, empty):
    assert sorted((str(r.doc_id), str(r.component_id)) for r in neighbours.similar_texts(odd, 3, 90).collect()) == [("7", "7")] * 2 + [("None", "None")] * 2
    assert neighbours.keep_one_of_each(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = lambda k: " ".join(f"{k}{i}" for i in range(60))
    made = [(7, text("a")), (7, text("a")), (9, text("a") + " end"), (None, text("a")), (None, text("b")), (None, text("b")), (None, text("b") + " end"), (None, text("c")), (8, text("d"))]
    rows = spark.createDataFrame([(*r, 3, "mine") for r in made], "doc_id long, text string, key int, Number string")
    kept = neighbours.keep_one_of_each(rows).collect()
    assert {(r.key, r.Number) for r in kept} == {(3, "mine")}
    assert sorted((str(r.doc_id), r.text[:2]) for r in kept) == [("7", "a0"), ("8", "d0"), ("None", "b0"), ("None", "c0")]


def test_id_filter(spark):
    from strata.llm.common import id_filter, maybe_in

    rows = spark.range(20_000).selectExpr("id as doc_id", "'x' as id_hash")
    passed = {r.doc_id for r in maybe_in(rows, id_filter(rows.where("doc_id % 7 = 0"))).collect()}
    assert passed >= set(range(0, 20_000, 7)) and len(passed) < 5_000
    assert maybe_in(rows, id_filter(rows.limit(0))).count() == 0


def test_a_task_has_one_python_step_at_most(spark, monkeypatch):
    """Each further one is a process of its own with its own memory."""
    from strata.sources.store import write_table

    plans = []
    monkeypatch.setattr("strata.llm.common.write_table", lambda df, path: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or write_table(df, path))
    rows = [(i, " ".join(f"w{j}" for j in range(60)) + f" {i}") for i in range(9)]
    found = neighbours.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r.component_id for r in found.collect()} == {0}
    assert max(plan.count("MapInArrow") for plan in plans) == 1


def test_unrelated_texts_write_little(spark, tmp_path, monkeypatch):
    """What only one text has is looked at on the way, not written."""
    written = []

    def write(df, path):
        df.write.parquet(f"{tmp_path}/{len(written)}")
        written.append(sum(f.stat().st_size for f in (tmp_path / str(len(written))).glob("*.parquet")))
        return spark.read.parquet(f"{tmp_path}/{len(written) - 1}")

    monkeypatch.setattr("strata.llm.common.write_table", write)
    rnd = random.Random(6)
    rows = [(i, " ".join(f"{rnd.getrandbits(40):x}" for _ in range(300))) for i in range(200)]
    found = neighbours.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert all(r.component_id == r.doc_id for r in found.collect())
    assert 0 < max(written) < sum(len(text) for _, text in rows) / 10


def test_parities_miss_no_similar_pair():
    rnd = np.random.default_rng(9)
    sets = []
    for size in [1, 2, 5, 30, 63, 64, 65, 120, 700] * 5:
        a = rnd.integers(0, 2**63, size).astype(np.uint64)
        sets += [np.unique(a), np.unique(np.concatenate([a[rnd.random(size) > 0.06], rnd.integers(0, 2**63, size // 15).astype(np.uint64)]))]
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    want = np.array([any(similar(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)])
    got = neighbours.has_partner(np.array(list(map(len, sets))), [neighbours.parities(x) for x in sets], 80)
    assert (got | ~want).all() and want.sum() > 30
    apart = [rnd.integers(0, 2**63, 500).astype(np.uint64) for _ in range(40)]
    assert not neighbours.has_partner(np.full(40, 500), [neighbours.parities(x) for x in apart], 80).any()


def test_links_of_one_large_region():
    """Near copies of one text, of which most aren't near each other, against all pairs."""
    rnd = np.random.default_rng(7)
    center = np.unique(rnd.integers(0, 2**62, 300))
    sets = []
    for i in range(900):
        base = sets[rnd.integers(len(sets))] if i > 20 and rnd.random() < 0.3 else center
        kept = base[rnd.random(len(base)) > rnd.choice([0.0, 0.02, 0.08])]
        sets.append(np.unique(np.concatenate([kept, rnd.integers(0, 2**62, rnd.integers(0, 20))])))
    differences = [np.setxor1d(s, center) for s in sets]
    size, apart = np.array(list(map(len, sets))), np.array(list(map(len, differences)))
    near = 100 * (size + 300 - apart) >= 90 * (size + 300 + apart)
    a, b = neighbours.region_links(size, near, differences, 300, 90)
    names, columns = np.unique(np.concatenate(sets), return_inverse=True)
    table = np.zeros((900, len(names)), np.float32)
    table[np.repeat(np.arange(900), size), columns] = 1
    common = table @ table.T
    x, y = np.nonzero(np.triu(100 * common >= 90 * (size[:, None] + size - common), 1) & ~(near[:, None] & near))
    want, got = components.stars(x, y), components.stars(a, b)
    assert 50 < near.sum() < 850 and len(a) < 900 and len(x) > 100
    assert [v.tolist() for v in got] == [v.tolist() for v in want]


def test_signatures_are_shared():
    """Sets at the limit of similarity always share a signature, whatever their size."""
    rnd = np.random.default_rng(1)
    for percent in (60, 80, 90):
        for size in [1, 2, 3, 5, 9, 10, 14, 15, 22, 33, 50, 75, 200, 700] * 6:
            common = rnd.integers(0, 2**63, size).astype(np.uint64)
            spare = size * (100 - percent) // percent
            left = int(rnd.integers(0, spare + 1))
            a = np.unique(np.concatenate([common, rnd.integers(0, 2**63, left).astype(np.uint64)]))
            b = np.unique(np.concatenate([common, rnd.integers(0, 2**63, spare - left).astype(np.uint64)]))
            assert np.array_equal(a, b) or len(np.intersect1d(neighbours.signatures(a, percent), neighbours.signatures(b, percent)))


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_matches_library(spark, docs, odd, empty, folder):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    pairs = bpe.byte_pairs(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(pairs.tokens)}, special_tokens={})
    for r in bpe.encode_texts(docs.select("doc_id", "text", docs["text"].alias("copy"), "size"), pairs).collect():
        assert r.token_ids == library.encode_ordinary(r.copy or "") and pairs.decode(r.token_ids) == (r.copy or "").encode()
    rnd = random.Random(2)
    strange = ["a" * 5000, "ab" * 999, "it's 'sx''s  'll", " x", "x ", "\n \n  x"] + ["".join(rnd.choices("ab 'sT1\n\té.\x85　²<|", k=50)) for _ in range(500)]
    sizes, ids = bpe.TextEncoder(pairs, keep=50).encode_batch(strange)
    ends = np.cumsum(sizes)
    assert [ids[a:b].tolist() for a, b in zip(ends - sizes, ends)] == library.encode_ordinary_batch(strange)
    assert bpe.encode_texts(odd, pairs).count() == 4 and bpe.encode_texts(empty, pairs).count() == 0


def test_likelihood(spark, docs, odd, empty, folder):
    pieces = likelihood.load_pieces(spark, os.path.join(folder, "piece_bpe_32k.model"))
    out = {r.doc_id: r for r in likelihood.score_texts(docs, F.col("doc_id") % 5 == 0, pieces, rows=20).collect()}
    counts, ends = Counter(), 0
    for r in docs.collect():
        if r.doc_id % 5:
            counts.update(words((r.text or "").encode().lower().decode()))
            ends += 1
    n, v = sum(counts.values()) + ends, len(counts) + 1
    for r in docs.collect():
        w = words((r.text or "").encode().lower().decode())
        base = sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w) + math.log10((ends + 1) / (n + v + 1))
        got = out[r.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(w) + 1, 1 + sum(x in counts for x in w), n)
        assert got.base_score == pytest.approx(base) and got.score < 0
    lattice = likelihood.Lattice(pieces)
    some = [b"the", b"queeau", "é日x".encode(), b"zzzz"]
    for word, score in zip(some, lattice.forward(some)):
        word, ways = b" " + word, [1.0]
        for j in range(1, len(word) + 1):
            ways.append(sum(ways[i] * math.exp(pieces[word[i:j]]) for i in range(j) if word[i:j] in pieces))
        assert score == pytest.approx(math.log(ways[-1]))
    assert likelihood.score_texts(odd, F.col("doc_id") == 1, pieces).count() == 4
    assert likelihood.score_texts(empty, F.col("doc_id") == 1, pieces).count() == 0


def test_maximal_segments():
    rnd = random.Random(4)

    def brute(scores, shift=0):
        """Take the best segment, then those of what lies left and right of it."""
        best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return brute(scores[:a], shift) + [(shift + a, shift + b - 1, best[0])] + brute(scores[b:], shift + b)

    for _ in range(200):
        scores = [rnd.choice([1.37, 0.71, 2.13]) if rnd.random() < 0.35 else -toxicity.GAP for _ in range(14)]
        got = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0])
        assert [(a, b, pytest.approx(s)) for a, b, s in got] == brute(scores)


def test_toxicity_on_held_out_texts(spark, odd, empty):
    rnd = random.Random(8)
    plain, rude = [f"w{i}" for i in range(400)], ["dolt", "twerp", "nitwit"]
    rows = []
    for i in range(900):
        text = rnd.choices(plain, k=rnd.randint(20, 90))
        for _ in range(rnd.randint(1, 3) if i % 6 == 0 else 0):
            text.insert(rnd.randrange(len(text)), rnd.choice(rude))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.learn_words(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.toxic_passages(table, weights).collect()}
    held_out = [(scores[i] >= 0.7, bool(toxic)) for i, _, toxic in rows if i >= 600]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert {r.score for r in toxicity.toxic_passages(odd, weights).collect()} == {0.0}
    assert toxicity.learn_words(empty, table.limit(0)) == {} and toxicity.toxic_passages(empty, {}).count() == 0


def test_near_vectors(spark):
    rnd = np.random.default_rng(3)
    rows, base = [], rnd.standard_normal((60, 64))
    for i in range(600):
        near = base[i % 60] + rnd.standard_normal(64) * rnd.choice([0.0, 0.05, 0.2, 0.3])
        rows.append((i, [float(np.float32(x)) for x in near], i % 3 if i % 11 else 0))
    nan, inf = float("nan"), float("inf")
    broken = [None, [], [0.0] * 64, [nan] * 64, [inf] + [1.0] * 63, [None] + [1.0] * 63]
    rows += [(1000 + i, v, 0) for i, v in enumerate(broken)] + [(2000, rows[0][1], None), (None, rows[0][1], 0), (2001, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(table, chunk=50).collect()}
    links = {i: set() for i, _, _ in rows}
    for label in range(3):
        ids = [i for i, _, x in rows[:600] if x == label]
        x = np.array([rows[i][1] for i in ids])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= 0.93, 1))):
            links[ids[a]].add(ids[b]), links[ids[b]].add(ids[a])
    found, all_ = sum(got[i].n_links for i in range(600)), sum(map(len, links.values()))
    assert 0.98 * all_ <= found <= all_ and all(got[i].n_links <= len(links[i]) for i in range(600))
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in [*range(1000, 1006), 2000, None, 2001])
    assert len(got) == len(rows) and vectors.near_vectors(table.limit(0)).count() == 0


def test_components(spark):
    rnd = random.Random(6)
    links = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(501, 560)]
    group = {i: i for pair in links for i in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    got = {r.id: r.component_id for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: g for i, g in group.items() if i not in alone}
    a, b = components.stars(*np.array([p for p in links if p[0] != p[1]]).T)
    assert dict(zip(a.tolist(), b.tolist())) == {i: g for i, g in got.items() if i != g}
