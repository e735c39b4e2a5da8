import math
import random
import re
from collections import Counter

from strata.operators import search


def test_searches_are_decoded(spark):
    urls = [
        "/search?q=Red+shoes&page=2", "/search?q=shoes%20red#top", "/search?q=caf%C3%A9", "/search?q=", "/search?q=%2B", "/search?q=bad%zz",
        "/search?q=bad%", "/search?q=bad%FF", "/search?q=a%26b&q=c", "/x/search?q=no", "/search?p=no", None, "/search?q=%EF%BF%BDok",
    ]
    found = search.typed_searches(spark.createDataFrame([(u,) for u in urls], "pageurl string"))
    assert sorted(r.search for r in found.collect()) == ["a b", "café", "ok", "red shoes"]


def test_ranking_against_plain_python(spark):
    rnd = random.Random(8)
    words = ["ash", "birch", "cedar", "elm", "fir", "oak", "Oak", "yew7"]
    docs = {f"d{i:02}": " ".join(rnd.choices(words, range(1, 9), k=rnd.randrange(12))) for i in range(60)}
    docs |= {"e1": None, "e2": "elm-elm", "e3": "elm elm"}
    searches = [["elm"], ["ash", "oak"], ["nothing"], ["birch", "cedar", "yew7"]]
    counts = {d: Counter(re.findall(r"\w+", (t or "").lower())) for d, t in docs.items()}
    mean = sum(sum(c.values()) for c in counts.values()) / len(docs)
    want = []
    for terms in searches:
        scores = {}
        for d, c in counts.items():
            for t in terms:
                if c[t]:
                    df = sum(1 for x in counts.values() if x[t])
                    part = math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * 2.2 * c[t] / (c[t] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
                    scores[d] = scores.get(d, 0) + part
        best = sorted((-round(s, 9), d) for d, s in scores.items())[:10]
        want += [(" ".join(terms), i, d, -s) for i, (s, d) in enumerate(best, 1)]
    got = search.best_documents(
        spark.createDataFrame(list(docs.items()), "doc_id string, text string"),
        spark.createDataFrame([(" ".join(t), t) for t in searches], "search string, terms array<string>"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_documents(spark):
    searches = spark.createDataFrame([("elm", ["elm"])], "search string, terms array<string>")
    assert search.best_documents(spark.createDataFrame([], "doc_id string, text string"), searches).collect() == []


def test_blocks_of_documents_and_searches(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(150)]
    texts = [(f"d{i:03}", " ".join(rnd.choices(words, range(1, 151), k=rnd.randrange(40)))) for i in range(300)]
    texts += [(f"copy{i:03}", "w9 w9 w8") for i in range(50)] + [("all", " ".join(words)), (None, "w9 w9 w8")]
    wanted = [[w] for w in words] + [sorted(rnd.sample(words, 3)) for _ in range(50)] + [sorted(words)]
    docs = spark.createDataFrame(texts, "doc_id string, text string")
    searches = spark.createDataFrame([(" ".join(t), t) for t in wanted], "search string, terms array<string>")
    whole = search.best_documents(docs, searches)
    parts = search.best_documents(docs, searches, postings=500, together=20)
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
    assert [r.doc_id for r in whole.where("search = 'w9'").orderBy("rank").collect()] == [None, *(f"copy{i:03}" for i in range(9))]


def test_documents_are_not_joined_with_searches(spark, capsys):
    texts = spark.createDataFrame([("d1", "elm oak"), ("d2", "elm")], "doc_id string, text string")
    searches = spark.createDataFrame([("elm", ["elm"])], "search string, terms array<string>")
    search.best_documents(texts, searches).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "Join" not in plan
