import random

import pytest

from strata.operators.evaluation import list_quality


def test_quality_against_plain_python(spark):
    rnd = random.Random(2)
    items = [f"i{i:02}" for i in range(30)]
    pairs = {(f"u{rnd.randrange(25)}", rnd.choice(items[: rnd.choice([5, 30])])) for _ in range(400)}
    pairs = sorted(pairs | {("only later", "i01"), ("u1", "never before")})
    known = [p for p in pairs if p[0] != "only later" and p[1] != "never before" and rnd.random() < 0.6] + [("only before", "i02")]
    later = [p for p in pairs if p not in known]
    listed = [(u, r, i) for u in sorted({u for u, _ in known}) for r, i in enumerate(rnd.sample(items, rnd.randrange(11)), 1)]

    part = {u for u, _ in known} & {u for u, _ in later}
    held = {p for p in later if p[0] in part}
    users = {i: sum(1 for _, j in known if i == j) for i in items}
    popular = {u: [i for i in sorted(items, key=lambda i: (-users[i], i)) if users[i] and (u, i) not in known][:10] for u in part}
    want = []
    for k in range(1, 11):
        mine = [(u, i) for u, r, i in listed if r <= k and u in part]
        hits = sum(p in held for p in mine)
        want.append((k, len(part), hits, sum((u, i) in held for u in part for i in popular[u][:k]), hits / len(mine), hits / len(held)))

    frame = lambda rows: spark.createDataFrame(rows, "user string, item string")
    got = list_quality(frame(known), frame(later), spark.createDataFrame(listed, "user string, rank int, item string"))
    for g, w in zip(sorted(map(tuple, got.collect())), want, strict=True):
        assert g == pytest.approx(w)


def test_quality_without_later_ratings(spark):
    none = spark.createDataFrame([], "user string, item string")
    got = list_quality(spark.createDataFrame([("u", "i")], none.schema), none, spark.createDataFrame([("u", 1, "j")], "user string, rank int, item string"), 2)
    assert sorted(map(tuple, got.collect())) == [(1, 0, 0, 0, None, None), (2, 0, 0, 0, None, None)]
