import random

import pytest

from strata.operators.influence import influence
from strata.operators.mail import correspondence


def _solve(members, edges, damping=0.85):
    """Scores by repeating their definition, dangling members dealt out to all."""
    n, out = len(members), {}
    for a, _, w in edges:
        out[a] = out.get(a, 0) + w
    score = dict.fromkeys(members, 1 / n)
    for _ in range(300):
        idle = sum(s for m, s in score.items() if m not in out)
        new = dict.fromkeys(members, (1 - damping) / n + damping * idle / n)
        for a, b, w in edges:
            new[b] += damping * score[a] * w / out[a]
        score = new
    return score


def test_scores_solve_their_definition(spark):
    rnd = random.Random(5)
    members = [f"m{i}" for i in range(40)]
    pairs = {(rnd.choice(members[:30]), rnd.choice(members[5:])) for _ in range(120)}
    edges = [(a, b, rnd.randint(1, 9)) for a, b in sorted(pairs) if a != b]
    # two members that only write to each other keep all they get
    members += ["x", "y"]
    edges += [("x", "y", 1), ("y", "x", 3), ("m3", "x", 2)]
    got = influence(
        spark.createDataFrame([(m,) for m in members], "member string"), spark.createDataFrame(edges, "source string, target string, weight long")
    )
    got, want = {r.member: r.score for r in got.collect()}, _solve(members, edges)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[m] == pytest.approx(want[m], rel=1e-5) for m in members)


def test_nobody_has_no_influence(spark):
    none = influence(spark.createDataFrame([], "member string"), spark.createDataFrame([], "source string, target string, weight long"))
    assert none.collect() == []


def test_messages_make_edges(spark):
    # Made-up mails: a copy under a larger path, mail to oneself, one address in two lists, an empty sender.
    rows = [
        ("1", "a", "Ann@x", ["bob@x", "ann@x"], ["BOB@x"], []), ("2", "a", "Ann@x", ["zoe@x"], [], []),
        ("3", "b", "ann@x", ["bob@x"], [], ["cat@x"]), ("4", "c", "", ["cat@x"], [], []),
    ]
    mails = spark.createDataFrame(rows, "path string, message_id string, `from` string, to array<string>, x_cc array<string>, x_bcc array<string>")
    members, edges = correspondence(mails)
    assert sorted(r.member for r in members.collect()) == ["ann@x", "bob@x", "cat@x"]
    assert sorted(map(tuple, edges.collect())) == [("ann@x", "bob@x", 2), ("ann@x", "cat@x", 1)]
