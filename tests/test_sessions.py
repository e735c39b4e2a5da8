import random

import pytest
from pyspark.sql import functions as F

from strata.operators import conversion as conv
from strata.operators import sessions as ses
from strata.plans import sql as reference_sql
from strata.plans import web
from tests.helpers import bag, duckdb_rows

# Invented hits: (session, user, millis, url); loaded out of order on purpose.
HITS = [
    ("s1", "u1", 9999, "/pay/card"), ("s1", "u1", 1000, "/home"), ("s1", "u1", 3500, "/cart?id=1"),
    ("s2", "u1", 4000, "/cart"), ("s2", "u1", 2000, "/pay"),
    ("s3", "u2", 5000, "/home"),
    ("s4", "u3", 3000, "/Pay"), ("s4", "u3", 1000, "/cart"), ("s4", "u3", 2000, "/help"),
    ("s5", "u4", 2999, "/pay"), ("s5", "u4", 1000, "/home"), ("s5", "u4", 2000, "/x/cart"),
]
GOALS = [("buy", ["/cart", "/pay"]), ("twice", ["/cart", "/cart"]), ("none", [])]


@pytest.fixture(scope="module")
def hits(spark):
    rows = [(f"h{i}", s, u, url, f"ref-{i}", t) for i, (s, u, t, url) in enumerate(HITS)]
    return spark.createDataFrame(rows, "hit_id string, sessionid string, userid string, pageurl string, referrer string, t long")


def test_summary_fixture(hits):
    got = {r.sessionid: r for r in ses.summarize_sessions(hits).collect()}
    assert (got["s1"].total, got["s1"].starttime, got["s1"].timespent, got["s1"].exitpage) == (3, 1000, 8, "/pay/card")
    assert (got["s2"].total, got["s2"].timespent, got["s2"].exitpage) == (2, 2, "/cart")
    assert got["s4"].exitpage == "/Pay" and got["s5"].timespent == 1
    assert got["s1"].referrer == "ref-1"  # the earliest hit's referrer, not the first row's


def test_funnel_fixture(hits):
    st = {(r.sessionid, r.goal): r.flowstatus for r in ses.funnel_status_all(hits, GOALS).collect()}
    assert [st[(s, "buy")] for s in ("s1", "s2", "s3", "s4", "s5")] == [2, 1, 0, 1, 0]
    assert [st[(s, "twice")] for s in ("s1", "s2", "s3", "s4", "s5")] == [1, 1, 0, 1, 0]
    assert all(st[(s, "none")] == 0 for s in ("s1", "s2", "s3", "s4", "s5"))
    one = {r.sessionid: r.flowstatus for r in ses.funnel_status(hits, GOALS, "unknown").collect()}
    assert set(one.values()) == {0}


def test_appending_a_hit_never_lowers_status(spark, hits):
    before = {r.sessionid: r.flowstatus for r in ses.funnel_status(hits, GOALS, "buy").collect()}
    extra = spark.createDataFrame(
        [(f"x{s}", s, "u", "/pay", None, 10**6) for s in before], hits.schema
    )
    after = {r.sessionid: r.flowstatus for r in ses.funnel_status(hits.unionByName(extra), GOALS, "buy").collect()}
    assert all(after[s] >= before[s] for s in before)


def test_conversion_fixture(spark, hits):
    summary = ses.summarize_sessions(hits)
    status = ses.funnel_status(hits, GOALS, "buy", sessions=summary.select("sessionid"))
    s = summary.join(status.select("sessionid", "flowstatus"), "sessionid")
    assert bag(conv.click_histogram(s).collect()) == bag([(1, 0, 1), (2, 0, 1), (3, 0, 2), (3, 1, 1)])
    assert bag(conv.conversion_counts(s).collect()) == bag([(1, 1), (0, 4)])
    assert bag(conv.conversion_model(s).collect()) == bag([(1, 0.0), (2, 0.0), (3, 1 / 3)])
    assert bag(conv.conversion_model_reciprocal(s).collect()) == bag([(3, 8 / 9)])
    model = spark.createDataFrame([(2, 0.2), (4, 0.6)], "total long, probability double")
    probe = spark.createDataFrame([(3,), (1,), (9,)], "clicks int")
    got = {r.clicks: (r.nearest_total, r.probability) for r in conv.score_clicks(model, probe).collect()}
    assert got == {3: (2, 0.2), 1: (2, 0.2), 9: (4, 0.6)}


def test_conversion_score_empty_model(spark):
    model = spark.createDataFrame([], "total long, probability double")
    probe = spark.createDataFrame([(3,)], "clicks int")
    r = conv.score_clicks(model, probe).collect()[0]
    assert r.nearest_total is None and r.probability is None


def test_web_jobs_on_odd_rows(spark, odd):
    got = web.session_summary(spark, odd).collect()
    assert bag(got) == bag(duckdb_rows(odd, reference_sql.load("session_summary")))
    reach = web.funnel_step_reach(spark, odd).collect()
    by_goal = {}
    for r in reach:
        by_goal.setdefault(r.goal, []).append((r.step, r.sessions))
    for steps in by_goal.values():
        counts = [c for _, c in sorted(steps)]
        assert counts == sorted(counts, reverse=True)


def test_report_laws(spark, sf001):
    rep = web.goal_conversion_report(spark, sf001).collect()
    n_sessions = web.session_summary(spark, sf001).count()
    assert sum(r.sessions for r in rep) == n_sessions
    assert all(0.0 <= r.probability <= 1.0 for r in rep)


def test_daily_visitors_within_error(spark, sf001):
    got = {r.day: r.visitors for r in web.daily_visitors_approx(spark, sf001).collect()}
    exact = duckdb_rows(sf001, """
        with h as (select userid, regexp_replace(timestamp, '^\\s+|\\s+$', '', 'g') s from pageviews)
        select cast(to_timestamp(cast(s as bigint) / 1000.0) at time zone 'UTC' as date) d, count(distinct userid)
        from h where regexp_full_match(s, '[+-]?[0-9]+') and userid is not null and userid <> '' group by 1""")
    assert len(exact) == len(got)
    for d, n in exact:
        assert abs(got[d] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_no_python_udf_in_plan(spark, sf001):
    plan = web.funnel_status(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_reaches_scan(spark, sf001):
    plan = web.session_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "visittime" not in plan.split("ReadSchema:")[1].split("\n")[0]



def test_salted_walk_matches_plain_walk(spark, sf001):
    hits = ses.prepare_hits(spark.read.parquet(f"{sf001}/pageviews.parquet"))
    goals = web._goals(spark, sf001)
    plain = ses.matched_steps(hits, goals).collect()
    salted = ses.matched_steps(hits, goals, chunk=3).collect()
    assert bag(plain) == bag(salted)


def test_walk_matches_plain_loop(spark):
    """Many short made-up sessions, walked hit by hit; hits share times, come twice, and some have no page or session."""
    rng, urls = random.Random(5), ["/a", "/b", "/c", "/ab", "/x", None]
    rows = [(f"h{i}", rng.choice([*"pqrstuvw", None]), None, rng.choice(urls), None, rng.randint(-9, 9)) for i in range(60)]
    goals = [("abc", ["/a", "/b", "/c"]), ("aba", ["/a", "/b", "/a", "/x"]), ("aa", ["/a", "/a"]), ("none", [])]
    want = []
    for session in {r[1] for r in rows}:
        ordered = sorted((t, url or "", i) for i, s, _, url, _, t in rows if s == session)
        for goal, steps in goals:
            n = 0
            for _, url, _ in ordered:
                n += n < len(steps) and url.startswith(steps[n])
            want.append((session, goal, n if session else min(n, 1)))
    df = spark.createDataFrame(rows + rows[:20], "hit_id string, sessionid string, userid string, pageurl string, referrer string, t long")
    for chunk in (1, 4, 1000):
        assert bag(ses.matched_steps(df, goals, chunk=chunk).collect()) == bag(x for x in want if x[2])
        every = ses.matched_steps(df, goals, chunk=chunk, unmatched=True)
        assert bag(every.drop("starttime").collect()) == bag(want)


@pytest.mark.parametrize("name", ["funnel_status_by_day", "funnel_status_all"])
def test_funnels_of_all_sessions_read_hits_once(spark, sf001, name):
    plan = getattr(web, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_funnels_without_session_id_or_goals(spark, hits):
    lost = hits.withColumn("sessionid", F.lit(None).cast("string"))
    assert bag(ses.funnel_status_by_day(lost, GOALS[:1]).drop("day").collect()) == [("buy", 1, 0, 0)]
    assert ses.funnel_status_by_day(hits, []).collect() == ses.matched_steps(hits, []).collect() == []


def test_step_reach_reads_matching_hits_once(spark, sf001):
    plan = web.funnel_step_reach(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "StringStartsWith(pageurl,/basket)" in plan


def test_goal_listed_twice_takes_either_step(hits):
    got = ses.matched_steps(hits, [("buy", ["/home"]), ("buy", ["/cart", "/pay"])]).collect()
    assert bag(got) == bag([("s1", "buy", 2), ("s2", "buy", 1), ("s3", "buy", 1), ("s4", "buy", 1), ("s5", "buy", 2)])


def test_status_of_chosen_sessions(spark, hits):
    chosen = spark.createDataFrame([("s1",), ("s1",), ("unseen",), (None,)], "sessionid string")
    got = ses.funnel_status_all(hits, GOALS[:1], chosen).collect()
    assert bag(got) == bag([("s1", "buy", 2), ("s1", "buy", 2), ("unseen", "buy", 0), (None, "buy", 0)])
    lost = ses.funnel_status_all(hits.withColumn("sessionid", F.lit(None).cast("string")), GOALS[:1])
    assert bag(lost.collect()) == bag([(None, "buy", 0)])


def test_status_by_day(spark, hits):
    late = spark.createDataFrame([("n1", "s9", "u9", "/cart", None, 86_399_999), ("n2", "s9", "u9", "/pay", None, 86_400_001),
                                  ("n3", "s10", "u9", "/pay", None, 86_400_000)], hits.schema)
    got = {(r.goal, str(r.day)): tuple(r)[2:] for r in ses.funnel_status_by_day(hits.unionByName(late), GOALS).collect()}
    assert got == {
        ("buy", "1970-01-01"): (2, 2, 2), ("buy", "1970-01-02"): (1, 0, 0), ("twice", "1970-01-01"): (2, 4, 0),
        ("twice", "1970-01-02"): (1, 0, 0), ("none", "1970-01-01"): (6, 0, 0), ("none", "1970-01-02"): (1, 0, 0),
    }


def test_step_reach_and_exit_pages(hits):
    reach = {(r.goal, r.step): r.sessions for r in ses.funnel_step_reach(hits, GOALS).collect()}
    assert reach == {("buy", 1): 3, ("buy", 2): 1, ("twice", 1): 3, ("twice", 2): 0}
    pages = [(r["rank"], r.exitpage, r.sessions) for r in ses.exit_pages(ses.summarize_sessions(hits), 2).collect()]
    assert pages == [(1, "/Pay", 1), (2, "/cart", 1)]


def test_rates_by_referrer(spark):
    rows = [("http://A.example/x", 2), ("https://a.example?q=1", 0), ("/inside", 2), (None, 1)]
    sessions = spark.createDataFrame(rows, "referrer string, flowstatus int")
    got = {r.host: (r.sessions, r.converted, r.rate) for r in ses.conversion_by_referrer(sessions).collect()}
    assert got == {"a.example": (2, 1, 0.5), None: (2, 1, 0.5)}


def test_journeys(spark):
    rows = [
        ("a", "s1", 1000, "r1", 0), ("a", "s2", 5000, None, 2), ("a", "s3", 9999, "r3", 2),
        ("b", "s9", 7, "r9", 2), ("b", "s8", 7, "r8", 1), ("c", "s4", 3, "", 1), (None, "s5", 1, "r", 2), ("", "s6", 1, "r", 2),
        ("d", "s7", -(2**63), None, 0), ("d", "s0", 2**63 - 1, "r0", 2),
    ]
    sessions = spark.createDataFrame(rows, "userid string, sessionid string, starttime long, referrer string, flowstatus int")
    assert sorted(map(tuple, ses.visitor_journeys(sessions).collect())) == [
        ("a", 3, 1000, "r1", 2, 5000, None, 4), ("b", 2, 7, "r8", 2, 7, "r9", 0), ("c", 1, 3, "", None, None, None, None),
        ("d", 2, -(2**63), None, 2, 2**63 - 1, "r0", (2**64 - 1) // 1000),
    ]
