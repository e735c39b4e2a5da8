"""Trending classes and SQL reports of a stream, in several batches and after a restart, against plain Python."""

import datetime as dt
import json
import random
from collections import Counter

from strata.plans import streams

SCHEMA = "topic string, kpartition int, offset long, key string, value binary, ts timestamp"
START = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _fed_in_parts(spark, folder, rows, run):
    """Appends the rows in two parts of several files each and runs the job after each; the last result."""
    for part in (rows[::2], rows[1::2]):
        spark.createDataFrame(part, SCHEMA).repartition(2).write.mode("append").parquet(str(folder / "base" / "topic_records.parquet"))
        result = run(str(folder / "base"), str(folder / "out"))
    return result.collect()


def test_trending_classes(spark, tmp_path):
    rnd = random.Random(4)
    # Made-up messages: quiet hours with ties, then a busy hour with many rare classes; some don't count.
    events = [(rnd.randrange(60 * 3600), rnd.randrange(8)) for _ in range(300)] + [(3600 * 5, 1), (3600 * 5 - 1, 2)]
    events += [(3600 * 100 + rnd.randrange(3600), int(rnd.paretovariate(0.4)) % 10**12) for _ in range(30_000)]
    values = [(t, json.dumps({"clas": c}).encode()) for t, c in events] + [(0, b"oops"), (0, b'{"clas":"1"}'), (0, b"\xff")]
    rnd.shuffle(values)
    rows = [("msg.main", 0, i, None, v, START + dt.timedelta(seconds=t)) for i, (t, v) in enumerate(values)]
    got = _fed_in_parts(spark, tmp_path, rows, lambda base, out: streams.stream_trending_classes(spark, base, root=out, max_files_per_trigger=1))

    exact = {}
    for t, c in events:
        for hour in range(t // 3600 - 23, t // 3600 + 1):
            exact.setdefault(hour, Counter())[c] += 1
    windows = {}
    for r in sorted(got, key=lambda r: (r.window_start, r["rank"])):
        hour = round((r.window_start.astimezone(dt.timezone.utc) - START).total_seconds() / 3600)
        windows.setdefault(hour, []).append((r["rank"], r.clas, r["count"]))
    assert windows.keys() == exact.keys()
    for hour, counts in exact.items():
        n, rows = sum(counts.values()), windows[hour]
        assert [r for r, _, _ in rows] == list(range(1, len(rows) + 1))
        if n < 1000:
            assert [(c, k) for _, c, k in rows] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]
        else:
            assert all(counts[c] <= k <= counts[c] + 0.001 * n for _, c, k in rows)
            assert len(rows) == 5 and all(k <= rows[-1][2] for c, k in counts.items() if c not in {c for _, c, _ in rows})


def test_sql_report(spark, tmp_path):
    rnd = random.Random(6)
    # Made-up tracking records; numbers aren't text, and text that is no object is no row.
    docs = [{"site": rnd.choice(["a", "b", 7]), "action": rnd.choice(["buy", " BUY ", "error", "view", None])} for _ in range(80)] + [{}]
    values = [json.dumps(d).encode() for d in docs] + [b"[]", b"\xff"]
    rows = [(rnd.choice(["track.web", "track.app"]), 0, i, None, v, START) for i, v in enumerate(values)] + [("other", 0, 0, None, values[0], START)]
    got = _fed_in_parts(spark, tmp_path, rows, lambda base, out: streams.stream_sql_report(spark, base, root=out, max_files_per_trigger=1))
    want = {}
    for d in docs:
        site = d.get("site") if isinstance(d.get("site"), str) else None
        action = (d.get("action") or "").strip().lower()
        row = want.setdefault(site, [0, 0, 0])
        row[0] += 1
        row[1] += action == "buy"
        row[2] += action == "error"
    assert {r.site: [r.events, r.buys, r.errors] for r in got} == want
