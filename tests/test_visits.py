"""Visits of a stream, in several batches and after a restart, against plain Python."""

import datetime as dt
import json
import random

from strata.plans import streams


def test_visits_join_over_late_events(spark, tmp_path):
    rnd = random.Random(3)
    gap = 1_800_000
    # Made-up events: at and just over the limit, late ones that connect two visits, copies, and records that don't count.
    events = [("a", 0), ("a", gap), ("a", 2 * gap + 1), ("b", 10), ("b", 10 + 2 * gap), ("b", 10 + gap), ("c", 5), ("c", 5), ("d", 10**18 - 1)]
    events += [(rnd.choice("efgh"), rnd.randrange(40 * gap)) for _ in range(150)]
    rnd.shuffle(events)
    bad = [b"oops", b"[1]", b"\xff", b'{"user":"","ts":"1"}', b'{"user":"a","ts":1}', b'{"user":"a","ts":"1x"}', b'{"user":"a"}']
    values = [json.dumps({"user": u, "ts": str(t)}).encode() for u, t in events] + bad
    rows = [("track.web" if i % 2 else "track.app", 0, i, None, v, dt.datetime(2026, 2, 1)) for i, v in enumerate(values)]
    table = tmp_path / "base" / "topic_records.parquet"

    def add(some):
        frame = spark.createDataFrame(some, "topic string, kpartition int, offset long, key string, value binary, ts timestamp")
        frame.repartition(2).write.mode("append").parquet(str(table))

    def run():
        return streams.live_tracking_sessions(spark, str(tmp_path / "base"), root=str(tmp_path / "out"), max_files_per_trigger=1)

    add(rows[::2])
    run()
    add(rows[1::2])
    got = sorted(tuple(r) for r in run().collect())
    want, last = [], None
    for user, t in sorted(events):
        if last and last[0] == user and t - last[1] <= gap:
            want[-1][2:] = [t, want[-1][3] + 1]
        else:
            want.append([user, t, t, 1])
        last = (user, t)
    assert got == [(u, a, (b - a) // 1000, n) for u, a, b, n in want]
