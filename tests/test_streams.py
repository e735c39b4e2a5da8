import collections
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import streams as jobs
from strata.sources.topics import topic_stream
from strata.streaming import messages as msg
from strata.streaming.runner import finish, read_batches, start_batches, write_batch
from strata.streaming.state import latest_by_key


def _records(base):
    pdf = pd.read_parquet(f"{base}/topic_records.parquet")
    out = []
    for r in pdf.itertuples():
        try:
            t = bytes(r.value).decode("utf-8")
        except UnicodeDecodeError:
            out.append((r.topic, r.kpartition, r.offset, None, None))
            continue
        try:
            o = json.loads(t)
        except ValueError:
            o = None
        out.append((r.topic, r.kpartition, r.offset, t, o if isinstance(o, dict) else None))
    return out


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _same(got, exp):
    assert sorted(map(repr, got)) == sorted(map(repr, exp))


@pytest.fixture(scope="module")
def recs(sf001):
    return _records(sf001)


def test_decode_and_index(spark, sf001, recs):
    msgs = [r for r in recs if r[0] == "msg.main"]
    got = jobs.stream_decode_messages(spark, sf001).select(
        "kpartition", "offset", "mid", "clas", "text", "timestamp", F.col("error").isNull().alias("ok")).collect()

    def typed(o, k, check):
        return o.get(k) if o is not None and check(o.get(k)) else None

    _same([tuple(r) for r in got],
          [(p, off, typed(o, "mid", lambda v: isinstance(v, str)), typed(o, "clas", _is_int),
            typed(o, "text", lambda v: isinstance(v, str)), typed(o, "timestamp", _is_int), o is not None)
           for _, p, off, _, o in msgs])
    _same([tuple(r) for r in jobs.message_stream_index(spark, sf001).collect()],
          [(p, off, o["mid"], o["text"], str(o["timestamp"])) for _, p, off, _, o in msgs
           if o is not None and isinstance(o.get("mid"), str) and isinstance(o.get("text"), str) and _is_int(o.get("timestamp"))])
    pub = jobs.stream_publish_messages(spark, sf001).collect()
    decoded = {(r.kpartition, r.offset): r for r in got if r.ok}
    for r in pub:
        d = decoded[(r.kpartition, r.offset)]
        assert json.loads(r.value) == {"mid": d.mid, "clas": d.clas, "text": d.text, "timestamp": d.timestamp}


def test_track_jobs(spark, sf001, recs):
    track = [r for r in recs if r[0] in ("track.web", "track.app")]

    def text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    _same([(a, b, c, tuple(sorted(d.items()))) for a, b, c, d in jobs.stream_index_json(spark, sf001).collect()],
          [(t, p, o, tuple(sorted((k, text(v)) for k, v in ob.items()))) for t, p, o, _, ob in track if ob is not None])
    _same([tuple(r) for r in jobs.raw_topic_ingest(spark, sf001).collect()],
          [(t, p, o, ob is not None, txt) for t, p, o, txt, ob in track])
    counts = collections.Counter(ob["action"] for *_, ob in track if ob is not None and isinstance(ob.get("action"), str))
    _same([tuple(r) for r in jobs.stream_value_counts(spark, sf001).collect()], list(counts.items()))
    live = jobs.live_index_with_support(spark, sf001).collect()
    assert len(live) == sum(counts.values())
    assert all(f["_field"] == "action" and int(f["_supp"]) == counts[f["_valu"]] for *_, f in live)
    src = jobs.stream_source(spark, sf001).collect()
    assert len(src) == len(track)


def test_sketches_within_bounds(spark, sf001, recs):
    cc = collections.Counter(o["clas"] for t, *_, o in recs if t == "msg.main" and o is not None and _is_int(o.get("clas")))
    n = sum(cc.values())
    _same([tuple(r) for r in jobs.stream_class_counts(spark, sf001).collect()], list(cc.items()))
    est = {r.clas: r.estimate for r in jobs.stream_frequency_sketch(spark, sf001).collect()}
    assert set(est) == set(cc) and all(est[c] >= cc[c] for c in cc)
    assert sum(est[c] <= cc[c] + 0.001 * n for c in cc) >= 0.999 * len(cc)
    top = jobs.stream_heavy_hitters(spark, sf001).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(cc[r.clas] >= 0.001 * n and cc[r.clas] <= r["count"] <= cc[r.clas] + 0.001 * n for r in top)
    kth = sorted(cc.values(), reverse=True)[4]
    assert {c for c, k in cc.items() if k > kth + 0.001 * n} <= {r.clas for r in top}
    d = jobs.stream_distinct_count(spark, sf001).collect()[0]["distinct"]
    assert abs(d - len(cc)) <= 0.05 * len(cc)


def test_restart_counts_each_record_once(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    src = spark.read.parquet(f"{sf001}/topic_records.parquet").where("topic = 'msg.main'")
    first, second = src.where("kpartition = 0"), src.where("kpartition <> 0")
    first.coalesce(1).write.parquet(str(landing / "a"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = topic_stream(spark, str(landing), topics=["msg.main"], options={"recursiveFileLookup": "true"})
        agg = msg.accepted_classes(stream).groupBy("clas").agg(F.count(F.lit(1)).alias("count"))
        finish(start_batches(agg, lambda b, i: write_batch(b, out, i), ck, output_mode="update"))

    run()
    run()  # a restart with no new input changes nothing
    after_one = {r.clas: r["count"] for r in latest_by_key(read_batches(spark, out, "clas bigint, count bigint"), "clas", "count").collect()}
    second.coalesce(1).write.parquet(str(landing / "b"))
    run()
    after_two = {r.clas: r["count"] for r in latest_by_key(read_batches(spark, out, "clas bigint, count bigint"), "clas", "count").collect()}
    exact = {r.clas: r["count"] for r in jobs.stream_class_counts(spark, sf001).collect()}
    assert after_two == exact
    assert all(after_one[c] <= after_two[c] for c in after_one)


def _landing(tmp_path, batches):
    """Made-up broker records, one parquet file per intended micro-batch."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "base" / "topic_records.parquet"
    folder.mkdir(parents=True)
    offset = 0
    for i, payloads in enumerate(batches):
        rows = []
        for p in payloads:
            body = {"action": p} if isinstance(p, str) else {"clas": p}
            rows.append(("track.web" if isinstance(p, str) else "msg.main", offset, json.dumps(body).encode()))
            offset += 1
        rows.append(("track.web", offset, b"oops"))
        offset += 1
        table = pa.table({
            "topic": [r[0] for r in rows], "kpartition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array([r[1] for r in rows], pa.int64()), "key": pa.array([None] * len(rows), pa.string()),
            "value": pa.array([r[2] for r in rows], pa.binary()),
            "ts": pa.array([None] * len(rows), pa.timestamp("us", tz="UTC")),
        })
        path = folder / f"batch{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(tmp_path / "base")


def test_running_support_across_batches(spark, tmp_path):
    base = _landing(tmp_path, [["a", "a", "b"], ["a", "c", "c", "c", "c"]])
    got = sorted((r.offset, r.fields["_valu"], int(r.fields["_supp"]))
                 for r in jobs.live_index_with_support(spark, base, max_files_per_trigger=1).collect())
    assert got == [(0, "a", 2), (1, "a", 2), (2, "b", 1), (4, "a", 3), (5, "c", 4), (6, "c", 4), (7, "c", 4), (8, "c", 4)]


def test_sketches_across_batches(spark, tmp_path):
    base = _landing(tmp_path, [[1, 1, 2], [1, 3, 3, 3, 3]])
    est = {r.clas: r.estimate for r in jobs.stream_frequency_sketch(spark, base, max_files_per_trigger=1).collect()}
    assert est == {1: 3, 2: 1, 3: 4}
    top = [(r.clas, r["count"]) for r in jobs.stream_heavy_hitters(spark, base, k=2, max_files_per_trigger=1).collect()]
    assert top == [(3, 4), (1, 3)]


def test_jobs_resume_from_their_root(spark, tmp_path):
    base = _landing(tmp_path, [[1, 1, 2]])
    root = str(tmp_path / "job")
    first = {r.clas: r["count"] for r in jobs.stream_class_counts(spark, base, root=root).collect()}
    again = {r.clas: r["count"] for r in jobs.stream_class_counts(spark, base, root=root).collect()}
    assert first == again == {1: 2, 2: 1}
    idx_root = str(tmp_path / "index")
    n1 = jobs.message_stream_index(spark, base, root=idx_root).count()
    n2 = jobs.message_stream_index(spark, base, root=idx_root).count()
    assert n1 == n2


def test_replayed_batch_is_read_once(spark, tmp_path):
    import os

    from strata.streaming.runner import read_batches, write_batch

    folder = str(tmp_path / "out")
    write_batch(spark.createDataFrame([(1,)], "x int"), folder, 0)
    write_batch(spark.createDataFrame([(2,)], "x int"), folder, 1)
    write_batch(spark.createDataFrame([(3,)], "x int"), folder, 1)  # replay of batch 1
    assert sorted((r.x, r.batch_id) for r in read_batches(spark, folder, "x int").collect()) == [(1, 0), (3, 1)]
    assert len(os.listdir(os.path.join(folder, "batch_id=1"))) == 2  # nothing was removed


def test_rows_of_a_batch_are_not_gathered(spark, tmp_path):
    """However large a batch is, reading it back leaves its rows where they are."""
    folder, limit = str(tmp_path / "out"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    write_batch(spark.range(5), folder, 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a batch too large to be sent around
    try:
        rows = read_batches(spark, folder, "id bigint")
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_step_before_the_index(spark, tmp_path):
    base = _landing(tmp_path, [[" View", "ERROR "], ["buy"]])
    got = {r.offset: r.fields for r in jobs.stream_transform_index(spark, base).collect()}
    assert got == {0: {"action": "view", "action_raw": " View"}, 3: {"action": "buy", "action_raw": "buy"}}

    def measured(texts):
        return texts.withColumn("length", F.length("value"))

    rows = jobs.stream_index_json(spark, base, step=measured).collect()
    assert {r.offset: r.length for r in rows} == {0: 19, 1: 20, 3: 17}
    assert {r.length for r in jobs.stream_transform(spark, base, measured).collect()} == {19, 20, 17, 4}


def test_tidy_field_keeps_other_members(spark):
    # Made-up records: odd members, a stale raw value, and text that is no object.
    values = ['{"n":1.50,"o":{"a":[1,null]},"z":null,"q":"\\"x","action":" Buy","action_raw":5}', "oops", '{"action":3}']
    rows = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, kpartition int, offset long, value string")
    got = {r.offset: r.value for r in msg.tidy_field(rows).collect()}
    assert json.loads(got[0]) == {"n": 1.5, "o": {"a": [1, None]}, "z": None, "q": '"x', "action": "buy", "action_raw": " Buy"}
    assert got[1] == values[1] and got[2] == values[2]


def test_counts_by_hour_set_late_messages_apart(spark, sf001, recs):
    stamps = pd.read_parquet(f"{sf001}/topic_records.parquet", columns=["topic", "kpartition", "offset", "ts"])
    at = {(r.topic, r.kpartition, r.offset): r.ts.value // 1000 for r in stamps.itertuples()}
    want = collections.Counter()
    for t, p, o, _, ob in recs:
        if t == "msg.main" and ob is not None and _is_int(ob.get("clas")) and _is_int(ob.get("timestamp")):
            if abs(ob["timestamp"] * 1000 - at[(t, p, o)]) <= 600_000_000:
                want[(ob["timestamp"] // 3_600_000, ob["clas"])] += 1
    got = jobs.stream_class_counts_windowed(spark, sf001).select(F.unix_seconds("window_start"), "clas", "count").collect()
    assert {(r[0] // 3600, r[1]): r[2] for r in got} == dict(want)


def test_running_counts_are_compacted(spark, tmp_path):
    from strata.streaming.state import RunningCounts

    counts = RunningCounts(spark, str(tmp_path / "counts"), compact=2)
    for batch in range(5):
        rows = spark.createDataFrame([("always", 1), (f"v{batch}", 2)], "valu string, count long")
        counts.add(rows, batch)
        assert {r.valu: r["count"] for r in counts.add(rows, batch).collect()} == {"always": batch + 1, f"v{batch}": 2}  # the batch is replayed
    assert {r.valu: r["count"] for r in counts.before(5).collect()} == {"always": 5, **{f"v{b}": 2 for b in range(5)}}


def test_one_row_group_is_decoded_by_several_tasks(spark, sf001, tmp_path):
    jobs.stream_decode_messages(spark, sf001, root=str(tmp_path))
    assert len(list(tmp_path.glob("messages/**/*.parquet"))) > 1


def test_one_row_group_is_indexed_by_several_tasks(spark, sf001, tmp_path):
    jobs.message_stream_index(spark, sf001, root=str(tmp_path))
    assert len(list(tmp_path.glob("collection/**/*.parquet"))) > 1
