import collections
import json

import pandas as pd
import pytest

from strata.operators import documents as docs
from strata.plans import documents as jobs


def _parse(s):
    try:
        o = json.loads(s)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def _text(v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, list):
        return ",".join("" if x is None else _text(x) for x in v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _type(x):
    return {bool: "boolean", str: "string", list: "array", dict: "object", type(None): "null",
            int: "number", float: "number"}[type(x)]


def _same(got, exp):
    assert sorted(map(repr, got)) == sorted(map(repr, exp))


def test_fixture_documents(spark):
    c = spark.createDataFrame([
        ("d1", '{"subject": "Re: budget", "tags": ["a", null, "b"]}'),
        ("d2", '{"subject": "Report", "size": 7}'),
        ("d3", '{"subject": "re: lunch", "ident": "own", "note": null}'),
        ("d4", '{"subject": "truncated'),  # made-up broken source
    ], "doc_id string, source string")
    flat = {(r.doc_id, r.field): r.value for r in docs.flatten_documents(c).collect()}
    assert flat[("d1", "tags")] == "a,,b" and flat[("d2", "size")] == "7" and flat[("d3", "note")] == ""
    ids = {r.doc_id: (json.loads(r.json)["ident"] if r.json else None) for r in docs.scan_json(c).collect()}
    assert ids == {"d1": "d1", "d2": "d2", "d3": "own", "d4": None}
    fields = docs.scan_fields(c, ["subject", "missing"])
    assert fields.columns == ["doc_id", "subject", "missing"] and fields.count() == 3


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_python_json(spark, sf):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    pdf = pd.read_parquet(f"{base}/collection_docs.parquet").drop_duplicates("doc_id")
    parsed = {r.doc_id: _parse(r.source) for r in pdf.itertuples()}
    good = {k: v for k, v in parsed.items() if v is not None}
    _same([(r.doc_id, r.valid) for r in jobs.scan_documents(spark, base).collect()],
          [(k, v is not None) for k, v in parsed.items()])
    got = {r.doc_id: (json.loads(r.json) if r.json else None) for r in jobs.scan_json(spark, base).collect()}
    exp = {k: (None if v is None else (v if "ident" in v else {**v, "ident": k})) for k, v in parsed.items()}
    assert got == exp
    _same([tuple(r) for r in jobs.scan_fields(spark, base).collect()],
          [(k,) + tuple(None if v.get(f) is None else _text(v[f]) for f in ("subject", "size", "missing"))
           for k, v in good.items()])
    _same([tuple(r) for r in jobs.scan_filtered(spark, base).collect()],
          [(k, int(v["size"])) for k, v in good.items()
           if type(v.get("size")) in (int, float) and v["size"] > 1_000_000])
    _same([tuple(r) for r in jobs.flatten_documents(spark, base).collect()],
          [(k, f, _text(x)) for k, v in good.items() for f, x in v.items()])
    prof = collections.defaultdict(lambda: [0, 0, set()])
    for v in good.values():
        for f, x in v.items():
            prof[f][0] += 1
            prof[f][1] += x is None
            prof[f][2].add(_type(x))
    bad = len(parsed) - len(good)
    _same([(r.field, r.docs, r.nulls, tuple(r.types), r.bad) for r in jobs.document_field_profile(spark, base).collect()],
          [(f, a, b, tuple(sorted(c)), bad) for f, (a, b, c) in prof.items()])
    tags = collections.Counter(t for v in good.values() if isinstance(v.get("tags"), list) for t in v["tags"])
    _same([tuple(r) for r in jobs.sql_over_documents(spark, base).collect()], list(tags.items()))
    _same([tuple(r) for r in jobs.collection_subject_report(spark, base).collect()],
          [(v["subject"],) for v in good.values() if isinstance(v.get("subject"), str) and "Re" in v["subject"]])
    _same([(r.doc_id, r.good, r.error is None) for r in jobs.quarantine_bad_documents(spark, base).collect()],
          [(k, v is not None, v is not None) for k, v in parsed.items()])


def test_read_collection_passes_format_and_query(spark, tmp_path):
    from strata.sources.collection import read_collection, write_collection

    # Made-up documents written as JSON lines.
    docs = spark.createDataFrame([("d1", '{"a": 1}'), ("d2", "{}")], "doc_id string, source string")
    write_collection(docs, str(tmp_path / "c"), fmt="json", mode="overwrite")
    back = read_collection(spark, str(tmp_path / "c"), fmt="json", options={"primitivesAsString": "true"})
    assert sorted(tuple(r) for r in back.select("doc_id", "source").collect()) == [("d1", '{"a": 1}'), ("d2", "{}")]


def test_sql_over_odd_keys(spark):
    from strata.operators import documents as ops

    sources = ['{"subject":"Re: a","m":{"x-id":1,"a b":{"c`d":2},"VOID":null,"e":{}}}', '{"Subject":"Re: other"}', '{"subject":{"Re":1}}', '{"subject":["Re"]}', '{"subject":"re"}']
    rows = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    got = ops.sql_over_documents(spark, rows, "select m.`x-id` i, m.`a b`.`c``d` d from docs where m is not null").collect()
    assert [(r.i, r.d) for r in got] == [(1, 2)]
    assert [r.subject for r in ops.sql_then_filter(spark, rows, "select subject from docs", "subject", "Re").collect()] == ["Re: a"]


def test_copy_to_json_lines(spark, tmp_path):
    import json

    # Made-up documents with fields of unexpected types.
    sources = [{"subject": "a\n  \"b\" ", "to": ["x", None, 3, "x"], "tags": [], "size": 12, "flagged": True},
               {"Subject": "no", "from": {"n": 1}, "to": "x", "size": 1.5, "flagged": "true"}, {"subject": None, "size": 2**70}]
    rows = [(f"d{i}", json.dumps(s)) for i, s in enumerate(sources)] + [("d3", "[1]")]
    spark.createDataFrame(rows + rows[:1], "doc_id string, source string").write.parquet(str(tmp_path / "collection_docs.parquet"))
    want = [("d0", "a\n  \"b\" ", None, ["x", None, None, "x"], [], 12, True),
            ("d1", None, None, None, None, None, None), ("d2", None, None, None, None, None, None)]
    from strata.plans import documents as jobs

    for _ in range(2):  # copying again changes nothing
        got = jobs.reindex_collection(spark, str(tmp_path), target=str(tmp_path / "copy"))
        assert sorted(map(tuple, got.collect())) == want
    assert len(spark.read.text(str(tmp_path / "copy")).collect()) == 3


def test_extract_fields_casts_by_spec(spark):
    from strata.operators.documents import extract_fields

    docs = spark.createDataFrame([("a", " 12 ", "1.5", "x"), ("b", "1e3", "n/a", None)], "id string, n string, d string, s string")
    got = extract_fields(docs, [("count", "n", "long"), ("share", "d", "double"), ("name", "s", "string")], key="id").collect()
    assert [tuple(r) for r in got] == [("a", 12, 1.5, "x"), ("b", None, None, None)]
