import pytest

from strata.operators.documents import parse_documents
from strata.streaming.messages import json_object_of

#: Made up: texts and whether each is exactly one JSON object.
CASES = [
    ('{"a":1}', True), (' \n{"a":{"b":[1,2]}} ', True), ("{}", True), ('{"a":"}"}', True),
    ('{"a":1} {"b":2}', False), ('{"a":1}}', False), ('{"a":1} x }', False), ('{"a":1}, {"b":2}', False), ('{"a":1},"b":{"c":2}', False),
    ('{"a":1', False), ("[1]", False), ("1", False), ("", False), (None, False), ('{"a":1,"a":2}', True),
]


@pytest.mark.parametrize("use", ["documents", "stream values"])
def test_text_after_an_object_is_no_object(spark, use):
    rows = spark.createDataFrame([(str(i), t) for i, (t, _) in enumerate(CASES)], "doc_id string, source string")
    if use == "documents":
        got = {r.doc_id: r.valid for r in parse_documents(rows).collect()}
    else:
        got = {r.doc_id: r.ok for r in rows.select("doc_id", json_object_of(rows["source"].cast("binary")).alias("ok")).collect()}
    assert got == {str(i): ok for i, (_, ok) in enumerate(CASES)}


def test_repeated_keys_keep_one_value(spark, tmp_path):
    from strata.operators import documents

    # Made up: the last value of a repeated key counts, of whatever type.
    rows = [("1", '{"a":1,"b":"x","a":{"c":[1,2]}}'), ("2", '{"a":{"c":1},"a":"t"}'), ("3", '{"b":{"k":1,"k":2}}')]
    docs = spark.createDataFrame(rows, "doc_id string, source string")
    got = sorted(tuple(r) for r in documents.flatten_documents(docs).collect())
    assert [r[:2] for r in got] == [("1", "a"), ("1", "b"), ("2", "a"), ("3", "b")]
    assert [r[2] for r in got[:3]] == ['{"c":[1,2]}', "x", "t"]
    assert documents.parse_documents(docs).where("valid").count() == 3
    assert documents.sql_over_documents(spark, docs, "select count(*) n from docs where b is not null").first().n == 2
