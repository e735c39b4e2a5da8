"""Web archives: round trips, and files that the tests damage on purpose."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from strata.llm import warc


def record(i, body, digest=True):
    """One made-up record."""
    own = base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:{i}>\r\n" + f"WARC-Block-Digest: sha1:{own}\r\n" * digest
    return f"{head}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def read(data, packed=False):
    return list((warc.packed_parts if packed else warc.plain_parts)(io.BytesIO(data), len(data)))


def ids(parts):
    return [p.headers.get("warc-record-id") for p in parts if p.gap is None]


@pytest.fixture(scope="module")
def records():
    rnd = random.Random(2)
    bodies = [b"", b"WARC/1.0\r\nthis is text\r\n\r\n", record(99, b"a record inside a record"), b"\x1f\x8b\x08 no member", rnd.randbytes(3_000_000)]
    return [record(i, b) for i, b in enumerate(bodies + [rnd.randbytes(rnd.randint(0, 400)) for _ in range(25)])]


@pytest.mark.parametrize("packed", [False, True])
def test_one_broken_byte_costs_one_record(records, packed):
    rnd = random.Random(packed)
    stored = [gzip.compress(r) if packed else r for r in records]
    data, starts = b"".join(stored), [0]
    for r in stored:
        starts.append(starts[-1] + len(r))
    assert ids(read(data, packed)) == [f"<urn:x:{i}>" for i in range(len(records))]
    for _ in range(60):
        hit = rnd.randrange(5, len(records))
        at = rnd.randrange(starts[hit] + 10 * packed, starts[hit + 1])
        broken = data[:at] + bytes([data[at] ^ 0x55]) + data[at + 1 :]
        parts = read(broken, packed)
        # at most the record that was hit is missing; a changed header name or id may leave it readable
        assert set(ids(parts)) >= {f"<urn:x:{i}>" for i in range(len(records)) if i != hit}
        assert len(ids(parts)) == len(records) or [(p.start, p.stop) for p in parts if p.gap] == [(starts[hit], starts[hit + 1])]
        ends = [(p.start, p.stop) for p in parts]
        assert not packed and [a for a, _ in ends] == [0] + [b for _, b in ends[:-1]] or packed


def test_lost_ends_and_rubbish(records):
    whole = b"".join(records[5:])
    for data, gaps in ((whole[:-30], 1), (b"junk WARC/1.0\r\n junk" + whole, 1), (whole + b"\0" * 100, 1), (b"", 0), (b"nothing here", 1)):
        parts = read(data)
        assert sum(p.gap is not None for p in parts) == gaps and len(ids(parts)) >= 24 * (len(data) > 100)
    packed = b"".join(map(gzip.compress, records[5:9]))
    assert len(ids(read(packed[:-3], True))) == 4  # its end is lost, its digest proves the last one
    assert len(ids(read(gzip.compress(record(1, b"x" * 50, digest=False))[:-3], True))) == 0
    assert len(ids(read(gzip.compress(b"rubbish" + b"".join(records[5:9])) + packed, True))) == 8


def test_archives_of_pages(spark, tmp_path):
    long = "é😀<p>" * 300_000
    pages = [(5, "http://a/ b\r\nX: y", "same"), (3, None, "same"), (9, "u", "same"), (4, "u", None), (8, "u", ""), (7, "u", long), (1, "u", "WARC/1.1\r\n\r\n"), (6, "u", "once"), (6, "u", "once"), (None, "u", "same"), (None, "u", "x")]
    warc.write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(3), str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert len(rows) == len(pages) and all(r.gap is None for r in rows)
    first = {"same": 3, "": 4, "once": 6, "x": None}
    got = sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows), key=str)
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        again = first.get(html or "", i) not in (i, None)
        want.append((i and f"urn:page:{i}", "revisit" if again else "response", f"urn:page:{first[html or '']}" if again else None, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode()))
    assert got == sorted(want, key=str)
    assert {bytes(r.payload) for r in rows if r.record_type == "response"} == {(h or "").encode() for _, _, h in pages}
    assert next(r.target_uri for r in rows if r.record_id == "urn:page:5") == "http://a/%20b%0D%0AX:%20y"
    packed = tmp_path / "packed"
    packed.mkdir()
    for i, file in enumerate(sorted((tmp_path / "w").glob("part-*"))):
        (packed / f"{i}.warc.gz").write_bytes(gzip.compress(file.read_bytes()))
    again = warc.read_archives(spark, str(packed), payloads=False).collect()
    assert sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in again), key=str) == got and {r.payload for r in again} == {None}


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
