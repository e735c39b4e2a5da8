"""Web archives: pages written as WARC records, and a reader that survives damage.

The reader walks from record to record by their lengths and checks each one: its
headers, that it ends where it says, and its digests.  Where a check fails it looks for
the next place at which a whole record starts, a version line or, in compressed files,
a gzip member.  What lies between is left out and reported as a gap with its bytes and
the reason, so one flipped bit costs one record and not the rest of the file.

Spark deals the files over its tasks.  A task holds one record at a time, and compressed
members beyond 64 MB go to its own scratch file.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import tempfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import work_path
from strata.llm.common import text_or_empty, written
from strata.sources.files import list_files, opener, spread
from strata.sources.tables import read_table

END = "\r\n"
HTTP = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

_VERSION, _MEMBER = b"WARC/", b"\x1f\x8b\x08"
_CHUNK = 1 << 20


class Part(NamedTuple):
    """A record, or with ``gap`` the reason why these bytes were left out."""

    start: int
    stop: int
    headers: dict[str, str]
    block: bytes
    gap: str | None = None


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text in upper-case base32, 20 bits at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(text), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files below ``path``, one record a row.

    Of pages with equal payloads the one with the smallest id is a response, the others
    are revisits of it that hold no payload; repeated rows of that id are responses
    too.  Null payloads are empty.  A null id has no record id and is never referred to.
    """
    rows = pages.select("page_id", "url", text_or_empty("html").alias("html")).withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html")})
    shared = rows.groupBy("digest", "size").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Written first, so that Spark knows its size: the pages are only shuffled if their copies are too many to broadcast.
    rows = rows.join(written(shared, "shared_payloads"), ["digest", "size"], "left").withColumn("again", F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)))
    uri = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"), " ", "%20")
    block = F.concat(F.lit(HTTP), F.col("size").cast("string"), F.lit(END * 2), F.when(F.col("again"), "").otherwise(F.col("html")))
    rows = rows.withColumn("block", block)
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))
    link = lambda column: F.concat(F.lit(f"<{PAGE}"), F.col(column).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        line("WARC-Record-ID", link("page_id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri),
        F.when(F.col("again"), F.concat(line("WARC-Refers-To", link("first")), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("block")))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit(END),
        F.col("block"),
    )
    # What Spark writes behind each row is what ends a record.
    rows.select(record.alias("value")).write.option("lineSep", END * 2).text(path)


def _digest_fits(said: str, data: bytes) -> bool:
    """Whether a digest such as ``sha1:...`` in base32 or hex is that of ``data``; unknown kinds are."""
    kind, _, value = said.partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return True
    own = hashlib.new(kind.lower(), data).digest()
    return value.strip().upper().rstrip("=") in (base64.b32encode(own).decode().rstrip("="), own.hex().upper())


def payload_of(headers: dict[str, str], block: bytes) -> tuple[dict[str, str], bytes]:
    """HTTP headers and body of a record about HTTP; of others no headers and the whole block."""
    if not headers.get("content-type", "").startswith("application/http"):
        return {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    return _fields(head.split(b"\r\n")[1:]) or {}, body


def _fields(lines: list[bytes]) -> dict[str, str] | None:
    """Headers by lower-case name, continued lines joined; None if a line is none."""
    out, name = {}, None
    for line in lines:
        if line[:1] in (b" ", b"\t") and name:
            out[name] += " " + line.strip().decode("utf-8", "replace")
            continue
        key, colon, value = line.partition(b":")
        name = key.strip().lower().decode("utf-8", "replace")
        if not colon or not name:
            return None
        out[name] = value.strip().decode("utf-8", "replace")
    return out


def _record_at(file: BinaryIO, start: int, size: int) -> Part | str:
    """The record that starts at a byte, or what is wrong with it."""
    file.seek(start)
    if not re.fullmatch(rb"WARC/\d+\.\d+\r?\n", file.readline(32)):
        return "no version line"
    lines = []
    while (line := file.readline(_CHUNK)).strip(b"\r\n"):
        if not line.endswith(b"\n") or not (b":" in line or line[:1] in (b" ", b"\t")):
            return "broken header"
        lines.append(line.rstrip(b"\r\n"))
    headers = _fields(lines)
    if not line or not headers or "warc-type" not in headers or not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        return "broken header"
    begin = file.tell()
    end = begin + int(headers["content-length"])
    if end > size:
        return "longer than the file"
    file.seek(end)
    if file.read(4) != b"\r\n\r\n":
        return "wrong length"
    file.seek(begin)
    block = file.read(end - begin)
    if "warc-block-digest" in headers:
        if not _digest_fits(headers["warc-block-digest"], block):
            return "wrong digest"
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        http, body = payload_of(headers, block)
        if "transfer-encoding" not in http and not _digest_fits(headers["warc-payload-digest"], body):
            return "wrong digest"
    return Part(start, end + 4, headers, block)


def _next(file: BinaryIO, mark: bytes, start: int, size: int) -> int:
    """Where ``mark`` comes next, from ``start`` on; ``size`` if nowhere."""
    file.seek(start)
    kept = b""
    while chunk := file.read(_CHUNK):
        found = (kept + chunk).find(mark)
        if found >= 0:
            return start - len(kept) + found
        start += len(chunk)
        kept = (kept + chunk)[1 - len(mark) :]
    return size


def plain_parts(file: BinaryIO, size: int) -> Iterator[Part]:
    """Records and gaps of an uncompressed archive, in order and without a byte left out."""
    at, lost, why = 0, None, ""
    while at < size:
        found = _record_at(file, at, size)
        if isinstance(found, str):
            if lost is None:
                lost, why = at, found
            at = _next(file, _VERSION, at + 1, size)
            continue
        if lost is not None:
            yield Part(lost, at, {}, b"", why)
            lost = None
        yield found
        at = found.stop
    if lost is not None:
        yield Part(lost, size, {}, b"", why)


def _unpacked(file: BinaryIO, start: int, into: BinaryIO) -> tuple[int, str | None]:
    """Unpack the gzip member at a byte; where it ends, and what is wrong with it."""
    file.seek(start)
    packed, stop = zlib.decompressobj(31), start
    while not packed.eof:
        rest = packed.unconsumed_tail
        chunk = rest or file.read(_CHUNK)
        stop += 0 if rest else len(chunk)
        if not chunk:
            return stop, "cut off"
        try:
            into.write(packed.decompress(chunk, 8 * _CHUNK))
        except zlib.error:
            return stop, "broken member"
    return stop - len(packed.unused_data), None


def packed_parts(file: BinaryIO, size: int) -> Iterator[Part]:
    """Records and gaps of a gzip archive; their bytes are those of the member that holds them.

    Of a member that fails its own check, only records with a digest that fits are kept.
    """
    at, lost, why = 0, None, ""
    while at < size:
        with tempfile.SpooledTemporaryFile(64 * _CHUNK) as member:
            stop, wrong = _unpacked(file, at, member)
            parts = plain_parts(member, member.tell())
            if wrong is None:
                if lost is not None:
                    yield Part(lost, at, {}, b"", why)
                lost = None
                yield from (p._replace(start=at, stop=stop) for p in parts)
                at = stop
                continue
            yield from (p._replace(start=at, stop=stop) for p in parts if p.gap is None and p.headers.keys() & {"warc-block-digest", "warc-payload-digest"})
        if lost is None:
            lost, why = at, wrong
        at = _next(file, _MEMBER, at + 1, size)
    if lost is not None:
        yield Part(lost, size, {}, b"", why)


def _row(path: str, part: Part, payloads: bool) -> dict:
    row = {"file": path, "start": part.start, "stop": part.stop, "gap": part.gap}
    if part.gap is not None:
        return row
    h = part.headers
    http, body = payload_of(h, part.block)
    digest, length = h.get("warc-payload-digest", ""), http.get("content-length", "")
    if h["warc-type"] == "revisit":
        n = int(length) if length.isdecimal() else None
    else:
        n, digest = len(body), digest or "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    known = {"record_id": "warc-record-id", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "date": "warc-date"}
    row |= {column: h[name].strip("<>") for column, name in known.items() if name in h}
    return row | {"record_type": h["warc-type"], "payload_digest": digest.partition(":")[2] or None, "payload_bytes": n, "headers": list(h.items()), "payload": body if payloads else None}


_FIELDS = {
    "file": pa.string(), "start": pa.int64(), "stop": pa.int64(), "gap": pa.string(), "record_type": pa.string(), "record_id": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
    "date": pa.string(), "payload_digest": pa.string(), "payload_bytes": pa.int64(), "headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary(),
}
_COLUMNS = (
    "file string, start long, stop long, gap string, record_type string, record_id string, target_uri string, refers_to string, "
    "date string, payload_digest string, payload_bytes long, headers map<string, string>, payload binary"
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files below ``path``, plain or gzip, and every gap between them.

    A row with ``gap`` says why the bytes from ``start`` to ``stop`` of a ``file`` were left
    out; in all others it is null.  ``payload_bytes`` and ``payload_digest`` are those of the
    full payload, also where a revisit leaves it out.  Names that start with ``_`` or ``.``
    aren't read, and empty files give no rows.  Without ``payloads`` that column stays null.
    """
    opened = opener(path)
    schema = pa.schema(list(_FIELDS.items()))

    def read(batches):
        store, base = opened()
        rows, size = [], 0
        for batch in batches:
            for name in batch["path"].to_pylist():
                with store.open_input_file(f"{base}/{name}") as stored:
                    file, length = io.BufferedReader(stored, _CHUNK), stored.size()
                    packed = file.read(2) == _MEMBER[:2]
                    for part in (packed_parts if packed else plain_parts)(file, length):
                        rows.append(_row(name, part, payloads))
                        size += 500 + payloads * len(part.block)
                        if size >= 16 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = list_files(spark, path).where(~F.regexp_extract("path", "[^/]*$", 0).rlike("^[_.]"))
    return spread(files).mapInArrow(read, _COLUMNS)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pages table written as web archives and read back: how each page is stored."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, f"^{PAGE}(-?[0-9]+)$", 1).try_cast("long")
    return read_archives(spark, path, payloads=False).where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
