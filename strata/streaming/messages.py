"""Record decoding: UTF-8 text, JSON objects and the typed message schema.

Types are strict: a field is taken only when its JSON type is the declared
one (``"12"`` is not an integer, ``12`` is not a string).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import fence
from strata.functions.json import is_json_object, json_object, json_type_name, members_of, text_map

MESSAGE_FIELDS = ("mid", "clas", "text", "timestamp")
RECORD_COLUMNS = ("topic", "kpartition", "offset", "key", "value", "ts")
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def text_of(value: Column) -> Column:
    """Record value as text when it is valid UTF-8, else NULL."""
    s = value.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def lenient_text(value: Column) -> Column:
    """Record value as text with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def json_object_of(value: Column) -> Column:
    """True when the value is UTF-8 text of one JSON object."""
    t = text_of(value)
    return F.coalesce(is_json_object(t), F.lit(False))


def member(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def json_string(doc: Column, name: str) -> Column:
    m = member(doc, name)
    return F.when(json_type_name(m) == "string", F.variant_get(m, "$", "string"))


def json_integer(doc: Column, name: str) -> Column:
    m = member(doc, name)
    return F.when(F.schema_of_variant(m).isin(*_INTEGER_TYPES), F.variant_get(m, "$", "bigint"))


def with_document(records: DataFrame) -> DataFrame:
    """Adds ``text`` (UTF-8 or NULL), ``is_object`` and ``doc`` (VARIANT of objects)."""
    return (
        records.withColumn("_text", text_of(F.col("value")))
        .withColumn("is_object", F.coalesce(is_json_object(F.col("_text")), F.lit(False)))
        .withColumn("doc", F.when(F.col("is_object"), F.try_parse_json(F.col("_text"))))
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """``kpartition, offset, mid, clas, text, timestamp, error`` for every record."""
    d = with_document(records)
    doc = F.col("doc")
    error = (
        F.when(F.col("is_object"), F.lit(None).cast("string"))
        .when(F.col("_text").isNull(), F.lit("value is not valid UTF-8"))
        .otherwise(F.lit("value is not a JSON object"))
    )
    return d.select(
        "kpartition", "offset",
        json_string(doc, "mid").alias("mid"),
        json_integer(doc, "clas").alias("clas"),
        json_string(doc, "text").alias("text"),
        json_integer(doc, "timestamp").alias("timestamp"),
        error.alias("error"),
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """``key`` = mid and ``value`` = UTF-8 JSON of the four fields (NULL as JSON null)."""
    body = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return messages.select("kpartition", "offset", F.col("mid").alias("key"), body.alias("value"))


def index_messages(records: DataFrame) -> DataFrame:
    """Messages as ``mid, text, timestamp`` text (class dropped), plus ``error`` for rejects."""
    d = with_document(records)
    doc = F.col("doc")
    mid, text, ts = json_string(doc, "mid"), json_string(doc, "text"), json_integer(doc, "timestamp")
    error = (
        F.when(~F.col("is_object"), F.lit("value is not a JSON object"))
        .when(mid.isNull(), F.lit("mid is missing or not a string"))
        .when(text.isNull(), F.lit("text is missing or not a string"))
        .when(ts.isNull(), F.lit("timestamp is missing or not an integer"))
    )
    return d.select(
        "kpartition", "offset", mid.alias("mid"), text.alias("text"), ts.cast("string").alias("timestamp"),
        error.alias("error"), *added_columns(records),
    )


def index_json(records: DataFrame) -> DataFrame:
    """``topic, kpartition, offset, fields`` (top-level members as text) plus ``error``."""
    d = with_document(records)
    return d.select(
        "topic", "kpartition", "offset",
        F.when(F.col("is_object"), text_map(F.col("_text"))).alias("fields"),
        F.when(~F.col("is_object"), F.lit("value is not UTF-8 text of a JSON object")).alias("error"),
        *added_columns(records),
    )


def raw_payloads(records: DataFrame) -> DataFrame:
    """``topic, kpartition, offset, accepted, payload, error``; payloads are unchanged text."""
    d = with_document(records)
    return d.select(
        "topic", "kpartition", "offset", F.col("is_object").alias("accepted"), F.col("_text").alias("payload"),
        F.when(F.col("_text").isNull(), F.lit("value is not valid UTF-8"))
        .when(~F.col("is_object"), F.lit("value is not a JSON object"))
        .alias("error"),
        *added_columns(records),
    )


def accepted_classes(records: DataFrame, *more: Column) -> DataFrame:
    """``clas`` of every record whose value is a JSON object with an integer ``clas``, and ``more`` columns of the record."""
    d = with_document(records)
    return fence(d.select(json_integer(F.col("doc"), "clas").alias("clas"), *more)).where(F.col("clas").isNotNull())


def text_table(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``topic`` and the named fields of every record that is a JSON object; fields that aren't JSON strings are NULL."""
    d = with_document(records)
    read = fence(d.select("topic", "is_object", *[json_string(F.col("doc"), f).alias(f) for f in fields]))
    return read.where("is_object").drop("is_object")


def string_field(records: DataFrame, field: str) -> DataFrame:
    """Records whose value is a JSON object holding ``field`` as a string: adds ``fields``, ``valu``."""
    d = with_document(records)
    return d.select(
        "topic", "kpartition", "offset",
        F.when(F.col("is_object"), text_map(F.col("_text"))).alias("fields"),
        json_string(F.col("doc"), field).alias("valu"),
        F.col("is_object"),
    )


def apply_step(records: DataFrame, step: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The caller's stream-to-stream step before the sink; identity by default.

    The step gets ``topic, kpartition, offset, value`` with the value as text, NULL if
    it isn't UTF-8.  It may change and drop records and add columns.
    """
    if step is None:
        return records
    return step(records.select("topic", "kpartition", "offset", text_of(F.col("value")).alias("value")))


def added_columns(records: DataFrame) -> list[str]:
    """The columns of a record that a caller's step added."""
    return [c for c in records.columns if c not in RECORD_COLUMNS]


def tidy_field(texts: DataFrame, field: str = "action", dropped: str = "error") -> DataFrame:
    """A step that trims and lower-cases one string field of JSON objects.

    The original stays under ``<field>_raw``.  Records whose tidy value is ``dropped``
    go; other text passes unchanged.
    """
    original = json_string(json_object(F.col("value")), field)
    rows = fence(texts.withColumn("_original", original))
    tidy = F.lower(F.trim("_original"))

    def quoted(text: Column) -> Column:
        listed = F.to_json(F.array(text))
        return F.substr(listed, F.lit(2), F.length(listed) - 2)

    types, members = members_of(F.col("value"), "variant"), text_map(F.col("value"))
    kept = F.filter(F.map_entries(members), lambda e: ~e["key"].isin(field, f"{field}_raw"))
    others = F.transform(kept, lambda e: F.concat(
        quoted(e["key"]), F.lit(":"),
        F.when(json_type_name(F.element_at(types, e["key"])) == "string", quoted(e["value"])).otherwise(F.coalesce(e["value"], F.lit("null"))),
    ))
    own = F.array(F.concat(quoted(F.lit(field)), F.lit(":"), quoted(tidy)), F.concat(quoted(F.lit(f"{field}_raw")), F.lit(":"), quoted(F.col("_original"))))
    text = F.concat(F.lit("{"), F.array_join(F.concat(own, others), ","), F.lit("}"))
    return rows.where(F.col("_original").isNull() | (tidy != dropped)).withColumn(
        "value", F.when(F.col("_original").isNull(), F.col("value")).otherwise(text)
    ).drop("_original")


def tracking_events(records: DataFrame) -> DataFrame:
    """Records with ``user`` and epoch ``t`` in milliseconds; both are null unless the record is an event.

    An event is a JSON object whose ``user`` is a text that isn't empty and whose ``ts``
    is one of 1 to 18 digits.
    """
    read = with_document(records).select("*", json_string(F.col("doc"), "user").alias("user"), json_string(F.col("doc"), "ts").alias("_ts"))
    counts = (F.col("user") != "") & F.col("_ts").rlike(r"\A[0-9]{1,18}\z")
    return read.select(*records.columns, F.when(counts, F.col("user")).alias("user"), F.when(counts, F.col("_ts").try_cast("bigint")).alias("t"))


def timed_classes(records: DataFrame, tolerance: int = 600_000) -> DataFrame:
    """``topic, kpartition, offset, clas, hour, state`` of every record.

    ``state`` is ``counted``, ``late`` or ``early`` when the message's own time lies over
    ``tolerance`` milliseconds before or after the record's, ``rejected`` without class
    or time.  ``hour`` counts hours since 1970.
    """
    d = with_document(records)
    rows = fence(d.select(
        "topic", "kpartition", "offset", (F.unix_micros("ts") / 1000).alias("appended"),
        json_integer(F.col("doc"), "clas").alias("clas"), json_integer(F.col("doc"), "timestamp").alias("t"),
    ))
    state = (
        F.when(F.col("clas").isNull() | F.col("t").isNull(), "rejected")
        .when(F.col("t") < F.col("appended") - tolerance, "late")
        .when(F.col("t") > F.col("appended") + tolerance, "early")
        .otherwise("counted")
    )
    return rows.select("topic", "kpartition", "offset", "clas", "t", F.floor(F.col("t") / 3_600_000).alias("hour"), state.alias("state"))
