"""JSON expressions over VARIANT values (Spark 4): validity, type names, value text.

``try_parse_json`` gives a VARIANT (NULL when the text is not JSON), and
``schema_of_variant`` names its type.  Object text keeps the source's key order
by re-serialising through ``from_json(..., 'map<string,string>')``, which
writes nested values as compact JSON.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The text as VARIANT if it is exactly one JSON object, white space around it allowed; else NULL.

    The parser stops at the end of the first value.  Text that is complete both
    as the element of a list and as the member of an object has nothing behind it.
    An object may repeat a key; its last value counts.  Spark only reads such objects
    with a setting of the session, which this function turns on.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(text)
    whole = (
        F.schema_of_variant(v).startswith("OBJECT")
        & F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )
    return F.when(whole, v)


def is_json_object(text: Column) -> Column:
    """True when the text (surrounding white space allowed) is exactly one JSON object."""
    return json_object(text).isNotNull()


def json_type_name(v: Column) -> Column:
    """JSON type of a VARIANT: array, boolean, null, number, object or string (NULL if absent)."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def members_of(source: Column, kind: str) -> Column:
    """Top-level members of an object as a map to ``kind``; of a repeated key the last value stays."""

    def last_of_each(members: Column) -> Column:
        keys = F.map_keys(members)
        last = lambda e, i: F.array_position(F.reverse(keys), e["key"]) == F.size(keys) - i
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(F.filter(F.map_entries(members), last))).otherwise(members)

    # as the element of an array the parsed map has a name, so it is parsed once
    return F.get(F.transform(F.array(F.from_json(source, f"map<string,{kind}>")), last_of_each), F.lit(0))


def text_map(source: Column) -> Column:
    """Top-level members as text; nested values as compact JSON in source order."""
    return members_of(source, "string")


def value_text(v: Column, member_text: Column) -> Column:
    """Text of a JSON value (see the module docstring for the rules).

    ``v`` is the member as VARIANT; ``member_text`` is the same member from
    :func:`text_map`, used for objects so their keys stay in source order.
    """
    t = json_type_name(v)
    return (
        F.when(t == "null", F.lit(""))
        .when(t == "string", F.variant_get(v, "$", "string"))
        .when(t == "array", F.array_join(F.try_variant_get(v, "$", "array<string>"), ",", ""))
        .when(t == "object", member_text)
        .otherwise(v.cast("string"))
    )


#: In the type of a VARIANT: quoted names, plain names, and the types that tables lack.
_TYPE_PARTS = re.compile(r"(`(?:[^`]|``)*`)|(\w+)(?=\s*:)|(OBJECT<>|\bVOID\b|\bVARIANT\b)|(OBJECT<)")


def _table_type(variant_type: str) -> str:
    """The type as a column type: objects are structs; what has no single type is text."""

    def part(m: re.Match) -> str:
        quoted, plain, text, _ = m.groups()
        return quoted or (f"`{plain}`" if plain else "STRING" if text else "STRUCT<")

    return _TYPE_PARTS.sub(part, variant_type)


def ddl_from_variant_schemas(fields: Iterable[tuple[str, str]]) -> str:
    """DDL for ``from_json`` from per-key merged VARIANT schemas.

    Keys whose values disagree in type (merged to VARIANT) or are always null
    become STRING, so mixed values are read as text.
    """
    cols = [f"`{k.replace('`', '``')}` {_table_type(t)}" for k, t in sorted(fields) if k is not None]
    return ", ".join(cols) if cols else "`_empty` STRING"
