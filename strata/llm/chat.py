"""Chat formatting: records of many layouts become canonical turns, then one marked-up text.

The layout of a record is told by a fingerprint, the hash of the nested field
paths that it has.  Each fingerprint selects a declarative mapping to turns.  What
a mapping leaves out is named, so that no text is lost unseen.  The template marks every turn with control strings; control strings inside texts are
escaped so that they can be restored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, HEADER_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What may not appear unescaped inside a text: the template's own marks and those of other common templates.
CONTROL = r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?SYS>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\|[a-z_]+\|>|/?s>|/?SYS>|/?INST\])"

_JSON = {"maxStringLen": str(2**31 - 1)}


class Layout(NamedTuple):
    """Field paths of a layout, and either a list field with its role and text keys or ``(role, field, ...)`` turns.

    A turn joins the texts of its fields by blank lines; those that aren't in ``paths`` may be missing.
    """

    paths: tuple[str, ...]
    turns: str | tuple[tuple[str, ...], ...]
    role: str = ""
    text: str = ""


LAYOUTS = (
    Layout(("messages", "messages.content", "messages.role"), "messages", "role", "content"),
    Layout(("conversations", "conversations.from", "conversations.value"), "conversations", "from", "value"),
    Layout(("completion", "prompt"), (("user", "prompt", "input"), ("assistant", "completion"))),
    Layout(("prompt", "response"), (("user", "prompt", "input"), ("assistant", "response"))),
    Layout(("instruction", "output"), (("user", "instruction", "input"), ("assistant", "output"))),
)

#: A field that a record of any layout may have; it becomes the first turn.
SYSTEM = "system"

_LISTS = sorted({x.turns for x in LAYOUTS if isinstance(x.turns, str)})
_PATHS = sorted({p for x in LAYOUTS for p in x.paths})
_TURNS = "array<struct<role:string,text:string>>"
_ENTRIES = "array<struct<key:string,value:string>>"


def fingerprint(fields: Column, lists: dict[str, Column]) -> Column:
    """Hash of the known field paths of a record, in order; unknown fields don't change it."""

    def inner(field: str, items: Column) -> Column:
        keys = F.flatten(F.transform(items, lambda m: F.map_keys(m)))
        return F.coalesce(F.transform(F.array_distinct(keys), lambda k: F.concat(F.lit(f"{field}."), k)), F.array().cast("array<string>"))

    paths = F.concat(F.map_keys(fields), *[inner(f, items) for f, items in lists.items()])
    return F.xxhash64(F.array_join(F.array_sort(F.array_intersect(paths, F.array(*map(F.lit, _PATHS)))), ","))


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """``records`` with ``turns``, the JSON object in ``column`` as ``array<struct<role, text>>``, and ``unread``.

    Null roles and texts become empty.  A record of no known layout, broken JSON
    or null has null turns.  ``unread`` names the fields that hold text which is in
    no turn, those of list items as ``list.field``; it is null for broken JSON or null.
    """
    parsed = records.withColumn("_fields", F.from_json(column, "map<string,string>", _JSON))
    for f in _LISTS:
        parsed = parsed.withColumn(f"_{f}", F.from_json(F.col("_fields")[f], "array<map<string,string>>", _JSON))
    parsed = parsed.withColumn("_layout", fingerprint(F.col("_fields"), {f: F.col(f"_{f}") for f in _LISTS}))
    full = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def mapped(x: Layout) -> Column:
        if isinstance(x.turns, str):
            return F.transform(f"_{x.turns}", lambda m: full(m[x.role], m[x.text]))
        joined = lambda fields: F.array_join(F.filter(F.array(*[F.col("_fields")[f] for f in fields]), lambda t: t != ""), "\n\n")
        return F.array(*[full(F.lit(role), joined(fields)) for role, *fields in x.turns])

    def texts(entries: Column, read: Sequence[str], prefix: str = "") -> Column:
        """The fields that aren't ``read`` and hold text: more than white space and, unless quoted, than a number or a boolean."""
        unquoted = lambda e, colon: F.contains(F.col(column), F.concat(F.lit('"'), e["key"], F.lit(colon), e["value"]))
        bare = lambda e: e["value"].rlike(r"^(-?[0-9][0-9.eE+-]*|true|false|\[\]|\{\})$") & (unquoted(e, '":') | unquoted(e, '": '))
        unread = F.filter(entries, lambda e: ~e["key"].isin(*read) & e["value"].rlike(r"\S") & ~bare(e))
        return F.transform(unread, lambda e: F.concat(F.lit(prefix), e["key"]))

    def left_out(x: Layout) -> Column:
        if isinstance(x.turns, str):
            items = F.flatten(F.transform(f"_{x.turns}", lambda m: F.coalesce(F.map_entries(m), F.array().cast(_ENTRIES))))
            return F.concat(texts(F.map_entries("_fields"), [SYSTEM, x.turns]), texts(items, [x.role, x.text], f"{x.turns}."))
        return texts(F.map_entries("_fields"), [SYSTEM, *[f for _, *fields in x.turns for f in fields]])

    system = F.when(F.map_contains_key("_fields", SYSTEM), F.array(full(F.lit("system"), F.col("_fields")[SYSTEM]))).otherwise(F.array().cast(_TURNS))
    turns, unread = F.lit(None).cast(_TURNS), texts(F.map_entries("_fields"), [""])
    for x in LAYOUTS:
        chosen = F.col("_layout") == F.xxhash64(F.lit(",".join(sorted(x.paths))))
        turns = F.when(chosen, F.concat(system, mapped(x).cast(_TURNS))).otherwise(turns)
        unread = F.when(chosen, left_out(x)).otherwise(unread)
    out = parsed.withColumn("turns", turns).withColumn("unread", F.array_sort(F.array_distinct(unread)))
    return out.drop("_fields", "_layout", *[f"_{f}" for f in _LISTS])


def escape(text: Column) -> Column:
    """Put one more backslash behind the first character of every control string."""
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def formatted(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Replace ``turns`` by ``formatted``, the marked-up text, and ``loss_spans``, what training learns from.

    Spans are ``array<struct<start, stop>>`` in code points of the formatted
    text, one for each text of ``trained_role``, marks excluded.
    """
    safe = F.transform("turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("train")))
    marks = len(START) + len(HEADER_END)

    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + marks + F.length(t["role"])
        stop = start + F.length(t["text"])
        span = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct((stop + len(END)).alias("at"), F.when(t["train"], F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))
    return (
        turns.withColumn("_safe", safe)
        .withColumn("formatted", F.array_join(F.transform("_safe", lambda t: F.concat(F.lit(START), t["role"], F.lit(HEADER_END), t["text"], F.lit(END))), ""))
        .withColumn("loss_spans", F.aggregate("_safe", zero, step, lambda a: a["spans"]))
        .drop("_safe", "turns")
    )


def read_back(text: Column) -> Column:
    """The turns of a formatted text, escapes undone."""
    parts = F.filter(F.split(text, r"<\|im_end\|>", -1), lambda p: p != "")

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(START) + 1, F.length(part)), r"<\|im_sep\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(parts, turn)


def chat_report(records: DataFrame) -> DataFrame:
    """Format ``records(conv_id, record)`` and describe what can be read back from the formatted text, and what isn't in it."""
    out = formatted(canonical_turns(records))
    turns = out.withColumn("turns", read_back(F.col("formatted"))).withColumn(
        "learned",
        F.array_join(
            F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["stop"] - s["start"]))), ""
        ),
    )
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "unread",
    )
