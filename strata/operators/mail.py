"""Raw mail files -> typed mails, in one projection of built-in functions.

Parsing rules: CRLF counts as LF; the first empty or white-space-only line
ends the headers; a header line starting with space or tab continues the
previous one (joined by one space); a header splits at its first colon, and
lines without one (or starting with one) are ignored; names are trimmed,
lower-cased and ``-`` becomes ``_``; values are trimmed; the last repeat wins.
Recipient lists split on commas with tokens trimmed and empty ones dropped.
``date`` is the wall-clock time of ``d MMM yyyy HH:mm:ss`` after an optional
weekday, with offset and zone name ignored.  The body is ``'\\n' + line`` for
every non-blank line after the separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fence
from strata.functions.text import split_list, strip_ws
from strata.sources.store import materialize

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

MAIL_COLUMNS = ["message_id", "from", "to", "x_cc", "x_bcc", "date", "subject", "body"]

_BLANK = r"^\s*$"
_DATE = r"^\s*(?:[A-Za-z]+,?\s+)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)"


def _header(pairs: Column, name: str) -> Column:
    """Value of the last header called ``name``, or NULL."""
    return F.try_element_at(F.filter(pairs, lambda p: p["k"] == name), F.lit(-1))["v"]


def _wall_clock(v: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(v, _DATE, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(part(2)))
    return F.when(
        F.regexp_like(v, F.lit(_DATE)),
        F.try_make_timestamp_ntz(
            part(3).cast("int"), month.cast("int"), part(1).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("int"),
        ),
    )


def parse_mails(files: DataFrame, path: str = "path", raw: str = "raw") -> DataFrame:
    """``path, ok, reason`` and the mail columns; fields are NULL when ``ok`` is false."""
    lines = F.split(F.regexp_replace(F.col(raw), "\r\n", "\n"), "\n", -1)
    staged = files.select(F.col(path).alias("path"), lines.alias("lines")).select(
        "path", "lines",
        F.array_position(F.transform("lines", lambda l: F.regexp_like(l, F.lit(_BLANK))), F.lit(True)).alias("sep"),
    )
    head = F.when(F.col("sep") > 1, F.slice("lines", 1, F.col("sep") - 1)).otherwise(F.array().cast("array<string>"))
    body = F.when(F.col("sep") > 0, F.slice("lines", F.col("sep") + 1, F.greatest(F.size("lines"), F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )
    unfolded = F.split(F.regexp_replace(F.array_join(head, "\n"), r"\n[ \t]+", " "), "\n", -1)
    pairs = F.filter(
        F.transform(
            unfolded,
            lambda l: F.when(
                F.instr(l, ":") > 1,
                F.struct(
                    F.replace(F.lower(strip_ws(F.substring_index(l, ":", 1))), F.lit("-"), F.lit("_")).alias("k"),
                    strip_ws(F.substr(l, F.instr(l, ":") + 1)).alias("v"),
                ),
            ),
        ),
        lambda p: p.isNotNull(),
    )
    staged = staged.select("path", "sep", pairs.alias("h"), body.alias("b"))
    h = F.col("h")
    fields = staged.select(
        "path",
        F.col("sep"),
        F.size("h").alias("nh"),
        _header(h, "message_id").alias("message_id"),
        _header(h, "from").alias("from"),
        _header(h, "to").alias("to_raw"),
        _header(h, "x_cc").alias("cc_raw"),
        _header(h, "x_bcc").alias("bcc_raw"),
        _header(h, "date").alias("date_raw"),
        _header(h, "subject").alias("subject"),
        F.array_join(
            F.transform(F.filter("b", lambda l: ~F.regexp_like(l, F.lit(_BLANK))), lambda l: F.concat(F.lit("\n"), l)), ""
        ).alias("body"),
    ).withColumn("date", _wall_clock(F.col("date_raw")))
    reason = (
        F.when((F.col("sep") == 0) | (F.col("nh") == 0), F.lit("no_headers"))
        .when(F.col("message_id").isNull(), F.lit("missing_message_id"))
        .when(F.col("from").isNull(), F.lit("missing_from"))
        .when(F.col("date_raw").isNull(), F.lit("missing_date"))
        .when(F.col("subject").isNull(), F.lit("missing_subject"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
    )
    fields = fields.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
    def keep(c: Column) -> Column:
        return F.when(F.col("ok"), c)

    return fence(fields.select(
        "path", "ok", "reason",
        keep(F.col("message_id")).alias("message_id"),
        keep(F.col("from")).alias("from"),
        keep(split_list(F.col("to_raw"))).alias("to"),
        keep(split_list(F.col("cc_raw"))).alias("x_cc"),
        keep(split_list(F.col("bcc_raw"))).alias("x_bcc"),
        keep(F.col("date")).alias("date"),
        keep(F.col("subject")).alias("subject"),
        keep(F.col("body")).alias("body"),
    ))


def in_folder(path: Column, folder: str) -> Column:
    """The path holds ``folder`` as a whole segment (case-sensitive)."""
    return path.contains(f"/{folder}/")


def filter_folder(files: DataFrame, folder: str, path: str = "path") -> DataFrame:
    return files.where(in_folder(F.col(path), folder))


def parse_errors(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select("path", "reason")


def good_mails(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).select("path", *MAIL_COLUMNS)


def distinct_messages(mails: DataFrame) -> DataFrame:
    """One row per message id, fields taken from the copy with the smallest path.

    Project the needed columns first: the ``min`` over a struct carries every
    column it holds through the shuffle.
    """
    cols = [c for c in mails.columns if c not in ("message_id", "path")]
    w = mails.groupBy("message_id").agg(F.min(F.struct("path", *cols)).alias("m"))
    return w.select("message_id", "m.*")


def sender_volume(mails: DataFrame) -> DataFrame:
    """Distinct messages and recipients addressed per lower-cased sender."""
    m = distinct_messages(mails.select("path", "message_id", "from", "to", "x_cc", "x_bcc"))
    return m.groupBy(F.lower("from").alias("sender")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.size("to") + F.size("x_cc") + F.size("x_bcc")).cast("bigint").alias("recipients"),
    )


def recipient_edges(mails: DataFrame) -> DataFrame:
    """Sender -> recipient edges per list kind, weighted by distinct messages."""
    m = distinct_messages(mails.select("path", "message_id", "from", "to", "x_cc", "x_bcc"))
    kinds = F.array(
        F.struct(F.lit("to").alias("kind"), F.col("to").alias("a")),
        F.struct(F.lit("cc").alias("kind"), F.col("x_cc").alias("a")),
        F.struct(F.lit("bcc").alias("kind"), F.col("x_bcc").alias("a")),
    )
    e = m.select(F.lower("from").alias("sender"), F.explode(kinds).alias("k")).select(
        "sender", F.col("k.kind").alias("kind"),
        F.explode(F.array_distinct(F.transform("k.a", lambda x: F.lower(x)))).alias("recipient"),
    )
    return e.groupBy("sender", "recipient", "kind").agg(F.count(F.lit(1)).alias("messages"))


def correspondence(mails: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(members, edges)`` of who writes to whom: addresses, and distinct messages from one to another.

    Case doesn't matter, a message counts once for everybody it names, and mail to
    oneself is no edge.  Empty addresses are left out.
    """
    m = distinct_messages(mails.select("path", "message_id", "from", "to", "x_cc", "x_bcc"))
    named = F.array_distinct(F.transform(F.concat("to", "x_cc", "x_bcc"), lambda a: F.lower(a)))
    m = materialize(m.select(F.lower("from").alias("source"), named.alias("named")), "correspondence")
    everybody = m.select(F.explode(F.concat(F.array("source"), "named")).alias("member"))
    edges = m.select("source", F.explode("named").alias("target")).where("source <> '' and target <> '' and source <> target")
    return everybody.where("member <> ''").distinct(), edges.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def duplicates(mails: DataFrame) -> DataFrame:
    """Messages filed at two or more paths, with the sorted paths."""
    return (
        mails.select("message_id", "path")
        .groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("copies") >= 2)
    )


#: Reply and forward prefixes at the start of a subject, with the spaces and tabs around them.
REPLY_PREFIXES = r"^[ \t]*+(?:(?i:re|fwd?|aw):[ \t]*+)*+"


def thread_sizes(mails: DataFrame) -> DataFrame:
    """Distinct messages per subject without its reply prefixes."""
    subject = F.regexp_replace(F.regexp_replace("subject", REPLY_PREFIXES, ""), r"[ \t]+\z", "")
    messages = distinct_messages(mails.select("path", "message_id", "subject"))
    return messages.groupBy(subject.alias("thread")).agg(F.count(F.lit(1)).alias("messages"))


def keywords(mails: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms of each distinct message with the highest ``tf * ln(N / df)``.

    Terms are runs of letters and decimal digits in subject and body, lower-cased.
    Messages are written once, as they are both counted and split.
    """
    messages = materialize(distinct_messages(mails.select("path", "message_id", "subject", "body")), "messages")
    text = F.concat_ws("\n", "subject", "body")
    terms = messages.select("message_id", F.explode(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))).alias("term"))
    counts = materialize(terms.groupBy("message_id", F.lower("term").alias("term")).agg(F.count(F.lit(1)).alias("tf")), "message_terms")
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.log(F.lit(messages.count()) / F.col("df")), 9)
    ranked = counts.join(spread, "term").withColumn("score", score)
    best = Window.partitionBy("message_id").orderBy(F.col("score").desc(), "term")
    return ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "message_id", "rank", "term", "tf", "score"
    )


def subject_search(mails: DataFrame, needle: str) -> DataFrame:
    return mails.where(F.col("subject").contains(needle)).select("path", "message_id", "subject")
