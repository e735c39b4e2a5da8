"""Quality rules: a table of thresholds compiled into one projection.

Every measure is an expression over the text and its words; a rule bounds one
measure, and a document is kept when it breaks no rule.  Nothing but built-in
functions runs, in one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fence
from strata.llm.common import text_or_empty, words_of
from strata.sources.tables import read_table


class Rule(NamedTuple):
    """Keep texts whose ``measure`` lies in ``low .. high``, both included; None is no bound."""

    measure: str
    low: float | None
    high: float | None


#: Words that running text of a language can't do without.
STOP_WORDS = {
    "en": "the of and to in is that for it as was with be on not he his but at are this have from or by",
    "fr": "le la les de des du un une et en est que qui dans pour par sur au avec ne pas ce il plus",
    "de": "der die das und in zu den von mit ist des im für auf nicht ein eine als auch dem es an sich",
    "es": "el la los las de del que y en un una por con para se no es al lo como su más pero",
}

RULES = (
    Rule("n_words", 20, None),
    Rule("repeat_ratio", None, 0.3),
    Rule("mean_word_chars", 1.5, 30),
    Rule("symbol_ratio", None, 0.2),
    Rule("stop_ratio", 0.02, None),
    Rule("echo_ratio", None, 0.3),
    Rule("dup_line_ratio", None, 0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, width: int = 8) -> Column:
    """Number of words inside windows of ``width`` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash.  Only texts that have a repeated
    window sort theirs to find where the repeats lie.
    """

    def covered(windows: Column) -> Column:
        def starts(placed: Column) -> Column:
            same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
            twice = F.filter(placed, lambda w, i: same(w, F.get(placed, i - 1)) | same(w, F.get(placed, i + 1)))
            return F.sort_array(F.transform(twice, lambda w: w["i"]))

        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(
            _let(placed, starts),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct((i + width).alias("end"), (a["n"] + i + width - F.greatest(i, a["end"])).alias("n")),
            lambda a: a["n"],
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)), lambda i: F.xxhash64(F.slice(hashes, i, width)))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > width, _let(hashes, count)).otherwise(0)


def with_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``measures``: counts (long) and the ratios that rules refer to."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stops = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    counted = docs.withColumn("_words", words_of(text)).withColumn("_lines", lines).withColumn(
        "_n",
        F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            F.size(F.filter("_words", lambda w: F.lower(w).isin(stops))).cast("long").alias("n_stop_words"),
            F.size(F.filter("_words", lambda w, i: w == F.get("_words", i - 1))).cast("long").alias("n_echoes"),
        ),
    )
    ratio = lambda a, b: F.col(f"_n.{a}") / F.greatest(F.col(f"_n.{b}"), F.lit(1))
    return counted.withColumn(
        "measures",
        F.struct(
            "_n.*",
            ratio("word_chars", "n_words").alias("mean_word_chars"),
            ratio("n_symbols", "n_words").alias("symbol_ratio"),
            ratio("n_dup_lines", "n_lines").alias("dup_line_ratio"),
            ratio("n_repeat_words", "n_words").alias("repeat_ratio"),
            ratio("n_stop_words", "n_words").alias("stop_ratio"),
            ratio("n_echoes", "n_words").alias("echo_ratio"),
        ),
    ).drop("_words", "_lines", "_n")


def broken_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Names of the measures whose bounds a row of :func:`with_measures` breaks."""
    checks = []
    for r in rules:
        value, out = F.col(f"measures.{r.measure}"), F.lit(False)
        out = out | (value < r.low) if r.low is not None else out
        out = out | (value > r.high) if r.high is not None else out
        checks.append(F.when(out, F.lit(r.measure)))
    return F.array_compact(F.array(*checks))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with the columns of ``docs``; a null text has no words."""
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    judged = fence(with_measures(whole).select("doc", (F.size(broken_rules(rules)) == 0).alias("good")))
    return judged.where("good").select("doc.*")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document, whether length or repetition alone rule it out, and the verdict of all rules."""
    measured = with_measures(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n = F.col("measures")
    base_failed = (n["n_words"] < 20) | (100 * n["n_repeat_words"] > 30 * n["n_words"])
    return measured.select(
        "doc_id",
        *[n[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(broken_rules()) == 0)).alias("kept"),
        broken_rules().alias("broken_rules"),
    )
