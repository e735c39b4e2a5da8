"""Text cleaning expressions: trimming, integer parsing, token splitting, hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_integer(c: Column) -> Column:
    """Optionally signed decimal digits (after trimming) as a long, else NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """A plain decimal number (after trimming) as a double, else NULL.

    Text such as ``n/a``, ``1,5`` or an empty string gives NULL.
    """
    s = strip_ws(c)
    return F.when(
        s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double")
    )


def split_tokens(c: Column, pattern: str = r"[ \t]+") -> Column:
    """Split on runs of the separator and drop empty tokens; NULL gives []."""
    return F.coalesce(
        F.filter(F.split(c, pattern), lambda x: x != ""), F.array().cast("array<string>")
    )


def split_list(c: Column, sep: str = ",") -> Column:
    """Split on a separator, trim every token and drop empty ones; NULL gives []."""
    return F.coalesce(
        F.filter(F.transform(F.split(c, sep), lambda x: strip_ws(x)), lambda x: x != ""),
        F.array().cast("array<string>"),
    )


def url_host(c: Column) -> Column:
    """Lower-cased host between ``://`` and the next ``/``, ``?`` or the end.

    NULL for NULL or empty text and for text without ``://``.
    """
    return F.when(
        F.instr(c, "://") > 0, F.lower(F.regexp_extract(c, r"://([^/?]*)", 1))
    )


def epoch_day(millis: Column) -> Column:
    """UTC calendar day of epoch milliseconds, independent of the session zone; NULL if no date can hold it."""
    return F.date_from_unix_date(F.floor(millis / F.lit(86_400_000)).try_cast("int"))
