"""Document-collection jobs over ``collection_docs`` (``doc_id``, JSON ``source``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import work_path
from strata.functions.json import json_type_name
from strata.operators import documents as docs
from strata.sources.collection import copy_new
from strata.sources.store import write_table
from strata.sources.tables import read_table

TAG_SQL = "select tag, count(*) as docs from docs lateral view explode(tags) t as tag group by tag"
SUBJECT_SQL = "select subject from docs"


def _collection(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "collection_docs")


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    return docs.scan_documents(_collection(spark, base))


def scan_json(spark: SparkSession, base: str) -> DataFrame:
    return docs.scan_json(_collection(spark, base))


def scan_fields(spark: SparkSession, base: str, fields=("subject", "size", "missing")) -> DataFrame:
    return docs.scan_fields(_collection(spark, base), list(fields))


def scan_filtered(spark: SparkSession, base: str, threshold: int = 1_000_000) -> DataFrame:
    """Valid documents whose top-level ``size`` is a JSON number above ``threshold``."""
    size_v = F.try_variant_get(F.col("doc"), "$.size", "variant")
    size = F.when(json_type_name(size_v) == "number", F.try_variant_get(size_v, "$", "double"))
    return docs.scan_filtered(
        _collection(spark, base), size > F.lit(threshold),
        ["doc_id", F.try_variant_get(size_v, "$", "bigint").alias("size")],
    )


def flatten_documents(spark: SparkSession, base: str) -> DataFrame:
    return docs.flatten_documents(_collection(spark, base))


def document_field_profile(spark: SparkSession, base: str) -> DataFrame:
    return docs.document_field_profile(_collection(spark, base))


def sql_over_documents(spark: SparkSession, base: str, sql: str = TAG_SQL) -> DataFrame:
    return docs.sql_over_documents(spark, _collection(spark, base), sql)


def collection_subject_report(spark: SparkSession, base: str, needle: str = "Re") -> DataFrame:
    return docs.sql_then_filter(spark, _collection(spark, base), SUBJECT_SQL, "subject", needle)


def sql_then_filter(spark: SparkSession, base: str, sql: str = SUBJECT_SQL, column: str = "subject",
                    needle: str = "Re") -> DataFrame:
    """Run SQL over the inferred document table, then keep rows whose column contains ``needle``."""
    return docs.sql_then_filter(spark, _collection(spark, base), sql, column, needle)


def reindex_collection(spark: SparkSession, base: str, fmt: str = "json", options: dict[str, str] | None = None,
                       target: str | None = None) -> DataFrame:
    """Copy the collection, typed, to ``target`` in format ``fmt``; rejects go to a quarantine."""
    root = work_path(spark, "reindex")
    good, bad = docs.split_valid(_collection(spark, base))
    write_table(bad, f"{root}/quarantine")
    return copy_new(docs.typed_documents(good), target or f"{root}/collection", "doc_id", fmt, options)


def quarantine_bad_documents(spark: SparkSession, base: str) -> DataFrame:
    """Write good documents to a collection and rejects to a quarantine; report both."""
    good, bad = docs.split_valid(_collection(spark, base))
    root = work_path(spark, "documents")
    g = write_table(good, f"{root}/collection")
    b = write_table(bad, f"{root}/quarantine")
    return g.select("doc_id", F.lit(True).alias("good"), F.lit(None).cast("string").alias("error")).unionByName(
        b.select("doc_id", F.lit(False).alias("good"), "error")
    )
