"""Document collections: validation, projections, flattening, profiling and SQL.

A collection is a table of ``doc_id`` and ``source`` (the document as JSON
text).  Sources are parsed once into a VARIANT with ``try_parse_json``; a
source is a valid document when it parses as one JSON object.  Value text
follows one rule everywhere: strings as decoded, numbers in canonical JSON
form, booleans ``true``/``false``, arrays joined by commas (a null element
gives an empty string), objects as compact JSON and null as an empty string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import fence
from strata.functions.json import (
    ddl_from_variant_schemas,
    json_object,
    json_type_name,
    members_of,
    text_map,
    value_text,
)
from strata.functions.text import parse_decimal, parse_integer


def distinct_documents(collection: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """One row per document id; repeated deliveries are identical rows, removed by ``distinct``."""
    return collection.select(key, source).distinct()


def parse_documents(collection: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Adds ``doc`` (VARIANT, NULL for bad sources) and ``valid``; each source is parsed once."""
    parsed = fence(
        collection.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), json_object(F.col(source)).alias("doc"))
    )
    return parsed.select("doc_id", "source", F.col("doc").isNotNull().alias("valid"), "doc")


def scan_documents(collection: DataFrame) -> DataFrame:
    """Every document once, with its source unchanged and whether it is valid."""
    return parse_documents(distinct_documents(collection)).select("doc_id", "source", "valid")


def scan_json(collection: DataFrame, id_field: str = "ident") -> DataFrame:
    """Each document as a JSON object carrying its id under ``id_field``.

    A document's own ``id_field`` wins.  The object keeps the source's keys,
    order and values; bad documents give NULL.
    """
    d = parse_documents(distinct_documents(collection))
    own = F.map_contains_key(text_map(F.col("source")), F.lit(id_field))
    # Splice the id member in right after the opening brace of the source text.
    member = F.expr("substring(_m, 2, length(_m) - 2)")
    body = F.regexp_replace(F.col("source"), r"^\s*\{", "")
    sep = F.when(F.regexp_like(body, F.lit(r"^\s*\}")), F.lit("")).otherwise(F.lit(","))
    with_id = F.concat(F.lit("{"), member, sep, body)
    return d.withColumn("_m", F.to_json(F.struct(F.col("doc_id").alias(id_field)))).select(
        "doc_id",
        F.when(~F.col("valid"), F.lit(None).cast("string"))
        .when(own, F.trim(F.col("source")))
        .otherwise(F.trim(with_id))
        .alias("json"),
    )


def exploded_fields(docs: DataFrame) -> DataFrame:
    """Long form of valid documents: ``doc_id, field, type, value`` (value text)."""
    v = docs.where(F.col("valid"))
    ex = v.select("doc_id", "source", "doc").withColumn("m", text_map(F.col("source")))
    ex = ex.select("doc_id", "m", F.explode(F.map_entries(members_of(F.col("source"), "variant"))).alias("e"))
    return ex.select(
        "doc_id",
        F.col("e.key").alias("field"),
        json_type_name(F.col("e.value")).alias("type"),
        value_text(F.col("e.value"), F.element_at(F.col("m"), F.col("e.key"))).alias("value"),
    )


def flatten_documents(collection: DataFrame) -> DataFrame:
    """Every top-level field of every valid document as text, in long form."""
    d = parse_documents(distinct_documents(collection))
    return exploded_fields(d).select("doc_id", "field", "value")


def scan_fields(collection: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Valid documents projected onto ``fields``; absent keys and JSON null give NULL."""
    d = parse_documents(distinct_documents(collection)).where(F.col("valid"))
    vm = members_of(F.col("source"), "variant")
    tm = text_map(F.col("source"))
    cols = []
    for f in fields:
        v = F.element_at(vm, F.lit(f))
        t = value_text(v, F.element_at(tm, F.lit(f)))
        cols.append(F.when(json_type_name(v) == "null", F.lit(None).cast("string")).otherwise(t).alias(f))
    return d.select("doc_id", *cols)


def scan_filtered(collection: DataFrame, predicate: Column, columns: Sequence[Column | str]) -> DataFrame:
    """Valid documents that satisfy a predicate over their typed fields."""
    d = parse_documents(distinct_documents(collection)).where(F.col("valid"))
    return d.where(predicate).select(*columns)


def document_field_profile(collection: DataFrame) -> DataFrame:
    """Per top-level key: documents holding it, JSON nulls, JSON types seen, and bad documents.

    The bad count is one global number; it rides along as a NULL-key row of
    the same aggregation and is spread to every row by a window over the
    small per-key result.
    """
    d = parse_documents(distinct_documents(collection))
    fields = exploded_fields(d).select("field", "type")
    bad = d.where(~F.col("valid")).select(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type"))
    per = fields.unionByName(bad).groupBy("field").agg(
        F.count("type").alias("docs"),
        F.count_if(F.col("type") == "null").alias("nulls"),
        F.array_sort(F.collect_set("type")).alias("types"),
        F.count_if(F.col("type").isNull()).alias("bad_here"),
    )
    everything = Window.partitionBy()
    return per.select(
        "field", "docs", "nulls", "types", F.sum("bad_here").over(everything).cast("bigint").alias("bad")
    ).where(F.col("field").isNotNull())


def split_valid(collection: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good documents, rejects with an ``error`` message)."""
    d = parse_documents(distinct_documents(collection))
    good = d.where(F.col("valid")).select("doc_id", "source")
    err = (
        F.when(F.col("source").isNull(), F.lit("empty source"))
        .when(F.try_parse_json(F.col("source")).isNull(), F.lit("not valid JSON"))
        .otherwise(F.concat(F.lit("JSON is not an object: "), json_type_name(F.try_parse_json(F.col("source")))))
    )
    bad = d.where(~F.col("valid")).select("doc_id", "source", err.alias("error"))
    return good, bad


def typed_documents(good: DataFrame) -> DataFrame:
    """Valid documents with typed fields; a missing key, null or another type gives NULL."""
    doc = F.col("doc")

    def member(name: str) -> Column:
        return F.try_variant_get(doc, f"$.{name}", "variant")

    def string(v: Column) -> Column:
        return F.when(json_type_name(v) == "string", F.try_variant_get(v, "$", "string"))

    def strings(name: str) -> Column:
        return F.transform(F.try_variant_get(doc, f"$.{name}", "array<variant>"), string)

    size, flagged = member("size"), member("flagged")
    return fence(good.select("doc_id", F.try_parse_json("source").alias("doc"))).select(
        "doc_id", string(member("subject")).alias("subject"), string(member("from")).alias("from"),
        strings("to").alias("to"), strings("tags").alias("tags"),
        F.when(F.schema_of_variant(size).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(size, "$", "bigint")).alias("size"),
        F.when(json_type_name(flagged) == "boolean", F.try_variant_get(flagged, "$", "boolean")).alias("flagged"),
    )


def infer_table(collection: DataFrame, key: str = "doc_id", strings: Sequence[str] = ()) -> DataFrame:
    """Infer a typed table from the JSON sources of valid documents.

    The schema is merged across all documents with ``schema_of_variant_agg``
    (a distributed aggregate; only one type per top-level key reaches the driver).
    Top-level keys whose values disagree in type become text, except for those
    named in ``strings``, where only JSON strings count and others are NULL.
    """
    d = parse_documents(distinct_documents(collection, key)).where(F.col("valid"))
    members = members_of(F.col("source"), "variant")
    per_key = d.select(F.explode(members)).groupBy("key").agg(F.schema_of_variant_agg("value").alias("type"))
    types = {r["key"]: r["type"] for r in per_key.collect()}  # one row per distinct top-level key
    table = d.select(F.from_json(F.col("source"), ddl_from_variant_schemas(types.items())).alias("r"), members.alias("m"))
    columns = []
    for name in sorted(types):
        value = F.col("r").getField(name)
        if name in strings:
            member = F.element_at("m", F.lit(name))
            value = F.when(json_type_name(member) == "string", F.try_variant_get(member, "$", "string"))
        columns.append(value.alias(name))
    return table.select(*columns)


@contextmanager
def _case_matters(spark: SparkSession, matters: bool) -> Iterator[None]:
    """Names that differ only in case are told apart inside the block, if that matters."""
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true" if matters else before)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sql_over_documents(spark: SparkSession, collection: DataFrame, sql: str, table: str = "docs", strings: Sequence[str] = ()) -> DataFrame:
    """Register the inferred table under ``table`` and run the caller's SQL.

    If keys of the documents differ only in case, the SQL has to write them exactly.
    """
    with _case_matters(spark, True):
        docs = infer_table(collection, strings=strings)
        docs.createOrReplaceTempView(table)
    with _case_matters(spark, len({c.lower() for c in docs.columns}) < len(docs.columns)):
        return spark.sql(sql)


def sql_then_filter(spark: SparkSession, collection: DataFrame, sql: str, column: str, needle: str, table: str = "docs") -> DataFrame:
    """Run SQL over the inferred table, then keep rows whose column is a string that holds ``needle`` (case-sensitive)."""
    return sql_over_documents(spark, collection, sql, table, [column]).where(F.col(column).contains(needle))


def extract_fields(docs: DataFrame, spec: Sequence[tuple[str, str, str]], key: str | None = None) -> DataFrame:
    """Rename and cast fields by a spec of ``(name, source field, type)``.

    ``long``/``int`` read optionally signed digits, ``double`` a decimal
    number; anything else is passed through as text.
    """
    cols = [F.col(key)] if key else []
    for name, src, typ in spec:
        c = F.col(src)
        if typ in ("long", "bigint"):
            c = parse_integer(c)
        elif typ in ("int", "integer"):
            c = parse_integer(c).try_cast("int")
        elif typ == "double":
            c = parse_decimal(c)
        cols.append(c.alias(name))
    return docs.select(*cols)
