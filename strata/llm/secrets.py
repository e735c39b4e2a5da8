"""Secret scans with corpus-wide ownership frequency.

Candidates are found with patterns, and all of them are reported.  Some are sure
signs of a credential.  For the others the corpus tells: a value that is widespread
among repositories and owners is a copied example, any other one may be live, as
mirrors and quotes carry a credential to a few more owners.  Texts never leave
the scan; only hashes of candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import text_or_empty, written
from strata.sources.tables import read_table


class Kind(NamedTuple):
    """A pattern, the group that holds the secret and its least length; ``sure`` ones need no frequency."""

    name: str
    pattern: str
    group: int
    min_chars: int
    sure: bool


KINDS = (
    Kind("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8, True),
    # only runs that are long enough can pass, so shorter ones need not be listed first
    Kind("access", r"AKIA[A-Z0-9]{12,}", 0, 16, True),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32, True),
    Kind("vendor", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{16,}|sk_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35})", 0, 16, False),
    Kind("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 16, False),
    Kind("login", r"(?<=://)[A-Za-z0-9._-]+:[^\s:/@]{8,}(?=@)", 0, 8, False),
)

_SPAN = "struct<start:int,stop:int,secret:string>"
_SECRETS = "array<struct<start:int,rank:int,kind:string,stop:int,sure:boolean,live:boolean,repositories:long,owners:long>>"


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern as ``array<struct<start, stop, secret>>``, in code points, stop excluded.

    The parts between matches and the matches themselves add up to the text, so
    running sums of their lengths are the positions.  Finished chunks of 256
    matches are set aside, which keeps texts with very many matches linear.
    """
    find = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    parts = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), find(0).alias("hit"), find(group).alias("secret")),
        lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("hit"), p["secret"].alias("secret")),
    )

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["gap"]
        span = F.struct(start.alias("start"), (start + p["hit"]).alias("stop"), p["secret"].alias("secret"))
        chunk = F.concat(acc["chunk"], F.array(span))
        full = F.size(acc["chunk"]) >= 255
        return F.struct(
            (start + p["hit"]).alias("at"),
            F.when(full, F.concat(acc["done"], F.array(chunk))).otherwise(acc["done"]).alias("done"),
            F.when(full, F.array().cast(f"array<{_SPAN}>")).otherwise(chunk).alias("chunk"),
        )

    start = F.struct(
        F.lit(0).alias("at"),
        F.array().cast(f"array<array<{_SPAN}>>").alias("done"),
        F.array().cast(f"array<{_SPAN}>").alias("chunk"),
    )
    spans = F.aggregate(F.filter(parts, lambda p: p["hit"].isNotNull()), start, step, lambda a: F.concat(F.flatten(a["done"]), a["chunk"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidates(text: Column) -> Column:
    """All candidates of a text: ``array<struct<start, rank, kind, stop, sure, hash>>`` by start, then kind."""
    def of_kind(rank: int, kind: Kind) -> Column:
        long_enough = F.filter(located(text, kind.pattern, kind.group), lambda s: F.length(s["secret"]) >= kind.min_chars)
        return F.transform(
            long_enough,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                s["stop"].alias("stop"), F.lit(kind.sure).alias("sure"), F.sha2(s["secret"], 256).alias("hash"),
            ),
        )

    found = [of_kind(i, k) for i, k in enumerate(KINDS)]
    return F.sort_array(F.concat(*found))


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners per candidate hash, from rows ``(repository, owner, found)``.

    Rows are made distinct before they are counted, so a value that a third of
    all documents carry is reduced inside every task first.
    """
    each = found.select("repository", "owner", F.explode("found.hash").alias("hash")).distinct()
    return each.groupBy("hash").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )


def scan(docs: DataFrame, repository: Column, owner: Column, keep: Sequence[str], example_owners: int = 10, example_share: float = 0.01) -> DataFrame:
    """``doc``, a struct of the columns ``keep``, and ``secrets`` of every document, by start, then kind.

    Every candidate is listed with the repositories and owners that carry its
    value anywhere.  It is ``live`` unless both are more than ``example_owners``
    and more than ``example_share`` of all there are, so a growing corpus doesn't
    turn a credential into an example.  A null text has no secrets; null
    repositories and owners don't count as one.
    """
    found = written(
        docs.select(
            F.struct(*[F.col(c) for c in keep]).alias("doc"),
            repository.alias("repository"),
            owner.alias("owner"),
            candidates(text_or_empty()).alias("found"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "secret_candidates",
    )
    with_some, without = found.where(F.size("found") > 0), found.where(F.size("found") == 0)
    each = with_some.select("row", F.explode("found").alias("c"))
    everyone = found.agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")).first()
    widespread = lambda c: F.col(c) > max(example_owners, example_share * everyone[c])
    live = ~(widespread("repositories") & widespread("owners"))
    secret = F.struct("c.start", "c.rank", "c.kind", "c.stop", "c.sure", live.alias("live"), "repositories", "owners")
    secrets = (
        each.join(ownership(with_some), each["c.hash"] == F.col("hash"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(secret)).cast(_SECRETS).alias("secrets"))
    )
    none = F.array().cast(_SECRETS)
    return (
        without.withColumn("secrets", none)
        .unionByName(with_some.join(secrets, "row", "left").withColumn("secrets", F.coalesce("secrets", none)))
        .select("doc", "secrets")
    )


def masked(text: Column, secrets: Column, mask: str = "<SECRET>") -> Column:
    """The text with every span of secrets replaced; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(
            s["start"] >= acc["at"], F.struct(s["stop"].alias("at"), F.concat(acc["out"], kept, F.lit(mask)).alias("out"))
        ).otherwise(F.struct(F.greatest(acc["at"], s["stop"]).alias("at"), acc["out"].alias("out")))

    rest = lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def mask_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``docs`` with the secrets of every text masked, all but copied examples of unsure kinds; null texts stay null."""
    text = masked(F.col("doc.text"), F.filter("secrets", lambda s: s["sure"] | s["live"])).alias("text")
    return scan(docs, repository, owner, docs.columns).select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per sure kind, digests and spans, how many are live or widely copied, and who has them.

    A source is taken as one repository with one owner.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    found = scan(docs, F.col("source"), F.col("source"), ["doc_id"])
    spans = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc.doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans(F.filter("secrets", lambda s: s["sure"])), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
        F.transform("secrets", lambda s: F.struct(*[s[f].alias(f) for f in ("kind", "start", "stop", "live", "repositories", "owners")])).alias("secrets"),
    )
