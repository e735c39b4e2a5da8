"""Web-analytics jobs over ``pageviews`` (raw page-view documents) and ``goals``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.context import work_path
from strata.operators import conversion as conv
from strata.operators import search
from strata.operators import sessions as ses
from strata.operators.documents import distinct_documents, parse_documents
from strata.operators.documents import extract_fields as _extract
from strata.sources.store import write_table
from strata.sources.tables import read_table
from strata.streaming.messages import json_string

# The page-view field spec: (column, source field, type).
PAGEVIEW_SPEC = [
    ("sessionid", "sessionid", "string"),
    ("timestamp", "timestamp", "long"),
    ("userid", "userid", "string"),
    ("pageurl", "pageurl", "string"),
    ("visittime", "visittime", "string"),
    ("referrer", "referrer", "string"),
]

# Re-delivered page views, baskets and documents are identical rows, so the jobs
# de-duplicate them with a row-level distinct (hash aggregate) rather than a
# keyed dropDuplicates (sort aggregate).

CHECKOUT = "checkout"


def _hits(spark: SparkSession, base: str) -> DataFrame:
    return ses.prepare_hits(read_table(spark, base, "pageviews"))


def _goals(spark: SparkSession, base: str) -> list[ses.Goal]:
    return ses.goals_from_table(read_table(spark, base, "goals"))


def extract_fields(spark: SparkSession, base: str) -> DataFrame:
    """Six typed page-view columns per distinct hit, by :data:`PAGEVIEW_SPEC`."""
    pv = read_table(spark, base, "pageviews").distinct()
    return _extract(pv, PAGEVIEW_SPEC, key="hit_id")


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return ses.summarize_sessions(_hits(spark, base))


def funnel_status(spark: SparkSession, base: str, goal: str = CHECKOUT) -> DataFrame:
    hits = _hits(spark, base)
    return ses.funnel_status(hits, _goals(spark, base), goal)


def funnel_status_all(spark: SparkSession, base: str) -> DataFrame:
    hits = _hits(spark, base)
    return ses.funnel_status_all(hits, _goals(spark, base))


def sessions_with_status(spark: SparkSession, base: str, goal: str = CHECKOUT) -> DataFrame:
    """One row per session: summary columns plus the funnel status against ``goal``."""
    hits = _hits(spark, base)
    summary = ses.summarize_sessions(hits)
    status = ses.funnel_status(hits, _goals(spark, base), goal, sessions=summary.select("sessionid"))
    return summary.join(status.select("sessionid", "flowstatus"), "sessionid")


def click_histogram(spark: SparkSession, base: str) -> DataFrame:
    return conv.click_histogram(sessions_with_status(spark, base))


def conversion_counts(spark: SparkSession, base: str) -> DataFrame:
    return conv.conversion_counts(sessions_with_status(spark, base))


def conversion_model(spark: SparkSession, base: str) -> DataFrame:
    return conv.conversion_model(sessions_with_status(spark, base))


def conversion_model_reciprocal(spark: SparkSession, base: str) -> DataFrame:
    return conv.conversion_model_reciprocal(sessions_with_status(spark, base))


def conversion_score(spark: SparkSession, base: str, low: int = 1, high: int = 200) -> DataFrame:
    """Score click counts ``low..high`` with the nearest trained click count."""
    model = conv.conversion_model(sessions_with_status(spark, base))
    clicks = spark.range(low, high + 1).select(F.col("id").cast("int").alias("clicks"))
    return conv.score_clicks(model, clicks, "clicks").select("clicks", "nearest_total", "probability")


def funnel_step_reach(spark: SparkSession, base: str) -> DataFrame:
    return ses.funnel_step_reach(_hits(spark, base), _goals(spark, base))


def funnel_status_by_day(spark: SparkSession, base: str) -> DataFrame:
    return ses.funnel_status_by_day(_hits(spark, base), _goals(spark, base))


def conversion_by_referrer(spark: SparkSession, base: str) -> DataFrame:
    return ses.conversion_by_referrer(sessions_with_status(spark, base))


def visitor_journeys(spark: SparkSession, base: str, goal: str = CHECKOUT) -> DataFrame:
    """Every visitor's way to their first completed ``goal``."""
    return ses.visitor_journeys(sessions_with_status(spark, base, goal))


def site_search_results(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents of the collection for every search typed on the site, by subject and body."""
    docs = parse_documents(distinct_documents(read_table(spark, base, "collection_docs"))).where("valid")
    text = F.concat_ws("\n", json_string(F.col("doc"), "subject"), json_string(F.col("doc"), "body"))
    return search.best_documents(docs.select("doc_id", text.alias("text")), search.typed_searches(read_table(spark, base, "pageviews")), k)


def session_exit_pages(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return ses.exit_pages(ses.summarize_sessions(_hits(spark, base)), k)


def daily_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    pv = read_table(spark, base, "pageviews").select(
        "userid", ses.parse_integer(F.col("timestamp")).alias("t")
    ).where(F.col("t").isNotNull())
    return ses.daily_visitors(pv)


def goal_conversion_report(spark: SparkSession, base: str, goal: str = CHECKOUT, score_at: int = 10) -> DataFrame:
    """Raw page views -> typed fields -> sessions -> funnel -> click model.

    Returns the stored model per click count (sessions, converted, probability);
    the score of ``score_at`` clicks is stored beside it.
    """
    return goal_conversion_job(spark, base, goal, score_at)[0]


def goal_conversion_job(spark: SparkSession, base: str, goal: str = CHECKOUT, score_at: int = 10):
    """(report, score) for one goal, both stored; the score is taken from the stored report."""
    pv = read_table(spark, base, "pageviews").distinct()
    typed = _extract(pv, PAGEVIEW_SPEC, key="hit_id").withColumnRenamed("timestamp", "t")
    hits = typed.where(F.col("t").isNotNull()).drop("visittime")
    summary = ses.summarize_sessions(hits)
    status = ses.funnel_status(hits, _goals(spark, base), goal, sessions=summary.select("sessionid"))
    sessions = summary.join(status.select("sessionid", "flowstatus"), "sessionid")
    root = work_path(spark, "goal_conversion")
    report = write_table(conv.conversion_report(sessions), f"{root}/model")
    probe = spark.range(1).select(F.lit(score_at).alias("clicks"))
    score = write_table(conv.score_clicks(report.select("total", "probability"), probe, "clicks"), f"{root}/score")
    return report, score
