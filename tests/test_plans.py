import pytest
from pyspark.sql import functions as F

from strata.operators import sessions as ses
from strata.plans import documents, mail, recommend, web
from tests.helpers import bag

BATCH_JOBS = [
    (web, "session_summary"), (web, "funnel_status_all"), (web, "conversion_score"),
    (recommend, "item_similarity_build"), (recommend, "recommend_items"),
    (documents, "flatten_documents"), (documents, "document_field_profile"),
    (mail, "parse_mails"), (mail, "mail_recipient_edges"),
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS)
def test_batch_jobs_run_without_python(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_folder_filter_reaches_the_scan(spark, sf001):
    plan = _plan(mail.filter_folder(spark, sf001))
    assert "StringContains(path,/sent/)" in plan


def test_rating_filter_reaches_the_scan(spark, sf001):
    plan = _plan(recommend.item_support(spark, sf001))
    assert "GreaterThanOrEqual(rating,0)" in plan and "LessThanOrEqual(rating,5)" in plan


def test_summary_ignores_order_and_redelivery(spark, sf001):
    pv = spark.read.parquet(f"{sf001}/pageviews.parquet")
    base = ses.summarize_sessions(ses.prepare_hits(pv)).collect()
    shuffled = pv.unionByName(pv.sample(fraction=0.3, seed=7)).repartition(13, F.rand(3))
    again = ses.summarize_sessions(ses.prepare_hits(shuffled)).collect()
    assert bag(base) == bag(again)
