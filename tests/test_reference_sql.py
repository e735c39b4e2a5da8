import pytest

from strata.plans import documents, mail, recommend, web
from strata.plans import sql as reference_sql
from tests.helpers import bag, duckdb_rows

MODULES = (web, recommend, mail, documents)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, sf001, name):
    got = _job(name)(spark, sf001).collect()
    assert bag(got) == bag(duckdb_rows(sf001, reference_sql.load(name)))
