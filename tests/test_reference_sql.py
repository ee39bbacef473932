"""Each job with reference SQL must return the rows DuckDB computes from the same files."""

import pytest

from rentscope.jobs import analytics
from rentscope.jobs.catalog import JOBS
from rentscope.jobs.sql import available, reference_sql
from tests.compare import assert_same, duck

NAMES = available()

# Jobs that write are compared through their pure counterparts; their
# write, rerun and resume behaviour is covered in test_pipelines.
PURE = {
    **JOBS,
    "enriched_rentals": analytics.enriched_rental_rows,
    "ingest_landing_batch": analytics.ingest_landing_rows,
    "upsert_landing_into_rentals": analytics.upsert_landing_rows,
}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(PURE[name](spark, odd_dir), duck(odd_dir, reference_sql(name)))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_at_small_scale(spark, medium_dir, name):
    assert_same(PURE[name](spark, medium_dir), duck(medium_dir, reference_sql(name)))
