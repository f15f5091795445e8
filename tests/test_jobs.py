"""Tests that compare each job with its reference SQL, if any, on data that includes edge cases."""

import pytest

from entreposto.jobs.listing import JOBS
from entreposto.statements import is_stated
from tests.support import assert_matches_reference_sql, connect_duckdb


@pytest.mark.parametrize("name", list(filter(is_stated, JOBS)))
def test_job_matches_reference_sql(spark, source_dir, duck, name):
    assert_matches_reference_sql(JOBS[name](spark, source_dir), duck, name)


@pytest.mark.parametrize(
    "name", ["initial_load", "identity_registry", "sales_delta_extract"]
)
def test_job_handles_empty_sources(spark, empty_dir, name):
    assert_matches_reference_sql(
        JOBS[name](spark, empty_dir), connect_duckdb(empty_dir), name
    )
