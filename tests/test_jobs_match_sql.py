"""Check that each job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import Future

import pytest

from coinmill.registry import all_jobs
from coinmill.sql import has_sql, load_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_concurrently,
    run_sql,
    settings,
)

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


def run_jobs(spark, data_dir: str, job_names: list[str]) -> dict[str, Future]:
    return run_concurrently(
        job_names, lambda name: JOBS[name](spark, data_dir).toArrow()
    )


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_jobs(spark, sample_dir, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_rough(spark, rough_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_jobs(spark, rough_dir, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_empty(spark, empty_dir):
    return run_jobs(spark, empty_dir, list(JOBS))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(on_sample, sample_dir, name):
    assert_same_rows(on_sample[name].result(), run_sql(sample_dir, load_sql(name)))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_without_broadcast_joins(
    on_rough, rough_dir, name
):
    result = on_rough[name].result()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(rough_dir, load_sql(name)))


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_input(on_empty, name):
    assert on_empty[name].result().num_rows == 0
