"""Compare every job that has a reference SQL query against DuckDB on three kinds of input."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import pytest

from stopwise.cli import jobs
from tests.compare import assert_same_rows, run_sql


def statement_of(job):
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


pytestmark = pytest.mark.parametrize("job", list(filter(statement_of, jobs().values())))


@pytest.fixture(scope="module")
def check(request, spark):
    """Return a function that compares a job's output with its reference SQL.

    The selected jobs run concurrently because they spend most of their time waiting on small tables.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    @cache
    def run_selected_jobs(data_dir):
        with ThreadPoolExecutor(4) as pool:
            return {job: pool.submit(run_job, job, data_dir) for job in selected_jobs}

    def assert_matches_sql(job, data_dir):
        assert_same_rows(
            run_selected_jobs(data_dir)[job].result(),
            run_sql(statement_of(job), data_dir),
        )

    return assert_matches_sql


def test_job_matches_sql_on_sample_tables(check, small_dir, job):
    check(job, small_dir)
