"""Tests that every job returns no rows when its input tables are empty."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import plain_sql
from shelfcast.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if plain_sql.has_statement(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test case. Jobs run concurrently because query planning dominates small jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_chain"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_tables(results, name, data):
    assert results.pop((name, data)).result().num_rows == 0
