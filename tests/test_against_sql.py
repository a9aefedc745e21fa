"""Check that every job with a reference SQL query returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.cli import get_all_jobs
from tests.support import (
    SIMULATED_SCALE_CONF,
    assert_same_rows,
    data_folder,
    run_sql,
    settings,
)

JOBS = get_all_jobs()
STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample", "odd_as_if_large", "empty"])
def runs(request, spark, odd_dir, empty_dir):
    """Return the data directory and a future per job. Jobs run concurrently to save time."""
    data_dirs = {
        "sample": data_folder("sf0.001"),
        "odd_as_if_large": odd_dir,
        "empty": empty_dir,
    }
    data_dir = data_dirs[request.param]

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    with settings(
        spark, SIMULATED_SCALE_CONF if data_dir == odd_dir else {}
    ), ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_rows(futures[name].result(), run_sql(STATEMENTS[name], data_dir))
