"""Check that every job expressible in SQL matches its DuckDB reference query in columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyworks.cli import JOBS
from tallyworks.plans.businesses import plain_sql as businesses
from tallyworks.plans.calendar import plain_sql as calendar
from tallyworks.plans.patients import plain_sql as patients
from tallyworks.plans.quality import plain_sql as quality
from tallyworks.plans.retail import plain_sql as retail
from tallyworks.plans.series import plain_sql as series
from tallyworks.streaming import plain_sql as streams
from tests.support import assert_same_result, run_duckdb_sql

REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (series, retail, businesses, patients, calendar, quality, streams)
    for name in JOBS
    if hasattr(module, name.upper())
}
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "odd_dir": "strict_spark",
    "empty_dir": "spark",
}


@pytest.fixture(scope="module", params=SESSION_FIXTURE_BY_DATASET)
def results(request):
    """Yield futures of the (Spark, DuckDB) results for the selected jobs on one dataset, keyed by job name.

    Small jobs spend most of their time waiting, so they run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    spark = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[request.param])
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job_and_reference_sql(name):
        return JOBS[name](spark, data_dir).toArrow(), run_duckdb_sql(
            REFERENCE_SQL[name], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job_and_reference_sql, name)
        for name in REFERENCE_SQL
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(results, name):
    assert_same_result(*results[name].result())
