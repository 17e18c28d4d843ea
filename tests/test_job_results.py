"""Check every job that has a reference SQL statement against DuckDB's result."""

import pytest

from plotseek.plans.registry import get_all_statements
from tests.support import LARGE_DATA_SETTINGS, assert_same_table, connect, running_jobs

STATEMENTS = get_all_statements()

# The edge-case data also runs with broadcasts disabled and a fractional-hour UTC offset.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    },
}


@pytest.fixture(scope="module", params=list(SETTINGS))
def results_and_database(request, spark):
    data_dir = request.getfixturevalue(request.param)
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if item.module is request.module
    ]
    job_names = [
        case["name"]
        for case in selected_cases
        if case[request.fixturename] == request.param
    ]
    with running_jobs(spark, job_names, data_dir, SETTINGS[request.param]) as futures:
        yield futures, connect(data_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results_and_database, name):
    futures, conn = results_and_database
    assert_same_table(
        futures[name].result(), conn.sql(STATEMENTS[name]).to_arrow_table()
    )
