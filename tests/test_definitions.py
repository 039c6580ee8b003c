"""Compare each job's output with its reference SQL query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from saleclock.catalog import JOBS, has_definition
from tests.compare import assert_same_rows, run_reference_query, physical_plan

# Map each scenario to the fixture names for its Spark session and data directory.
SCENARIOS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained_spark", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield futures for the selected test cases, keyed by job name and scenario.

    Jobs run concurrently because a single small job leaves cores idle.
    """

    def run_job(name, session, data_dir):
        result_df = JOBS[name](session, data_dir)
        return result_df, result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["situation"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, SCENARIOS[case["situation"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
@pytest.mark.parametrize("situation", SCENARIOS)
def test_job_matches_reference_query(name, situation, results, request):
    data_dir = request.getfixturevalue(SCENARIOS[situation][1])
    result_df, rows = results[name, situation].result()
    assert_same_rows(rows, run_reference_query(name, data_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result_df)
    )
