"""Compare each job with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_reference_sql
from tidysheets.jobs import get_all_jobs, get_reference_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since small jobs spend most of their time waiting on stages."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare(name: str) -> None:
        assert_matches_reference_sql(JOBS[name], JOBS[name](spark, data_dir), data_dir)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, name)
            for name in reversed(JOBS_WITH_SQL)
            if name in selected
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
