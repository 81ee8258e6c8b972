"""Every job that has a SQL spec returns exactly the same columns and rows as that spec.

Each job runs on three snapshots: a realistic sample, an edge-case snapshot and an empty one.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from smeltery.jobs import discover_jobs
from smeltery.specs import find_spec_files, render_spec_sql
from tests.support import assert_matches_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling, sample, awkward, empty):
    """Yield a future for each selected comparison, keyed by job name and snapshot.

    The comparisons run concurrently because a single one leaves most cores idle.
    """
    setups = {
        "sample": (spark, sample),
        "awkward": (shuffling, awkward),
        "empty": (spark, empty),
    }

    def compare(name: str, snapshot: str) -> None:
        session, snapshot_dir = setups[snapshot]
        assert_matches_sql(
            JOBS[name](session, snapshot_dir), render_spec_sql(name), snapshot_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["snapshot"])
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in find_spec_files()])
def test_job_matches_its_sql(comparisons, name, snapshot):
    comparisons[name, snapshot].result()
