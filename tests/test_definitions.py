"""Run every job on sample, edge-case and empty tables and compare it with its SQL definition."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stayledger.definitions import has_sql_definition
from stayledger.jobs import discover_jobs
from tests.awkward import write_awkward_tables
from tests.building import write_tables
from tests.comparing import assert_matches_sql_definition

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory) -> tuple[str, str]:
    if request.param == "sample":
        return request.param, str(data_dir / "sf0.01")
    write = write_awkward_tables if request.param == "awkward" else write_tables
    return request.param, write(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def results(request, spark, tables) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since none saturates the machine at this data size."""
    tests = [item for item in request.session.items if item.module is request.module]
    names = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(lambda n: JOBS[n](spark, tables[1]).toArrow(), name)
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS)
def test_job_output_matches_sql_definition(job, tables, results):
    dataset, input_dir = tables
    result = results[job].result()
    assert dataset == "empty" or result.num_rows > 0
    if has_sql_definition(job):
        assert_matches_sql_definition(result, job, input_dir)
