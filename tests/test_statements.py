"""Test each deterministic job against its DuckDB reference query on sample, edge-case and empty inputs."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from pacemark.catalog import BATCH_JOBS, STREAM_JOBS
from pacemark.statements import has_statement
from tests.support import assert_matches_duckdb

REPLAY_JOBS = {
    name: getattr(inspect.getmodule(job), name) for name, job in STREAM_JOBS.items()
}
JOBS_WITH_SQL = {
    name: job for name, job in (BATCH_JOBS | REPLAY_JOBS).items() if has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, data_dir, awkward, empty):
    """Run the selected comparisons concurrently, since single-threaded query planning dominates small jobs."""
    inputs = {
        "sample": (spark, data_dir / "sf0.001"),
        "awkward": (strained, awkward),
        "empty": (spark, empty),
    }

    def compare_with_duckdb(name: str, tables: str) -> int:
        session, source = inputs[tables]
        return assert_matches_duckdb(
            JOBS_WITH_SQL[name](session, str(source)), name, source
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_duckdb, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables != "awkward"
