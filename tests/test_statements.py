"""Tests that every job with an equivalent SQL statement exactly matches DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tableferry.cli import jobs
from tableferry.statements import load_statement, list_statement_files
from tests.helpers import assert_matches_sql

JOBS_WITH_STATEMENTS = sorted(jobs().keys() & list_statement_files().keys())


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, extract, ragged_extract):
    """Yield futures for the selected comparisons, run concurrently because no single one saturates all cores."""
    data_dirs = {
        "usual": extract,
        "many nulls and repeats": ragged_extract,
        "odd": str(data_root / "odd"),
    }

    def compare(name, data):
        if not Path(data_dirs[data]).exists():
            pytest.skip(f"There is no extract {data}.")
        assert_matches_sql(
            jobs()[name](spark, data_dirs[data]), load_statement(name), data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
@pytest.mark.parametrize("data", ["usual", "many nulls and repeats", "odd"])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
