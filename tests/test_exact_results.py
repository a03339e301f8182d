"""Tests that each job exactly matches its reference SQL on realistic, edge-case and empty data."""

from functools import partial

import pytest

from tests.exact_results import SQL_PARITY_CASES
from tests.helpers import assert_matches_sql, run_in_background


@pytest.fixture(scope="module")
def results(request, spark):
    """Start the jobs for all selected test cases in the background."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    yield from run_in_background(
        {
            (case["expected"], case["folder"]): partial(
                case["expected"].job, spark, request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
    )


@pytest.mark.parametrize(
    "expected", SQL_PARITY_CASES, ids=lambda case: case.job.__name__
)
@pytest.mark.parametrize("folder", ["empty_dir", "awkward_dir", "sample_dir"])
def test_job_matches_reference_sql(request, results, folder, expected):
    actual = results[expected, folder].result()
    assert_matches_sql(
        actual, expected.sql, request.getfixturevalue(folder), expected.open_key
    )
    assert actual.num_rows or folder != "sample_dir"
