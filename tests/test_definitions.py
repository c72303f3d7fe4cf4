"""Tests that every query with a plain SQL definition returns exactly the same rows as that SQL."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from strikemart.queries.definitions import build_definition_sql, has_definition
from strikemart.queries.index import all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = {name: query for name, query in all_queries().items() if has_definition(name)}
# These queries need a year of history, or real vendor documents, to cover all their branches.
ON_SAMPLE_TABLES = [
    "chain_flatten",
    "iv_percentile",
    "dashboard",
    "activity_rollup",
    "bar_regime_trailing",
    "check_freshness",
    "check_zscore",
    "quality_scorecard",
    "book_value_at_risk",
    "spot_fallback",
]
CASES = [("awkward", name) for name in QUERIES] + [
    ("sample", name) for name in ON_SAMPLE_TABLES
]


@pytest.fixture(scope="module")
def folders(awkward):
    sample_dir = os.environ.get("TEST_DATA_DIR")
    return {
        "awkward": awkward,
        **({"sample": f"{sample_dir}/sf0.01"} if sample_dir else {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since each is too small to keep all cores busy."""
    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in selected
    ]

    def run_query(dataset, name):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases if case[0] in folders}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_its_definition(results, folders, data, name):
    if data not in folders:
        pytest.skip("TEST_DATA_DIR is not set")
    expected = run_sql(build_definition_sql(name), folders[data])
    assert_same_rows(results[data, name].result(), expected)
    assert expected.num_rows or (data == "awkward" and name in ON_SAMPLE_TABLES)
