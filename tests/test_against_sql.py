"""Test that every query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom import registry
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for name, query in registry.all_queries().items()
    if registry.has_sql(name)
}
SESSION_FIXTURE_BY_SOURCE = {"sample": "spark", "messy": "strained", "empty": "spark"}


@pytest.fixture(scope="module")
def comparisons(request):
    """Yield futures for the selected comparisons, run concurrently because each small query uses only one core."""

    def compare(name, session, source):
        return assert_matches_sql(QUERIES[name](session, source), name, source)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["source"]): pool.submit(
            compare,
            case["name"],
            request.getfixturevalue(SESSION_FIXTURE_BY_SOURCE[case["source"]]),
            request.getfixturevalue(case["source"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", SESSION_FIXTURE_BY_SOURCE)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, source):
    row_count = comparisons[name, source].result()
    assert row_count > 0 or source == "empty", "an empty result would match any mistake"
