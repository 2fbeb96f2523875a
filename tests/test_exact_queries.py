"""Test every exact named query against its SQL definition or a brute-force reference.

Query planning dominates runtime on tables this small, so several queries are checked concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platelens.catalog import discover_queries
from platelens.definitions import list_defined_queries
from tests import brute_force
from tests.support import (
    STRESS_CONFIG,
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    session_settings,
)

QUERIES = discover_queries()
EXACT_QUERIES = [
    name
    for name in QUERIES
    if name in list_defined_queries() or hasattr(brute_force, name)
]


def check(spark, folder, name):
    if name in list_defined_queries():
        expected = collect_dicts(run_reference_sql(folder, name))
    else:
        expected = getattr(brute_force, name)(folder)
    assert_same_rows(collect_dicts(QUERIES[name](spark, folder)), expected)
    return len(expected)


def run_selected_checks(request, spark, folder):
    """Run ``check`` for selected tests using this fixture; return completed futures by query name."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, folder, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample_tables):
    return run_selected_checks(request, spark, sample_tables)


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_tables):
    with session_settings(spark, STRESS_CONFIG):
        return run_selected_checks(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_tables):
    return run_selected_checks(request, spark, empty_tables)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_sample_tables(sample_checks, name):
    assert sample_checks[name].result() > 0


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_edge_cases_with_hot_keys_and_no_broadcasts(
    awkward_checks, name
):
    assert awkward_checks[name].result() > 0


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_reference_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
