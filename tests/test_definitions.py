"""Tests that every query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from skyledger.catalog import QUERIES
from skyledger.definitions import get_query_sql
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import run_ahead


@pytest.fixture(scope="module")
def results(request):
    with run_ahead(request, QUERIES) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_sql(get_query_sql(QUERIES[name]), request.getfixturevalue(folder))
    assert_same_rows(results[name, folder].result(), expected)
