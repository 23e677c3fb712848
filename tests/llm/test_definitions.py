"""Test that queries expressible in SQL return the same rows as their SQL definitions."""

import pyarrow.parquet as pq
import pytest

from skyledger.definitions import get_query_sql
from skyledger.llm.queries import benchmark_overlaps, near_duplicate_groups
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("query", [benchmark_overlaps, near_duplicate_groups])
def test_query_matches_sql_definition(spark, sample_dir, query):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_sql(get_query_sql(query), sample_dir, **tables)
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)
