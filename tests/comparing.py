"""Helpers to run DuckDB SQL against a data directory and compare results ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.definitions import expand_subqueries
from skyledger.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL against the tables in ``data_dir`` and any additional named Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(expand_subqueries(sql)).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run SQL against the tables in ``data_dir`` and return the rows as Python tuples."""
    return list(zip(*[column.to_pylist() for column in run_sql(sql, data_dir).columns]))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats use a tolerance."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{left} is not {right}"
    left = Counter(_rows(actual))
    right = Counter(_rows(expected))
    extra_rows = sorted((left - right).elements(), key=_sort_key)
    missing_rows = sorted((right - left).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:2]}, lacking {missing_rows[:2]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _rows(table: pa.Table) -> list[tuple]:
    def to_hashable_values(column: pa.ChunkedArray) -> list:
        values = column.to_pylist()
        return list(map(repr, values)) if pa.types.is_nested(column.type) else values

    return list(zip(*map(to_hashable_values, table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted
