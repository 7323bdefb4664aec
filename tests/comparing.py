"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first. Timestamps keep their time zone."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, avoiding the sort in `collect_sorted_rows`."""
    return Counter(_to_tuples(df.select(*columns).toArrow()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(value):
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    _assert_tuples_equal(_to_tuples(df.toArrow()), expected)


def run_sql(query: str, snapshot_dir: str) -> pa.Table:
    """Run `query` in DuckDB against a snapshot's Parquet tables."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(snapshot_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, snapshot_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(query, snapshot_dir))


def assert_tables_equal(found: pa.Table, expected: pa.Table) -> None:
    columns = found.column_names
    assert columns == expected.column_names, f"{columns} != {expected.column_names}"
    _assert_tuples_equal(_to_tuples(found), _to_tuples(expected))


def _assert_tuples_equal(
    found: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    found = sort_rows(found)
    expected = sort_rows(expected)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
