"""Helpers for comparing results with each other and with the library's SQL queries."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa

from trendmill.plans.sql import statement
from trendmill.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def run_named_query(name: str, data_dir, **substitutions: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against a data directory."""
    return run_sql(statement(name, **substitutions), data_dir)


def physical_plan(df) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def _to_arrow(result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _row_sort_key(row: tuple) -> str:
    return repr([float(f"{v:.6g}") + 0.0 if isinstance(v, float) else v for v in row])


def to_sorted_rows(result) -> list[tuple]:
    """Return sorted rows of a DataFrame, Arrow table or list. Timestamps become microseconds."""
    if not isinstance(result, list):
        columns = [
            (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            ).to_pylist()
            for column in _to_arrow(result).columns
        ]
        result = zip(*columns)
    return sorted(map(tuple, result), key=_row_sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-13)
    return a == b and type(a) is type(b)


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, including duplicates. Compare column names if available."""
    actual = _to_arrow(actual)
    if not isinstance(expected, list):
        expected = _to_arrow(expected)
        assert actual.column_names == expected.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)
