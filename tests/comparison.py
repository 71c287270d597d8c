"""Order-insensitive comparison of DataFrames against expected rows or reference SQL."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
}


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows((frame.select(*columns) if columns else frame).collect())


def assert_rows_equal(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, with a tolerance for floating-point summation error."""
    actual = rows_of(frame)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in a source folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    with connect_duckdb(folder) as connection:
        result = connection.execute(sql)
        columns = [(column[0], str(column[1])) for column in result.description]
        expected = result.fetchall()
    assert [(name, SQL_TYPES[dtype]) for name, dtype in frame.dtypes] == columns
    assert_rows_equal(frame, expected)
    return len(expected)


def compare_all(
    spark: SparkSession, folder: str, cases: Mapping[str, tuple[Callable, str]]
) -> dict[str, Future]:
    """Compare queries with their reference SQL concurrently, as one query leaves most cores idle.

    Each completed future returns the row count or re-raises the comparison's exception.
    """

    def compare(query: Callable, sql: str) -> int:
        return assert_matches_sql(query(spark, folder), sql, folder)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, *case) for name, case in cases.items()}


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    num_columns = len(rows[0]) if rows else 0
    order = sorted(
        range(num_columns), key=lambda i: any(isinstance(row[i], float) for row in rows)
    )
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in order])


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
