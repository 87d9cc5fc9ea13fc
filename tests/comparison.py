"""Helpers to inspect Spark results and query plans, and to compare results with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.definitions import prepend_dependency_ctes

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(pattern).to_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Query ``data_dir`` and return the rows. The SQL may reference the library's definitions."""
    with create_duckdb_connection(data_dir) as connection:
        return connection.sql(prepend_dependency_ctes(sql)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(zip(*columns), key=_row_sort_key)


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``df`` has exactly these rows in any order, comparing doubles to nine digits."""
    actual = collect_sorted_rows(df)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_values_equal, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql`` on ``data_dir``."""
    with create_duckdb_connection(data_dir) as connection:
        result = connection.sql(sql)
        expected_dtypes = list(
            zip(result.columns, (SPARK_TYPES[str(dtype)] for dtype in result.types))
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, result.fetchall())


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
