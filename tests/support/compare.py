"""Compare a DataFrame with expected rows or a DuckDB query result, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, with timestamps normalized to UTC."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, with a small floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_null_safe_sort_key)
    expected_rows = sorted(expected, key=_null_safe_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            _is_close(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a SQL query over the tables in `data_dir`."""
    actual_table = actual_df.toArrow()
    expected_table = run_sql(sql, data_dir)
    assert _describe_columns(actual_table) == _describe_columns(
        expected_table
    ), f"{_describe_columns(actual_table)} != {_describe_columns(expected_table)}"
    assert_rows(actual_table, collect_rows(expected_table))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query with in-process DuckDB, registering the tables in `data_dir` as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {_normalize_type(field.type)}" for field in table.schema]


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us", "UTC") if pa.types.is_timestamp(data_type) else data_type


def _null_safe_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-6)
    return actual == expected
