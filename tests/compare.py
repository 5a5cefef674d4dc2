"""Helpers to compare results regardless of row order. Floats use a tolerance; other values must match exactly."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", sql):
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, in any order."""
    actual, expected = (
        sorted(collect_rows(data), key=_sort_key) for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first: {mismatches[0]}"


def collect_rows(data) -> list[tuple]:
    """Collect a DataFrame as tuples with naive UTC timestamps. A list is copied unchanged."""
    return list(data) if isinstance(data, list) else _to_tuples(data.toArrow())


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type):
        if pa.types.is_list(data_type):
            return f"list of {get_type_name(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-10
        )
    return a == b
