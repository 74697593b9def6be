"""Comparing results without regard to row order or rounding noise."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.sources.schemas import INPUT_TABLES


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with a view of every input table in a folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def differences(actual: pa.Table, expected: pa.Table) -> str:
    """How two tables differ in columns, types or rows; empty if they don't."""
    if _layout(actual) != _layout(expected):
        return f"columns {_layout(actual)} instead of {_layout(expected)}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _in_order(actual)
    expected = _in_order(expected)
    for name in actual.column_names:
        left = actual[name]
        right = expected[name].cast(actual[name].type)
        if not left.equals(right):
            for row, pair in enumerate(zip(left.to_pylist(), right.to_pylist())):
                if not _same(*pair):
                    return f"{name} is {pair[0]} instead of {pair[1]} in {actual.slice(row, 1).to_pylist()[0]}"
    return ""


def row_differences(actual: Iterable[tuple], expected: Iterable[tuple]) -> str:
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    unequal = [
        (left, right) for left, right in zip(actual, expected) if not _same(left, right)
    ]
    if unequal:
        return f"{len(unequal)} of {len(actual)} and {len(expected)} rows differ: {unequal[0][0]} != {unequal[0][1]}"
    return (
        ""
        if len(actual) == len(expected)
        else f"{len(actual)} rows instead of {len(expected)}"
    )


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Fail unless a DataFrame has the given rows, or those of another with its columns."""
    if isinstance(expected, DataFrame):
        expected = expected.select(actual.columns).collect()
    problem = row_differences(map(tuple, actual.collect()), map(tuple, expected))
    assert not problem, problem


def _layout(table: pa.Table) -> list[str]:
    def kind(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {kind(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [f"{field.name} {kind(field.type)}" for field in table.schema]


def _in_order(table: pa.Table) -> pa.Table:
    exact = [
        field
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    return table.sort_by([(field.name, "ascending") for field in exact])


def _sort_key(row: tuple) -> tuple:
    exact = [str(value) for value in row if not isinstance(value, (float, list))]
    return exact, [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)]


def _same(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
