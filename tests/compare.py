"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from swipelake.sources.tables import TABLES


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def as_arrow(result) -> pa.Table:
    """Convert a Spark or DuckDB result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else pa.table(result)
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def rows(result) -> list[tuple]:
    """Collect a result's rows as tuples in a deterministic order."""
    table = as_arrow(result)
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records) -> list[tuple]:
    """Sort rows by their non-float values, nulls first, breaking ties on rounded floats."""

    def sort_key(row: tuple):
        exact_key = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_key, [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result, expected) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(result, expected) -> None:
    """Assert that two results have the same column names, types and rows."""
    result = as_arrow(result)
    expected = as_arrow(expected)
    assert (
        result.schema == expected.schema
    ), f"got columns\n{result.schema}\nexpected\n{expected.schema}"
    assert_rows(result, rows(expected))
