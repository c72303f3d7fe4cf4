"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB over the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _close(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right


def _kind(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return "list" if pa.types.is_list(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[dict]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert matching column names, order and types, and matching rows including duplicates."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema, expected_schema = (
        [(f.name, _kind(f.type)) for f in t.schema]
        for t in (actual_table, expected_table)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for left, right in zip(_sorted_rows(actual_table), _sorted_rows(expected_table)):
        if left != right and not _close(left, right):
            differences = {
                k: (left[k], right[k]) for k in left if not _close(left[k], right[k])
            }
            raise AssertionError(f"(actual, expected) {differences} in {left}")
