"""Compare Spark results with DuckDB's, or with each other, regardless of row order."""

import json
import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetide.sources.inputs import INPUT_TABLES

_JSON_TEXT_COLUMNS = ("tags", "attributes")


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        for name in tables:
            path = f"{data_dir}/{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalise_column(column: pa.ChunkedArray, name: str) -> list:
    values = column.to_pylist()
    if pa.types.is_map(column.type):
        return [value and sorted(value) for value in values]
    if name in _JSON_TEXT_COLUMNS and pa.types.is_string(column.type):
        return [
            value and json.dumps(json.loads(value), sort_keys=True) for value in values
        ]
    return values


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = repr([value for value in row if not isinstance(value, float)])
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(_normalise_column(table[name], name) for name in table.column_names)),
        key=sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _flat_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring floating-point rounding and JSON formatting."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _flat_types(actual) == _flat_types(
        expected
    ), f"{_flat_types(actual)} != {_flat_types(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
