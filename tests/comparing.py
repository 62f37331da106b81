"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row and column order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vitalstrata.sources.inputs import SCHEMAS


def run_sql(query: str, input_dir: str | Path) -> pa.Table:
    """Run a query against the tables in `input_dir` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = {
        name: (
            table[name].cast(pa.timestamp("us"))
            if pa.types.is_timestamp(table[name].type)
            else table[name]
        )
        for name in sorted(table.column_names)
    }
    names_floats_last = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    sort_keys = [
        (name, "ascending")
        for name in names_floats_last
        if not pa.types.is_nested(columns[name].type)
    ]
    return pa.table(columns).sort_by(sort_keys)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows. Doubles are compared with a small tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    if not actual.equals(expected):
        for actual_row, expected_row in zip(
            actual.to_pylist(), expected.to_pylist(), strict=True
        ):
            assert all(
                map(_values_match, actual_row.values(), expected_row.values())
            ), f"{actual_row}\ninstead of\n{expected_row}"
