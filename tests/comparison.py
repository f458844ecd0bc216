"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cnvlake.sources.schemas import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect(config={"temp_directory": ""})
    conn.sql("SET timezone = 'UTC'")
    for name in TABLES:
        conn.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return conn


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(actual.toArrow() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=0,
                err_msg=name,
            )
        elif actual_col != expected_col:
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{name}: {left} != {right}"
                    for left, right in row_pairs
                    if left[name] != right[name]
                )
            )


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    conn = duckdb.connect()
    conn.sql("SET timezone = 'UTC'")
    return (
        conn.from_arrow(table)
        .order(", ".join(f'"{field.name}"' for field in sort_fields))
        .to_arrow_table()
    )
