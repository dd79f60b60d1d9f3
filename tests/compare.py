"""Helpers for comparing Spark results with reference results from DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(statement))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, with a tolerance for doubles."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"

    actual_table, expected_table = _sort_rows(actual_table), _sort_rows(expected_table)
    for name in actual_table.column_names:
        mismatches = np.flatnonzero(
            ~_values_equal(actual_table[name], expected_table[name])
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first:\n"
            f"{actual_table.take(mismatches[:1]).to_pylist()}\n{expected_table.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    double_columns = [
        field.name for field in table.schema if field.type == pa.float64()
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in double_columns
    }
    sort_keys |= {name: table[name].cast(pa.float32()) for name in double_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _values_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = left.is_null().to_numpy() == right.is_null().to_numpy()
    if left.type == pa.float64():
        is_close = np.isclose(
            left.to_numpy(), right.to_numpy(), 1e-10, 1e-10, equal_nan=True
        )
        return nulls_match & is_close
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
