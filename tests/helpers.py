"""Test helpers for running the reference SQL definitions and comparing tables."""

import os
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hedgerow import definitions
from hedgerow.sources.inputs import INPUT_SCHEMAS


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the prepared input tables in ``data_dir``."""
    connection = connect(data_dir)
    for step in definitions.resolve_build_order(name):
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS {step} AS {definitions.statements()[step]}"
        )
    return pa.table(connection.table(name))


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table | pd.DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order. NaN is not treated as null."""
    left = _as_arrow(actual)
    right = _as_arrow(expected)
    assert left.column_names == right.column_names
    assert [column.null_count for column in left] == [
        column.null_count for column in right
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in left.schema
        if not pa.types.is_floating(field.type)
    ]
    pd.testing.assert_frame_equal(
        left.sort_by(sort_keys).to_pandas(),
        right.sort_by(sort_keys).to_pandas(),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def collect_in_date_order(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("trade_date").collect()]


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def corrupt_file(path: Path) -> None:
    """Overwrite a file with invalid bytes so that reads fail, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _as_arrow(table: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table
