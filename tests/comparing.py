"""Helpers for comparing a DataFrame with a reference SQL query run by DuckDB on the same data directory."""

from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'")
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Normalize timestamps to UTC, and sort by non-float columns first so rounding errors don't misalign rows.
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    sort_cols = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    table = table.sort_by([(name, "ascending") for name in sort_cols])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the SQL result have the same columns and rows, including duplicates, in any row order."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row} in {data_dir}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows should be {len(expected)} in {data_dir}"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, with dates as ISO strings for readable assertions."""
    rows = df.select(*columns or "*").collect()
    normalized_rows = [
        tuple(str(value) if isinstance(value, date) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
