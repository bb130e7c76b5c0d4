"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import json
import math
import os
from base64 import b64encode
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trovemark.sources import tables
from trovemark.sources.tables import Table, table_path

TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def to_arrow(table: Table, rows: list) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts, where missing keys become null."""
    column_names = table.columns
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: list) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def append_file(folder: Path | str, table: Table, rows: list | pa.Table) -> None:
    """Append a Parquet file to a table, with the latest mtime so that a stream reads it last."""
    table_dir = Path(table_path(str(folder), table.name))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else to_arrow(table, rows), file_path
    )
    os.utime(file_path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


def write_tables(folder: Path, **rows: list) -> str:
    """Write every input table to ``folder``, empty unless rows are given for it."""
    for table in TABLES:
        append_file(folder, table, rows.pop(table.name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def read_output_table(spark: SparkSession, folder: Path | str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(str(folder), name))


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``folder``."""
    conn = duckdb.connect()
    for table in TABLES:
        path = Path(table_path(str(folder), table.name))
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
            )
    return conn


def run_query(folder: Path | str, sql: str) -> pa.Table:
    with connect(folder) as conn:
        return conn.sql(sql).to_arrow_table()


def make_envelope_body(payloads_by_partition: dict[str, list]) -> str:
    """Build a JSON envelope of base64-encoded payloads. Dicts are serialised to JSON first."""

    def encode_record(payload: dict | bytes) -> dict:
        raw = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
        return {"value": b64encode(raw).decode()}

    return json.dumps(
        {
            "records": {
                name: list(map(encode_record, rows))
                for name, rows in payloads_by_partition.items()
            }
        }
    )


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that ignores floating-point noise."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(values, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only floats use a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    columns, expected_columns = (
        [(f.name, f.type) for f in t.schema] for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(tuples(actual), tuples(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
