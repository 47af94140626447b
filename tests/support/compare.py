"""Helpers for order-independent table comparison and for reading job output."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=field.name
            )
        else:
            mismatches = [
                p
                for p in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if p[0] != p[1]
            ]
            assert not mismatches, f"{field.name}: {mismatches[:5]}"


def index_rows_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict indexed by ``key_cols``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_csv_parts(directory: Path) -> list[dict[str, str]]:
    """Read all records from a CSV output directory in part-file order."""
    records = []
    for part_file in sorted(directory.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def read_parquet(path: Path) -> list[dict]:
    return pq.read_table(path).to_pylist()
