"""Helpers for building test data directories and comparing tables regardless of row order."""

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cinelake.sources.tables import SCHEMAS


def sample_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write Parquet tables and return their directory. Omitted fields are null; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{table_name}.parquet")
        table = pa.Table.from_pylist(list(tables.get(table_name, ())), schema)
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql).arrow())


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value:.6f}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual, expected = (
        sorted((dict(sorted(row.items())) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, want in zip(actual, expected):
        rows_match = got.keys() == want.keys() and all(
            _is_close(got[key], want[key]) for key in got
        )
        assert rows_match, f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))
