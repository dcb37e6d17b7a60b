"""Compare Spark and DuckDB results on the same Parquet tables: column names, types and rows (as a multiset)."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tripflow.sources.tables import TABLE_SCHEMAS, table_path

_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order. Floats may differ by ``tolerance``; other values must be equal."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    connection = connect(data_dir)
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    actual_schema = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in result_df.dtypes
    ]
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(result_df.collect(), connection.sql(sql).fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
