"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from latchwork.schemas import TABLE_SCHEMAS

# Floating-point sums depend on addition order, so these get a tolerance. All others must match exactly.
SUMMED_COLUMNS = {"payroll", "budget_share", "score"}


def table_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a Parquet input table."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in the input directory registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(input_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left.keys() == right.keys(), f"{list(left)} != {list(right)}"
        assert all(
            _values_match(column, left[column], right[column]) for column in left
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_rows(rows: Iterable[Mapping]) -> list[Mapping]:
    def to_sort_key(value: object) -> str:
        if isinstance(value, datetime):
            return repr(value.timestamp())
        return repr(value + 0.0 if isinstance(value, float) else value)

    return sorted(
        rows,
        key=lambda row: [
            to_sort_key(row[column]) for column in sorted(row.keys() - SUMMED_COLUMNS)
        ],
    )


def _values_match(column: str, left: object, right: object) -> bool:
    if not (isinstance(left, float) and isinstance(right, float)):
        return left == right
    tolerance = 1e-9 if column in SUMMED_COLUMNS else 0.0
    return math.isclose(left, right, rel_tol=tolerance) or (
        math.isnan(left) and math.isnan(right)
    )
