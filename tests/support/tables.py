"""Helpers for building input tables from inline test rows. Omitted columns are null."""

import itertools
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latchwork.schemas import TABLE_SCHEMAS

_sequence = itertools.count(1)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a UTC timestamp for the given time and day in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02}T{time_of_day}+00:00")


def logged(time: datetime, **fields: object) -> dict:
    """Build an event row with the next sequence number and no ingestion delay."""
    return {"seq": next(_sequence), "event_time": time, "ingest_time": time, **fields}


def login(
    user_id: str | None, time: datetime, status: str = "FAILED", **fields: object
) -> dict:
    """Build a complete login event, using defaults for unspecified fields."""
    row = logged(time, record_key=user_id, user_id=user_id, login_status=status)
    defaults = {
        "login_id": f"l{row['seq']}",
        "device": "TABLET",
        "ip": "10.0.0.1",
        "login_time": 0,
    }
    return {**row, **defaults, **fields}


def profile(user_id: str | None, **fields: object) -> dict:
    """Build user profile fields, defaulting to a high salary and a high-risk country."""
    defaults = {
        "name": "Sam",
        "email": "sam@example.com",
        "country": "RU",
        "department_id": "ENG",
        "salary": 120_000.0,
        "status": "ACTIVE",
        "created_timestamp": 0,
    }
    return {"user_id": user_id, **defaults, **fields}


def risk(country: str, level: str | None, time: datetime) -> dict:
    """Build a country risk change event, or a tombstone if ``level`` is None."""
    return logged(time, country=country, risk_level=level, tombstone=level is None)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is an input table name or a DDL string."""
    spark_schema = (
        TABLE_SCHEMAS[schema] if schema in TABLE_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def write_tables(folder: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Append rows to each table in ``folder``, split round-robin across ``files`` new files."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for part in range(files):
            temp_path = table_dir / f"_part-{next(_sequence)}.parquet"
            pq.write_table(
                _to_arrow_table(TABLE_SCHEMAS[name], rows[part::files]), temp_path
            )
            # Rename after writing so that a running stream never reads a partial file.
            temp_path.rename(table_dir / temp_path.name.removeprefix("_"))
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Sequence[Mapping | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
