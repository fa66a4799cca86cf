"""Generate a complete synthetic dataset for load-testing the enrichment and detection jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    posexplode,
    timestamp_millis,
)

from latchwork.enrichment.profiles import with_listed_risk
from latchwork.schemas import TABLE_SCHEMAS
from latchwork.sources.tables import Tables, write_parquet
from latchwork.synthetic.population import (
    COUNTRIES,
    DEPARTMENTS,
    START_MS,
    make_logins,
    make_users,
)

# Department names are derived from their IDs, and all departments have the same budget.
DEPARTMENT_SUFFIX = " Department"
DEPARTMENT_BUDGET = 1_000_000.0


def write_workload(
    spark: SparkSession, output_dir: str, num_users: int, seed: int = 0
) -> Tables:
    """Write both event logs and both changelogs for ``num_users`` users to a new directory."""
    users = make_users(spark, num_users, seed)
    departments = _build_changelog(spark, "department_id", DEPARTMENTS).withColumns(
        {
            "department_name": concat("department_id", lit(DEPARTMENT_SUFFIX)),
            "department_budget": lit(DEPARTMENT_BUDGET),
        }
    )
    datasets = {
        "user_events": _add_log_envelope(users, timestamp_millis("created_timestamp")),
        "login_events": _add_log_envelope(
            make_logins(users, seed), timestamp_millis("login_time")
        ),
        "department_events": departments,
        "country_risk_events": with_listed_risk(
            _build_changelog(spark, "country", COUNTRIES)
        ),
    }
    tables = Tables(spark, output_dir)
    for name, df in datasets.items():
        write_parquet(df.to(TABLE_SCHEMAS[name]), tables.path(name))
    return tables


def _add_log_envelope(records: DataFrame, event_time: Column) -> DataFrame:
    return records.withColumns(
        {
            "seq": monotonically_increasing_id(),
            "event_time": event_time,
            "ingest_time": event_time,
            "record_key": col("user_id"),
        }
    )


def _build_changelog(
    spark: SparkSession, key_column: str, key_values: Sequence[str]
) -> DataFrame:
    return spark.range(1).select(
        posexplode(lit(list(key_values))).alias("seq", key_column),
        timestamp_millis(lit(START_MS)).alias("event_time"),
        lit(False).alias("tombstone"),
    )
