"""Department and country risk lookups for user records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from latchwork.operators.changelog import materialize_changelog
from latchwork.operators.joins import as_of_join, lookup
from latchwork.rules import HIGH_RISK, HIGH_RISK_COUNTRIES, LOW_RISK


def with_department(
    df: DataFrame, department_events: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the current ``department_name`` and ``department_budget``."""
    return lookup(
        df,
        materialize_changelog(department_events, "department_id"),
        ["department_id"],
        how,
    )


def with_risk(df: DataFrame, risk_events: DataFrame, how: str = "inner") -> DataFrame:
    """Add the current ``risk_level``; the default inner join drops rows with unknown countries."""
    return lookup(df, materialize_changelog(risk_events, "country"), ["country"], how)


def with_department_as_of(users: DataFrame, department_events: DataFrame) -> DataFrame:
    """Add department columns as of each record's event time, or nulls if there is no match."""
    columns = [
        col("seq").alias("department_seq"),
        "department_name",
        "department_budget",
    ]
    return as_of_join(users, department_events, "department_id", columns)


def with_risk_as_of(
    df: DataFrame, risk_events: DataFrame, how: str = "inner", row_id: str = "seq"
) -> DataFrame:
    """Add ``risk_seq`` and ``risk_level`` as of each row's event time."""
    columns = [col("seq").alias("risk_seq"), "risk_level"]
    return as_of_join(df, risk_events, "country", columns, how, row_id=row_id)


def with_listed_risk(
    df: DataFrame, high_risk_countries: Sequence[str] = HIGH_RISK_COUNTRIES
) -> DataFrame:
    """Add ``risk_level``: high for the listed countries and low for all others, including null."""
    risk_level = when(col("country").isin(*high_risk_countries), HIGH_RISK).otherwise(
        LOW_RISK
    )
    return df.withColumn("risk_level", risk_level)
