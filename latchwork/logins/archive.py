"""Login archive partitioned by UTC date, with incomplete records quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from latchwork.functions.time import utc_date
from latchwork.operators.validation import missing_fields
from latchwork.schemas import DATE, LOGIN_EVENTS_SCHEMA, LOGIN_FIELDS, STRING, extended
from latchwork.sources.dated_table import DatePartitionedTable
from latchwork.sources.routed_output import ACCEPTED, QUARANTINE, route

_ARCHIVE_SCHEMA = extended(
    LOGIN_EVENTS_SCHEMA, missing_fields=STRING, event_date=DATE, route=STRING
)


class LoginArchive:
    """Logins partitioned by the date of their ``event_time``.

    The accepted and quarantined records of a date are replaced together.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = DatePartitionedTable(
            spark, path, _ARCHIVE_SCHEMA, split_by=["route"]
        )

    def load(self, logins: DataFrame) -> None:
        """Overwrite the date partitions present in ``logins``, leaving the others unchanged."""
        validated = logins.withColumns(
            {
                "missing_fields": missing_fields(LOGIN_FIELDS),
                "event_date": utc_date("event_time"),
            }
        )
        self._table.replace_days(
            validated.select("*", route(col("missing_fields") != ""))
        )

    def logins(self) -> DataFrame:
        """Return the accepted records, unchanged, with their ``event_date``."""
        return (
            self._table.read()
            .filter(col("route") == ACCEPTED)
            .drop("route", "missing_fields")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their ``missing_fields``."""
        return self._table.read().filter(col("route") == QUARANTINE).drop("route")

    def summary(self) -> DataFrame:
        """Return row counts, distinct users and the archived ``seq`` range for each date."""
        is_archived = col("route") == ACCEPTED
        archived_seq = when(is_archived, col("seq"))
        by_date = self._table.read().groupBy("event_date")
        return by_date.agg(
            count_if(is_archived).alias("archived_rows"),
            count_if(~is_archived).alias("quarantined_rows"),
            count_distinct(when(is_archived, col("user_id"))).alias("users"),
            F.min(archived_seq).alias("first_seq"),
            F.max(archived_seq).alias("last_seq"),
        )
