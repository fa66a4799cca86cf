"""Daily login totals per user, updated incrementally with no limit on lateness."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from latchwork.functions.logins import has_user_id, is_failure, is_successful_login
from latchwork.functions.time import utc_date
from latchwork.schemas import DATE, LONG, STRING, TIMESTAMP, layout
from latchwork.sources.dated_table import VersionedPartitions
from latchwork.streaming.job import StreamJob

DAILY_TOTAL_SCHEMA = layout(
    event_date=DATE,
    user_id=STRING,
    logins=LONG,
    failures=LONG,
    successes=LONG,
    first_login=TIMESTAMP,
    last_login=TIMESTAMP,
)


class DailyTotals:
    """A merge-on-read table of daily totals, stored under ``output``.

    Totals are additive, so each batch writes a delta without reading existing rows. A date
    partition consists of its latest compacted version plus later deltas. It is compacted once it
    has ``merge_after`` deltas, so an occasional late row does not rewrite a completed partition.
    """

    def __init__(self, spark: SparkSession, output: str, merge_after: int = 64):
        self.merged = VersionedPartitions(
            spark, f"{output}/daily_totals/merged", DAILY_TOTAL_SCHEMA
        )
        self.additions = VersionedPartitions(
            spark, f"{output}/daily_totals/additions", DAILY_TOTAL_SCHEMA
        )
        self._merge_after = merge_after

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Return one row per date and user, optionally limited to the given ISO dates."""
        dates = self.additions.days() if dates is None else dates
        base_versions = {date: self.merged.versions_of(date)[-1:] for date in dates}
        delta_versions = {
            date: self._added_after(date, base_versions[date]) for date in dates
        }
        return _aggregate_totals(
            self.merged.read(base_versions).unionByName(
                self.additions.read(delta_versions)
            )
        )

    def add(self, totals: DataFrame, batch_id: int) -> None:
        """Write a batch's partial totals to their date partitions. Idempotent per ``batch_id``."""
        updated_dates = self.additions.write(_aggregate_totals(totals), batch_id)
        dates_to_compact = [
            date
            for date in updated_dates
            if len(self._added_after(date, self.merged.versions_of(date)))
            >= self._merge_after
        ]
        if dates_to_compact:
            self.merged.write(self.read(dates_to_compact), batch_id)

    def _added_after(self, date: str, base_versions: list[int]) -> list[int]:
        return [
            v
            for v in self.additions.versions_of(date)
            if v > max(base_versions, default=-1)
        ]


def start_daily_totals(job: StreamJob, logins: DataFrame) -> DailyTotals:
    """Start updating daily totals. Each batch reads and writes only the partitions it affects."""
    table = DailyTotals(job.spark, job.output)
    per_login_totals = logins.filter(has_user_id()).select(
        utc_date("event_time").alias("event_date"),
        "user_id",
        lit(1).alias("logins"),
        when(is_failure(), 1).otherwise(0).alias("failures"),
        when(is_successful_login(), 1).otherwise(0).alias("successes"),
        col("event_time").alias("first_login"),
        col("event_time").alias("last_login"),
    )
    job.each_batch("daily_totals", per_login_totals, table.add)
    return table


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("event_date", "user_id").agg(
        *(F.sum(name).alias(name) for name in ("logins", "failures", "successes")),
        F.min("first_login").alias("first_login"),
        F.max("last_login").alias("last_login"),
    )
