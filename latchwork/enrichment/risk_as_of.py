"""Streaming as-of join of user records to country risk changes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from latchwork.enrichment.profiles import with_risk_as_of
from latchwork.functions.time import ONE_MICROSECOND
from latchwork.plans.scratch import cached
from latchwork.schemas import (
    LOG_POSITION_FIELDS,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    extended,
    layout,
)
from latchwork.sources.tables import Tables
from latchwork.streaming.high_water import HighWaterMark
from latchwork.streaming.job import StreamJob

# Default for how long, in event time, a record is buffered to wait for delayed risk changes.
DEFAULT_MAX_WAIT = timedelta(hours=1)

_STAGE_NAME = "user_risk_stream"
_RECORD_SCHEMA = layout(**LOG_POSITION_FIELDS, user_id=STRING, country=STRING)
_RECORDS = "records"
_CHANGES = "changes"
_FLUSHES = "flushes"


class RiskAsOfJoin:
    """Process user records and risk changes in a single stage, writing the output to ``rated``.

    A record is buffered in ``held`` until the risk changelog passes its event time, so a change
    that arrives after the record still applies. Because risk changes are rare, a record is also
    emitted once other records are ``patience`` ahead of it; ``None`` disables this timeout.
    Records are never dropped as late, and output is never rewritten.
    """

    def __init__(self, job: StreamJob, tables: Tables, patience: timedelta | None):
        self._job = job
        self._tables = tables
        self._patience = patience
        self.rated = job.log(
            _STAGE_NAME, extended(_RECORD_SCHEMA, risk_seq=LONG, risk_level=STRING)
        )
        self.held = job.table("held", _RECORD_SCHEMA, ["seq"], time="event_time")
        self._changes = job.log("risk_changes", TABLE_SCHEMAS["country_risk_events"])
        self._flushes = job.log(_FLUSHES, layout(origin=STRING))
        self._settled = HighWaterMark(job, "settled_until")

    def start(self) -> None:
        """Start consuming both input streams, resuming from the last checkpoint."""
        records = self._tables.stream("user_events", _RECORD_SCHEMA).withColumn(
            "origin", lit(_RECORDS)
        )
        changes = self._tables.stream("country_risk_events").withColumn(
            "origin", lit(_CHANGES)
        )
        events_df = records.unionByName(changes, allowMissingColumns=True)
        input_df = events_df.unionByName(
            self._flushes.stream(), allowMissingColumns=True
        )
        self._job.each_batch(_STAGE_NAME, input_df, self._advance)

    def flush(self) -> None:
        """Process all available input, then emit all buffered records, assuming no more changes."""
        self._job.catch_up()
        flush_marker = self._job.spark.range(1).select(lit(_FLUSHES).alias("origin"))
        self._flushes.append(flush_marker, self._flushes.next_batch())
        if self._job.every is None:
            self.start()
        self._job.catch_up()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        origin = col("origin")
        event_micros = unix_micros("event_time")
        with cached(batch_df):
            max_event_times = dict(
                batch_df.groupBy(origin).agg(F.max(event_micros)).collect()
            )
            if _CHANGES in max_event_times:
                self._changes.append(batch_df.filter(origin == _CHANGES), batch_id)
            watermark = self._settled.advance(
                batch_id, self._settled_by(max_event_times)
            )
            is_ready = coalesce(event_micros <= watermark, lit(False)) | lit(
                _FLUSHES in max_event_times
            )
            incoming_df = batch_df.filter(origin == _RECORDS).select(
                _RECORD_SCHEMA.names
            )
            released_df = self.held.read(before=batch_id).filter(is_ready)
            ready_df = incoming_df.filter(is_ready).unionByName(released_df)
            self.rated.append(
                with_risk_as_of(ready_df, self._changes.read(batch_id + 1)), batch_id
            )
            buffer_updates = incoming_df.filter(~is_ready).unionByName(released_df)
            self.held.upsert(buffer_updates.withColumn("tombstone", is_ready), batch_id)

    def _settled_by(self, max_event_times: dict[str, int | None]) -> int | None:
        """Return the batch's watermark: the epoch microsecond up to which risk is considered final."""
        delays = {_CHANGES: ONE_MICROSECOND, _RECORDS: self._patience}
        origins = [
            name
            for name, delay in delays.items()
            if name in max_event_times and delay is not None
        ]
        return max(
            (
                max_event_times[name] - delays[name] // ONE_MICROSECOND
                for name in origins
            ),
            default=None,
        )


def start_risk_as_of(
    job: StreamJob, tables: Tables, patience: timedelta | None = DEFAULT_MAX_WAIT
) -> RiskAsOfJoin:
    """Start a stream that persists user records with country risk as of their event time."""
    risk_join = RiskAsOfJoin(job, tables, patience)
    risk_join.start()
    return risk_join
