"""Push queries: continuous queries that emit changes to their results."""

import re
import uuid
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from latchwork.adhoc.lookups import has_only_trailing_lookups, split_lookups
from latchwork.adhoc.statements import (
    DEFAULT_LIMIT,
    KEYED_TABLES,
    Statement,
    has_streaming_aggregate,
)
from latchwork.enrichment import live
from latchwork.enrichment.activity import is_high_risk
from latchwork.errors import StatementError
from latchwork.operators.changelog import materialize_changelog
from latchwork.plans.scratch import cached
from latchwork.schemas import TABLE_SCHEMAS, USER_STREAM
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.files import HadoopPath
from latchwork.sources.tables import Tables, read_events
from latchwork.streaming.job import StreamJob
from latchwork.streaming.lateness import drop_late_rows

# Spark does not support LIMIT in update mode, so it is stripped and enforced in the sink.
_LIMIT_PATTERN = re.compile(r"\sLIMIT\s+(\d+|ALL)\Z", re.IGNORECASE)


def start_push_query(
    job: StreamJob,
    tables: Tables,
    sql: str,
    default_limit: int = DEFAULT_LIMIT,
    lateness: timedelta | None = None,
) -> BatchLog:
    """Start a continuous query from the streams' earliest records and persist its output.

    Aggregations re-emit a group in every micro-batch that updates it. Other queries, such as
    stream-stream joins, emit each row once. Lookups reflect all table changes that arrived before
    the row. The limit applies to the total rows emitted over the job's lifetime, and the job
    finishes when it is reached; ``LIMIT ALL`` disables it. Late rows are dropped only if
    ``lateness`` is set.

    If the query is unlimited and reads tables only in trailing left joins, those joins run as each
    micro-batch is written. Any other use of a table requires materializing a copy of the streams
    so that the table can be refreshed before each batch is processed.
    """
    query, limit = _split_limit(Statement(job.spark, sql), default_limit)
    statement = Statement(job.spark, query)
    lookups = _RefreshingTables(job, tables, statement.names & KEYED_TABLES.keys())
    streams = _build_streams(
        job, tables, statement.names - KEYED_TABLES.keys(), lateness
    )
    if not streams:
        raise StatementError("a continuous query must read a stream")
    defer_lookups = _should_defer_lookups(
        job, statement.over(streams | lookups.frames), limit
    )
    if not defer_lookups:
        streams = {name: lookups.current_for(name, df) for name, df in streams.items()}
    stream_dfs = {
        name: drop_late_rows(job, name, df, lateness) for name, df in streams.items()
    }
    changes = statement.over(stream_dfs | lookups.frames)
    if defer_lookups:
        stream_df, apply_lookups = split_lookups(changes)
        return job.store_stream(
            "changes",
            stream_df,
            lambda batch_df: apply_lookups(lookups.refresh(batch_df)),
        )
    log = job.log("changes", changes.schema)
    if limit is not None and log.read().count() >= limit:
        job.finish()
    else:
        mode = "update" if has_streaming_aggregate(changes) else "append"
        job.each_batch(
            "push",
            changes,
            _make_limit_handler(limit, job, log) if limit else log.append,
            mode,
        )
    return log


class _RefreshingTables:
    """A statement's lookup tables, refreshed explicitly because Spark caches file listings."""

    def __init__(self, job: StreamJob, tables: Tables, names: set[str]):
        self._job = job
        self._views: list[str] = []
        self.frames = {name: self._open(tables, *KEYED_TABLES[name]) for name in names}

    def current_for(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Route a stream through a stage that refreshes the tables before writing each batch."""
        if not self._views:
            return stream_df
        relay_log = self._job.store_stream(f"relayed/{name}", stream_df, self.refresh)
        self._job.after_earlier_stages()
        return relay_log.stream()

    def refresh(self, batch_df: DataFrame) -> DataFrame:
        """Refresh the tables to pick up new changes, and return ``batch_df`` unchanged."""
        for view in self._views:
            self._job.spark.catalog.refreshTable(view)
        return batch_df

    def _open(self, tables: Tables, changelog: str, key: str) -> DataFrame:
        spark = self._job.spark
        view = f"{changelog}_{uuid.uuid4().hex}"
        # Disable partition discovery so new subdirectories cannot add a column the plan lacks.
        read_kwargs = {
            "file_format": tables.file_format,
            "options": {"recursiveFileLookup": "true"},
        }
        changes = read_events(
            spark, tables.path(changelog), TABLE_SCHEMAS[changelog], **read_kwargs
        )
        changes.createTempView(view)
        self._job.resources.callback(spark.catalog.dropTempView, view)
        self._views.append(view)
        return materialize_changelog(changes, key)


def _should_defer_lookups(job: StreamJob, query: DataFrame, limit: int | None) -> bool:
    """Return whether to defer lookups to the sink. A resumed job keeps its original strategy."""
    checkpoint_names = HadoopPath(job.spark, job.progress).names()
    if "relayed" in checkpoint_names or "push" in checkpoint_names:
        return False
    can_defer = limit is None and has_only_trailing_lookups(query)
    if "changes" in checkpoint_names and not can_defer:
        raise StatementError(
            "this job can resume only with an unlimited query ending in lookups"
        )
    return can_defer


def _make_limit_handler(
    limit: int, job: StreamJob, log: BatchLog
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that writes up to ``limit`` rows in total, then finishes the job."""
    remaining = None

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal remaining
        if remaining is None:
            remaining = limit - log.read(before=batch_id).count()
        with cached(batch_df):
            # count() also consumes every row, which stateful streams require and limit() skips.
            log.append(
                batch_df.limit(remaining) if batch_df.count() > remaining else batch_df,
                batch_id,
            )
        remaining -= log.read_batch(batch_id).count()
        if remaining == 0:
            job.finish()

    return write_batch


def _split_limit(statement: Statement, default_limit: int) -> tuple[str, int | None]:
    if not statement.has_limit():
        return statement.text, default_limit
    match = _LIMIT_PATTERN.search(statement.text)
    if not match:
        raise StatementError(
            "the limit of a continuous query must be a final number or ALL"
        )
    return statement.text[: match.start()], (
        int(match[1]) if match[1].isdigit() else None
    )


def _build_streams(
    job: StreamJob, tables: Tables, names: set[str], lateness: timedelta | None
) -> dict[str, DataFrame]:
    """Return the requested streams by name, starting only the derived streams they need.

    Derived streams are materialized and read back because Spark does not support update-mode
    aggregation directly on a stream-stream join.
    """
    streams = {}
    if "user_stream" in names:
        streams["user_stream"] = tables.stream("user_events", USER_STREAM)
    if "login_stream" in names:
        streams["login_stream"] = tables.stream("login_events")
    if "user_department_stream" in names:
        streams["user_department_stream"] = live.start_departments(job, tables).stream()
    if names & {"user_activity_stream", "filtered_user_activity"}:
        activity = live.start_activity(job, tables, lateness).stream()
        streams["user_activity_stream"] = activity
        streams["filtered_user_activity"] = activity.filter(is_high_risk())
    job.after_earlier_stages()
    return {name: streams[name] for name in sorted(names)}
