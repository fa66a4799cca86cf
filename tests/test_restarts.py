"""Tests that streaming results are consistent across batch boundaries, restarts and crashes."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from latchwork.catalog import get_all_queries, get_sql_definition
from latchwork.enrichment import raw_topics
from latchwork.enrichment.risk_as_of import start_risk_as_of
from latchwork.fraud import live as fraud
from latchwork.fraud.raw_detector import start_raw_detector
from latchwork.logins import traffic
from latchwork.sources.files import HadoopPath
from latchwork.sources.keyed_table import BUCKET_BYTES_SETTING
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.users.feeds import start_lifecycle, start_merged_users
from latchwork.users.replica import start_replica
from latchwork.users.service import start_user_table
from tests.support import expected
from tests.support.avro import decode_messages
from tests.support.awkward import awkward_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import write_tables

pytestmark = pytest.mark.usefixtures("few_partitions")


def is_incremental_row(table: str, row: dict) -> bool:
    """Return whether the row should be delivered incrementally.

    Lookups use the data available when a batch runs, so lookup tables are fully loaded up front.
    """
    is_event_log = table in (
        "login_events",
        "user_events",
        "user_commands",
        "topic_messages",
    )
    return is_event_log and row.get("topic") != "country-risk-events"


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch, configure):
    """Run a job over the edge-case tables in three chunks, injecting a crash during the second.

    The crash occurs right after the batch publishes its first output, so the restart has to
    recover from a partially committed batch. Stored tables are split into multiple buckets.
    """
    configure({BUCKET_BYTES_SETTING: "2000"})
    source_dir = tmp_path / "tables"
    tables = Tables(spark, str(source_dir))
    original_publish = HadoopPath.publish_as

    def publish_and_crash(staged, target):
        original_publish(staged, target)
        if target.path.startswith(str(tmp_path / "output")):
            raise OSError("the machine is gone")

    def write_chunk(index):
        for name, rows in awkward_tables().items():
            events = [row for row in rows if is_incremental_row(name, row)]
            chunk = events[len(events) * index // 3 : len(events) * (index + 1) // 3]
            if index == 0:
                chunk += [row for row in rows if not is_incremental_row(name, row)]
            if chunk:
                write_tables(source_dir, files=2, **{name: chunk[::-1]})

    def run(start_job):
        def run_once():
            with StreamJob(spark, tmp_path / "output", tmp_path / "progress") as job:
                return start_job(job, tables)

        write_chunk(0)
        run_once()
        write_chunk(1)
        with monkeypatch.context() as patch:
            patch.setattr(HadoopPath, "publish_as", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                run_once()
        assert not spark.streams.active
        write_chunk(2)
        return run_once()

    return run


@pytest.fixture
def assert_is(awkward):
    """Assert that a DataFrame matches a query's SQL definition over the full edge-case tables."""
    queries = get_all_queries()
    return lambda df, name: assert_matches_sql(
        df, awkward, get_sql_definition(queries[name])
    )


def test_failure_counts_and_totals(spark, awkward, interrupted, assert_is):
    counts = interrupted(
        lambda job, tables: fraud.start_counts(
            job, tables.stream("login_events"), lateness=None
        )
    )
    requests = (
        Tables(spark, awkward)
        .read("user_lookups")
        .filter("endpoint = 'fraud-activity'")
    )
    assert_is(counts.read(), "failed_login_counts")
    assert_is(fraud.failure_totals(counts, requests), "fraud_activity")


def test_every_failure_is_counted_or_reported_as_late(spark, awkward, interrupted):
    def start_job(job, tables):
        logins = tables.stream("login_events")
        return fraud.start_counts(
            job, logins, lateness=timedelta(0)
        ), fraud.get_late_failure_log(job)

    counts, late_log = interrupted(start_job)
    (counted,), dropped = (
        counts.read().agg(F.sum("failed_count")).first(),
        late_log.read().count(),
    )
    logins = Tables(spark, awkward).read("login_events")
    failures = logins.filter("login_status = 'FAILED' AND user_id IS NOT NULL")
    assert dropped > 0
    assert counted + dropped == failures.count()


def test_attack_breadth(awkward, interrupted):
    breadth = interrupted(
        lambda job, tables: traffic.start_attack_breadth(
            job, tables.stream("login_events"), None
        )
    )
    expected.assert_attack_breadth(breadth.read(), awkward)


def test_raw_detector(interrupted, assert_is):
    detector = interrupted(
        lambda job, tables: start_raw_detector(job, tables.stream("topic_messages"))
    )
    assert_is(detector.alerts.read(), "fraud_detector")
    published = detector.alerts.changes.read()
    assert published.count() == published.distinct().count()


def test_risk_as_of(interrupted, assert_is):
    rating = interrupted(start_risk_as_of)
    rating.flush()
    assert_is(rating.rated.read(), "stream_lookup_as_of")
    assert rating.held.read().isEmpty()


def test_raw_enrichment(awkward, interrupted):
    outputs = interrupted(
        lambda job, tables: raw_topics.start_raw_enrichment(job, tables, None)
    )
    assert_same_rows(outputs.read(), expected.expected_raw_activity(awkward))
    inputs = decode_messages(
        awkward, "login-events", "user-events", "country-risk-events"
    )
    malformed = [
        {**message, "error": error}
        for message, _, error, _ in inputs
        if error not in (None, "null_payload")
    ]
    assert_same_rows(outputs.quarantine.read(), malformed)


def test_replica(interrupted, assert_is):
    replica = interrupted(
        lambda job, tables: start_replica(
            job, tables.read("user_accounts"), tables.stream("user_events")
        )
    )
    assert_is(replica.read(), "merge_user_events")


def test_merged_users(interrupted, assert_is):
    assert_is(interrupted(start_merged_users).read(), "merge_streams")
