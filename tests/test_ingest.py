"""Tests for ingesting encoded topics into typed event tables that downstream jobs consume."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest

from latchwork.enrichment.live import start_departments
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from latchwork.topics.formats import CHANGELOG_TOPICS
from latchwork.topics.ingest import TOPICS, start_ingest
from latchwork.topics.queries import ingest_topics
from tests.support.avro import decode_messages, encode_payload
from tests.support.compare import assert_same_rows, table_rows
from tests.support.tables import at, profile, write_tables


def message(topic: str, offset: int, key: str, payload: bytes | None) -> dict:
    position = {"topic": topic, "topic_partition": 0, "topic_offset": offset}
    return {
        **position,
        "event_time": at("12:00"),
        "record_key": key,
        "payload": payload,
    }


@pytest.fixture
def topics(spark, sample, tmp_path, few_partitions) -> Tables:
    """Return a catalog with the sample schemas registered and no topic messages."""
    schemas = table_rows(sample, "schema_versions")
    return Tables(
        spark, write_tables(tmp_path, topic_messages=[], schema_versions=schemas)
    )


def make_login_payload(schema_id: int, login_id: str) -> bytes:
    return encode_payload(schema_id, [login_id, "a", "FAILED", "TABLET", "10.0.0.1", 0])


def test_every_message_is_loaded_or_quarantined_exactly_once(spark, folder):
    event_times = defaultdict(list)
    for row, _, error, _ in decode_messages(folder, *TOPICS):
        is_tombstone = error == "null_payload" and row["topic"] in CHANGELOG_TOPICS
        event_times[
            row["topic"], "loaded" if is_tombstone or not error else error
        ].append(row["event_time"])
    expected = [
        {
            "topic": t,
            "outcome": o,
            "messages": len(v),
            "first_time": min(v),
            "last_time": max(v),
        }
        for (t, o), v in event_times.items()
    ]
    assert_same_rows(ingest_topics(spark, folder), expected)
    rate_limited_tables = Tables(
        spark, folder, stream_options={"maxFilesPerTrigger": "1"}
    )
    with StreamJob.in_scratch(spark, "ingest") as job:
        ingested = start_ingest(job, rate_limited_tables)
    assert_same_rows(ingested.summary(), expected)


def test_deduplicates_by_partition_and_offset_and_assigns_seq_by_arrival(
    spark, topics, tmp_path
):
    def make_login_message(login_id: str, partition: int, offset: int) -> dict:
        row = message("login-events", offset, "a", make_login_payload(3, login_id))
        return row | {"topic_partition": partition}

    first_batch = [
        make_login_message("a", 0, 20),
        make_login_message("b", 0, 2**63 - 1) | {"event_time": at("01:00")},
    ]
    second_batch = [
        make_login_message("c", 0, 10),
        make_login_message("d", 5_000, 1),
        *first_batch,
    ]
    for batch in (first_batch, second_batch, second_batch):
        write_tables(tmp_path, topic_messages=batch[::-1])
        with StreamJob(spark, tmp_path / "output", tmp_path / "progress") as job:
            typed_tables = start_ingest(job, topics).tables
    loaded_df = typed_tables.read("login_events").select("seq", "login_id")
    assert sorted(loaded_df.collect()) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def register_schema_with_flag(sample: str, folder) -> None:
    (schema,) = (
        row for row in table_rows(sample, "schema_versions") if row["schema_id"] == 3
    )
    avro_schema = json.loads(schema["schema_json"])
    avro_schema["fields"].append(
        {"name": "remembered", "type": "boolean", "default": False}
    )
    new_version = {
        "schema_id": 77,
        "schema_version": 9,
        "schema_json": json.dumps(avro_schema),
    }
    write_tables(folder, schema_versions=[schema | new_version])


def test_registering_schema_recovers_quarantined_messages(
    spark, sample, topics, tmp_path
):
    early_message = message(
        "login-events", 1, "a", make_login_payload(77, "early") + b"\x01"
    )
    write_tables(tmp_path, topic_messages=[early_message])
    with StreamJob.in_scratch(spark, "ingest", every=timedelta(0)) as job:
        typed_tables, quarantine = start_ingest(job, topics)
        job.catch_up()
        assert quarantine.read().select("error").collect() == [("unknown_schema",)]
        register_schema_with_flag(sample, tmp_path)
        job.catch_up()
        assert quarantine.read().isEmpty()
        later_message = message(
            "login-events", 2, "a", make_login_payload(77, "later") + b"\x00"
        )
        write_tables(tmp_path, topic_messages=[early_message, later_message])
        job.catch_up()
        job.finish()
    first, second = sorted(
        typed_tables.read("login_events").select("seq", "login_id").collect()
    )
    assert (first.login_id, second.login_id) == ("early", "later")
    assert first.seq < second.seq


def test_downstream_job_consumes_typed_tables_incrementally(spark, topics, tmp_path):
    old_schema_payload = encode_payload(4, list(profile("a", name="Old").values()))
    new_schema_payload = encode_payload(
        300, [*profile("a", name="New").values(), "fr", 1.0]
    )
    first_batch = [
        message(
            "department-events",
            1,
            "ENG",
            encode_payload(2, ["ENG", "Engineering", 1.0]),
        ),
        message("user-events", 1, "a", old_schema_payload),
    ]
    second_batch = [
        message("department-events", 2, "ENG", None),
        message("user-events", 2, "a", new_schema_payload),
    ]
    with (
        StreamJob.in_scratch(spark, "ingest", every=timedelta(0)) as ingest_job,
        StreamJob.in_scratch(spark, "enrich", every=timedelta(0)) as enrich_job,
    ):
        typed_tables = start_ingest(ingest_job, topics).tables
        enriched = start_departments(enrich_job, typed_tables)
        for batch in (first_batch, first_batch + second_batch):
            write_tables(tmp_path, topic_messages=batch)
            ingest_job.catch_up()
            enrich_job.catch_up()
        ingest_job.finish()
        enrich_job.finish()
    result_df = enriched.read().orderBy("seq").select("name", "department_name")
    assert result_df.collect() == [("Old", "Engineering"), ("New", None)]
