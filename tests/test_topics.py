"""Tests that compare the topic jobs with a reference decoding of the same messages."""

import json
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from latchwork.enrichment.queries import raw_topic_enrichment
from latchwork.errors import SchemaError
from latchwork.schemas import USER_FIELDS
from latchwork.sources.registry import SchemaRegistry
from latchwork.sources.tables import Tables
from latchwork.topics import formats, publishing, queries
from tests.support import expected
from tests.support.avro import decode_messages, encode_payload, load_registered_schemas
from tests.support.compare import assert_same_rows, collect_rows, table_rows
from tests.support.tables import at, make_df, logged, profile

POSITION_COLUMNS = ("topic_partition", "topic_offset")
LOGIN_TYPES = dict.fromkeys(
    ["login_id", "user_id", "login_status", "device", "ip"], str
) | {"login_time": int}


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def test_upgrade_impact_counts_readable_messages_per_schema_version(spark, folder):
    def can_read(reader_fields: list[dict], writer_fields: list[dict]) -> bool:
        writer_types = {field["name"]: field["type"] for field in writer_fields}
        for field in reader_fields:
            matches = [
                writer_types[n]
                for n in [field["name"], *field.get("aliases", [])]
                if n in writer_types
            ]
            if matches[0] != field["type"] if matches else "default" not in field:
                return False
        return True

    schemas = load_registered_schemas(folder)
    message_counts = Counter(
        (d.message["topic"] + "-value", d.schema_id) for d in decode_messages(folder)
    )
    expected_rows = []
    for row in table_rows(folder, "schema_versions"):
        reader_key = row["subject"], row["schema_id"]
        counts = {"written": message_counts[reader_key], "readable": 0, "unreadable": 0}
        for writer_key in (key for key in schemas if key[0] == row["subject"]):
            status = (
                "readable"
                if can_read(schemas[reader_key], schemas[writer_key])
                else "unreadable"
            )
            counts[status] += message_counts[writer_key]
        expected_rows.append(select_fields(row, "subject", "schema_version") | counts)
    assert_same_rows(queries.schema_upgrade_impact(spark, folder), expected_rows)


def test_json_dump_serializes_each_record_with_its_writer_schema(spark, folder):
    def normalize_record(record: dict | None) -> str:
        """Return a comparable string for the record, with NaN as text because JSON has no NaN."""
        items = (record or {}).items()
        return repr(
            [
                (n, "NaN" if isinstance(v, float) and math.isnan(v) else v)
                for n, v in items
            ]
        )

    expected_rows = [
        {
            **select_fields(message, "topic", *POSITION_COLUMNS),
            "schema_id": schema_id,
            "error": error,
            "record_json": normalize_record(record),
        }
        for message, schema_id, error, record in decode_messages(folder)
        if message["topic"] not in ("fraud-alerts", "fraud_alerts")
    ]
    actual_rows = [
        row
        | {"record_json": normalize_record(json.loads(row["record_json"] or "null"))}
        for row in collect_rows(queries.topic_to_json(spark, folder))
    ]
    assert_same_rows(actual_rows, expected_rows)


def test_json_dump_partitions_by_topic_and_keeps_undecodable_payloads(
    spark, awkward, tmp_path
):
    catalog = Tables(spark, awkward)
    registry = SchemaRegistry.load(catalog.read("schema_versions"))
    result_df = publishing.dump_json(
        catalog.read("topic_messages"), registry, str(tmp_path)
    )
    logins = decode_messages(awkward, "login-events")
    files = Path(tmp_path, "lines", "topic=login-events").glob("*.txt")
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    assert Counter(repr(json.loads(line)) for line in lines) == Counter(
        repr(decoded.record) for decoded in logins if decoded.record
    )
    assert_same_rows(
        result_df.filter("topic = 'login-events' AND error IS NOT NULL").select(
            *POSITION_COLUMNS, "payload"
        ),
        [
            select_fields(decoded.message, *POSITION_COLUMNS, "payload")
            for decoded in logins
            if decoded.error
        ],
    )


def test_complete_user_records_are_published_keyed_by_user(spark, folder):
    expected_rows = [
        {
            **select_fields(row, "seq", "event_time"),
            "topic": "user-events",
            "record_key": row["user_id"],
            "payload_hex": encode_payload(4, values).hex().upper(),
        }
        for row in table_rows(folder, "user_events")
        if None not in (values := [row[name] for name in USER_FIELDS])
    ]
    assert_same_rows(queries.publish_topic(spark, folder), expected_rows)


def test_logins_and_changelogs_are_published_with_deletes_as_tombstones(spark, folder):
    expected_rows = []
    for table in ("login_events", "department_events", "country_risk_events"):
        topic, key, schema_id, schema = formats.TABLE_FORMATS[table]
        for row in table_rows(folder, table):
            message = {
                "topic": topic,
                **select_fields(row, "seq", "event_time"),
                "record_key": row[key],
            }
            values = [row[name] for name in schema.names]
            if row.get("tombstone") and row[key] is not None:
                expected_rows.append(message | {"payload_hex": None})
            elif not row.get("tombstone") and None not in values:
                expected_rows.append(
                    message
                    | {"payload_hex": encode_payload(schema_id, values).hex().upper()}
                )
    assert_same_rows(queries.publish_source_topics(spark, folder), expected_rows)


def test_publish_partitions_by_key_and_preserves_order_across_files(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    logins_df = Tables(spark, awkward).read("login_events")
    published_df, _ = publishing.publish(
        logins_df, formats.LOGIN_FORMAT, str(tmp_path / "t"), partitions=2
    )
    key_partitions = (
        published_df.select("record_key", "topic_partition").distinct().collect()
    )
    assert len(key_partitions) == len(dict(key_partitions))
    files = sorted(tmp_path.glob("t/route=accepted/topic_partition=0/*.parquet"))
    seq_values = [
        seq for file in files for seq in pq.ParquetFile(file).read()["seq"].to_pylist()
    ]
    assert len(files) > 1
    assert seq_values == sorted(seq_values)


def test_incomplete_record_is_quarantined_with_all_fields(spark, tmp_path):
    incomplete_record = profile("a", name=None, salary=None)
    users_df = make_df(spark, "user_events", [logged(at("00:00"), **incomplete_record)])
    published_df, rejected_df = publishing.publish(
        users_df, formats.USER_FORMAT, str(tmp_path / "topic")
    )
    assert published_df.isEmpty()
    assert collect_rows(rejected_df.select("missing_fields", "record")) == [
        {"missing_fields": "name,salary", "record": incomplete_record}
    ]


def test_migration_rewrites_compatible_records_and_keeps_tombstones(spark, folder):
    expected_rows = []
    for message, _, error, record in decode_messages(folder, "login-events"):
        envelope = select_fields(message, *POSITION_COLUMNS, "event_time", "record_key")
        if error == "null_payload":
            expected_rows.append({**envelope, "payload_hex": None})
        elif record and all(
            type(record.get(name)) is field_type
            for name, field_type in LOGIN_TYPES.items()
        ):
            values = [
                record.get(name, "") for name in formats.LATEST_LOGIN_SCHEMA.names
            ]
            expected_rows.append(
                {**envelope, "payload_hex": encode_payload(6, values).hex().upper()}
            )
    assert_same_rows(queries.migrate_topic_schema(spark, folder), expected_rows)


def test_migration_is_idempotent_and_loses_no_messages(spark, awkward, tmp_path):
    catalog = Tables(spark, awkward)
    registry = SchemaRegistry.load(catalog.read("schema_versions"))
    target = ("login-events", 6, formats.LATEST_LOGIN_SCHEMA)
    messages_df = catalog.read("topic_messages")
    migrated_df, rejected_df = publishing.migrate(
        messages_df, registry, *target, str(tmp_path / "once")
    )
    rerun_df, rerun_rejected_df = publishing.migrate(
        migrated_df, registry, *target, str(tmp_path / "twice")
    )
    assert migrated_df.count() + rejected_df.count() == len(
        decode_messages(awkward, "login-events")
    )
    assert {row.error for row in rejected_df.collect()} == {
        "undecodable",
        "type_change",
        "missing_field",
    }
    assert rerun_rejected_df.isEmpty()
    assert_same_rows(rerun_df, collect_rows(migrated_df))


def test_raw_topic_enrichment_returns_high_risk_activity(spark, folder):
    expected_rows = expected.expected_raw_activity(folder)
    assert expected_rows
    assert_same_rows(raw_topic_enrichment(spark, folder), expected_rows)


def test_registry_returns_latest_schema_per_topic(spark, sample):
    registry = SchemaRegistry.load(Tables(spark, sample).read("schema_versions"))
    assert registry.newest("login-events").record == formats.LATEST_LOGIN_SCHEMA
    assert registry.newest("user-events").record == formats.LATEST_USER_SCHEMA
    with pytest.raises(SchemaError, match="no schema"):
        registry.newest("fraud-alerts")
