"""Tests for log and table storage: atomic commits, idempotent writes and schema enforcement."""

import json
from datetime import date
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, raise_error, when

from latchwork.errors import NotReadyError
from latchwork.logins.archive import LoginArchive
from latchwork.plans.scratch import scratch_folder, short_lived_scratch
from latchwork.schemas import LONG, STRING, TIMESTAMP, TOPIC_MESSAGES_SCHEMA, layout
from latchwork.sources import kafka
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.files import HadoopPath
from latchwork.sources.keyed_table import BUCKET_BYTES_SETTING, KeyedTable
from latchwork.sources.relational import JdbcTable, SnapshotTable
from latchwork.sources.tables import Tables
from tests.support.compare import collect_rows
from tests.support.tables import at, make_df, login

KEY_VALUE_SCHEMA = layout(key=STRING, value=LONG)


def pairs(spark, **values):
    """Build a key-value DataFrame, marking keys whose value is None as tombstones."""
    rows = [(key, value, value is None) for key, value in values.items()]
    return make_df(spark, "key string, value long, tombstone boolean", rows)


def test_batch_log_append_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert log.read().collect() == []
    log.append(pairs(spark, a=1), 0)
    log.append(pairs(spark, a=2), 0)
    failing_col = when(col("key") == "c", raise_error("broken")).otherwise(col("value"))
    with pytest.raises(PySparkException, match="broken"):
        log.append(
            pairs(spark, b=1, c=2).repartition(2).withColumn("value", failing_col), 1
        )
    assert log.read().collect() == [("a", 1)]
    assert spark.read.parquet(str(tmp_path)).collect() == [("a", 1, 0)]


def test_keyed_table_reads_each_version_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )
    versions = [{"a": 0, "b": 0}]
    table.seed(pairs(spark, **versions[0]))
    batches = [{"a": 1}, {"a": None, "c": 2}, {}, {"a": 4, "z": None}, {"b": None}]
    for batch_id, changes in enumerate(batches):
        table.upsert(pairs(spark, **changes), batch_id)
        versions.append(
            {k: v for k, v in (versions[-1] | changes).items() if v is not None}
        )
    table.seed(pairs(spark, ignored=1))
    assert table.snapshots.batches() == [-1, 2]
    for batch_id, version in enumerate(versions):
        assert sorted(table.read(before=batch_id).collect()) == sorted(version.items())


def test_small_upsert_does_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=1
    )
    table.seed(spark.range(20_000).selectExpr("md5(string(id)) AS key", "id AS value"))
    table.upsert(pairs(spark, a=1), 0)
    assert table.snapshots.batches() == [-1]
    assert table.rows_for(pairs(spark, a=0, b=0)).collect() == [("a", 1)]


def test_small_batch_reads_only_matching_buckets(
    spark, tmp_path, configure, monkeypatch
):
    configure({BUCKET_BYTES_SETTING: "12000"})
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.seed(spark.range(20_000).selectExpr("concat('k', id) AS key", "id AS value"))
    assert len(list(tmp_path.glob("snapshots/batch=*/bucket=*"))) > 20
    with monkeypatch.context() as patch:
        patch.setattr(
            BatchLog, "batches", lambda self: pytest.fail("past batches were listed")
        )
        for batch_id in range(2):
            batch_df = pairs(spark, k7=1, k8=1)
            input_files = table.rows_for(batch_df, before=batch_id).inputFiles()
            assert len(input_files) <= 2 * (batch_id + 1)
            table.merge(batch_df, batch_id, [F.sum("value").alias("value")])
            assert table.changes.read_batch(batch_id).count() == 2
    reader = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert sorted(reader.rows_for(pairs(spark, k7=0, k9=0)).collect()) == [
        ("k7", 9),
        ("k9", 9),
    ]
    assert reader.read().count() == 20_000


def test_scoped_scratch_folders_are_deleted_on_exit(spark):
    with short_lived_scratch():
        scoped_path = HadoopPath(spark, scratch_folder(spark, "test"))
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert HadoopPath(spark, scratch_folder(spark, "test")).exists()


def test_lookup_pushes_down_time_filter(spark, tmp_path, capsys):
    schema = layout(time=TIMESTAMP, value=LONG)
    table = KeyedTable(
        spark, str(tmp_path), schema, ["time"], time="time", snapshot_every=2
    )
    for batch_id, time_of_day in enumerate(["01:00", "02:00", "02:00"]):
        batch_df = make_df(spark, "time timestamp, value long", [(at(time_of_day), 1)])
        table.merge(batch_df, batch_id, [F.sum("value").alias("value")])
    result_df = table.rows_for(batch_df)
    result_df.explain("formatted")
    assert "GreaterThanOrEqual(time," in capsys.readouterr().out
    metadata = pq.read_metadata(next(tmp_path.glob("snapshots/batch=*/*/*.parquet")))
    assert metadata.row_group(0).column(0).statistics.has_min_max
    assert collect_rows(result_df) == [{"time": at("02:00"), "value": 2}]


def test_archive_reload_overwrites_only_affected_date_partitions(spark, tmp_path):
    archive = LoginArchive(spark, str(tmp_path))
    logins = [
        login("a", at("23:59:59.999")),
        login("b", at("00:00", 2), device=None, ip=None),
    ]
    archive.load(make_df(spark, "login_events", logins))
    assert [row.missing_fields for row in archive.quarantine().collect()] == [
        "device,ip"
    ]

    archive.load(
        make_df(spark, "login_events", [login("b", at("00:00", 2), device="")])
    )
    assert archive.quarantine().isEmpty()
    assert sorted(archive.logins().select("event_date", "user_id").collect()) == [
        (date(2024, 1, 1), "a"),
        (date(2024, 1, 2), "b"),
    ]
    assert len(list(tmp_path.glob("event_date=2024-01-01/version=*"))) == 1
    manifest = json.loads(max(tmp_path.glob("_manifests/*.json")).read_text())
    assert (
        sum(spark.read.parquet(str(tmp_path / folder)).count() for folder in manifest)
        == 2
    )


def test_snapshot_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = SnapshotTable(str(tmp_path))
    with pytest.raises(NotReadyError):
        table.load(spark, KEY_VALUE_SCHEMA)
    table.replace(pairs(spark, a=1, b=2))
    table.replace(table.load(spark, KEY_VALUE_SCHEMA).filter("value > 1"))
    assert table.load(spark, KEY_VALUE_SCHEMA).collect() == [("b", 2)]


@pytest.fixture
def database_writer(monkeypatch) -> MagicMock:
    """Mock the JDBC writer. Other formats still use the real writer."""
    writer = MagicMock()
    real_format = DataFrameWriter.format
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda self, name: writer if name == "jdbc" else real_format(self, name),
    )
    return writer


def test_jdbc_table_is_unchanged_when_source_query_fails(spark, database_writer):
    table = JdbcTable("jdbc:example://host/db", "users", split_by="value")
    with pytest.raises(PySparkException):
        table.replace(spark.range(3).filter(assert_true(col("id") < 2).isNull()))
    assert not database_writer.mock_calls


def test_jdbc_table_truncates_on_write_and_partitions_reads(spark, database_writer):
    table = JdbcTable(
        "jdbc:example://host/db", "users", split_by="value", connections=4
    )
    mock_spark = MagicMock()
    table.replace(pairs(spark, a=1))
    write_options = database_writer.options.call_args.kwargs
    assert (
        write_options.items()
        >= {"dbtable": "users", "truncate": "true", "numPartitions": "4"}.items()
    )

    mock_options = mock_spark.read.format.return_value.options
    mock_options.return_value.load.return_value.agg.return_value.first.return_value = (
        3,
        9,
    )
    table.load(mock_spark, KEY_VALUE_SCHEMA)
    partition_options = {
        "partitionColumn": "value",
        "lowerBound": "3",
        "upperBound": "9",
    }
    assert mock_options.call_args.kwargs.items() >= partition_options.items()


def test_kafka_records_round_trip_through_messages(spark):
    columns = "key binary, value binary, topic string, partition int, offset long"
    records_df = make_df(
        spark, f"{columns}, timestamp timestamp", [(b"k", b"\xff", "t", 1, 2, None)]
    )
    messages_df = kafka.from_kafka_records(records_df)
    assert messages_df.schema == TOPIC_MESSAGES_SCHEMA
    assert kafka.to_kafka_records(messages_df).collect() == [("t", "k", b"\xff")]
    assert kafka.build_source_options("kafka://a:9092,b:9092/logins,users") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "logins,users",
        "startingOffsets": "earliest",
    }


def test_json_tables_are_read_with_declared_schema(spark, tmp_path):
    row = {"login_id": "7", "reviewed_at": "2024-01-01T10:00:00Z", "unknown": 1}
    (tmp_path / "login_reviews.json").write_text(json.dumps(row))
    assert collect_rows(Tables(spark, str(tmp_path), "json").read("login_reviews")) == [
        {"login_id": "7", "reviewed_at": at("10:00"), "is_fraud": None}
    ]


def test_scratch_folder_raises_on_cluster_without_shared_storage():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "work")
