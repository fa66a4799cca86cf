"""Tests for streaming behavior: late data, state, changing lookup tables and long-running jobs."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from latchwork.enrichment import live as enrichment
from latchwork.enrichment.raw_topics import start_raw_enrichment
from latchwork.enrichment.risk_as_of import start_risk_as_of
from latchwork.errors import NotReadyError
from latchwork.fraud import live as fraud
from latchwork.fraud.new_devices import start_new_device_alerts
from latchwork.fraud.raw_detector import start_raw_detector
from latchwork.logins.daily_totals import DailyTotals, start_daily_totals
from latchwork.logins.feeds import start_failure_feed, start_unique_feed
from latchwork.logins.sessions import start_sessions
from latchwork.plans.hot_keys import SLICE_ROWS_SETTING
from latchwork.sources.tables import Tables
from latchwork.streaming.job import STATE_SETTINGS, StreamJob
from latchwork.users.service import start_user_table
from tests.support.avro import encode_payload
from tests.support.compare import collect_rows, table_rows
from tests.support.tables import at, make_df, logged, login, profile, risk, write_tables

pytestmark = pytest.mark.usefixtures("few_partitions")


class StreamingJobHarness:
    """Manage the append-only source tables and the output and checkpoint paths of one job."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path
        self.tables = Tables(spark, str(path / "tables"))
        self.add(
            login_events=[],
            user_events=[],
            department_events=[],
            country_risk_events=[],
        )

    def add(self, **rows):
        write_tables(self.path / "tables", **rows)

    def logins(self):
        return self.tables.stream("login_events")

    def job(self, every=None):
        return StreamJob(
            self.spark, self.path / "output", self.path / "progress", every
        )

    def feed(self, job, **rows):
        self.add(**rows)
        job.catch_up()


@pytest.fixture
def site(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.fixture
def running(site):
    job = site.job(every=timedelta(0))
    yield job
    job.stop()


def test_alert_is_emitted_before_window_closes_and_then_updated(site, running):
    alerts = fraud.start_alerts(running, site.logins())
    for num_logins, expected in ((5, []), (1, [6]), (2, [8])):
        site.feed(
            running, login_events=[login("a", at("00:01")) for _ in range(num_logins)]
        )
        assert [row.failed_count for row in alerts.read().collect()] == expected


def test_late_rows_are_dropped_and_logged_with_zero_grace_period(spark, site, running):
    counts = fraud.start_counts(running, site.logins(), lateness=timedelta(0))
    for time, num_logins in (("00:01", 1), ("00:25", 1), ("00:26", 1), ("00:02", 7)):
        site.feed(
            running, login_events=[login("a", at(time)) for _ in range(num_logins)]
        )
    state_rows = collect_rows(fraud.open_windows(spark, running.progress))
    running.stop()
    stored = {
        row["window_start"]: row["failed_count"] for row in collect_rows(counts.read())
    }
    assert stored == {at("00:00"): 1, at("00:20"): 2}
    assert [(row["window_start"], row["failed_count"]) for row in state_rows] == [
        (at("00:20"), 2)
    ]
    late_df = fraud.get_late_failure_log(running).read()
    dropped = collect_rows(late_df.select("user_id", "event_time", "watermark"))
    assert (
        dropped
        == [{"user_id": "a", "event_time": at("00:02"), "watermark": at("00:26")}] * 7
    )
    with pytest.raises(ValueError, match="limited and unlimited"):
        fraud.start_counts(site.job(), site.logins())


def test_counted_and_late_failures_sum_to_total_on_sample_data(spark, site, sample):
    logins = sorted(table_rows(sample, "login_events"), key=lambda row: row["seq"])
    for batch in (logins[: len(logins) // 2], logins[len(logins) // 2 :]):
        site.add(login_events=batch)
        with site.job() as job:
            counts = fraud.start_counts(job, site.logins(), lateness=timedelta(0))
    failures = sum(
        row["login_status"] == "FAILED" and row["user_id"] is not None for row in logins
    )
    counted = sum(row.failed_count for row in counts.read().collect())
    assert 0 < fraud.get_late_failure_log(job).read().count() == failures - counted


def test_no_rows_are_dropped_without_lateness_limit(site, running):
    counts = fraud.start_counts(running, site.logins())
    for day in (20, 21, 22, 1):
        site.feed(running, login_events=[login("a", at("00:00", day))])
    assert counts.read().count() == 4


@pytest.mark.parametrize(
    "start", [fraud.start_alert_steps, start_new_device_alerts, start_unique_feed]
)
def test_order_dependent_job_fails_on_out_of_order_seq_within_key(site, running, start):
    def make_attempts(user: str, device: str) -> list[dict]:
        fields = {"device": device, "login_id": user}
        return [
            login(user, at("00:00"), status, **fields)
            for status in ("FAILED", "SUCCESS")
        ]

    other = make_attempts("b", "TABLET")
    earlier = make_attempts("a", "PHONE")
    later = make_attempts("a", "TABLET")
    start(running, site.logins())
    site.feed(running, login_events=later)
    site.feed(running, login_events=other)
    with pytest.raises(
        StreamingQueryException, match="after a higher seq of the same key"
    ):
        site.feed(running, login_events=earlier)


def test_commands_are_never_applied_out_of_order(spark, site, running):
    other, create, delete = (
        logged(at("00:00"), op=op, **profile(user))
        for user, op in (("b", "CREATE"), ("a", "CREATE"), ("a", "DELETE"))
    )
    site.add(user_commands=[delete])
    commands = site.tables.stream("user_commands")
    store = start_user_table(running, make_df(spark, "user_accounts", []), commands)
    running.catch_up()
    site.feed(running, user_commands=[other])
    with pytest.raises(
        StreamingQueryException, match=f"seq {create['seq']} arrived after"
    ):
        site.feed(running, user_commands=[create])
    assert [row.user_id for row in store.table.read().collect()] == ["b"]


def test_counts_are_not_ready_before_the_first_batch(spark, site):
    job = site.job()
    users = make_df(spark, "user_id string", [("a",)])
    with pytest.raises(NotReadyError):
        fraud.failure_totals(fraud.get_count_table(spark, job.output), users)
    with pytest.raises(NotReadyError):
        fraud.open_windows(spark, job.progress)


def test_totals_cover_all_windows_unless_retention_is_set(spark, site):
    site.add(
        login_events=[login("a", at(time)) for time in ["00:09:59.999", "00:10"] * 3]
    )
    with site.job() as job:
        counts = fraud.start_counts(job, site.logins())
    users = make_df(spark, "user_id string", [("a",), ("A",)])
    assert sorted(fraud.failure_totals(counts, users).collect()) == [
        ("A", 0, 0),
        ("a", 6, 3),
    ]
    recent = fraud.failure_totals(counts, users, retention=timedelta(minutes=10))
    assert sorted(recent.collect()) == [("A", 0, 0), ("a", 3, 3)]


def test_raw_detector_evaluates_lateness_per_partition(site):
    def make_messages(partition, *times):
        metadata = {
            "topic": "login-events",
            "topic_partition": partition,
            "record_key": "a",
        }
        rows = (logged(at(time), payload=b"\xffFAILED", **metadata) for time in times)
        return [row | {"topic_offset": row["seq"]} for row in rows]

    first_batch = make_messages(0, *["00:01"] * 5, "00:10")
    for batch in (
        first_batch,
        first_batch + make_messages(0, "00:02") + make_messages(1, "00:03"),
    ):
        site.add(topic_messages=batch)
        with site.job() as job:
            detector = start_raw_detector(job, site.tables.stream("topic_messages"))
    assert sorted(row.failed_count for row in detector.counts.read().collect()) == [
        1,
        6,
    ]

    sent = []
    with site.job() as job:
        job.each_batch(
            "send", detector.alert_messages(), lambda df, _: sent.extend(df.collect())
        )
    assert sent == [("fraud-alerts", "a", b"FRAUD_ALERT - Failed Attempts: 6")]


def test_running_enrichment_picks_up_lookup_changes_and_evicts_old_state(
    spark, site, running
):
    site.add(country_risk_events=[risk("RU", "LOW", at("00:00"))])
    site.add(user_events=[logged(at("01:00"), **profile("a"))])
    site.add(login_events=[login("a", at("01:10"), login_id="before the change")])
    streams = enrichment.start_enrichment(
        running, site.tables, lateness=timedelta(hours=1)
    )
    running.catch_up()
    site.add(country_risk_events=[risk("RU", "HIGH", at("01:15"))])
    site.feed(
        running, login_events=[login("a", at("01:20"), login_id="after the change")]
    )
    site.feed(running, user_events=[logged(at("09:00"), **profile("b"))])
    site.feed(running, login_events=[login("c", at("09:00"))])
    site.feed(running, login_events=[login("a", at("01:30"), login_id="too late")])

    assert dict(streams.activity.read().select("login_id", "risk_level").collect()) == {
        "before the change": "LOW",
        "after the change": "HIGH",
    }
    assert [row.login_id for row in streams.high_risk.read().collect()] == [
        "after the change"
    ]
    for side, retained_user in (("left", "c"), ("right", "b")):
        reader = spark.read.format("statestore").option("joinSide", side)
        state = reader.load(running.checkpoint_of("user_activity_stream"))
        assert {row.value.user_id for row in state.collect()} == {retained_user}


def count_lanes_per_user(spark, checkpoint: str) -> Counter:
    state = spark.read.format("statestore").option("joinSide", "left").load(checkpoint)
    salted_keys = state.select("value.user_id", "value._lane").distinct().collect()
    return Counter(user_id for user_id, _ in salted_keys)


def test_key_that_becomes_hot_is_salted_without_losing_join_matches(
    spark, site, configure
):
    configure({SLICE_ROWS_SETTING: "8"})

    def make_logins(users: str, time: str) -> list[dict]:
        return [login(user, at(time)) for user in users]

    site.add(country_risk_events=[risk("RU", "HIGH", at("00:00"))])
    for new_logins, (user, time) in [
        (make_logins("a" * 40 + "b", "12:00"), ("b", "12:00")),
        (make_logins("b" * 40, "12:30"), ("a", "12:00")),
        (make_logins("b" * 40, "14:00") + make_logins("b", "13:00"), ("b", "13:30")),
    ]:
        site.add(
            login_events=new_logins, user_events=[logged(at(time), **profile(user))]
        )
        with site.job() as job:
            activity = enrichment.start_activity(job, site.tables)
    assert dict(activity.read().groupBy("user_id").count().collect()) == {
        "a": 40,
        "b": 42 + 81,
    }
    assert count_lanes_per_user(spark, job.checkpoint_of("user_activity_stream")) == {
        "a": 4,
        "b": 4,
    }


def message(topic: str, key: str, schema_id: int, values: list) -> dict:
    row = logged(
        at("12:00"),
        topic=topic,
        record_key=key,
        payload=encode_payload(schema_id, values),
    )
    return row | {"topic_partition": 0, "topic_offset": row["seq"]}


def test_raw_join_salts_hot_key_and_accepts_out_of_order_offsets(
    spark, site, running, sample, configure
):
    configure({SLICE_ROWS_SETTING: "8"})
    attempt = ["l1", "a", "FAILED", "TABLET", "10.0.0.1", 0]
    failures = [message("login-events", "a", 3, attempt) for _ in range(80)]
    user = message("user-events", "a", 4, list(profile("a").values()))
    rating = message("country-risk-events", "RU", 1, ["RU", "HIGH"])
    site.add(schema_versions=table_rows(sample, "schema_versions"))
    site.add(topic_messages=[user, rating, *failures[1::2]])
    enriched = start_raw_enrichment(running, site.tables)
    site.feed(running, topic_messages=failures)
    assert enriched.read().count() == 80
    assert count_lanes_per_user(spark, running.checkpoint_of("pairing")) == {"a": 4}


def test_join_state_is_preserved_when_risk_table_is_empty(spark, site, sample):
    site.add(schema_versions=table_rows(sample, "schema_versions"))
    user = message("user-events", "a", 4, list(profile("a").values()))
    rating = message("country-risk-events", "RU", 1, ["RU", "HIGH"])
    failure = message(
        "login-events", "a", 3, ["l1", "a", "FAILED", "TABLET", "10.0.0.1", 0]
    )
    for batch in ([user], [rating, failure]):
        site.add(topic_messages=batch)
        with site.job() as job:
            enriched = start_raw_enrichment(job, site.tables)
    assert [row.login_id for row in enriched.read().collect()] == ["l1"]


def make_edge_case_messages() -> list[dict]:
    """Build messages with one high-risk match, an empty user ID, bad payloads and duplicates."""
    attempts = [["l1", user, "FAILED", "TABLET", "10.0.0.1", 0] for user in ("a", "")]
    return 2 * [
        message("country-risk-events", "RU", 1, ["RU", "HIGH"]),
        message("user-events", "a", 4, list(profile("a").values())),
        *(message("login-events", None, 3, attempt) for attempt in attempts),
        message("login-events", "a", 3, ["cut short"]),
        message("login-events", "a", 3, []) | {"payload": None},
    ]


def test_each_side_of_the_raw_join_reads_only_its_own_topic(site, running, sample):
    site.add(schema_versions=table_rows(sample, "schema_versions"), topic_messages=[])
    enriched = start_raw_enrichment(running, site.tables)
    running.catch_up()
    assert enriched.read().isEmpty()
    site.feed(running, topic_messages=make_edge_case_messages())
    assert enriched.read().select("user_id", "login_id").collect() == [("a", "l1")]
    assert enriched.quarantine.read().select("error").collect() == [("bad_body",)]
    running.stop()
    assert (
        sum(batch.numInputRows for batch in running.stages["pairing"].recentProgress)
        == 3
    )


def test_raw_job_uses_latest_event_time_ignoring_future_timestamps(site, sample):
    success = ["l2", "a", "SUCCESS", "TABLET", "10.0.0.1", 0]
    site.add(
        schema_versions=table_rows(sample, "schema_versions"),
        topic_messages=make_edge_case_messages(),
    )
    for run_index, time in enumerate([at("13:00"), at("13:00").replace(year=2200)]):
        site.add(
            topic_messages=[
                message("login-events", "a", 3, success) | {"event_time": time}
            ]
        )
        with site.job() as job:
            enriched = start_raw_enrichment(job, site.tables)
        assert (
            job.recall(f"lanes/{run_index}")["measured_until"]
            == at("13:00").timestamp() * 1e6
        )
    assert enriched.read().count() == 1


def test_raw_job_resumes_from_checkpoint_without_topic_partitioning(
    site, sample, monkeypatch
):
    def stub_decide_once(job, name, decide, decide_once=StreamJob.decide_once):
        return [] if name == "candidate_folders" else decide_once(job, name, decide)

    site.add(
        schema_versions=table_rows(sample, "schema_versions"),
        topic_messages=make_edge_case_messages(),
    )
    with monkeypatch.context() as patch, site.job() as job:
        patch.setattr(StreamJob, "decide_once", stub_decide_once)
        start_raw_enrichment(job, site.tables)
    site.add(topic_messages=make_edge_case_messages())
    with site.job() as job:
        enriched = start_raw_enrichment(job, site.tables)
    assert enriched.read().count() == enriched.read().distinct().count() == 4


def test_state_is_committed_when_batch_consumes_no_rows(site):
    for user_ids, enrich in (("a", lambda df: df.limit(0)), ("ab", lambda df: df)):
        site.add(login_events=[login(user, at("00:00")) for user in user_ids])
        with site.job() as job:
            users = site.logins().select("user_id").dropDuplicates()
            stored = job.store_stream("users", users, enrich)
    assert stored.read().collect() == [("b",)]


def test_risk_changes_apply_as_of_event_time_without_rewriting_output(site, running):
    stream = start_risk_as_of(running, site.tables).rated
    for hour, level in (("01", "LOW"), ("02", "HIGH"), ("03", None)):
        site.add(country_risk_events=[risk("RU", level, at(f"{hour}:00"))])
        site.feed(running, user_events=[logged(at(f"{hour}:00"), **profile(hour))])
    rated = stream.read().select("user_id", "risk_level")
    assert sorted(rated.collect()) == [("01", "LOW"), ("02", "HIGH")]


def test_record_is_buffered_for_late_arriving_risk_change(site, running):
    site.add(country_risk_events=[risk("RU", "LOW", at("01:00"))])
    rating = start_risk_as_of(running, site.tables)
    site.feed(running, user_events=[logged(at("03:00"), **profile("a"))])
    site.feed(running, country_risk_events=[risk("RU", "HIGH", at("02:00"))])
    assert rating.rated.read().isEmpty()
    site.feed(running, user_events=[logged(at("04:00"), **profile("b"))])
    assert rating.rated.read().select("user_id", "risk_level").collect() == [
        ("a", "HIGH")
    ]
    rating.flush()
    assert rating.rated.read().count() == 2


def test_late_row_merges_two_sessions(site, running):
    sessions = start_sessions(running, site.logins())
    times = ["00:00", "01:00", "01:30:00.001"]
    site.feed(running, login_events=[login("a", at(time)) for time in times])
    assert sessions.read().count() == 3
    site.feed(running, login_events=[login("a", at("00:30"), "SUCCESS")])
    assert sorted(tuple(row.values()) for row in collect_rows(sessions.read())) == [
        ("a", at("00:00"), at("01:00"), 3, 2, 1),
        ("a", at("01:30:00.001"), at("01:30:00.001"), 1, 1, 0),
    ]


def test_daily_totals_write_only_deltas_until_day_is_compacted(spark, site, running):
    site.add(
        login_events=[login(user, at("12:00", day)) for day in (1, 2) for user in "ab"]
    )
    totals = start_daily_totals(running, site.logins())
    running.catch_up()
    site.feed(running, login_events=[login("a", at("13:00", 1))])
    late_df = totals.additions.read({"2024-01-01": [1]})
    assert (late_df.count(), totals.additions.versions_of("2024-01-02")) == (1, [0])

    for _ in range(2):
        DailyTotals(spark, running.output, merge_after=3).add(late_df, batch_id=2)
    assert totals.merged.days() == ["2024-01-01"]
    assert [row.logins for row in sorted(totals.read().collect())] == [3, 1, 1, 1]


def test_restart_without_new_input_leaves_output_and_config_unchanged(spark, site):
    site.add(login_events=[login("a", at("00:00"))])
    for _ in range(2):
        with site.job() as job:
            feed = start_failure_feed(job, site.logins())
    assert feed.batches() == [0]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
    with pytest.raises(FileExistsError, match="another job's output"):
        StreamJob(spark, job.output, site.path / "other-progress")
