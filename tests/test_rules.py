"""Boundary tests for the business rules, with hand-computed expected results."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from latchwork.enrichment import activity, profiles
from latchwork.fraud import bursts, tuning
from latchwork.logins.traffic import hopping_stats
from latchwork.operators.changelog import materialize_changelog
from latchwork.rules import BurstRule
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import at, make_df, logged, login, profile, risk


def column(df, name: str) -> list:
    return sorted(row[name] for row in collect_rows(df))


def test_alert_requires_more_than_five_failures_and_non_null_user(spark):
    failures = {"five": 5, "six": 6, "eight": 8, None: 6}
    rows = [
        login(user, at("00:01"))
        for user, count in failures.items()
        for _ in range(count)
    ]
    rows += [
        login("five", at("00:01"), status)
        for status in ("failed", "FAILED ", "MFA_FAILED")
    ]
    logins = make_df(spark, "login_events", rows)
    assert {row.user_id: row.alert for row in bursts.alerts(logins).collect()} == {
        "six": "FRAUD_ALERT - Failed Attempts: 6",
        "eight": "FRAUD_ALERT - Failed Attempts: 8",
    }
    assert column(bursts.alerts(logins, BurstRule(threshold=7)), "user_id") == ["eight"]


def test_sliding_window_detects_burst_split_by_tumbling_window_boundary(spark):
    rows = [login("a", at(time)) for time in ["00:09:59.999"] * 3 + ["00:10:00"] * 3]
    logins = make_df(spark, "login_events", rows)
    assert column(bursts.count_failures(logins), "failed_count") == [3, 3]
    assert bursts.alerts(logins).isEmpty()
    assert column(bursts.detect_sliding_bursts(logins), "missed") == [True] * 3
    assert column(
        bursts.alerts(logins, BurstRule(timedelta(hours=1))), "failed_count"
    ) == [6]


def test_login_is_assigned_to_six_hopping_windows(spark):
    stats = hopping_stats(make_df(spark, "login_events", [login("a", at("00:32"))]))
    assert column(stats, "window_start") == [
        at(f"00:{minute:02}") for minute in range(5, 35, 5)
    ]
    assert stats.select("fail_count", "success_count").distinct().collect() == [(1, 0)]


@pytest.mark.parametrize(("size", "advance"), [(30, 5), (25, 10), (7, 7), (200, 3)])
@pytest.mark.usefixtures("as_if_large")
def test_hopping_counts_match_builtin_window_on_edge_cases(spark, size, advance):
    edges = [
        at("00:00") + timedelta(minutes=n)
        for n in (0, 25, 30, 55, 60, 600, -30_000_000)
    ]
    times = [None, *edges, *(edge - timedelta(microseconds=1) for edge in edges)]
    cases = [
        ("a", "FAILED"),
        ("a", "SUCCESS"),
        ("b", "failed"),
        ("", None),
        (None, "FAILED"),
    ]
    rows = [login(user, time, status) for user, status in cases for time in times]
    logins = make_df(spark, "login_events", rows + rows[:4])
    window = F.window("event_time", f"{size} minutes", f"{advance} minutes")
    expected = (
        logins.filter("user_id IS NOT NULL")
        .groupBy(
            "user_id",
            window.start.alias("window_start"),
            window.end.alias("window_end"),
        )
        .agg(
            expr("count_if(login_status = 'FAILED') AS fail_count"),
            expr("count_if(login_status = 'SUCCESS') AS success_count"),
        )
    )
    window_args = timedelta(minutes=size), timedelta(minutes=advance)
    assert_same_rows(hopping_stats(logins, *window_args), collect_rows(expected))
    assert hopping_stats(make_df(spark, "login_events", []), *window_args).isEmpty()


def test_interval_join_has_inclusive_one_hour_bounds(spark):
    times = ["10:59:59.999", "11:00", "13:00", "13:00:00.001"]
    joined = activity.build_user_activity(
        make_df(
            spark,
            "login_events",
            [login("a", at(time), login_id=time) for time in times],
        ),
        make_df(
            spark,
            "user_events",
            [logged(at("12:00"), **profile("a", status="DELETED"))],
        ),
        make_df(spark, "country_risk_events", [risk("RU", "HIGH", at("00:00"))]),
    )
    assert column(joined, "login_id") == ["11:00", "13:00"]
    assert column(joined, "event_time") == [at("12:00"), at("13:00")]


def test_high_risk_rule_requires_all_conditions(spark):
    cases = {
        "just above": ({}, {"salary": 100_000.01}),
        "at the limit": ({}, {"salary": 100_000.0}),
        "not a number": ({}, {"salary": math.nan}),
        "low risk": ({}, {"country": "FR"}),
        "unrated": ({}, {"country": "ru"}),
        "corporate": ({"device": "CORPORATE_DEVICE"}, {}),
        "no device": ({"device": None}, {}),
        "succeeded": ({"status": "SUCCESS"}, {}),
    }
    noon = at("12:00")
    result = activity.build_high_risk_activity(
        make_df(
            spark,
            "login_events",
            [login(n, noon, **case[0]) for n, case in cases.items()],
        ),
        make_df(
            spark,
            "user_events",
            [logged(noon, **profile(n, **c[1])) for n, c in cases.items()],
        ),
        make_df(
            spark,
            "country_risk_events",
            [risk("RU", "HIGH", noon), risk("FR", "LOW", noon)],
        ),
    )
    assert column(result, "user_id") == ["just above"]


@pytest.mark.parametrize("is_large", [False, True])
def test_risk_change_is_effective_from_its_timestamp_until_deleted(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    levels = [("00:30", "LOW"), ("02:00", "MEDIUM"), ("02:00", "HIGH"), ("04:00", None)]
    changes = make_df(
        spark, "country_risk_events", [risk("BR", v, at(t)) for t, v in levels]
    )
    times = ["00:00", "01:00", "02:00", "04:00"]
    users = make_df(
        spark, "user_events", [logged(at(t), user_id=t, country="BR") for t in times]
    )
    rated = profiles.with_risk_as_of(users, changes, "left").orderBy("user_id")
    assert [row.risk_level for row in rated.collect()] == [None, "LOW", "HIGH", None]
    assert materialize_changelog(changes, "country").isEmpty()


def test_failure_is_late_once_stream_time_reaches_end_of_grace_period(spark):
    rows = [login("a", at("00:01")) for _ in range(5)]
    rows += [login("b", at("00:11")), login("a", at("00:02"))]
    result = tuning.evaluate_grace_periods(
        make_df(spark, "login_events", rows), grace_seconds=[60, 61]
    )
    assert result.collect() == [(60, 1, 0, 1), (61, 0, 1, 0)]
