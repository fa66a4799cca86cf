"""Brute-force reference results shared by multiple tests."""

from pyspark.sql import DataFrame

from tests.support.avro import decode_messages
from tests.support.compare import collect_rows, run_sql

_ATTACK_BREADTH_SQL = """
    SELECT start, count(*) AS failed_count, count(DISTINCT user_id) AS users,
        count(DISTINCT ip) AS addresses
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest(range(0, 30, 5)))
            AS start
        FROM login_events
        WHERE login_status = 'FAILED'
    )
    GROUP BY start
"""


def assert_attack_breadth(result_df: DataFrame, folder: str) -> None:
    """Assert that windows and failure counts match exactly, and estimates within max(3, 10%)."""
    expected = {
        row["start"]: row for row in run_sql(folder, _ATTACK_BREADTH_SQL).to_pylist()
    }
    rows = collect_rows(result_df)
    assert sorted(row["window_start"] for row in rows) == sorted(expected)
    for row in rows:
        expected_row = expected[row["window_start"]]
        assert row["failed_count"] == expected_row["failed_count"]
        for name in ("users", "addresses"):
            assert abs(row[name] - expected_row[name]) <= max(
                3, 0.1 * expected_row[name]
            )


def expected_raw_activity(folder: str) -> list[dict]:
    """Return the expected high-risk pairs of login and user events from the encoded topics."""
    risk_by_country = {}
    risk_changes = decode_messages(folder, "country-risk-events")
    risk_changes.sort(
        key=lambda d: (d.message["topic_offset"], d.message["topic_partition"])
    )
    for message, _, error, record in risk_changes:
        if error in (None, "null_payload"):
            risk_by_country[message["record_key"]] = record and record["risk_level"]
    logins = [
        (message, record)
        for message, _, _, record in decode_messages(folder, "login-events")
        if record
        and record["login_status"] == "FAILED"
        and record["device"] != "CORPORATE_DEVICE"
    ]
    users = [
        (message, record)
        for message, _, _, record in decode_messages(folder, "user-events")
        if record and isinstance(record["salary"], float) and record["salary"] > 100_000
        if risk_by_country.get(record["country"]) == "HIGH"
    ]
    return [
        {
            "login_partition": login_msg["topic_partition"],
            "login_offset": login_msg["topic_offset"],
            "user_partition": user_msg["topic_partition"],
            "user_offset": user_msg["topic_offset"],
            "event_time": max(login_msg["event_time"], user_msg["event_time"]),
            **{
                name: login.get(name)
                for name in ("user_id", "login_id", "login_status", "device")
            },
            "country": user["country"],
            "salary": user["salary"],
            "risk_level": "HIGH",
        }
        for login_msg, login in logins
        for user_msg, user in users
        if login["user_id"] == user["user_id"]
        and abs(login_msg["event_time"] - user_msg["event_time"]).total_seconds()
        <= 3_600
    ]
