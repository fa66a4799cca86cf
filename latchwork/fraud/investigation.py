"""Reports that put alerts and failed logins in context for analysts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from latchwork.enrichment.activity import high_risk_logins
from latchwork.enrichment.profiles import with_department, with_risk, with_risk_as_of
from latchwork.fraud import bursts
from latchwork.functions.logins import is_failure
from latchwork.functions.time import (
    ONE_MICROSECOND,
    shift_timestamp,
    utc_date,
    window_end,
    window_start,
)
from latchwork.operators.joins import (
    ValidityInterval,
    as_of_join,
    count_active_events,
    lookup,
)
from latchwork.rules import DEFAULT_BURST_RULE, DELETED, BurstRule

UNKNOWN = "UNKNOWN"


def enrich_alerts(
    alerts: DataFrame,
    users: DataFrame,
    department_events: DataFrame,
    risk_events: DataFrame,
) -> DataFrame:
    """Enrich each alert with the user's latest profile before the window end, department and risk."""
    profile_cols = ["name", "country", "department_id", "salary"]
    alerts_with_profile = as_of_join(
        alerts,
        users,
        "user_id",
        profile_cols,
        at=shift_timestamp("window_end", -ONE_MICROSECOND),
        row_id=lit(0),
    )
    enriched = with_risk(
        with_department(alerts_with_profile, department_events), risk_events, "left"
    )
    return enriched.select(
        "user_id",
        "window_start",
        "failed_count",
        *profile_cols,
        "department_name",
        "risk_level"
    )


def build_watch_list(
    logins: DataFrame,
    users: DataFrame,
    risk_events: DataFrame,
    rule: BurstRule = DEFAULT_BURST_RULE,
) -> DataFrame:
    """Return the users flagged by the burst rule, the high-risk rule or both."""
    burst_matches = bursts.alerts(logins, rule).select(
        "user_id", lit(True).alias("is_alert")
    )
    high_risk_matches = high_risk_logins(logins, users, risk_events).select(
        "user_id", lit(False)
    )
    counts = (
        burst_matches.union(high_risk_matches)
        .groupBy("user_id")
        .agg(
            count_if("is_alert").alias("alerts"),
            count_if(~col("is_alert")).alias("high_risk_logins"),
        )
    )
    caught_by = (
        when(col("high_risk_logins") == 0, "burst")
        .when(col("alerts") == 0, "high_risk")
        .otherwise("both")
    )
    return counts.withColumn("caught_by", caught_by)


def count_failures_as_of_request(
    requests: DataFrame, logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Count the user's failures in each request's window as of the request time.

    ``failed_count`` counts those that had occurred; ``known_count`` counts those also ingested by then.
    """
    window_end_time = window_end("event_time", rule.window)
    intervals = {
        "failed_count": ValidityInterval(col("event_time"), window_end_time),
        "known_count": ValidityInterval(
            greatest("event_time", "ingest_time"), window_end_time
        ),
    }
    return count_active_events(
        requests.withColumn("window_start", window_start("request_time", rule.window)),
        bursts.failures(logins),
        ["user_id"],
        intervals,
        at="request_time",
        row_id="request_id",
    )


def find_deleted_account_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Return the login attempts made while the account was deleted, with ``deleted_at``."""
    is_deleted = col("status") == DELETED
    ever_deleted_users = users.filter(is_deleted).select("user_id").distinct()
    attempts = lookup(
        logins, ever_deleted_users, ["user_id"], "left_semi", spread_by="seq"
    )
    login_cols = ["seq", "login_id", "user_id", "login_status", "event_time"]
    status_cols = ["status", col("event_time").alias("deleted_at")]
    attempts_with_status = as_of_join(
        attempts.select(login_cols), users, "user_id", status_cols, "inner"
    )
    return attempts_with_status.filter(is_deleted).drop("status")


def aggregate_daily_risk(
    logins: DataFrame, users: DataFrame, risk_events: DataFrame
) -> DataFrame:
    """Count daily logins, failures and users by the country and risk level as of each login."""
    attempts = logins.select(
        "seq", "event_time", "user_id", is_failure().alias("is_failure")
    )
    attempts_with_country = as_of_join(attempts, users, "user_id", ["country"])
    return (
        with_risk_as_of(attempts_with_country, risk_events, "left")
        .fillna(UNKNOWN, ["country", "risk_level"])
        .groupBy(utc_date("event_time").alias("event_date"), "country", "risk_level")
        .agg(
            count("*").alias("logins"),
            count_if("is_failure").alias("failures"),
            count_distinct("user_id").alias("users"),
        )
        .withColumn("failure_rate", col("failures") / col("logins"))
    )


def get_most_attacked_accounts(logins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` accounts by failed logins, breaking ties by ascending user id."""
    daily_counts = (
        bursts.failures(logins)
        .groupBy(utc_date("event_time").alias("event_date"), "user_id")
        .agg(count("*").alias("failed_count"), count_distinct("ip").alias("addresses"))
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("failed_count"), "user_id"
    )
    return (
        daily_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("event_date", "place", "user_id", "failed_count", "addresses")
    )
