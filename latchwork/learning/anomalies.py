"""Unsupervised anomaly scoring of logins against each user's behaviour profile.

A profile covers the devices, networks and times of day of a user's logins. The probability of a
value is its frequency among the user's *other* logins, smoothed with its frequency among users in
the same country, so that users with little history fall back to their peer group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, regexp_replace, when

from latchwork.functions.logins import has_user_id, is_successful_login
from latchwork.functions.time import utc_hour
from latchwork.operators.joins import lookup
from latchwork.plans.hot_keys import HotKeys
from latchwork.plans.scratch import materialize
from latchwork.users.records import get_latest_records

BEHAVIOUR_FEATURES = ("device", "network", "hours")

# Weight of the peer-group prior, expressed as a number of the user's own logins.
PEER_WEIGHT = 2.0
_HOURS_PER_BAND = 4


def compute_anomaly_scores(logins: DataFrame, user_events: DataFrame) -> DataFrame:
    """Score each login that has a user ID by its surprisal in bits, per feature and in total."""
    attempts = logins.filter(has_user_id()).select(
        "seq",
        "login_id",
        "user_id",
        "event_time",
        when(is_successful_login(), 1).otherwise(0).alias("own"),
        *_get_behaviour_columns(),
    )
    profiles = materialize(_build_behaviour_profiles(attempts, user_events), "habits")
    scored = attempts
    for feature in BEHAVIOUR_FEATURES:
        feature_profiles = profiles.filter(col("habit") == feature).withColumnRenamed(
            "value", feature
        )
        smoothed_count = col("uses") - col("own") + PEER_WEIGHT * col("peer_share")
        probability = smoothed_count / (col("user_total") - col("own") + PEER_WEIGHT)
        hot_keys = HotKeys(attempts, ["user_id", feature])
        scored = hot_keys.join(
            scored, feature_profiles, "inner", spread_by="seq"
        ).select(*scored.columns, log2(1 / probability).alias(f"{feature}_surprise"))
    surprisals = [col(f"{feature}_surprise") for feature in BEHAVIOUR_FEATURES]
    return scored.select(
        "seq",
        "login_id",
        "user_id",
        "event_time",
        *surprisals,
        sum(surprisals).alias("score"),
    )


def _get_behaviour_columns() -> list[Column]:
    """Return each feature as a string column. The network is the IP without its last segment."""
    values = (
        col("device"),
        regexp_replace("ip", r"[.:][^.:]*$", ""),
        floor(utc_hour("event_time") / _HOURS_PER_BAND).cast("string"),
    )
    return [
        coalesce(v, lit("")).alias(name)
        for name, v in zip(BEHAVIOUR_FEATURES, values, strict=True)
    ]


def _build_behaviour_profiles(attempts: DataFrame, user_events: DataFrame) -> DataFrame:
    """Compute the count, user total and peer frequency for each user, feature and observed value.

    Only successful logins are counted. Otherwise a sustained attack would skew the baseline and
    appear normal.
    """
    feature_values = attempts.unpivot(
        ["user_id", "own"], list(BEHAVIOUR_FEATURES), "habit", "value"
    )
    value_counts = materialize(
        feature_values.groupBy("user_id", "habit", "value").agg(
            F.sum("own").alias("uses")
        ),
        "uses",
    )
    users = materialize(
        value_counts.filter(col("habit") == BEHAVIOUR_FEATURES[0])
        .groupBy("user_id")
        .agg(F.sum("uses").alias("user_total"))
        .join(get_latest_records(user_events, "country"), "user_id", "left")
        .select("user_id", "user_total", coalesce("country", lit("")).alias("country")),
        "users",
    )
    user_counts = materialize(
        lookup(value_counts, users, ["user_id"], spread_by="value"), "located"
    )
    peer_keys = ["country", "habit", "value"]
    peer_counts = materialize(
        user_counts.groupBy(peer_keys).agg(F.sum("uses").alias("peer_uses")), "peers"
    )
    country_totals = users.groupBy("country").agg(
        F.sum("user_total").alias("peer_total")
    )
    peer_share = (col("peer_uses") + 0.5) / (col("peer_total") + 1)
    peer_stats = lookup(peer_counts, country_totals, ["country"], spread_by="value")
    peer_shares = materialize(
        peer_stats.select(*peer_keys, peer_share.alias("peer_share")), "shares"
    )
    profiles = lookup(user_counts, peer_shares, peer_keys, spread_by="user_id")
    return profiles.select(
        "user_id", "habit", "value", "uses", "user_total", "peer_share"
    )
