"""Graph analysis of accounts linked by shared IP addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, substr, when

from latchwork.fraud import bursts
from latchwork.functions.logins import is_successful_login
from latchwork.functions.time import window_start
from latchwork.functions.values import all_not_null
from latchwork.operators.graph import (
    connected_components,
    personalized_pagerank,
    shared_hub_distances,
)
from latchwork.operators.joins import lookup
from latchwork.plans.hot_keys import HotKeys
from latchwork.plans.scratch import materialize
from latchwork.rules import CORPORATE_DEVICE, DEFAULT_BURST_RULE, BurstRule

# Node ids have a one-letter type prefix so that user ids never collide with IP addresses.
_USER, _ADDRESS = "u", "a"


def find_fraud_rings(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Group alerted users into fraud rings, linked by the IPs of the failed logins in their bursts.

    Each ring is a connected component, identified by its smallest user id.
    """
    window_start_time = window_start("event_time", rule.window)
    burst_failures = lookup(
        bursts.failures(logins).withColumn("window_start", window_start_time),
        bursts.get_alerted_windows(logins, rule),
        ["user_id", "window_start"],
        "left_semi",
        spread_by="seq",
    )
    components = connected_components(
        materialize(_build_edges(burst_failures), "links")
    )
    user_id = when(_is_user_node(), _strip_node_prefix()).alias("user_id")
    members = materialize(components.select("component", user_id), "members")
    ring_stats = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("user_id").alias("ring_users"),
        count_if(col("user_id").isNull()).alias("ring_ips"),
    )
    users = members.filter(col("user_id").isNotNull())
    hot_keys = HotKeys(users, ["component"])
    return hot_keys.join(users, ring_stats, "inner", spread_by="user_id").drop(
        "component"
    )


def compute_alert_distances(
    logins: DataFrame, rule: BurstRule = DEFAULT_BURST_RULE
) -> DataFrame:
    """Compute the number of shared-IP hops from each user to the nearest alerted user.

    Only successful logins from non-corporate devices link users, since colleagues share office IPs.
    """
    is_eligible = (
        is_successful_login()
        & (col("device") != CORPORATE_DEVICE)
        & all_not_null(["user_id", "ip"])
    )
    edges = (
        logins.filter(is_eligible)
        .select("user_id", "ip")
        .distinct()
        .toDF("node", "hub")
    )
    alerted_users = (
        bursts.alerts(logins, rule).select("user_id").distinct().toDF("node")
    )
    distances = shared_hub_distances(edges, alerted_users).select(
        "node", "hops", "origin"
    )
    return distances.toDF("user_id", "hops", "nearest_alerted")


def compute_suspicion_ranks(logins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Score users and IPs with personalized PageRank, seeded from users with confirmed fraud."""
    fraud_logins = logins.join(reviews.filter("is_fraud"), "login_id", "left_semi")
    seed_nodes = fraud_logins.select(_make_node_id(_USER, "user_id").alias("node"))
    return personalized_pagerank(_build_edges(logins), seed_nodes).select(
        when(_is_user_node(), "user").otherwise("ip").alias("node_type"),
        _strip_node_prefix().alias("node_id"),
        "score",
    )


def _build_edges(logins: DataFrame) -> DataFrame:
    pairs = (
        logins.filter(all_not_null(["user_id", "ip"]))
        .select("user_id", "ip")
        .distinct()
    )
    return pairs.select(
        _make_node_id(_USER, "user_id"), _make_node_id(_ADDRESS, "ip")
    ).toDF("node", "neighbour")


def _make_node_id(prefix: str, col_name: str) -> Column:
    return concat(lit(prefix), col_name)


def _is_user_node() -> Column:
    return col("node").startswith(_USER)


def _strip_node_prefix() -> Column:
    return substr("node", lit(2))
