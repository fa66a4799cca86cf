"""Check the graph jobs against reference implementations of standard algorithms."""

from collections import Counter, defaultdict

import pytest

from latchwork.fraud import networks, queries
from latchwork.operators import graph
from tests.support.compare import assert_same_rows, collect_rows, table_rows
from tests.support.tables import at, make_df, login


@pytest.fixture
def logins(request, folder, awkward):
    """Return logins with a non-null user ID, forcing large-table plans for the edge-case data."""
    if folder == awkward:
        request.getfixturevalue("as_if_large")
    return [
        row for row in table_rows(folder, "login_events") if row["user_id"] is not None
    ]


def filter_burst_failures(logins: list[dict]) -> list[dict]:
    failures = [row for row in logins if row["login_status"] == "FAILED"]
    windows = [
        (row["user_id"], row["event_time"].timestamp() // 600) for row in failures
    ]
    counts = Counter(windows)
    return [
        row for row, window in zip(failures, windows, strict=True) if counts[window] > 5
    ]


def neighbours(logins: list[dict]) -> dict[tuple, set]:
    adjacency = defaultdict(set)
    for row in logins:
        if row["ip"] is not None:
            adjacency["user", row["user_id"]].add(("ip", row["ip"]))
            adjacency["ip", row["ip"]].add(("user", row["user_id"]))
    return adjacency


def compute_shortest_distances(
    adjacency: dict[tuple, set], start: tuple
) -> dict[tuple, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_fraud_rings_match_connected_components(spark, folder, logins):
    adjacency = neighbours(filter_burst_failures(logins))
    expected = []
    for user_id in (node_id for node_type, node_id in adjacency if node_type == "user"):
        component = compute_shortest_distances(adjacency, ("user", user_id))
        users = [node_id for node_type, node_id in component if node_type == "user"]
        sizes = {"ring_users": len(users), "ring_ips": len(component) - len(users)}
        expected.append({"user_id": user_id, "ring_id": min(users), **sizes})
    assert_same_rows(queries.fraud_rings(spark, folder), expected)


def test_alert_distance_matches_shortest_path_to_alerted_user(spark, folder, logins):
    successes = [row for row in logins if row["login_status"] == "SUCCESS"]
    adjacency = neighbours(
        [r for r in successes if r["device"] not in (None, "CORPORATE_DEVICE")]
    )
    paths_by_user = defaultdict(list)
    for origin in {row["user_id"] for row in filter_burst_failures(logins)}:
        for (node_type, node_id), distance in compute_shortest_distances(
            adjacency, ("user", origin)
        ).items():
            if node_type == "user":
                paths_by_user[node_id].append((distance // 2, origin))
    expected = [
        {"user_id": user_id, "hops": min(paths)[0], "nearest_alerted": min(paths)[1]}
        for user_id, paths in paths_by_user.items()
    ]
    assert_same_rows(queries.alert_distance(spark, folder), expected)


def test_suspicion_rank_matches_ten_iterations_of_personalized_pagerank(
    spark, folder, logins
):
    adjacency = neighbours(logins)
    fraud_ids = {
        row["login_id"]
        for row in table_rows(folder, "login_reviews")
        if row["is_fraud"]
    }
    seeds = {
        ("user", r["user_id"]) for r in logins if r["login_id"] in fraud_ids
    } & adjacency.keys()
    scores = teleport = {node: (node in seeds) / len(seeds) for node in adjacency}
    for _ in range(10):
        scores = {
            node: 0.15 * teleport[node]
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in adjacent)
            for node, adjacent in adjacency.items()
        }
    expected = [
        {"node_type": n[0], "node_id": n[1], "score": score}
        for n, score in scores.items()
    ]
    assert_same_rows(queries.suspicion_rank(spark, folder), expected)


def test_suspicion_rank_is_zero_without_confirmed_fraud(spark):
    logins_df = make_df(spark, "login_events", [login("a", at("00:00"))])
    scores_df = networks.compute_suspicion_ranks(
        logins_df, make_df(spark, "login_reviews", [])
    )
    assert [row["score"] for row in collect_rows(scores_df)] == [0.0, 0.0]


def test_connected_components_converges_quickly_on_long_chains(spark, monkeypatch):
    writes = []
    materialize = graph.materialize

    def materialize_spy(df, label):
        writes.append(label)
        return materialize(df, label)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    edges_df = (
        spark.range(2_000)
        .filter("id <> 999")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    sizes_df = graph.connected_components(edges_df).groupBy("component").count()
    assert sorted(row["count"] for row in sizes_df.collect()) == [1_000, 1_001]
    assert writes.count("edges") <= 25


def test_shared_hub_distances_traverses_chain_and_breaks_ties_by_smallest_origin(spark):
    edges = [(f"n{n + step}", f"h{n}") for n in range(6) for step in (0, 1)] + [
        ("apart", "h9")
    ]
    origins_df = make_df(spark, "node string", [("n6",), ("n0",), ("unlinked",)])
    distances_df = graph.shared_hub_distances(
        make_df(spark, "node string, hub string", edges), origins_df
    )
    assert sorted(map(tuple, distances_df.collect())) == [
        ("n0", "n0", 0),
        ("n1", "n0", 1),
        ("n2", "n0", 2),
        ("n3", "n0", 3),
        ("n4", "n6", 2),
        ("n5", "n6", 1),
        ("n6", "n6", 0),
        ("unlinked", "unlinked", 0),
    ]
