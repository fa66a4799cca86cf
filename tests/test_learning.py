"""Tests for the ML models: holdout accuracy, data leakage and reproducibility."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from latchwork.learning import features, queries
from latchwork.learning.anomalies import compute_anomaly_scores
from latchwork.learning.fraud_model import (
    LOGIN_COLUMNS,
    TEST_SPLIT_START,
    train_and_score,
)
from latchwork.learning.live_scoring import start_live_scoring
from latchwork.learning.segments import segment_users
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob
from tests.support.awkward import awkward_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    table_rows,
)
from tests.support.tables import at, make_df, login, write_tables


def auc(scored_rows: list[dict], data_dir: str) -> float:
    """Compute ROC AUC by comparing the scores of every fraudulent and legitimate login pair."""
    labels = {
        row["login_id"]: row["is_fraud"]
        for row in table_rows(data_dir, "login_reviews")
    }
    fraud_scores, legit_scores = (
        np.array(
            [
                row["score"]
                for row in scored_rows
                if labels.get(row["login_id"]) is label
            ]
        )
        for label in (True, False)
    )
    return (np.sign(fraud_scores[:, None] - legit_scores).mean() + 1) / 2


def add_count_features(logins):
    return features.with_entity_counts(logins, features.compute_entity_counts(logins))


@pytest.fixture(scope="module")
def scores(spark, sample):
    return collect_rows(queries.login_fraud_model(spark, sample))


def test_fraud_model_meets_auc_threshold_on_test_split(sample, scores):
    login_ids = {row["login_id"] for row in table_rows(sample, "login_events")} - {None}
    assert sorted(row["login_id"] for row in scores) == sorted(login_ids)
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert auc([row for row in scores if row["split"] == "test"], sample) >= 0.85


def test_holdout_labels_affect_reported_auc_but_not_scores(
    spark, sample, scores, tmp_path
):
    tables = Tables(spark, sample)
    flipped_label = col("is_fraud") == (col("reviewed_at") < TEST_SPLIT_START)
    reviews = tables.read("login_reviews").withColumn("is_fraud", flipped_label)
    rescored = train_and_score(
        tables.read("login_events").repartition(3), reviews, str(tmp_path)
    )
    assert {r.login_id: r.score for r in rescored.collect()} == {
        row["login_id"]: row["score"] for row in scores
    }
    reported_auc = json.loads((tmp_path / "quality.json").read_text())["auc"]
    test_rows = [row for row in scores if row["split"] == "test"]
    assert reported_auc == pytest.approx(1 - auc(test_rows, sample), abs=1e-12)


def test_scores_default_to_one_half_without_labels(spark, awkward, tmp_path):
    logins = Tables(spark, awkward).read("login_events")
    scored = train_and_score(logins, make_df(spark, "login_reviews", []), str(tmp_path))
    assert scored.select("split", "score").distinct().collect() == [("unlabeled", 0.5)]


@pytest.mark.usefixtures("as_if_large")
def test_features_do_not_leak_future_logins(spark, awkward):
    logins = Tables(spark, awkward).read("login_events")
    is_early = col("event_time") <= awkward_tables()["login_events"][0]["event_time"]
    assert 0 < logins.filter(is_early).count() < logins.count()
    assert_same_rows(
        add_count_features(logins).filter(is_early),
        collect_rows(add_count_features(logins.filter(is_early))),
    )


@pytest.mark.usefixtures("few_partitions")
def test_streaming_features_match_batch_features_for_in_order_logins(spark, tmp_path):
    rows = awkward_tables()["login_events"]
    cutoff = min(row["event_time"] for row in rows) + timedelta(minutes=12)
    tables = Tables(spark, write_tables(tmp_path / "tables", login_reviews=[]))
    for is_early in (True, False):
        batch_rows = [row for row in rows if (row["event_time"] < cutoff) == is_early]
        write_tables(tmp_path / "tables", login_events=batch_rows)
        with StreamJob(spark, tmp_path / "output", tmp_path / "progress") as job:
            streams = map(tables.stream, ("login_events", "login_reviews"))
            scorer = start_live_scoring(job, *streams)
    expected = add_count_features(tables.read("login_events").select(*LOGIN_COLUMNS))
    assert_same_rows(
        scorer.scores.read().select(expected.columns), collect_rows(expected)
    )


@pytest.mark.usefixtures("few_partitions", "as_if_large")
def test_labels_join_to_logins_once_in_any_order_without_join_state(spark, tmp_path):
    def make_review(login_id: str, is_fraud: bool | None = True) -> dict:
        return {"login_id": login_id, "reviewed_at": at("12:00"), "is_fraud": is_fraud}

    ids = ["together", "later", "undecided", None, "earlier", "later"]
    logins = [
        login("a", at(f"09:0{n}")) | {"login_id": login_id}
        for n, login_id in enumerate(ids)
    ]
    batches = [
        (
            logins[:4],
            [
                make_review("together"),
                make_review("earlier"),
                make_review("undecided", None),
            ],
        ),
        (logins[4:], [make_review("later"), make_review("unknown")]),
    ]
    for new_logins, reviews in batches:
        data_dir = write_tables(
            tmp_path / "tables", login_events=new_logins, login_reviews=reviews
        )
        with StreamJob(spark, tmp_path / "output", tmp_path / "progress") as job:
            streams = map(
                Tables(spark, data_dir).stream, ("login_events", "login_reviews")
            )
            start_live_scoring(job, *streams)
    examples = spark.read.parquet(f"{job.output}/examples").select("batch", "seq")
    expected = [(0, 0), (1, 1), (1, 4), (1, 5)]
    assert sorted(examples.collect()) == [
        (batch, logins[n]["seq"]) for batch, n in expected
    ]
    assert job.stages["training"].lastProgress.stateOperators == []


def test_segments_are_compact_converged_and_deterministic(spark, sample, configure):
    result = queries.user_behavior_clusters(spark, sample)
    sql = """
        SELECT user_id, count(*) AS logins, count(DISTINCT ip) AS addresses,
            count(*) FILTER (login_status = 'FAILED') / count(*) AS failed_share,
            count(*) FILTER (device = 'CORPORATE_DEVICE') / count(*) AS corporate_share
        FROM login_events WHERE user_id IS NOT NULL GROUP BY user_id
    """
    assert_matches_sql(result.drop("segment"), sample, sql)

    users = collect_rows(result)
    points = np.array([list(row.values())[1:5] for row in users])
    points[:, :2] = np.log1p(points[:, :2])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["segment"] for row in users])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * (points**2).sum()

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(queries.user_behavior_clusters(spark, sample), users)


@pytest.mark.parametrize("users", [0, 1, 3])
def test_identical_users_share_one_segment(spark, users):
    logins = make_df(
        spark, "login_events", [login(f"u{n}", at("00:00")) for n in range(users)]
    )
    assert [row.segment for row in segment_users(logins).collect()] == [0] * users


def test_unsupervised_anomaly_scores_meet_auc_threshold(spark, sample):
    scored = collect_rows(queries.login_anomaly_scores(spark, sample))
    assert len(scored) == sum(
        r["user_id"] is not None for r in table_rows(sample, "login_events")
    )
    assert auc(scored, sample) >= 0.8


def test_each_anomaly_raises_only_its_own_surprise_score(spark):
    baseline = [
        login("a", at("09:00", day), "SUCCESS", ip=f"10.0.0.{day}")
        for day in range(1, 21)
    ]
    anomalies = {
        "device": login("a", at("09:00"), "SUCCESS", device=None),
        "network": login("a", at("09:00"), ip="2001:db8::1"),
        "hours": login("a", at("03:00"), "SUCCESS"),
    }
    logins = make_df(spark, "login_events", [*baseline, *anomalies.values()])
    scored = {
        r["seq"]: r
        for r in collect_rows(
            compute_anomaly_scores(logins, make_df(spark, "user_events", []))
        )
    }
    assert all(0 <= scored[row["seq"]]["score"] < 1 for row in baseline)
    for feature, row in anomalies.items():
        assert [
            name for name in anomalies if scored[row["seq"]][f"{name}_surprise"] > 5
        ] == [feature]
