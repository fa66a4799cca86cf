"""Machine learning job entry points, each run over a directory of tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latchwork.learning.anomalies import compute_anomaly_scores
from latchwork.learning.fraud_model import train_and_score
from latchwork.learning.live_scoring import start_live_scoring
from latchwork.learning.segments import segment_users
from latchwork.plans.scratch import scratch_folder
from latchwork.sources.tables import Tables
from latchwork.streaming.job import StreamJob


def login_fraud_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the reviews before the test split, and score every login for fraud."""
    catalog = Tables(spark, sf_dir)
    logins = catalog.read("login_events")
    reviews = catalog.read("login_reviews")
    return train_and_score(logins, reviews, scratch_folder(spark, "fraud-model"))


def user_behavior_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's login behaviour metrics and one of eight k-means segments."""
    return segment_users(Tables(spark, sf_dir).read("login_events"))


def login_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each login by how anomalous its device, network and hour are for its user."""
    catalog = Tables(spark, sf_dir)
    return compute_anomaly_scores(
        catalog.read("login_events"), catalog.read("user_events")
    )
