"""Logistic regression model for fraud probability, trained on labels from analyst reviews."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from latchwork.learning.features import (
    build_feature_columns,
    compute_entity_counts,
    with_entity_counts,
)
from latchwork.operators.changelog import earliest_by_key
from latchwork.operators.timeline import Timeline, running_sum
from latchwork.plans.scratch import cached, materialize
from latchwork.sources.files import HadoopPath

TEST_SPLIT_START = datetime(2024, 3, 8, tzinfo=UTC)
LOGIN_COLUMNS = (
    "seq",
    "event_time",
    "login_id",
    "user_id",
    "login_status",
    "device",
    "ip",
)

_REGULARIZATION = 0.01
_TOLERANCE = 1e-5
_EXAMPLES_PER_TASK = 100_000

# Round weights so that scores do not depend on the order in which tasks sum gradients.
_WEIGHT_DECIMALS = 4


@dataclass(frozen=True)
class FraudModel:
    """An intercept and one weight per feature. Scoring is a plain column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, examples: DataFrame) -> FraudModel:
        """Fit on ``features.with_entity_counts`` rows that have a non-null ``is_fraud`` label.

        If either class has no examples, return an intercept-only model of the smoothed base rate.
        """
        features = build_feature_columns()
        label = col("is_fraud")
        with cached(
            examples.select(array(*features.values()).alias("inputs"), label)
        ) as labeled:
            num_positives, num_negatives = labeled.agg(
                count_if(label), count_if(~label)
            ).first()
            if not (num_positives and num_negatives):
                return cls(math.log((num_positives + 1) / (num_negatives + 1)), {})
            training_data = labeled.select(
                array_to_vector("inputs"), label.cast("double")
            )
            estimator = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE)
            num_partitions = 1 + (num_positives + num_negatives) // _EXAMPLES_PER_TASK
            model = estimator.fit(
                training_data.toDF("features", "label").coalesce(num_partitions)
            )
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        intercept = round(model.intercept, _WEIGHT_DECIMALS)
        return cls(intercept, dict(zip(features, weights, strict=True)))

    def score(self) -> Column:
        """Return the fraud probability for a row of ``features.with_entity_counts`` output."""
        features = build_feature_columns()
        terms = (weight * features[name] for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


class ModelStore:
    """Versioned model storage. Each model is a small JSON file, written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopPath(spark, path)

    def newest_version(self) -> int | None:
        """Return the latest stored version, or None if there is no model."""
        names = (name for name in self._folder.names() if name.endswith(".json"))
        return max((int(name.removesuffix(".json")) for name in names), default=None)

    def save(self, model: FraudModel, version: int) -> None:
        """Save a model, unless that version already exists."""
        self._folder.write_text(f"{version}.json", json.dumps(asdict(model)))

    def load(self, version: int) -> FraudModel:
        """Load the given model version."""
        return FraudModel(**json.loads(self._folder.read_text(f"{version}.json")))


def train_and_score(
    logins: DataFrame,
    reviews: DataFrame,
    path: str,
    test_start: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train on the reviews made before ``test_start``, and score every ``login_id``.

    Writes the model, the scores and the test-split metrics (``quality.json``) to the new
    directory ``path``. Returns the stored scores with their ``split``.
    """
    spark = logins.sparkSession
    logins_with_id = logins.filter(col("login_id").isNotNull()).select(*LOGIN_COLUMNS)
    labels = reviews.filter(col("is_fraud").isNotNull()).select(
        "login_id",
        "is_fraud",
        when(col("reviewed_at") < test_start, "train").otherwise("test").alias("split"),
    )
    deduplicated = earliest_by_key(logins_with_id, ["login_id"], ["seq"]).join(
        labels, "login_id", "left"
    )
    enriched = materialize(
        with_entity_counts(deduplicated, compute_entity_counts(logins)), "features"
    )

    model_store = ModelStore(spark, f"{path}/models")
    model_store.save(
        FraudModel.train(enriched.filter(col("split") == "train")), version=0
    )
    scores = enriched.select(
        "login_id",
        coalesce("split", lit("unlabeled")).alias("split"),
        model_store.load(0).score().alias("score"),
        "is_fraud",
    )
    scores.write.parquet(f"{path}/scores")
    stored_scores = spark.read.schema(scores.schema).parquet(f"{path}/scores")
    metrics = (
        compute_ranking_metrics(stored_scores.filter(col("split") == "test"))
        .first()
        .asDict()
    )
    HadoopPath(spark, path).write_text("quality.json", json.dumps(metrics))
    return stored_scores.drop("is_fraud")


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the count of each class and the area under the ROC curve (``auc``).

    Ties count as half. The AUC is exact: scores from 0 to 1 are ranked at full precision.
    """
    label, score = col("is_fraud"), col("score")
    # Split the score into a monotonically non-decreasing exponent and an exact integer mantissa.
    exponent = floor(log2(greatest(score, lit(2.0**-960))))
    mantissa = (score * F.pow(lit(2.0), 60 - exponent)).cast("long")
    keyed_labels = scored.select(
        exponent.alias("exponent"), mantissa.alias("digits"), label
    )
    counts_by_score = keyed_labels.groupBy("exponent", "digits").agg(
        count_if(label).alias("fraud"), count_if(~label).alias("harmless")
    )
    timeline = Timeline(keyed_labels, [], ["exponent", "digits"])
    counts_by_score = timeline.scan(
        counts_by_score, reached=running_sum(col("harmless"))
    )
    negatives_below = col("reached") - col("harmless") / 2
    num_pairs = F.sum("fraud").cast("double") * F.sum("harmless")
    return counts_by_score.withColumn("wins", col("fraud") * negatives_below).agg(
        zeroifnull(F.sum("fraud")).alias("fraud"),
        zeroifnull(F.sum("harmless")).alias("harmless"),
        try_divide(F.sum("wins"), num_pairs).alias("auc"),
    )
