"""Segments of users who log in alike, such as ordinary, shared and attacked accounts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
)

from latchwork.functions.logins import has_user_id, is_failure
from latchwork.plans.scratch import materialize
from latchwork.rules import CORPORATE_DEVICE

NUM_SEGMENTS = 8

# A poor start can trap k-means, so further seeds are tried while more variance than this is left.
_SEEDS = (1, 2, 3)
_ACCEPTABLE_COST_RATIO = 0.25

_USERS_PER_TASK = 100_000
_SCALE_DECIMALS = 9


def behaviour(logins: DataFrame) -> DataFrame:
    """Each user's volume, number of addresses, and shares of failed and of corporate logins."""
    rows = F.count("*")
    return (
        logins.filter(has_user_id())
        .groupBy("user_id")
        .agg(
            rows.alias("logins"),
            count_distinct("ip").alias("addresses"),
            (count_if(is_failure()) / rows).alias("failed_share"),
            (count_if(col("device") == CORPORATE_DEVICE) / rows).alias(
                "corporate_share"
            ),
        )
    )


def segment_users(logins: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """``behaviour`` with a ``segment`` from k-means on its four standardized measures."""
    users = materialize(behaviour(logins), "behaviour")
    measures = _standardize_features(users)
    if not measures:
        return users.withColumn("segment", lit(0))
    count = users.count()
    points = users.withColumn("features", array_to_vector(array(*measures)))
    # The start is sampled by position, so positions must follow from the data, not the cluster.
    tasks = 1 + count // _USERS_PER_TASK
    ordered = points.repartition(tasks, "user_id").sortWithinPartitions("user_id")
    model = _fit_best_model(ordered, segments, total_variance=count * len(measures))
    return model.transform(points).drop("features")


def _standardize_features(users: DataFrame) -> list[Column]:
    """The measures in which users differ at all, scaled to mean 0 and variance 1."""
    measures = [
        log1p("logins"),
        log1p("addresses"),
        col("failed_share"),
        col("corporate_share"),
    ]
    moments = users.select([array(avg(m), stddev_pop(m)) for m in measures]).first()
    rounded = (
        [round(value or 0.0, _SCALE_DECIMALS) for value in pair] for pair in moments
    )
    return [
        (measure - mean) / spread
        for measure, (mean, spread) in zip(measures, rounded, strict=True)
        if spread
    ]


def _fit_best_model(
    points: DataFrame, segments: int, total_variance: float
) -> KMeansModel:
    fits = []
    for seed in _SEEDS:
        kmeans = KMeans(
            k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        )
        fits.append(kmeans.fit(points))
        if fits[-1].summary.trainingCost <= _ACCEPTABLE_COST_RATIO * total_variance:
            break
    return min(fits, key=lambda model: model.summary.trainingCost)
