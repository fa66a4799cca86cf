"""Streaming fraud scoring of logins, with a model that is retrained as labels arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from latchwork.functions.logins import is_failure
from latchwork.functions.time import earliest, shift_timestamp
from latchwork.learning import features
from latchwork.learning.fraud_model import LOGIN_COLUMNS, FraudModel, ModelStore
from latchwork.operators.changelog import earliest_by_key
from latchwork.plans.broadcast import broadcast_if_small
from latchwork.plans.scratch import cached, materialize
from latchwork.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LOGIN_EVENTS_SCHEMA,
    LONG,
    STRING,
    extended,
    layout,
)
from latchwork.sources.batch_log import BatchLog
from latchwork.sources.keyed_table import KeyedTable
from latchwork.sources.tables import BATCH_COLUMN
from latchwork.streaming.job import StreamJob

# Version 0, used until labels arrive. Approximates the burst rule: the score crosses 0.5 between
# five and six recent failures.
INITIAL_MODEL = FraudModel(intercept=-3.75, weights={"user_recent": 2.0})

_LOGIN_SCHEMA = layout(
    **{name: LOGIN_EVENTS_SCHEMA[name].dataType for name in LOGIN_COLUMNS}
)
SCORED_SCHEMA = extended(
    _LOGIN_SCHEMA,
    **{
        f"{entity_type}_{counter}": LONG
        for entity_type in features.ENTITY_KEYS
        for counter in features.COUNTER_NAMES
    },
    model_version=INT,
    score=DOUBLE,
)
_TOTAL_COLUMNS = ("successes", "failures")
_FAILURE_SCHEMA = layout(
    party=LONG, seq=LONG, event_time=_LOGIN_SCHEMA["event_time"].dataType, role=INT
)

# ``login`` is a hash of ``login_id``; ``scored_in`` is the ID of the score batch with that login.
_LOGIN_INDEX_SCHEMA = layout(login=LONG, seq=LONG, scored_in=LONG)
_LABEL_SCHEMA = layout(login=LONG, login_id=STRING, is_fraud=BOOLEAN)


class LiveScorer:
    """Scoring and training stages, decoupled through storage so that neither blocks the other.

    The scoring stage scores each micro-batch of logins with the latest stored model and persists
    the entity counts it used. The training stage joins scored logins with labels, in either
    arrival order, appends each match to the training examples once, and retrains the model. Few
    logins are ever labeled, so it only indexes each score's batch and reads back the labeled ones.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.models = ModelStore(spark, f"{output}/models")
        self.scores = BatchLog(spark, f"{output}/scores", SCORED_SCHEMA)
        self._examples = BatchLog(
            spark, f"{output}/examples", extended(SCORED_SCHEMA, is_fraud=BOOLEAN)
        )
        self._failures = KeyedTable(
            spark,
            f"{output}/party_failures",
            _FAILURE_SCHEMA,
            ["party", "seq"],
            time="event_time",
            bucket_by=["party"],
        )
        totals_schema = layout(party=LONG, **dict.fromkeys(_TOTAL_COLUMNS, LONG))
        self._totals = KeyedTable(
            spark, f"{output}/party_totals", totals_schema, ["party"]
        )
        self._places = KeyedTable(
            spark,
            f"{output}/score_places",
            _LOGIN_INDEX_SCHEMA,
            ["login", "seq"],
            bucket_by=["login"],
        )
        self._verdicts = KeyedTable(
            spark,
            f"{output}/verdicts",
            _LABEL_SCHEMA,
            _LABEL_SCHEMA.names,
            bucket_by=["login"],
        )

    def start(self, job: StreamJob, logins: DataFrame, reviews: DataFrame) -> None:
        """Start the scoring and training stages on the login and review streams."""
        self.models.save(INITIAL_MODEL, version=0)
        job.each_batch("scoring", logins.select(*LOGIN_COLUMNS), self._score)
        job.after_earlier_stages()
        login_hash = xxhash64("login_id").alias("login")
        scores_with_id = self.scores.stream_numbered().filter(
            col("login_id").isNotNull()
        )
        index_entries = scores_with_id.select(
            login_hash, "seq", col(BATCH_COLUMN).alias("scored_in")
        )
        labels = reviews.select(login_hash, "login_id", "is_fraud").dropna()
        training_stream = index_entries.unionByName(labels, allowMissingColumns=True)
        job.each_batch("training", training_stream, self._retrain)

    def _score(self, batch: DataFrame, batch_id: int) -> None:
        version = self.models.newest_version()
        score_columns = {
            "model_version": lit(version),
            "score": self.models.load(version).score(),
        }
        batch_totals = materialize(
            _sum_by_entity(features.get_entity_outcomes(batch)), "parties"
        )
        prior_totals = materialize(
            self._totals.rows_for(batch_totals, before=batch_id), "known-parties"
        )
        enriched = features.with_entity_counts(
            batch, self._tallies(batch, batch_id, prior_totals)
        )
        self.scores.append(enriched.withColumns(score_columns), batch_id)
        self._totals.upsert(
            _sum_by_entity(batch_totals.unionByName(prior_totals)), batch_id
        )
        self._failures.upsert(
            features.get_entity_outcomes(batch.filter(is_failure())), batch_id
        )

    def _tallies(
        self, batch: DataFrame, batch_id: int, prior_totals: DataFrame
    ) -> DataFrame:
        """Compute the batch's entity counts incrementally, without rereading all earlier logins.

        Stored failures that are still in the recent window are replayed together with the batch.
        All other history comes from ``prior_totals``, minus those failures to avoid double counting.
        """
        window_start = shift_timestamp(
            earliest(batch, "event_time"), -features.RECENT_WINDOW
        )
        stored_failures = self._failures.rows_for(
            prior_totals.filter(col("failures") > 0), batch_id, window_start
        )
        failure_columns = {"successes": lit(0), "failures": lit(1)}
        recent_failures = materialize(
            stored_failures.distinct(), "recent-failures"
        ).withColumns(failure_columns)
        adjustments = recent_failures.withColumn("failures", lit(-1)).select(
            prior_totals.columns
        )
        initial_counts = prior_totals.unionByName(_sum_by_entity(adjustments))
        return features.compute_entity_counts(batch, initial_counts, recent_failures)

    def _newly_judged(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Join scored logins with their labels, where the later of the two is in this batch."""
        new_entries = _append_matching_rows(self._places, batch, batch_id)
        new_labels = _append_matching_rows(self._verdicts, batch, batch_id)
        index_entries = new_entries.unionByName(
            self._places.rows_for(new_labels, before=batch_id)
        )
        prior_labels = self._verdicts.rows_for(new_entries, before=batch_id)
        matches = index_entries.join(new_labels, "login").unionByName(
            new_entries.join(prior_labels, "login")
        )
        matches = materialize(
            matches.withColumnRenamed("scored_in", BATCH_COLUMN).distinct(), "judged"
        )
        score_batch_ids = [
            score_batch_id
            for (score_batch_id,) in matches.select(BATCH_COLUMN).distinct().collect()
        ]
        scored = self.scores.read_numbered(score_batch_ids)
        return scored.join(
            broadcast_if_small(matches.drop("login")), [BATCH_COLUMN, "seq", "login_id"]
        )

    def _retrain(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._newly_judged(batch, batch_id)) as new_examples:
            if not new_examples.count():
                return
            self._examples.append(new_examples, batch_id)
        model = FraudModel.train(
            earliest_by_key(self._examples.read(), ["login_id"], ["seq"])
        )
        if model.weights:
            self.models.save(model, version=len(self._examples.batches()))


def start_live_scoring(
    job: StreamJob, logins: DataFrame, reviews: DataFrame
) -> LiveScorer:
    """Start a scorer that writes its models and scores to the job's output directory."""
    scorer = LiveScorer(job.spark, job.output)
    scorer.start(job, logins, reviews)
    return scorer


def _sum_by_entity(counts: DataFrame) -> DataFrame:
    return counts.groupBy("party").agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _append_matching_rows(
    table: KeyedTable, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the rows that are non-null in all of the table's columns, and read them back."""
    table.upsert(batch.select(table.schema.names).dropna(), batch_id)
    return table.changes.read_batch(batch_id).select(table.schema.names)
