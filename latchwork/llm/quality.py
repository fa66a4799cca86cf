"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from latchwork.functions.values import array_literal
from latchwork.llm.corpus import select_id_and_text, text_or_empty
from latchwork.llm.subwords import (
    TrainingExample,
    SubwordModel,
    TrainingConfig,
    feature_shares,
)
from latchwork.llm.workers import prepare_workers
from latchwork.plans.scratch import materialize

QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for the labelled training sample. Texts are never truncated."""

    documents: int = 5_000
    text_bytes: int = 24 * 1024 * 1024


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text is high quality. Without a model, all scores are 1."""

    model: SubwordModel | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limit: SampleLimit = SampleLimit(),
        config: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train on the documents listed in ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Documents are sampled by a hash of the id, so the sample is independent of partitioning.
        Null, conflicting and unmatched labels are ignored, and duplicate rows count once. If no
        training examples remain, the classifier accepts every document.
        """
        examples = [
            TrainingExample(*feature_shares(row.text, config.bucket_bits), row.label)
            for row in _collect_labelled_sample(
                select_id_and_text(docs), labels, limit, config.seed
            )
        ]
        return cls(SubwordModel.fit(examples, 2, config) if examples else None)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` between 0 and 1 for each input row.

        The score depends only on the full text, with null treated as empty. Null and duplicate
        ids are passed through, and other columns are ignored.
        """
        return docs.select("doc_id", self._score(docs.sparkSession).alias("score"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        if self.model is None:
            return lit(1.0)
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast(self.model)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.probabilities(text.as_py())[1] for text in texts
            ]
            return pa.array(scores, pa.float64())

        return quality_score(text_or_empty())


def _collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, seed: int
) -> list[Row]:
    label = col("quality").cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id", lit(seed)).alias("draw"))
        .orderBy("draw")
        .limit(limit.documents)
    )
    texts = docs.join(broadcast(sampled_labels), "doc_id").groupBy("draw", "label")
    texts = materialize(texts.agg(F.max("text").alias("text")), "examples")
    remaining_bytes = limit.text_bytes
    selected_hashes = []
    for id_hash, size in sorted(texts.select("draw", octet_length("text")).collect()):
        if size <= remaining_bytes:
            selected_hashes.append(id_hash)
            remaining_bytes -= size
    is_selected = array_contains(
        array_literal(selected_hashes, "array<bigint>"), col("draw")
    )
    return sorted(texts.filter(is_selected).collect())
