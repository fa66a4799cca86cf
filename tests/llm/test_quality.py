"""Tests that the classifier generalizes to held-out documents and uses only text features."""

import numpy as np
import pytest

from latchwork.llm import quality, subwords
from latchwork.llm.quality import QualityClassifier, SampleLimit
from latchwork.llm.queries import quality_scores
from latchwork.llm.subwords import (
    TrainingExample,
    SubwordModel,
    TrainingConfig,
    feature_shares,
)
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows, table_rows
from tests.support.tables import make_df


def make_corrupted_text(seed: int) -> str:
    """Return test text that is deliberately corrupted with symbols or repeated words."""
    words = generate_text(seed, 40).split()
    return " ".join(f"{word}$$$" if seed % 4 == 1 else f"{word} " * 5 for word in words)


CORPUS = [
    (100 + n, make_corrupted_text(n) if n % 2 else generate_text(n)) for n in range(120)
]


@pytest.fixture(scope="module")
def labels(spark):
    valid_rows = [(100 + n, 1 - n % 2) for n in range(80)]
    invalid_rows = [(None, 0), (180, None), (181, 0), (181, 1), (182, 7), (10**9, 0)]
    return make_df(
        spark, "doc_id long, quality int", [*valid_rows, *valid_rows[:5], *invalid_rows]
    )


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return QualityClassifier.fit(
        documents(spark, [*CORPUS, *make_edge_case_documents()]), labels
    )


def test_filters_unlabelled_documents_and_preserves_columns(spark, classifier):
    unseen_df = documents(spark, CORPUS[80:])
    assert_same_rows(
        classifier.keep_good(unseen_df),
        collect_rows(unseen_df.filter("doc_id % 2 = 0")),
    )


def test_edge_case_scores_match_model_probabilities(spark, classifier):
    rows = make_edge_case_documents()
    expected = [
        {"doc_id": doc_id, "score": classifier.model.probabilities(text or "")[1]}
        for doc_id, text in rows
    ]
    actual = collect_rows(classifier.score(documents(spark, rows)))
    assert_same_rows(
        *(sorted(scores, key=lambda row: row["score"]) for scores in (actual, expected))
    )
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, labels, classifier
):
    valid_labels_df = labels.filter("doc_id < 180").distinct()
    retrained = QualityClassifier.fit(
        documents(spark, CORPUS * 2, partitions=5), valid_labels_df
    )
    assert np.array_equal(retrained.model.embeddings, classifier.model.embeddings)


@pytest.mark.parametrize(
    "limit", [SampleLimit(documents=10), SampleLimit(text_bytes=5_000)]
)
def test_training_sample_respects_limit(spark, labels, monkeypatch, limit):
    sampled_texts = []

    def spy_feature_shares(text: str, bucket_bits: int) -> tuple:
        sampled_texts.append(text)
        return feature_shares(text, bucket_bits)

    monkeypatch.setattr(quality, "feature_shares", spy_feature_shares)
    QualityClassifier.fit(documents(spark, CORPUS), labels, limit)
    assert 0 < len(sampled_texts) <= limit.documents
    assert sum(len(text.encode()) for text in sampled_texts) <= limit.text_bytes
    assert set(sampled_texts) <= {text for _, text in CORPUS}


def test_untrained_classifier_accepts_all_documents(spark, labels):
    untrained = QualityClassifier.fit(documents(spark, []), labels)
    assert untrained.score(documents(spark, [])).count() == 0
    assert untrained.keep_good(documents(spark, CORPUS)).count() == len(CORPUS)


def test_score_is_softmax_over_mean_embedding_of_full_text(monkeypatch):
    monkeypatch.setattr(subwords, "_BLOCK_CHARACTERS", 500)
    config = TrainingConfig(bucket_bits=12)
    examples = [
        TrainingExample(*feature_shares(text, 12), 1 - n % 2) for n, text in CORPUS
    ]
    model = SubwordModel.fit(examples, 2, config)
    clean_prefix_text = (
        generate_text(1_000)
        + " "
        + " ".join(make_corrupted_text(n) for n in range(1_001, 1_100, 2))
    )
    buckets, weights = feature_shares(clean_prefix_text, 12)
    exp_logits = np.exp(weights @ model.embeddings[buckets] @ model.output + model.bias)
    assert model.probabilities(clean_prefix_text) == pytest.approx(
        exp_logits / exp_logits.sum(), abs=1e-5
    )
    assert (
        model.probabilities(clean_prefix_text)[1]
        < 0.5
        < model.probabilities(generate_text(1_000))[1]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(sample, "labels")
    }
    scores = collect_rows(quality_scores(spark, sample))
    assert len(scores) == len(table_rows(sample, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scores)
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scores
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(input_dir: str, held_out_label: int) -> list[dict]:
        docs_df = documents(spark, CORPUS)
        docs_df.write.parquet(f"{input_dir}/documents.parquet")
        label_expr = f"if(crc32(string(doc_id)) % 4 = 2, {held_out_label}, 1 - doc_id % 2) AS quality"
        docs_df.selectExpr("doc_id", label_expr).write.parquet(
            f"{input_dir}/labels.parquet"
        )
        return collect_rows(quality_scores(spark, input_dir))

    assert_same_rows(
        compute_scores(str(tmp_path / "a"), 0), compute_scores(str(tmp_path / "b"), 1)
    )
