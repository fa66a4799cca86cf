"""Tests that SimHash fingerprints and neighbor search match brute-force references."""

import pytest
from pyspark.sql.functions import avg, col

from latchwork.llm.fingerprints import (
    MAX_TERM_WEIGHT,
    fingerprint_documents,
    estimate_cosine_similarity,
    neighbours,
)
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support.tables import make_df


def reference_fingerprint(text: str) -> int:
    return corpora.to_signed_int64(
        corpora.reference_simhash(text, 5, lambda t: min(len(t), MAX_TERM_WEIGHT))
    )


def test_fingerprints_match_reference_weighted_simhash(spark):
    rows = [row for row in corpora.make_edge_case_documents() if row != (9, "short")]
    expected = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in corpora.longest_text_by_id(rows).items()
    }
    actual = fingerprint_documents(documents(spark, rows)).collect()
    assert sorted(actual, key=str) == sorted(set(actual), key=str)
    assert dict(actual) == expected | {None: reference_fingerprint(generate_text(10))}
    assert expected[1] == expected[2] == expected[3] == 0


def test_similarity_decreases_as_more_text_is_replaced(spark):
    def replace_tail(seed: int, num_kept: int) -> str:
        return " ".join(
            generate_text(seed, 400).split()[:num_kept]
            + generate_text(-seed - 999, 400 - num_kept).split()
        )

    rows = [
        (seed, num_kept, replace_tail(seed, num_kept))
        for seed in range(20)
        for num_kept in (400, 380, 200, 0)
    ]
    df = make_df(spark, "seed int, kept int, text string", rows)
    fingerprints = fingerprint_documents(df, keys=["seed", "kept"])
    originals = fingerprints.filter("kept = 400").select(
        "seed", col("fingerprint").alias("original")
    )
    mean_similarity = avg(
        estimate_cosine_similarity(col("fingerprint"), col("original"))
    )
    actual = dict(
        fingerprints.join(originals, "seed")
        .groupBy("kept")
        .agg(mean_similarity)
        .collect()
    )
    assert actual == pytest.approx({400: 1.0, 380: 0.95, 200: 0.5, 0: 0.05}, abs=0.1)


@pytest.mark.parametrize(
    ("radius", "bucket_limit"), [(0, 1_024), (3, 1_024), (3, 48), (5, 1_024)]
)
def test_neighbor_search_finds_all_fingerprints_within_radius(
    spark, radius, bucket_limit
):
    values = corpora.make_clustered_fingerprints()
    df = make_df(
        spark, "fingerprint long", [(value,) for value in [*values, *values[:9], None]]
    )
    expected = {
        value: matches
        for value in values
        if (
            matches := [
                v for v in values if 0 < corpora.hamming_distance(value, v) <= radius
            ]
        )
    }
    assert dict(neighbours(df, radius, bucket_limit=bucket_limit).collect()) == expected


def test_plans_have_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    fingerprints = fingerprint_documents(documents(spark, []))
    for result in (fingerprints, neighbours(fingerprints)):
        result.explain("extended")
        assert not any(word in capsys.readouterr().out for word in ("Python", "Arrow"))
        assert result.count() == 0
