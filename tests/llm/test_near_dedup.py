"""Tests that near-duplicate connected components match a brute-force all-pairs comparison."""

from collections import Counter

import pytest

from latchwork.llm.near_dedup import NearDuplicateDetector
from latchwork.llm.queries import near_duplicate_groups
from latchwork.plans.hot_keys import SLICE_ROWS_SETTING
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows, table_rows
from tests.support.plans import joins_of_stored_steps
from tests.support.tables import make_df


def reference_components(fingerprints: dict[int, int], radius: int = 3) -> list[dict]:
    root_by_id: dict[int, int] = {}
    for start_id in sorted(fingerprints):
        frontier = [] if start_id in root_by_id else [start_id]
        while frontier:
            fingerprint = fingerprints[frontier.pop()]
            for other_id in fingerprints.keys() - root_by_id.keys():
                if (
                    corpora.hamming_distance(fingerprint, fingerprints[other_id])
                    <= radius
                ):
                    root_by_id[other_id] = start_id
                    frontier.append(other_id)
    sizes = Counter(root_by_id.values())
    return [
        {
            "doc_id": doc_id,
            "fingerprint": fingerprints[doc_id],
            "component_id": root,
            "component_size": sizes[root],
        }
        for doc_id, root in root_by_id.items()
    ]


def reference_fingerprints(texts: dict[int, str]) -> dict[int, int]:
    return {
        doc_id: corpora.to_signed_int64(corpora.reference_simhash(text, 3, lambda _: 1))
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "settings",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(bucket_limit=8),
        NearDuplicateDetector(max_distance=6, segments=3),
    ],
    ids=["default", "crowded", "wide"],
)
@pytest.mark.usefixtures("as_if_large")
def test_components_match_reference_with_skewed_fingerprints(spark, settings):
    values = corpora.make_clustered_fingerprints()
    fingerprints = dict(enumerate([*values, *[values[40]] * (len(values) // 2)], -50))
    df = make_df(spark, "doc_id long, fingerprint long", list(fingerprints.items()))
    assert_same_rows(
        settings.label(df), reference_components(fingerprints, settings.max_distance)
    )


def test_salted_and_unsalted_bucket_joins_are_not_broadcast(spark, configure):
    configure({SLICE_ROWS_SETTING: "16"})
    fingerprints = dict(enumerate(corpora.make_clustered_fingerprints()))
    df = make_df(spark, "doc_id long, fingerprint long", list(fingerprints.items()))
    with joins_of_stored_steps() as joins:
        labels = NearDuplicateDetector(bucket_limit=8).label(df)
    bucket_joins = [join for join in joins if "mask#" in join and "Inner" in join]
    assert {"_salt" in join for join in bucket_joins} == {True, False}
    assert not any("Broadcast" in join for join in bucket_joins)
    assert_same_rows(labels, reference_components(fingerprints))


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    long_text = generate_text(20, 3_000)
    near_duplicates = [
        (20, long_text),
        (21, f"{long_text} end"),
        (22, long_text.replace(" ", "\n")),
    ]
    rows = [*corpora.make_edge_case_documents(), *near_duplicates]
    df = documents(spark, rows)
    expected = reference_components(
        reference_fingerprints(corpora.longest_text_by_id(rows))
    )
    assert_same_rows(NearDuplicateDetector().components(df), expected)
    assert {
        row["component_id"] for row in expected if row["doc_id"] in (20, 21, 22)
    } == {20}

    texts = corpora.longest_text_by_id(rows)
    keep_ids = {row["component_id"] for row in expected}
    expected_deduplicated = [
        row
        for row in collect_rows(df.distinct())
        if row["doc_id"] is None
        or (row["doc_id"] in keep_ids and (row["text"] or "") == texts[row["doc_id"]])
    ]
    assert_same_rows(NearDuplicateDetector().drop(df), expected_deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().components(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in table_rows(sample, "documents")}
    expected = [
        row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"}
        for row in reference_components(reference_fingerprints(texts))
    ]
    assert_same_rows(near_duplicate_groups(spark, sample), expected)
