"""Tests that each pipeline stage applies, retains clean documents and preserves its input schema."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support.compare import collect_rows
from tests.support.plans import joins_of_stored_steps

STAGES = dict(corpus_pipeline.STAGES)

# The spam and the credential are synthetic test data.
CLEAN_DOCS = [(n, generate_text(n, 200)) for n in range(100, 160)] + [
    (160, generate_text(160, 4_000))
]
SPAM_DOCS = [(n, generate_text(n).replace(" ", "$$$ ")) for n in range(200, 240)]
NEAR_DUPLICATE_DOCS = [
    (300, generate_text(100, 200).replace(" ", "", 1)),
    (301, generate_text(160, 4_000) + " end"),
]
LEAKED_SECRET_DOC = (302, f"{generate_text(302)} password: hunter2hunter2")


def write_corpus(spark, directory, rows) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{directory}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 200) AS quality")
    labels_df.filter("doc_id BETWEEN 110 AND 230").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_stages_produce_expected_output_and_rerun_resumes(
    spark, tmp_path, ids_of, monkeypatch
):
    input_dir = write_corpus(
        spark,
        tmp_path,
        [*CLEAN_DOCS, *SPAM_DOCS, *NEAR_DUPLICATE_DOCS, LEAKED_SECRET_DOC],
    )
    output_dir = str(tmp_path / "output")
    sequences = collect_rows(corpus_pipeline.run(spark, input_dir, output_dir))

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}") for name in list(STAGES)[:-1]
    ]
    clean_doc_ids = {doc_id for doc_id, _ in CLEAN_DOCS}
    assert [
        {row.doc_id for row in df.collect()} ^ clean_doc_ids for df in stage_dfs
    ] == [
        {300, 301, 302},
        {301, 302},
        {302},
        {302},
    ]
    source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    expected_texts = dict(
        [*CLEAN_DOCS, (302, f"{generate_text(302)} password: [REDACTED]")]
    )
    assert {(row.doc_id, row.text, row.n_chars) for row in stage_dfs[-1].collect()} == {
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    }

    token_ids_by_doc = {doc_id: [] for doc_id in expected_texts}
    for sequence in sorted(sequences, key=lambda row: row["sequence_id"]):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for segment in sequence["boundaries"]:
            token_ids_by_doc[segment["doc_id"]] += ids[segment["offset"] :][
                : segment["length"]
            ]
    assert token_ids_by_doc == {
        doc_id: ids_of(text) for doc_id, text in expected_texts.items()
    }

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(sequences)


@pytest.mark.parametrize("table", ["documents", "labels"])
def test_resume_fails_when_input_has_changed(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("secret_scan", STAGES["secret_scan"])]
    )
    input_dir = write_corpus(spark, tmp_path, CLEAN_DOCS[:20])
    output_dir = str(tmp_path / "output")
    corpus_pipeline.run(spark, input_dir, output_dir)
    path = f"{input_dir}/{table}.parquet"
    spark.read.parquet(path).limit(1).write.mode("append").parquet(path)
    with pytest.raises(FileExistsError, match="other input"):
        corpus_pipeline.run(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_classifier", 15),
        ("exact_dedup", 10),
        ("simhash_near_dedup", 10),
        ("secret_scan", 15),
    ],
)
def test_stage_handles_unlabelled_edge_case_rows(spark, tmp_path, name, rows_left):
    input_dir = write_corpus(spark, tmp_path, make_edge_case_documents())
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    result_df = STAGES[name](spark, docs_df, input_dir)
    assert (result_df.dtypes, len(result_df.collect())) == (docs_df.dtypes, rows_left)


def test_packing_preserves_token_count_for_edge_case_rows(spark, ids_of):
    sequences = STAGES["packing"](
        spark, documents(spark, make_edge_case_documents()), "unused"
    ).collect()
    lengths = [
        segment.length for sequence in sequences for segment in sequence.boundaries
    ]
    assert sum(lengths) == sum(
        len(ids_of(text)) for _, text in make_edge_case_documents()
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0


def test_removes_near_duplicates_without_broadcasting_index(spark):
    with joins_of_stored_steps() as joins:
        deduped_df = STAGES["simhash_near_dedup"](
            spark, documents(spark, [*CLEAN_DOCS, NEAR_DUPLICATE_DOCS[1]]), ""
        )
    bucket_joins = [join for join in joins if "mask#" in join]
    assert bucket_joins and not any("Broadcast" in join for join in bucket_joins)
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        doc_id for doc_id, _ in CLEAN_DOCS
    ]
