"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its
result is written to Parquet before the next stage starts, so losing an executor recomputes at most
part of one stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from latchwork.llm.corpus import files_version, read_table
from latchwork.llm.exact_dedup import drop_exact_duplicates
from latchwork.llm.near_dedup import NearDuplicateDetector
from latchwork.llm.packing import SequencePacker
from latchwork.llm.queries import train_quality_classifier, load_word_vocabulary
from latchwork.llm.secret_scan import SecretScanner
from latchwork.plans.scratch import scratch_folder
from latchwork.session import start_session
from latchwork.sources.files import HadoopPath

_INPUT_MARKER = "_input"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality classifier trained on the ``labels`` table.

    Null texts are scored as empty, long texts are not truncated, and duplicate rows get the same
    prediction. Without usable labels, nothing is dropped. All columns pass through unchanged,
    regardless of their names.
    """
    return train_quality_classifier(docs, sf_dir).keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null and blank texts count as duplicates of each other, and long texts are compared in full.
    One row is kept per id, and all rows with a null id are kept. All columns pass through
    unchanged.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Clusters are connected components of documents whose SimHashes are within Hamming distance 3.
    Null and blank texts have fingerprint 0, and long texts are hashed in full. One row is kept per
    id, and all rows with a null id are kept. All columns pass through unchanged.
    """
    return NearDuplicateDetector(shingle_words=3, max_distance=3).drop(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from the full text of each document, updating ``n_chars`` where it changes.

    All rows are kept, including duplicates. Null, empty and secret-free texts are unchanged, as
    are all other columns.
    """
    return SecretScanner().redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences with document ids and boundaries.

    Null and empty texts produce only the end-of-document token, and long texts span multiple
    sequences. Rows with null or duplicate ids are packed like any other. Only ``doc_id`` and
    ``text`` are read.
    """
    sequences = SequencePacker(load_word_vocabulary(spark)).pack(docs)
    return sequences.withColumn("doc_ids", sequences["boundaries.doc_id"])


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces no sequences.

    Each stage writes to its own subdirectory of ``output``, which defaults to a scratch directory.
    Results are committed by atomic rename, so an interrupted run resumes after the last completed
    stage. Raises ``FileExistsError`` if ``output`` was created from different input files.
    """
    output_dir = HadoopPath(spark, output or scratch_folder(spark, "corpus"))
    if output:
        _bind_output_to_input(
            output_dir,
            [read_table(spark, sf_dir, name) for name in ("documents", "labels")],
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir.staging()
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.publish_as(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def _bind_output_to_input(output_dir: HadoopPath, inputs: list[DataFrame]) -> None:
    """Record and verify the input file versions so that a resumed run cannot mix two corpora."""
    versions = " ".join(map(files_version, inputs))
    output_dir.write_text(_INPUT_MARKER, versions)
    if output_dir.read_text(_INPUT_MARKER) != versions:
        raise FileExistsError(
            f"{output_dir.path} holds results of other input; choose a new folder"
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    sequences = run(start_session("corpus-pipeline"), args.tables, args.output)
    print(f"{sequences.count()} sequences in {args.output}/{STAGES[-1][0]}")


if __name__ == "__main__":
    main()
