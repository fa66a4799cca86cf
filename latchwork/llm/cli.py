"""CLI that runs one corpus operator on a Parquet table and writes to a new directory."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from latchwork.llm.exact_dedup import drop_exact_duplicates
from latchwork.llm.fingerprints import fingerprint_documents, neighbours
from latchwork.llm.html_extraction import extract_main_text
from latchwork.llm.near_dedup import NearDuplicateDetector
from latchwork.llm.packing import SequencePacker
from latchwork.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from latchwork.llm.secret_scan import SecretScanner
from latchwork.llm.sentence_pieces import decode_documents, encode_documents
from latchwork.llm.sharding import ShardingConfig
from latchwork.llm.token_store import TokenStore
from latchwork.llm.tokens import Vocabulary
from latchwork.session import start_session


def extract(rows: DataFrame, output: str) -> None:
    """Extract the main text of web pages as documents."""
    extract_main_text(rows).withColumnRenamed("page_id", "doc_id").write.parquet(output)


def keep_good(
    rows: DataFrame, output: str, labels: str, threshold: float = QUALITY_THRESHOLD
) -> None:
    """Train a quality classifier on a table of labels, and filter the documents by score."""
    classifier = QualityClassifier.fit(rows, rows.sparkSession.read.parquet(labels))
    classifier.keep_good(rows, threshold).write.parquet(output)


def drop_copies(rows: DataFrame, output: str) -> None:
    """Remove exact duplicate documents, ignoring whitespace."""
    drop_exact_duplicates(rows).write.parquet(output)


def drop_near_copies(
    rows: DataFrame, output: str, shingle_words: int = 3, bits: int = 3
) -> None:
    """Remove near-duplicates, keeping one document per group of similar fingerprints."""
    NearDuplicateDetector(shingle_words, bits).drop(rows).write.parquet(output)


def fingerprint(rows: DataFrame, output: str, radius: int = 3) -> None:
    """Write each document's fingerprint, and each fingerprint's neighbours by Hamming distance."""
    fingerprint_documents(rows).write.parquet(f"{output}/fingerprints")
    fingerprints = rows.sparkSession.read.parquet(f"{output}/fingerprints")
    neighbours(fingerprints, radius).write.parquet(f"{output}/neighbours")


def redact(rows: DataFrame, output: str) -> None:
    """Redact credentials from the documents."""
    SecretScanner().redact(rows, length_column="n_chars").write.parquet(output)


def shard(rows: DataFrame, output: str, shards: int, seed: int = 0) -> None:
    """Shuffle the documents into shards with equal row counts."""
    ShardingConfig(shards, seed).write(rows, output)


def encode_pieces(rows: DataFrame, output: str, model: str) -> None:
    """Encode the documents with a SentencePiece model."""
    encode_documents(rows, model).write.parquet(output)


def decode_pieces(rows: DataFrame, output: str, model: str) -> None:
    """Decode SentencePiece token IDs back into documents."""
    decode_documents(rows, model).write.parquet(output)


def pack(
    rows: DataFrame, output: str, tokenizer: str, end_id: int, length: int = 2_048
) -> None:
    """Tokenize the documents and pack them into training sequences."""
    vocabulary = Vocabulary(rows.sparkSession, tokenizer, end_id)
    SequencePacker(vocabulary, length).pack(rows).write.parquet(output)


def store_ids(rows: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Tokenize the documents and write the token IDs to compressed binary files."""
    spark = rows.sparkSession
    TokenStore(spark, output).write(rows, Vocabulary(spark, tokenizer, end_id))


COMMANDS = (
    extract,
    keep_good,
    drop_copies,
    drop_near_copies,
    fingerprint,
    redact,
    shard,
    encode_pieces,
    decode_pieces,
    pack,
    store_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Its options are derived from the signature of its handler function."""
    parser = ArgumentParser(
        prog="latchwork.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder to write")
        for param in list(inspect.signature(handler).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            is_required = param.default is param.empty
            subparser.add_argument(
                flag, type=param.annotation, default=param.default, required=is_required
            )
    args = vars(parser.parse_args(argv))
    handler = args.pop("function")
    spark = start_session(f"latchwork {handler.__name__}")
    handler(spark.read.parquet(args.pop("input")), **args)
