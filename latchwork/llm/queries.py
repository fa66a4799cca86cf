"""Queries that run the corpus operators with production settings on the tables in a folder.

For operators with large outputs, such as sequences or files, the query returns lengths and
checksums computed from that output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from latchwork.llm.corpus import read_table, text_or_empty
from latchwork.llm.exact_dedup import find_exact_duplicates
from latchwork.llm.html_extraction import extract_main_text
from latchwork.llm.near_dedup import NearDuplicateDetector
from latchwork.llm.packing import SequencePacker
from latchwork.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from latchwork.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from latchwork.llm.sentence_pieces import encode_documents
from latchwork.llm.sharding import ShardingConfig
from latchwork.llm.simhash import to_hex
from latchwork.llm.token_store import TokenStore
from latchwork.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, resolve_vocabulary_path
from latchwork.plans.scratch import scratch_folder

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24


def load_word_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the vocabulary used to tokenize training data."""
    return Vocabulary(
        spark, resolve_vocabulary_path(WORD_VOCABULARY_FILE), EOS_TOKEN_ID
    )


def is_held_out(doc_id: Column) -> Column:
    """Return true for documents in the deterministic 25% holdout set used to measure accuracy."""
    return crc32(doc_id.cast("string")) % 4 == 2


def train_quality_classifier(docs: DataFrame, folder: str) -> QualityClassifier:
    """Fit a classifier on the folder's ``labels`` table, excluding the holdout set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out(col("doc_id"))))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    encoded = encode_documents(
        read_table(spark, folder, "documents"),
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE),
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_ids"), "round_trip"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the known-pattern matches.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    scanned = SecretScanner(whole_matches=True).scan(
        read_table(spark, folder, "documents")
    )
    return scanned.select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and return each document's score and predicted label."""
    docs = read_table(spark, folder, "documents")
    scores = train_quality_classifier(docs, folder).score(docs)
    return scores.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and list their contents."""
    docs = read_table(spark, folder, "documents")
    sharded = ShardingConfig(NUM_SHARDS).write(
        docs, f"{scratch_folder(spark, 'shards')}/documents"
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = NearDuplicateDetector().components(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into sequences and return one row per document segment."""
    sequences = SequencePacker(load_word_vocabulary(spark)).pack(
        read_table(spark, folder, "documents")
    )
    id_bytes = TOKEN_ID_DTYPE.itemsize
    start_byte = (col("offset") * id_bytes + 1).cast("int")
    num_bytes = (col("length") * id_bytes).cast("int")
    return sequences.select("sequence_id", "ids", inline("boundaries")).select(
        "doc_id",
        "start",
        "length",
        crc32(substring("ids", start_byte, num_bytes)).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids to binary files, then read them back and return counts and checksums."""
    store = TokenStore(spark, scratch_folder(spark, "token-ids"))
    store.write(read_table(spark, folder, "documents"), load_word_vocabulary(spark))
    return store.read().select(
        "doc_id",
        "start",
        (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
