"""Tests the secret scanner against a naive reference that recomputes each window's entropy.

All credentials in this module are synthetic test data.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from latchwork.llm.queries import secret_spans
from latchwork.llm.secret_scan import ENTROPY_RULES, SecretScanner, max_window_entropy
from tests.llm.corpora import documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows, table_rows
from tests.support.tables import make_df

RANDOM_KEY = "q8Zr2LmX7vTn4KpW9sYb3HdJ6fGc1NxA"
HEX_KEY = "9f14a7029c8514dfe98aba92898d3231"

ALPHABETS = {
    "lower": string.ascii_lowercase + string.digits,
    "upper": string.ascii_uppercase + string.digits,
    "base32": string.ascii_uppercase + "234567",
    "lower_base32": string.ascii_lowercase + "234567",
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def highest_entropy(text: str, window_size: int) -> float:
    window_counts = (
        Counter(text[i : i + window_size]).values()
        for i in range(len(text) - window_size + 1)
    )
    return max(
        -sum(n / window_size * math.log2(n / window_size) for n in counts)
        for counts in window_counts
    )


def reference_spans(
    text: str, classes=ENTROPY_RULES, span_group: int = 1
) -> list[dict]:
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    matches += [
        (rule.kind, match)
        for rule in classes
        for match in re.finditer(f"([{re.escape(rule.alphabet)}]+)", text)
        if rule.window <= len(match[1]) <= (rule.longest or math.inf)
        and highest_entropy(match[1], rule.window) >= rule.bits
    ]
    spans = [
        {"kind": kind, "start": m.start(span_group), "end": m.end(1)}
        for kind, m in matches
    ]
    return sorted(spans, key=lambda span: span["start"])


def make_random_texts() -> list[str]:
    parts = ["token", "API_KEY", "paſſword", "ToKen", "=", ": ", '"', " ", "\n", "abc"]
    parts += ["😀é", "\ufeff", "AKIA", "AKIA" + "Q7" * 8, "a" * 23]
    parts += [HEX_KEY, HEX_KEY.upper(), RANDOM_KEY]
    rng = random.Random(2)
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]


def test_spans_match_reference_implementation(spark):
    many_secrets_text = f"token=token: abcdefg é secret='{HEX_KEY}' " * 1_000
    padded_keys = [
        "z" * offset + RANDOM_KEY[:24] + "z" * 600 for offset in range(480, 520)
    ]
    rows = [
        *make_edge_case_documents(),
        *enumerate([*make_random_texts(), many_secrets_text, *padded_keys], 100),
    ]
    assert_same_rows(
        SecretScanner(allowed=()).scan(documents(spark, rows)),
        [
            {"doc_id": doc_id, "spans": reference_spans(text or "")}
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize("group", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_incremental_max_window_entropy_matches_reference(spark, group):
    rng = random.Random(3)
    runs = [
        "".join(
            rng.choices(
                group.alphabet[: rng.randint(1, 66)], k=group.window + extra_length
            )
        )
        for extra_length in [*range(40), 3_000]
    ]
    runs_df = make_df(spark, "run string", [(run,) for run in runs])
    for run, entropy in runs_df.select(
        "run", max_window_entropy(col("run"), group)
    ).collect():
        assert entropy == pytest.approx(highest_entropy(run, group.window), abs=1e-8)


def test_allowlist_suppresses_only_entropy_findings(spark):
    texts = [
        "123e4567-e89b-12d3-a456-9f8c6b07da00",
        "theQuickBrownFoxJumpsOverLazyDogs",
        "/usr/lib/jvm/java-17-openjdk/Quick_fox",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        f"{RANDOM_KEY}EXAMPLE",
        "password=EXAMPLE-EXAMPLE",
        "a" * 100 + RANDOM_KEY,
    ]
    docs_df = documents(spark, list(enumerate(texts)))

    def collect_span_kinds(scanner: SecretScanner) -> list[list[str]]:
        return [
            [span.kind for span in row.spans]
            for row in sorted(scanner.scan(docs_df).collect())
        ]

    assert all(collect_span_kinds(SecretScanner(allowed=()))[1:])
    assert collect_span_kinds(SecretScanner()) == [
        [],
        [],
        [],
        [],
        [],
        ["assign"],
        ["hex", "entropy_base64"],
    ]


def test_redacts_short_and_single_case_keys(spark):
    rng = random.Random(4)
    rows = [
        (name, length, f"use {''.join(rng.choices(alphabet, k=length))} here")
        for name, alphabet in ALPHABETS.items()
        for length in ([20, 23] if name in ("mixed", "base64") else [20, 23, 24, 32])
        for _ in range(1_000)
    ]
    redacted_df = SecretScanner().redact(
        make_df(spark, "name string, length int, text string", rows)
    )
    redacted_counts = Counter(
        row[:2] for row in redacted_df.collect() if row.text == "use [REDACTED] here"
    )
    assert {row[:2] for row in rows if redacted_counts[row[:2]] < 950} == set()


def test_long_words_and_identifiers_are_not_flagged(spark):
    text = """uncharacteristically Wirtschaftspruefungsgesellschaft ELECTROENCEPHALOGRAPHY
        _ExceptionPrintContext visit_MatchSingleton MAX_BUCKETS_PER_WINDOW quick-brown-fox-jumps"""
    assert SecretScanner().scan(documents(spark, [(1, text)])).first().spans == []


def test_redaction_replaces_merged_spans_and_preserves_other_data(spark):
    def reference_redact(text: str | None) -> str | None:
        secret_offsets = {
            i for s in reference_spans(text or "") for i in range(s["start"], s["end"])
        }
        return text and "".join(
            (
                character
                if i not in secret_offsets
                else "" if i - 1 in secret_offsets else "[REDACTED]"
            )
            for i, character in enumerate(text)
        )

    docs_df = documents(
        spark, [*make_edge_case_documents(), *enumerate(make_random_texts(), 100)]
    )
    docs_df = docs_df.withColumn("n_chars", lit(-1).cast("long"))
    redacted_df = SecretScanner(allowed=()).redact(docs_df, length_column="n_chars")
    expected = collect_rows(docs_df)
    for row in expected:
        if (text := reference_redact(row["text"])) != row["text"]:
            row.update(text=text, n_chars=len(text))
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df, expected)


def test_reports_full_assignment_but_redacts_only_value(spark, tmp_path):
    docs_df = documents(
        spark, [(1, f"😀 Secret' = '{'a' * 24}' token=short API_KEY:abcdef")]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spans = "assign:2:37,hex:13:37,assign:51:65"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert secret_spans(spark, str(tmp_path)).collect() == [(1, 2, 0, 1, digest, spans)]
    redacted_text = SecretScanner().redact(docs_df).first().text
    assert redacted_text == "😀 Secret' = '[REDACTED]' token=short API_KEY:[REDACTED]"


def test_empty_input_returns_no_rows(spark):
    assert SecretScanner().scan(documents(spark, [])).count() == 0
    assert SecretScanner().redact(documents(spark, [])).count() == 0


def test_scans_sample_corpus_without_python_udfs_or_shuffle(spark, sample, capsys):
    def format_spans(spans: list[dict]) -> str:
        return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)

    result_df = secret_spans(spark, sample)
    result_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
    rows_by_doc_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    for document in table_rows(sample, "documents"):
        row = rows_by_doc_id[document["doc_id"]]
        pattern_spans = reference_spans(document["text"], classes=(), span_group=0)
        counts = Counter(span["kind"] for span in pattern_spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            counts[kind] for kind in PATTERNS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(format_spans(pattern_spans).encode()).hexdigest()
        )
        assert row["spans"] == format_spans(
            reference_spans(document["text"], span_group=0)
        )
    assert any("entropy" in row["spans"] for row in rows_by_doc_id.values())
