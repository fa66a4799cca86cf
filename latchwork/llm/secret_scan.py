"""Detect and redact credentials in text using only Spark's built-in functions.

Known secret formats are matched by regex. Other random-looking strings are detected by their
Shannon entropy over a sliding window. A scan is a single row-level expression and needs no shuffle.
"""

import codecs
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from latchwork.functions.values import array_literal
from latchwork.llm.corpus import select_id_and_text, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex whose capture ``group`` is a secret if it has at least ``shortest`` characters.

    The capture group must end where the match ends.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Flags a run of ASCII ``alphabet`` characters if any ``window`` reaches ``bits`` of entropy.

    Runs of more than ``longest`` characters are left to a rule with a wider window.
    """

    kind: str
    alphabet: str
    window: int
    bits: float
    longest: int | None = None


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/_-"

ENTROPY_RULES = (
    # Random windows of these sizes average 3.4 and 4.2 bits per character, respectively.
    EntropyRule("entropy_hex", string.hexdigits, window=20, bits=3.0),
    EntropyRule("entropy_base64", _BASE64_ALPHABET, window=24, bits=4.0),
    # These thresholds are roughly the first percentile for random windows of each alphabet.
    EntropyRule("entropy_base64", _BASE64_ALPHABET, window=20, bits=3.7, longest=23),
    EntropyRule(
        "entropy_lower", string.ascii_lowercase + string.digits, window=20, bits=3.4
    ),
    EntropyRule(
        "entropy_upper", string.ascii_uppercase + string.digits, window=20, bits=3.4
    ),
    EntropyRule(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, bits=3.3
    ),
)

# Common false positives: harmless strings that can have high entropy.
ALLOWLIST_PATTERNS = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^[0-9]+$",  # long numbers
    r"(?i)example|placeholder|abcdefgh|0123456789",  # placeholders and sequential characters
    r"^(?:[A-Z]?+[a-z]{2,}+)++$",  # long words and camelCase identifiers
    r"^(?!.{24})[/_-]*+(?:[A-Z]?+[a-z]{2,}+[/_-]*+)++$",  # short identifiers with separators
    r"^[/_-]*+(?:(?:[A-Z]?+[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,2}+(?:[/_+-]++|$))++$",  # paths, slugs
)

REPLACEMENT = "[REDACTED]"

# Entropy terms are fixed-point integers, so incremental updates do not accumulate rounding error.
_FIXED_POINT_SCALE = 1 << 32
_WINDOWS_PER_CHUNK = 512


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets using regex patterns (``shapes``) and entropy rules (``classes``).

    ``allowed`` patterns suppress entropy findings, but never pattern matches. A pattern's span
    covers only the secret by default. With ``whole_matches`` it covers the entire match, such as
    an assignment including its keyword.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[EntropyRule] = ENTROPY_RULES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    whole_matches: bool = False

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each input row; see ``spans`` for the format.

        Null and empty texts have no spans, and long texts are scanned in full. Null and duplicate
        ids are passed through, and other columns are ignored.
        """
        return select_id_and_text(docs).select(
            "doc_id", self.spans(col("text")).alias("spans")
        )

    def redact(
        self,
        docs: DataFrame,
        replacement: str = REPLACEMENT,
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace the secrets in ``text`` with ``replacement``, preserving all rows and columns.

        Overlapping or adjacent spans are merged into one replacement. If ``length_column`` exists,
        it is recomputed for redacted texts. All other values, including nulls, are unchanged.
        """
        row = col("row")
        text = col("row")["text"].cast("string")
        spans = self.spans(text_or_empty()).alias("spans")
        redacted = when(
            size("spans") > 0, _replace_spans(text, col("spans"), replacement)
        )
        rows = docs.select(struct("*").alias("row"), spans).select(
            row, redacted.alias("cleaned")
        )
        updates = {"text": coalesce("cleaned", text)}
        if length_column in docs.columns:
            updates[length_column] = coalesce(length("cleaned"), row[length_column])
        return rows.select(
            [updates.get(name, row[name]).alias(name) for name in docs.columns]
        )

    def spans(self, text: Column) -> Column:
        """Return an array of (``kind``, ``start``, ``end``) structs for the secrets in ``text``.

        Offsets are zero-based code points, and ``end`` is exclusive. Spans of the same kind never
        overlap. Spans are sorted by start, then by rule order.
        """
        findings = [
            (pattern.kind, self._find_shape(text, pattern)) for pattern in self.shapes
        ]
        findings += [
            (rule.kind, self._find_random(text, rule)) for rule in self.classes
        ]
        ranked = [
            _to_labelled_spans(matches, rank, kind)
            for rank, (kind, matches) in enumerate(findings)
        ]
        return transform(
            sort_array(concat(*ranked)),
            lambda span: struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )

    def _find_shape(self, text: Column, rule: SecretPattern) -> Column:
        matches = _find_matches(text, rule.pattern, rule.group, self.whole_matches)
        return F.filter(matches, lambda match: length(match["value"]) >= rule.shortest)

    def _find_random(self, text: Column, rule: EntropyRule) -> Column:
        def is_secret(match: Column) -> Column:
            is_allowlisted = reduce(
                or_, map(match["value"].rlike, self.allowed), lit(False)
            )
            within_max_length = (
                length(match["value"]) <= rule.longest if rule.longest else lit(True)
            )
            return (
                within_max_length
                & ~is_allowlisted
                & _has_high_entropy(match["value"], rule)
            )

        candidate_pattern = f"[{re.escape(rule.alphabet)}]{{{rule.window},}}"
        return F.filter(_find_matches(text, candidate_pattern), is_secret)


def max_window_entropy(candidate: Column, rule: EntropyRule) -> Column:
    """Return the maximum entropy, in bits per character, over all full windows of ``candidate``.

    ``candidate`` must be a run of characters from the rule's alphabet. With character counts c, a
    window of w characters has entropy log2(w) - sum(c log2 c) / w. Sliding the window changes only
    the counts of the entering and leaving characters, so each step updates two terms of that sum.
    """
    width = rule.window
    terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(count or 1))
        for count in range(width + 1)
    ]
    term_deltas = array_literal(
        [after - before for before, after in zip(terms, terms[1:])], "array<bigint>"
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            counts = state["counts"]
            entering = symbols[index]
            leaving = get(symbols, index - width)
            leaving_delta = coalesce(term_deltas[counts[leaving] - 1], lit(0))
            total = state["total"] + term_deltas[counts[entering]] - leaving_delta
            new_counts = transform(
                counts,
                lambda count, symbol: count
                + when(symbol == entering, 1).when(symbol == leaving, -1).otherwise(0),
            )
            min_total = when(index < width, total).otherwise(
                least(state["lowest"], total)
            )
            return when(entering == leaving, state).otherwise(
                make_state(new_counts, total, min_total)
            )

        zero = lit(0).cast("long")
        initial_state = make_state(array_repeat(lit(0), len(rule.alphabet)), zero, zero)
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbol_indices = transform(
        split(candidate, ""), lambda character: instr(lit(rule.alphabet), character) - 1
    )
    return (terms[width] - _let(symbol_indices, compute_min_total)) / (
        width * _FIXED_POINT_SCALE
    )


def _has_high_entropy(candidate: Column, rule: EntropyRule) -> Column:
    """Check ``candidate`` in overlapping chunks, stopping at the first high-entropy chunk."""

    def check_chunks(candidate_bytes: Column) -> Column:
        def meets_threshold(start: Column) -> Column:
            chunk = substring(
                candidate_bytes, start + 1, _WINDOWS_PER_CHUNK + rule.window - 1
            )
            return max_window_entropy(chunk.cast("string"), rule) >= rule.bits

        last_start = length(candidate_bytes) - rule.window
        return exists(
            sequence(lit(0), last_start, lit(_WINDOWS_PER_CHUNK)), meets_threshold
        )

    return _let(candidate.cast("binary"), check_chunks)


def _find_matches(
    text: Column, pattern: str, group: int = 0, span_full_match: bool = False
) -> Column:
    """Return the ``value``, ``spanned`` text and ``end`` offset of each regex match.

    End offsets are prefix sums of the lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        full_matches = regexp_extract_all(text, lit(pattern), 0) if group else values
        lengths = zip_with(
            gaps, full_matches, lambda gap, match: length(gap) + length(match)
        )
        spanned = full_matches if span_full_match else values
        ends = _prefix_scan(lengths, add)
        matches = arrays_zip(
            values.alias("value"), spanned.alias("spanned"), ends.alias("end")
        )
        return when(size(values) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), group), add_offsets)


def _to_labelled_spans(matches: Column, rank: int, kind: str) -> Column:
    """Convert matches to span structs. The field order determines how spans sort."""
    return transform(
        matches,
        lambda match: struct(
            (match["end"] - length(match["spanned"])).alias("start"),
            lit(rank).alias("rank"),
            lit(kind).alias("kind"),
            match["end"].alias("end"),
        ),
    )


def _replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Join the text outside all spans with ``replacement``, slicing UTF-32 for random access."""
    gap_starts = concat(array(lit(0)), _prefix_scan(spans["end"], greatest))
    gap_ends = concat(spans["start"], array(length(text)))
    candidate_gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("size")),
    )
    gaps = F.filter(
        candidate_gaps,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == size(spans)),
    )

    def extract_gaps(utf32_text: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = substring(utf32_text, 4 * gap["start"] + 1, 4 * gap["size"])
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), gap_bytes), "UTF-32")

        return transform(gaps, decode_gap)

    return array_join(_let(encode(text, "UTF-32"), extract_gaps), replacement)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) by stride doubling."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(value: Column, index: Column) -> Column:
            return combine(value, coalesce(get(acc, index - stride), lit(0)))

        return when(stride < size(acc), transform(acc, combine_at_stride)).otherwise(
            acc
        )

    return aggregate(
        array_literal([1 << bit for bit in range(31)], "array<int>"), values, scan_step
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]
