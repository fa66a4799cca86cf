"""Infer a site's template as a union-free regular expression over its pages' tags and texts.

The approach follows Crescenzi, Mecca and Merialdo (VLDB 2001). Each page starts as an expression
that matches only itself. Two expressions are aligned, and each mismatch is resolved by
generalizing: differing texts become a slot, an unmatched copy of an adjacent term becomes a
repetition, and any other unmatched term becomes optional. The result is also an expression, so
wrappers inferred from different pages in different tasks are merged in the same way.
"""

import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from itertools import islice, pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import xxhash
from numpy.typing import ArrayLike

from latchwork.llm.html_tree import HEADING_TAGS, TEXT, Node

# A group matches its members in order, any number of times, and every member is optional.
# Prose always forms a group; record groups are created where a sequence of elements repeats.
PROSE = "#prose"
RECORD = "#record"
GROUP_LABELS = (PROSE, RECORD)

_PROSE_TAGS = HEADING_TAGS | {
    TEXT,
    *"p ul ol li dl dt dd blockquote pre figure".split(),
}

# Minimum number of consecutive similar sequences needed to detect a list from a single page.
_MIN_LIST_REPEATS = 4

# These tags are too generic for a matching label alone to make two elements similar.
_GENERIC_TAGS = frozenset("div td tr table".split())


@dataclass(slots=True, eq=False)
class Term:
    """A text, element or group in a wrapper, with statistics aggregated over its matches.

    ``digest`` is the hash of the term's texts, or None once they differ between matches. A text
    term without a digest is a slot. ``blocks`` holds the nodes a text term matched during extraction.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    matches: int = 1
    characters: int = 0
    linked: int = 0
    digest: int | None = None
    blocks: list[Node] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The label without its class and id tokens."""
        return self.label.partition(" ")[0]

    def __str__(self) -> str:
        rendered: dict[Term, str] = {}
        for term in reversed(flatten_terms(self)):
            inner = "".join(map(rendered.pop, term.children))
            if term.label == TEXT:
                inner = "#slot" if term.digest is None else "#fixed"
            elif term.label not in GROUP_LABELS:
                inner = f"<{term.label}>{inner}</{term.tag}>"
            quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            rendered[term] = f"({inner}){quantifier}" if quantifier else inner
        return rendered[self]

    def to_plain(self) -> list:
        """Serialize to one JSON-compatible list per term, in breadth-first order, omitting ``blocks``."""
        return [
            [term.label, len(term.children), term.optional, term.repeated]
            + [term.matches, term.characters, term.linked, term.digest]
            for term in flatten_terms(self)
        ]

    @classmethod
    def from_plain(cls, rows: list) -> "Term":
        """Deserialize a term from the output of ``to_plain``."""
        terms = [cls(label, [], *rest) for label, _, *rest in rows]
        child_iter = islice(terms, 1, None)
        for term, row in zip(terms, rows):
            term.children += islice(child_iter, row[1])
        return terms[0]


class _TermFeatures(NamedTuple):
    """Features for comparing terms: label, child labels, text length and link density."""

    label: str
    parts: frozenset[str]
    size: float
    links: float


# A coroutine that yields each pair of terms to be merged before it resumes. ``_run_trampoline``
# runs these on an explicit stack, because page nesting can exceed Python's recursion limit.
_Result = TypeVar("_Result")
_MergeCoroutine = Generator[tuple[Term, Term], None, _Result]


def build_page_wrapper(page: Node, keep_blocks: bool = False) -> Term:
    """Build the wrapper for a single page, collapsing only the lists detectable from that page alone."""
    nodes = [page]
    for parent in nodes:
        nodes += parent.children
    terms_by_node_id: dict[int, Term] = {}
    for node in reversed(nodes):
        if node.tag == TEXT:
            digest = xxhash.xxh3_64_intdigest(node.text.encode())
            blocks = [node] if keep_blocks else []
            text_length = len(node.text)
            term = Term(
                TEXT,
                characters=text_length,
                linked=node.linked,
                digest=digest,
                blocks=blocks,
            )
        else:
            term = Term(node.label, digest=0)
            _run_trampoline(
                _populate_children(
                    term, [terms_by_node_id.pop(id(child)) for child in node.children]
                )
            )
        terms_by_node_id[id(node)] = term
    return terms_by_node_id[id(page)]


def generalize(wrapper: Term, other: Term) -> Term:
    """Generalize ``wrapper`` in place to match everything ``other`` does. Do not reuse ``other``."""
    _run_trampoline(_merge_terms(wrapper, other))
    return wrapper


def flatten_terms(term: Term) -> list[Term]:
    """Return a term and all its descendants in breadth-first order."""
    terms = [term]
    for parent in terms:
        terms += parent.children
    return terms


def _run_trampoline(coroutine: _MergeCoroutine[None]) -> None:
    stack = [coroutine]
    while stack:
        if pair := next(stack[-1], None):
            stack.append(_merge_terms(*pair))
        else:
            stack.pop()


def _populate_children(element: Term, children: list[Term]) -> _MergeCoroutine[None]:
    terms: list[Term] = []
    for term in children:
        element.digest = hash((element.digest, term.digest))
        element.characters += term.characters
        element.linked += term.linked
        if term.tag not in _PROSE_TAGS:
            terms.append(term)
            continue
        if not terms or terms[-1].label != PROSE:
            terms.append(Term(PROSE, repeated=True, digest=0))
        terms[-1].digest = hash((terms[-1].digest, term.digest))
        yield from _add_group_member(terms[-1], term)
    element.children = yield from _collapse_repeats(terms)


def _merge_terms(wrapper: Term, other: Term) -> _MergeCoroutine[None]:
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.matches += other.matches
    if wrapper.digest != other.digest:
        wrapper.digest = None
    if wrapper.label in GROUP_LABELS:
        for member in other.children:
            yield from _add_group_member(wrapper, member)
        return
    wrapper.characters += other.characters
    wrapper.linked += other.linked
    wrapper.blocks += other.blocks
    if wrapper.label != TEXT:
        wrapper.children = yield from _align_sequences(wrapper.children, other.children)


def _add_group_member(group: Term, term: Term) -> _MergeCoroutine[None]:
    group.characters += term.characters
    group.linked += term.linked
    for member in group.children:
        if member.label == term.label:
            yield member, term
            return
    term.optional = True
    group.children.append(term)


def _align_sequences(
    left: list[Term], right: list[Term]
) -> _MergeCoroutine[list[Term]]:
    """Merge two sequences into one that matches both. Unmatched terms become optional or repeated."""
    labels = [term.label for term in left]
    if labels == [term.label for term in right] and len(set(labels)) == len(labels):
        yield from zip(left, right)
        return left
    merged: list[Term] = []
    left_start = right_start = 0
    for left_index, right_index in [
        *_find_aligned_pairs(left, right),
        (len(left), len(right)),
    ]:
        for unmatched in left[left_start:left_index] + right[right_start:right_index]:
            unmatched.optional = True
            yield from _append_term(merged, unmatched)
        if left_index < len(left):
            yield left[left_index], right[right_index]
            yield from _append_term(merged, left[left_index])
        left_start = left_index + 1
        right_start = right_index + 1
    return (yield from _collapse_repeats(merged))


def _append_term(sequence: list[Term], term: Term) -> _MergeCoroutine[None]:
    """Append a term, or merge it into the preceding record group if that has a similar member."""
    last = sequence[-1] if sequence else None
    members = last.children if last and last.label == RECORD else []
    if any(
        _are_similar(_extract_features(member), _extract_features(term))
        for member in members
        if member.label == term.label
    ):
        yield from _add_group_member(last, term)
    else:
        sequence.append(term)


def _find_aligned_pairs(left: list[Term], right: list[Term]) -> list[tuple[int, int]]:
    """Return ascending index pairs of terms with equal labels, maximizing total similarity."""
    common_labels = {term.label for term in left} & {term.label for term in right}
    left_indices = [
        index for index, term in enumerate(left) if term.label in common_labels
    ]
    right_indices = [
        index for index, term in enumerate(right) if term.label in common_labels
    ]
    labels = [left[index].label for index in left_indices]
    if len(labels) == len(common_labels) and labels == [
        right[index].label for index in right_indices
    ]:
        return list(zip(left_indices, right_indices))
    score_rows = _iter_alignment_scores(
        [_extract_features(left[index]) for index in left_indices],
        [_extract_features(right[index]) for index in right_indices],
    )
    pairs, column = [], 0
    for left_index, (row, next_row) in zip(left_indices, pairwise(score_rows)):
        while row[column] != next_row[column]:
            column += 1
            if row[column - 1] != row[column]:
                pairs.append((left_index, right_indices[column - 1]))
                break
    return pairs


def _iter_alignment_scores(
    left: list[_TermFeatures], right: list[_TermFeatures]
) -> Iterator[np.ndarray]:
    """Yield the best alignment scores of each ``left`` suffix, longest first, against each ``right`` suffix.

    Each row of the dynamic programming table is computed from the next. Only evenly spaced
    checkpoint rows are stored and the rest are recomputed on demand, so about
    ``2 * sqrt(len(left))`` rows are in memory at once.
    """
    variants_by_label: dict[str, dict[frozenset[str], int]] = {}
    for index, other in enumerate(right):
        variants_by_label.setdefault(other.label, {}).setdefault(other.parts, index)
    variant_indices = np.array(
        [variants_by_label[other.label][other.parts] for other in right]
    )
    sizes = np.array([other.size for other in right])
    link_densities = np.array([other.links for other in right])

    def compute_row(next_row: np.ndarray, term: _TermFeatures) -> np.ndarray:
        jaccard = np.full(len(right), -np.inf)
        for child_labels, index in variants_by_label[term.label].items():
            jaccard[index] = (len(term.parts & child_labels) + 1) / (
                len(term.parts | child_labels) + 1
            )
        row = next_row.copy()
        match_scores = next_row[1:] + _similarity_score(
            term, jaccard[variant_indices], sizes, link_densities
        )
        row[:-1] = np.maximum(next_row[:-1], match_scores)
        return np.maximum.accumulate(row[::-1])[::-1]

    def compute_block(start: int, next_row: np.ndarray) -> list[np.ndarray]:
        rows = [next_row]
        for term in reversed(left[start : start + block_size]):
            rows.append(compute_row(rows[-1], term))
        return rows[:0:-1]

    block_size = math.isqrt(len(left)) + 1
    block_starts = range(0, len(left), block_size)
    checkpoints = [np.zeros(len(right) + 1)]
    for start in reversed(block_starts[1:]):
        checkpoints.append(compute_block(start, checkpoints[-1])[0])
    for start in block_starts:
        yield from compute_block(start, checkpoints.pop())
    yield np.zeros(len(right) + 1)


def _extract_features(term: Term) -> _TermFeatures:
    child_labels = frozenset(
        member.label
        for child in term.children
        for member in (child.children if child.label in GROUP_LABELS else [child])
    )
    size = term.characters / term.matches + 50
    return _TermFeatures(
        term.label, child_labels, size, term.linked / (term.characters + 1)
    )


def _similarity_score(
    term: _TermFeatures, jaccard: ArrayLike, size: ArrayLike, link_density: ArrayLike
) -> ArrayLike:
    """Score similarity from 1 to 4 against one or more terms with the same label.

    ``jaccard`` is the Jaccard similarity of their child labels to those of ``term``.
    """
    size_ratio = np.minimum(term.size, size) / np.maximum(term.size, size)
    return 2 + jaccard + size_ratio - abs(term.links - link_density)


def _are_similar(left: _TermFeatures, right: _TermFeatures) -> bool:
    """Return whether two terms can be occurrences of the same repeated term."""
    if _term_signature(left) != _term_signature(right):
        return False
    return (
        left.label not in _GENERIC_TAGS
        or _similarity_score(left, 1.0, right.size, right.links) > 3.2
    )


def _term_signature(term: _TermFeatures) -> tuple:
    """Return the key that similar terms must share: the label, plus child labels for generic tags."""
    return term.label, term.parts if term.label in _GENERIC_TAGS else None


def _collapse_repeats(terms: list[Term]) -> _MergeCoroutine[list[Term]]:
    """Collapse each run of consecutive similar subsequences into one repeated term."""
    if len(terms) < 2 or len({term.label for term in terms}) == len(terms):
        return terms
    collapsed = []
    for start, period, end in _find_repeats(terms):
        run = terms[start:end]
        if period > 1:
            collapsed.append(Term(RECORD, repeated=True))
            for term in run:
                yield from _add_group_member(collapsed[-1], term)
        else:
            all_optional = all(term.optional for term in run)
            collapsed.append(run[0])
            for term in run[1:]:
                yield collapsed[-1], term
            collapsed[-1].optional = all_optional
            collapsed[-1].repeated |= len(run) > 1
    return collapsed


def _find_repeats(terms: list[Term]) -> Iterator[tuple[int, int, int]]:
    """Yield (start, shortest period, end) for each list and each term outside a list, in order.

    Two occurrences are enough for a list only if one of the terms is optional, i.e. absent from some pages.
    """
    num_terms = len(terms)
    features = list(map(_extract_features, terms))
    next_same_signature = [num_terms] * num_terms
    next_optional = [num_terms] * (num_terms + 1)
    first_index = {}
    for index in reversed(range(num_terms)):
        signature = _term_signature(features[index])
        next_same_signature[index], first_index[signature] = (
            first_index.get(signature, num_terms),
            index,
        )
        next_optional[index] = (
            index if terms[index].optional else next_optional[index + 1]
        )
    signature_ids = [first_index[_term_signature(term)] for term in features]

    def find_repeat_at(start: int) -> tuple[int, int]:
        second_start = next_same_signature[start]
        while True:
            period = second_start - start
            min_end_with_optional = max(second_start + period, next_optional[start] + 1)
            min_end = min(start + _MIN_LIST_REPEATS * period, min_end_with_optional)
            if min_end > num_terms:
                return 1, start + 1
            if signature_ids[min_end - 1] == signature_ids[min_end - 1 - period]:
                end = second_start
                while end < num_terms and _are_similar(
                    features[end - period], features[end]
                ):
                    end += 1
                if end >= min_end:
                    return period, end
            second_start = next_same_signature[second_start]

    start = 0
    while start < num_terms:
        period, end = find_repeat_at(start)
        yield start, period, end
        start = end
