"""Streaming Viterbi search for the best segmentation of a text into vocabulary pieces."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from typing import NamedTuple

# Maps (previous piece, piece) to a score of at most 0. The first piece has "" as its predecessor.
TransitionScorer = Callable[[str, str], float]

_UNKNOWN_PENALTY = 10.0
_TRANSITION_CACHE_SIZE = 1 << 19


def unigram_transition(scores: Mapping[str, float]) -> TransitionScorer:
    """Build a scorer from log probabilities. Out-of-vocabulary characters score below every piece."""
    unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
    return lambda _, piece: scores.get(piece, unknown_score)


def merge_transition(scores: Mapping[str, float]) -> TransitionScorer:
    """Build a scorer from BPE merge priorities, which are not additive along a path.

    A sequence of pieces is the byte-pair encoding of its text if and only if every adjacent pair is
    the encoding of its own text (Vieira et al., "Language Models over Canonical Byte-Pair
    Encodings", 2025). Forbidding all other transitions leaves that encoding as the only path.
    """

    def score_transition(previous: str, piece: str) -> float:
        expected = [previous, piece] if previous else [piece]
        return (
            0.0
            if _apply_bpe_merges(previous + piece, scores) == expected
            else -math.inf
        )

    return score_transition


def _apply_bpe_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
    pieces = list(text)
    while len(pieces) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(pieces, pieces[1:])
        ]
        best_score = max(pair_scores)
        if best_score == -math.inf:
            break
        index = pair_scores.index(best_score)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


class _Window(NamedTuple):
    """The matcher state for the longest suffix of the input that is a prefix of some piece."""

    # (piece, length, transition scores by previous piece) for each piece ending here, longest first.
    endings: list[tuple[str, int, Mapping[str, float]]]
    # Distance back to the start of each partial match.
    open_since: list[int]
    after: Mapping[str, "_Window"]


class _MemoDict(dict):
    """A dict that computes and caches each value on first access."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        self[key] = value = self._compute(key)
        return value


class StreamingViterbi:
    """Segments a character stream into pieces, yielding them incrementally.

    The lookback window is bounded by the longest piece. Regardless of later input, the best path
    passes through a boundary in the window where a partial match starts. Once the backpointers of
    those boundaries converge, the path up to that point is final, so it is yielded and discarded.
    """

    def __init__(self, pieces: Iterable[str], scorer: TransitionScorer):
        self._pieces = frozenset(pieces)
        self._stems = {
            piece[:length] for piece in self._pieces for length in range(1, len(piece))
        }
        self._longest = max(map(len, self._pieces), default=1)
        self._transition = scorer
        self._forget()

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. Out-of-vocabulary characters are yielded unchanged."""
        if self._steps > _TRANSITION_CACHE_SIZE:
            self._forget()
        window, neg_inf = self._windows[""], -math.inf
        # Score and last piece of the best path to each boundary, from the last committed one onward.
        scores, backpointers = [0.0], [""]
        for character in characters:
            window = window.after[character]
            best_score, best_piece = neg_inf, character
            for piece, length, transition_scores in window.endings:
                score = scores[-length] + transition_scores[backpointers[-length]]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if score == 0:
                        break
            scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) > self._longest and (
                end := _find_convergence_point(window, backpointers)
            ):
                yield from _backtrack_best_path(backpointers, end)
                del scores[:end], backpointers[:end]
        yield from _backtrack_best_path(backpointers, len(backpointers) - 1)

    def _forget(self) -> None:
        """Reset the window and transition score caches to limit their memory use."""
        self._windows = _MemoDict(self._window_at)
        self._gains = _MemoDict(
            lambda piece: _MemoDict(lambda previous: self._gain(previous, piece))
        )
        self._steps = 0

    def _gain(self, previous: str, piece: str) -> float:
        self._steps += 1
        return self._transition(previous, piece)

    def _window_at(self, context: str) -> _Window:
        suffixes = [context[start:] for start in range(len(context))]
        matched_pieces = [
            suffix for suffix in suffixes if suffix in self._pieces or len(suffix) == 1
        ]
        return _Window(
            [(piece, len(piece), self._gains[piece]) for piece in matched_pieces],
            [0, *(len(suffix) for suffix in suffixes if suffix in self._stems)],
            _MemoDict(lambda character: self._window_after(context + character)),
        )

    def _window_after(self, context: str) -> _Window:
        self._steps += 1
        while (
            len(context) > 1
            and context not in self._pieces
            and context not in self._stems
        ):
            context = context[1:]
        return self._windows[context]


def _find_convergence_point(window: _Window, backpointers: list[str]) -> int:
    """Return the last boundary shared by all survivor paths."""
    boundaries = {len(backpointers) - 1 - distance for distance in window.open_since}
    while len(boundaries) > 1:
        latest = max(boundaries)
        boundaries.remove(latest)
        boundaries.add(latest - len(backpointers[latest]))
    return boundaries.pop()


def _backtrack_best_path(backpointers: list[str], end: int) -> list[str]:
    path = []
    while end > 0:
        path.append(backpointers[end])
        end -= len(backpointers[end])
    return path[::-1]
