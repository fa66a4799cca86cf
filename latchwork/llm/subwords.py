"""A text classifier over averaged embeddings of hashed word and character n-grams.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

# Long texts are hashed in blocks of this many characters to bound the size of temporary arrays.
_BLOCK_CHARACTERS = 1 << 18

# Odd multipliers for bit mixing: the 32-bit FNV prime and the golden ratio constant.
_FNV_PRIME = np.uint32(0x01000193)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Reserved features: one emitted once per text, and one shared by all bigrams of identical words.
_END_OF_TEXT = np.zeros(1, np.uint32)
_REPEATED_WORD_HASH = np.uint32(1)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size (``2 ** bucket_bits`` embeddings) and training hyperparameters."""

    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 8
    learning_rate: float = 0.5
    seed: int = 1


class TrainingExample(NamedTuple):
    """A labelled text, stored as its distinct feature ``buckets`` and their relative frequencies."""

    buckets: np.ndarray
    shares: np.ndarray
    label: int


@dataclass
class SubwordModel:
    """One embedding per feature bucket, and a linear layer from the mean embedding to class logits."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[TrainingExample], classes: int, config: TrainingConfig
    ) -> "SubwordModel":
        """Minimize the softmax loss using SGD with linear learning rate decay."""
        rng = np.random.default_rng(config.seed)
        output_weights = rng.normal(size=(config.dimensions, classes))
        model = cls(
            np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
            (output_weights / np.linalg.norm(output_weights, axis=0)).astype(
                np.float32
            ),
            np.zeros(classes, np.float32),
        )
        indices = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(config.epochs)]
        )
        for step, index in enumerate(indices):
            model._descend(
                examples[index], config.learning_rate * (1 - step / len(indices))
            )
        return model

    def probabilities(self, text: str) -> np.ndarray:
        """Predict class probabilities using all features of the full text."""
        bucket_bits = len(self.embeddings).bit_length() - 1
        logit_sum = np.zeros(len(self.bias))
        num_features = 0
        for buckets in _iter_feature_blocks(text, bucket_bits):
            logit_sum += self._bucket_logits.take(buckets, axis=1).sum(
                axis=1, dtype=np.float64
            )
            num_features += len(buckets)
        return _softmax(logit_sum / num_features + self.bias)

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        """Precompute per-bucket logits, since averaging commutes with the linear output layer."""
        return np.ascontiguousarray((self.embeddings @ self.output).T)

    def _descend(self, example: TrainingExample, learning_rate: float) -> None:
        buckets, weights, label = example
        embeddings = self.embeddings.take(buckets, axis=0)
        hidden = weights @ embeddings
        logit_grad = _softmax(hidden @ self.output + self.bias)
        logit_grad[label] -= 1
        # Normalize the step sizes so the update to the mean embedding is independent of text length.
        step_sizes = weights * (learning_rate / (weights @ weights))
        self.embeddings[buckets] = embeddings - np.outer(
            step_sizes, self.output @ logit_grad
        )
        self.output -= np.outer(hidden, logit_grad) * (
            learning_rate / (1 + hidden @ hidden)
        )
        self.bias -= learning_rate * logit_grad


def feature_shares(text: str, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a text and their weights in its mean embedding."""
    blocks = [
        np.unique(block, return_counts=True)
        for block in _iter_feature_blocks(text, bucket_bits)
    ]
    block_buckets, counts = map(np.concatenate, zip(*blocks))
    buckets, inverse_indices = np.unique(block_buckets, return_inverse=True)
    weights = np.bincount(inverse_indices, counts) / counts.sum()
    return buckets.astype(np.int32), weights.astype(np.float32)


def _iter_feature_blocks(text: str, bucket_bits: int) -> Iterator[np.ndarray]:
    yield _END_OF_TEXT
    for start in range(0, len(text), _BLOCK_CHARACTERS):
        if words := text[start : start + _BLOCK_CHARACTERS].split():
            yield (_ngram_hashes(words) * _HASH_MULTIPLIER) >> np.uint32(
                32 - bucket_bits
            )


def _ngram_hashes(words: list[str]) -> np.ndarray:
    """Hash all character 3-grams and 4-grams, and all word unigrams and bigrams."""
    code_points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    char_3grams = (
        code_points[:-2] * _FNV_PRIME + code_points[1:-1]
    ) * _FNV_PRIME + code_points[2:]
    char_4grams = char_3grams[:-1] * _FNV_PRIME + code_points[3:]
    space_indices = np.flatnonzero(code_points == ord(" "))[:-1]
    in_word_hashes = _mix_hashes(char_3grams)
    in_word_hashes[space_indices[1:] - 1] = 0
    unigrams = np.add.reduceat(in_word_hashes, space_indices, dtype=np.uint32)
    first, second = unigrams[:-1], unigrams[1:]
    bigrams = np.where(
        first == second, _REPEATED_WORD_HASH, _mix_hashes(first) + second
    )
    return np.concatenate([char_3grams, char_4grams, unigrams, bigrams])


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint32(15))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
