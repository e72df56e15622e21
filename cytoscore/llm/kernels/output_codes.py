"""Language identification using error-correcting output codes (ECOC) over character n-grams.

Code construction follows Dietterich and Bakiri (JAIR 1995). Loss-weighted decoding follows
Escalera, Pujol and Radeva (TPAMI 2010).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import (
    lengths_to_offsets,
    slice_by_budget,
    segment_sums,
)
from cytoscore.llm.kernels.learning import (
    SEED,
    SparseRows,
    fit_logistic,
    sigmoid,
    softmax,
)
from cytoscore.llm.kernels.polynomial import MULTIPLIER

UNDETERMINED = "und"
MAX_ORDER = 4
HASH_BITS = 17
CHARS_PER_BATCH = 2**15
MAX_EXHAUSTIVE_CLASSES = 6
# Cap length scaling at this many characters to avoid overconfidence on long mixed-language texts.
SATURATION = 100


def build_codebook(n_classes: int) -> np.ndarray:
    """Build a +1/-1 codeword per class: an exhaustive code for few classes, otherwise random."""
    if n_classes <= MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, max(2, 2 ** (n_classes - 1)))
        return (splits >> np.arange(n_classes)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(SEED)
    signs = np.tile(
        np.arange(n_classes)[:, None] % 2 * 2 - 1, math.ceil(8 * math.log2(n_classes))
    )
    return max((rng.permuted(signs, axis=0) for _ in range(200)), key=minimum_distance)


def minimum_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) // 2
    return int(distances[np.triu_indices(len(code), 1)].min(initial=code.shape[1]))


def hash_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return within-word character n-gram hashes of shape (order, position) and per-text offsets.

    There is one position per letter and one per word end. Case and other characters are ignored.
    """
    lowered = [text.lower() + " " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(codes.view("U1"))
    follows_letter = np.roll(is_letter, 1)
    positions = np.flatnonzero(is_letter | follows_letter)
    codes = (codes * is_letter)[positions]
    follows_letter = follows_letter[positions]
    hashes = np.empty((MAX_ORDER, len(codes)), np.uint32)
    prev_hashes = np.uint32(0)
    for order in range(MAX_ORDER):
        hashes[order] = (prev_hashes + codes + np.uint32(order + 1 << 24)) * MULTIPLIER
        prev_hashes = np.roll(hashes[order], 1) * follows_letter
    offsets = np.searchsorted(
        positions, lengths_to_offsets([len(text) for text in lowered])
    )
    return hashes >> np.uint32(32 - HASH_BITS), offsets


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model with a binary classifier per bit and per-language decoding weights (``trust``)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[str]) -> LanguageModel:
        if not labels:
            zero_weights = np.zeros((2**HASH_BITS, 1), np.float32)
            return cls((), np.zeros((0, 1), int), zero_weights, np.zeros((0, 1)))
        languages, classes = np.unique(np.array(labels, object), return_inverse=True)
        code = build_codebook(len(languages))
        hashes, offsets = hash_ngrams(texts)
        lengths = np.diff(offsets)
        values = np.repeat(_ngram_weight(lengths), MAX_ORDER * lengths)
        features = SparseRows(MAX_ORDER * offsets, hashes.T.ravel(), values)
        weights = fit_logistic(
            features, code[classes] > 0, 2**HASH_BITS, sigmoid, penalty=1e-5
        )
        # Add-one smoothing keeps every decoding weight above zero.
        correct_counts = np.ones(code.shape)
        np.add.at(correct_counts, classes, features.times(weights) * code[classes] > 0)
        decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
        return cls(tuple(languages), code, weights, decoding_weights)

    def margins(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the classifier margins for each full text and a mask of texts with letters."""
        chunks = [
            (row, text[start : start + CHARS_PER_BATCH])
            for row, text in enumerate(texts)
            for start in range(0, len(text), CHARS_PER_BATCH)
        ]
        sums = np.zeros((len(texts), self.code.shape[1]))
        lengths = np.zeros(len(texts), np.int64)
        for batch in slice_by_budget(
            np.array([len(text) for _, text in chunks]), CHARS_PER_BATCH
        ):
            rows, chunk_texts = zip(*chunks[batch], strict=True)
            hashes, offsets = hash_ngrams(chunk_texts)
            position_scores = self.weights.take(hashes, axis=0).sum(axis=0)
            np.add.at(sums, list(rows), segment_sums(position_scores, offsets))
            np.add.at(lengths, list(rows), np.diff(offsets))
        return sums * _ngram_weight(lengths)[:, None], lengths > 0

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using each codeword's weighted log loss."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # The bits separating two languages are predicted from the same text and are correlated,
        # so scale the loss to count them as a single observation.
        return softmax(-losses * self.code.shape[1] / minimum_distance(self.code))

    def identify(self, texts: pa.Array, min_lead: float) -> Sequence:
        """Return each text's top language, its probability, the runner-up and an ambiguity flag."""
        margins, has_letter = self.margins(texts.fill_null("").to_pylist())
        # The first two columns are zero-valued placeholders for "no language" and "no runner-up".
        labels = np.array([UNDETERMINED, None, *self.languages], object)
        probs = np.zeros((len(texts), len(labels)))
        if self.languages:
            probs[has_letter, 2:] = self.decode(margins[has_letter])
        best, second = np.argsort(-probs, axis=1, kind="stable")[:, :2].T
        rows = np.arange(len(texts))
        is_ambiguous = (second > 1) & (
            probs[rows, best] - probs[rows, second] < min_lead
        )
        return (
            labels[best],
            probs[rows, best],
            labels[np.maximum(second, 1)],
            is_ambiguous,
        )


def _ngram_weight(lengths: np.ndarray) -> np.ndarray:
    """Return the length-normalised n-gram weight for each text, given its number of positions."""
    return (np.sqrt(np.minimum(lengths, SATURATION)) / np.maximum(lengths, 1)).astype(
        np.float32
    )
