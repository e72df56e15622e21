"""Classify licence paragraphs with logistic regression on word n-grams and template matching."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import lengths_to_offsets, parent_indices
from cytoscore.llm.kernels.learning import SEED, SparseRows, fit_logistic, softmax
from cytoscore.llm.kernels.words import TokenizedTexts

UNKNOWN = "unknown"
MAX_ORDER = 3
HOLDOUT_FRACTION = 0.2
# A line ending in a letter, digit, comma or hyphen is treated as wrapped, so its paragraph
# continues on the next line. Trailing whitespace is ignored.
LINE = r"(?>\S(?:[^\r\n]*\S)?)"
PARAGRAPH = re.compile(rf"{LINE}(?:(?<=[\w,-])[^\S\n]*+\n[^\S\r\n]*+{LINE})*+")
LETTERS = re.compile(r"[a-z]+")
# Like numbers, these words only identify a licence version, so template matching ignores them.
VERSION_WORDS = frozenset({"generic", "international", "unported", "v", "version"})
# Open licences often start with this phrase too, up to RIGHTS_RESERVED_WINDOW paragraphs before
# the licence grant.
RIGHTS_RESERVED = re.compile(r"all\W+rights\W+reserved", re.IGNORECASE)
RIGHTS_RESERVED_WINDOW = 3


def word_pairs(text: str) -> set[tuple[str, str]]:
    words = LETTERS.findall(text.lower())
    return set(pairwise(word for word in words if word not in VERSION_WORDS))


class TemplateMatcher:
    """Scores a paragraph against the templates of each licence family."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        self._pairs = {
            family: list(map(word_pairs, texts)) for family, texts in templates.items()
        }
        counts = Counter(
            pair for bigrams in self._pairs.values() for pair in set().union(*bigrams)
        )
        self._weights = {pair: n_families**-2 for pair, n_families in counts.items()}

    def similarities(self, paragraph: str, families: Sequence[str]) -> list[float]:
        """Return, per family, the highest fraction of a template's bigrams in the paragraph."""
        pairs = word_pairs(paragraph)
        return [
            max(
                self._share(template & pairs, template)
                for template in self._pairs[family]
            )
            for family in families
        ]

    def _share(
        self, matched: set[tuple[str, str]], template: set[tuple[str, str]]
    ) -> float:
        """Return the lower of the unweighted and weighted fractions of template bigrams matched.

        Weighting is needed because related licences differ by only a word or two.
        """
        if not matched:
            return 0.0
        overlap, total = (
            math.fsum(map(self._weights.get, pairs)) for pairs in (matched, template)
        )
        return min(len(matched) / len(template), overlap / total)


class NgramVectorizer:
    """Builds a binary feature for each word 1- to 3-gram in the given texts, plus a bias term."""

    def __init__(self, texts: Sequence[str]) -> None:
        words = TokenizedTexts.of(pa.array(texts, pa.large_string()))
        self._vocabulary = words.spellings.unique()
        self._keys = np.unique(self._ngrams(words)[1])
        self.width = len(self._keys) + 1

    def rows(self, paragraphs: Sequence[str]) -> SparseRows:
        """Return a binary feature row for each paragraph, ignoring n-gram frequency."""
        rows, keys = self._ngrams(
            TokenizedTexts.of(pa.array(paragraphs, pa.large_string()))
        )
        columns = np.searchsorted(self._keys, keys)
        known = self._keys.take(columns, mode="clip") == keys
        row_starts = np.arange(len(paragraphs) + 1) * self.width
        flat_idx = np.sort(
            np.append(row_starts[rows[known]] + columns[known], row_starts[1:] - 1)
        )
        flat_idx = flat_idx[np.diff(flat_idx, prepend=-1) > 0]
        ones = np.ones(len(flat_idx), np.float32)
        return SparseRows(
            np.searchsorted(flat_idx, row_starts), flat_idx % self.width, ones
        )

    def _ngrams(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and key of each n-gram of in-vocabulary words.

        A key encodes each word as one digit in base ``len(vocabulary) + 1``.
        """
        digits = np.append(words.numbers(self._vocabulary), -1).astype(np.int64) + 1
        row_indices = np.append(parent_indices(words.offsets), -1)
        ends = np.flatnonzero(digits)
        rows, keys = [row_indices[ends]], [digits[ends]]
        for _ in range(1, MAX_ORDER):
            can_extend = (digits[ends + 1] > 0) & (row_indices[ends + 1] == rows[-1])
            ends = ends[can_extend] + 1
            rows.append(row_indices[ends])
            keys.append(
                keys[-1][can_extend] * (len(self._vocabulary) + 1) + digits[ends]
            )
        return np.concatenate(rows), np.concatenate(keys)


class LicenseClassifier:
    """Multinomial logistic regression over the licence families, with 'unknown' as class 0.

    A 20% holdout set is used to calibrate the temperature and the bias of the 'unknown' class.
    """

    def __init__(
        self,
        vectorizer: NgramVectorizer,
        matcher: TemplateMatcher,
        paragraphs: Sequence[str],
        labels: Sequence[str],
    ) -> None:
        self._space, self._templates = vectorizer, matcher
        self.classes = [UNKNOWN, *sorted(set(labels) - {UNKNOWN})]
        features = vectorizer.rows(paragraphs)
        targets = np.equal.outer(labels, self.classes)
        held_out = np.random.default_rng(SEED).random(len(features)) < HOLDOUT_FRACTION
        train = features.take(np.flatnonzero(~held_out))
        weights = fit_logistic(
            train, targets[~held_out], vectorizer.width, softmax, penalty=1e-4
        )
        margins = features.take(np.flatnonzero(held_out)).times(weights)
        temperature, bias = _fit_calibration(margins, targets[held_out])
        weights[-1, 0] += bias
        self._weights = weights / np.float32(temperature)

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        return softmax(self._space.rows(paragraphs).times(self._weights).astype(float))

    def scan(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> Sequence:
        """Return the paragraph count and licence notices for each text.

        A notice is emitted for each (paragraph, family) pair that reaches ``min_probability``.
        """
        matches_by_row = [
            list(PARAGRAPH.finditer(text or "")) for text in texts.to_pylist()
        ]
        paragraphs = [paragraph for matches in matches_by_row for paragraph in matches]
        counts = [len(matches) for matches in matches_by_row]
        row_indices = parent_indices(lengths_to_offsets(counts))
        probabilities = self.probabilities([paragraph[0] for paragraph in paragraphs])[
            :, 1:
        ]
        predictions_by_row: list[list[tuple]] = [[] for _ in matches_by_row]
        for i, class_idx in np.argwhere(probabilities >= min_probability):
            prediction = self.classes[class_idx + 1], probabilities[i, class_idx]
            predictions_by_row[row_indices[i]].append((i, paragraphs[i], *prediction))
        return counts, [
            self._notices(preds, min_similarity) for preds in predictions_by_row
        ]

    def _notices(
        self, predictions: Sequence[tuple], min_similarity: float
    ) -> list[tuple]:
        """Validate one text's predictions against the templates and return its notices.

        Each prediction is a (paragraph index, paragraph match, family, probability) tuple.
        """

        def template_similarity(text: str, family: str) -> float:
            return self._templates.similarities(text, [family])[0]

        grants = {
            (i, family)
            for i, paragraph, family, _ in predictions
            if template_similarity(RIGHTS_RESERVED.sub("", paragraph[0]), family)
            >= min_similarity
        }
        near_grant = {
            i - lag for i, _ in grants for lag in range(RIGHTS_RESERVED_WINDOW + 1)
        }
        notices = []
        for i, paragraph, family, probability in predictions:
            score = template_similarity(paragraph[0], family)
            confirmed = score >= min_similarity
            superseded = confirmed and i in near_grant and (i, family) not in grants
            notices.append(
                (family, *paragraph.span(), probability, score, confirmed, superseded)
            )
        return notices


def _fit_calibration(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid search for the temperature and class 0 bias that minimise log loss."""
    is_unknown = np.arange(margins.shape[1]) == 0

    def log_loss(params: tuple[float, float]) -> float:
        temperature, bias = params
        return -np.log(
            softmax((margins + bias * is_unknown) / temperature)[targets] + 1e-12
        ).sum()

    grid = [
        (t, bias) for t in np.geomspace(0.4, 2.5, 13) for bias in np.linspace(-3, 3, 13)
    ]
    return min(grid, key=log_loss)
