"""Single-pass SentencePiece tokenization using Viterbi search over an Aho-Corasick automaton."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import lengths_to_offsets, ranges
from cytoscore.llm.kernels.polynomial import MULTIPLIER, top_bits
from cytoscore.llm.kernels.words import binary_array, text_bytes

# SentencePiece's whitespace marker, the surface form of an unknown piece, and the penalty for an
# unknown piece relative to the lowest-scoring known piece.
SPACE = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0

# The smallest code points that need two, three and four bytes in UTF-8.
UTF8_LIMITS = (0x80, 0x800, 0x10000)
MAX_SHORT_SEGMENT_LENGTH = 64
CACHE_BITS = 20
# Wide enough for a code point or a state, and three fields pack into an int64.
FIELD_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """Regular pieces with their ids and scores, plus fallbacks for out-of-vocabulary characters.

    Scores are log probabilities (a unigram model), or merge priorities if ``merges`` is set (BPE).
    ``byte_ids`` holds the ids of the 256 byte pieces and is empty without byte fallback.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    normalise: Callable[[str], str]
    size: int
    unknown_id: int = 0
    byte_ids: Sequence[int] = ()
    merges: bool = False


class PieceAutomaton:
    """Aho-Corasick trie of pieces, with failure links and output links to the next shorter match.

    Each piece is identified by its terminal state. State 0 represents an unknown character.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for code in map(ord, piece):
                state = self._moves[state].setdefault(code, len(self._moves))
                if state == len(self._moves):
                    self._moves.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self._failure, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self._moves[0].values())
        while queue:
            state = queue.popleft()
            for code, child in self._moves[state].items():
                self._failure[child] = self.step(self._failure[state], code)
                self.output[child] = self.longest_piece(self._failure[child])
                queue.append(child)

    def step(self, state: int, code: int) -> int:
        while state and code not in self._moves[state]:
            state = self._failure[state]
        return self._moves[state].get(code, 0)

    def longest_piece(self, state: int) -> int:
        return state if self.piece[state] else self.output[state]


class PairCache:
    """Applies a function of two small integers elementwise, memoised in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._entries = np.full(2**CACHE_BITS, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << FIELD_BITS | right
        entries = self._entries[self._slots(keys)]
        misses = np.flatnonzero(entries >> FIELD_BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values = [
                self._function(*divmod(key, 2**FIELD_BITS)) for key in new_keys.tolist()
            ]
            new_entries = self._entries[self._slots(new_keys)] = (
                new_keys << FIELD_BITS | values
            )
            entries[misses] = new_entries[inverse]
        return entries & 2**FIELD_BITS - 1

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return top_bits(keys.view(np.uint64), CACHE_BITS).view(np.int64)


class MergeRule:
    """Checks whether BPE would leave two adjacent pieces unchanged.

    The BPE segmentation of a text is the only one that passes this check at every boundary.
    """

    def __init__(self, priorities: Mapping[str, float], pieces: Sequence[str]) -> None:
        self._priorities = priorities
        self._steps = cache(lambda state: self._history(pieces[state]))

    def allows(self, left: int, right: int) -> bool:
        """Replay the merges of both pieces and check that no cross-boundary merge applies first."""
        right_steps = self._steps(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = self._steps(left)
        left_idx = 0
        right_idx = 0
        while True:
            _, last, left_priority = left_steps[left_idx]
            first, _, right_priority = right_steps[right_idx]
            boundary_priority = self._priorities.get(last + first, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -inf:
                return True
            if left_priority >= right_priority:
                left_idx += 1
            else:
                right_idx += 1

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) for each BPE step of a piece.

        The list is empty if the merges do not produce the whole piece.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(a + b, -inf) for a, b in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                return []
            steps.append((symbols[0], symbols[-1], max_priority))
            i = priorities.index(max_priority)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*steps, (piece, piece, -inf)]


class Viterbi:
    """Single-pass Viterbi search that updates each position's score from the pieces ending there.

    The forward passes return a backpointer (the best piece) per position. Longer pieces win ties.
    """

    def __init__(self, vocabulary: Vocabulary, automaton: PieceAutomaton) -> None:
        pieces = automaton.piece
        self._automaton = automaton
        unknown_score = min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.width = np.array([len(piece) or 1 for piece in pieces])
        self._score = np.array(
            [vocabulary.scores.get(piece, unknown_score) for piece in pieces]
        )
        self._output = np.array(automaton.output)
        self._longest = np.array(
            [automaton.longest_piece(state) for state in range(len(pieces))]
        )
        # A character can only be skipped as unknown if it is not itself a piece.
        self._skip_score = np.full(sys.maxunicode + 1, unknown_score, np.float32)
        self._skip_score[[ord(piece) for piece in pieces if len(piece) == 1]] = -inf
        self._allows = (
            MergeRule(vocabulary.scores, pieces).allows if vocabulary.merges else None
        )
        self._step_all, self._allows_all = PairCache(automaton.step), PairCache(
            self._allows
        )

    def side_by_side(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised forward pass over many short segments, one character per step."""
        best_scores = np.zeros(len(codes))
        backpointers = np.zeros(len(codes), np.int64)
        pos = starts
        states = np.zeros_like(starts)
        n_read = 1
        while len(pos):
            states = self._step_all(states, codes[pos])
            best_scores[pos] = (
                best_scores[pos - 1] * (n_read > 1) + self._skip_score[codes[pos]]
            )
            match_pos, match = pos, self._longest[states]
            while len(active := np.flatnonzero(match)):
                match_pos = match_pos[active]
                match = match[active]
                prev_pos = match_pos - self.width[match]
                has_prev = self.width[match] < n_read
                score = (
                    np.where(has_prev, best_scores[prev_pos], 0) + self._score[match]
                )
                is_better = score > best_scores[match_pos]
                if self._allows:
                    is_better &= (
                        self._allows_all(backpointers[prev_pos] * has_prev, match) > 0
                    )
                idx = np.flatnonzero(is_better)
                best_scores[match_pos[idx]], backpointers[match_pos[idx]] = (
                    score[idx],
                    match[idx],
                )
                match = self._output[match]
                if self._allows:
                    match[idx] = 0
            active = np.flatnonzero(pos + 1 < ends)
            pos = pos[active] + 1
            ends = ends[active]
            states = states[active]
            n_read = n_read + 1
        return backpointers

    def alone(self, codes: np.ndarray) -> list[int]:
        """Run a scalar forward pass over one long segment, where vectorising only adds overhead."""
        automaton = self._automaton
        allows = cache(self._allows or (lambda left, right: True))
        best_scores, backpointers, state = [0.0], [0], 0
        for code in codes.tolist():
            state = automaton.step(state, code)
            max_score = best_scores[-1] + self._skip_score.item(code)
            best_match = 0
            match = automaton.longest_piece(state)
            while match:
                prev_pos = -self.width.item(match)
                score = best_scores[prev_pos] + self._score.item(match)
                if score > max_score and allows(backpointers[prev_pos], match):
                    max_score, best_match = score, match
                match = automaton.output[match]
            best_scores.append(max_score)
            backpointers.append(best_match)
        return backpointers[1:]

    def best_paths(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last position and state of each piece on the best path of each segment."""
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > MAX_SHORT_SEGMENT_LENGTH
        backpointers = self.side_by_side(codes, starts[~is_long], ends[~is_long])
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            backpointers[start:end] = self.alone(codes[start:end])
        on_path = np.zeros(len(codes), bool)
        while len(ends):
            on_path[ends - 1] = True
            ends = ends - self.width[backpointers[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]
        return np.flatnonzero(on_path), backpointers[on_path]


class PieceEncoder:
    """Encodes texts as lists of token ids, preserving nulls.

    Two characters that are never adjacent within a piece always have a token boundary between them.
    Texts are split at these boundaries and the segments are deduplicated, so each is encoded once.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._automaton = PieceAutomaton(vocabulary.ids)
        ids = [
            vocabulary.ids.get(piece, vocabulary.unknown_id)
            for piece in self._automaton.piece
        ]
        self._id_of = np.array(ids, np.int32)
        codes, offsets = _to_code_points(list(vocabulary.ids))
        self._is_joined = np.zeros(2**CACHE_BITS, bool)
        self._is_joined[np.delete(_pair_hashes(codes), offsets[1:-1] - 1)] = True

    @cached_property
    def _viterbi(self) -> Viterbi:
        """Build the search lazily in each task to avoid serialising its caches."""
        return Viterbi(self._vocabulary, self._automaton)

    def __call__(self, texts: pa.Array) -> pa.Array:
        normalised = list(
            map(self._vocabulary.normalise, texts.fill_null("").to_pylist())
        )
        codes, text_offsets = _to_code_points(normalised)
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self._is_joined[_pair_hashes(codes)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = binary_array(
            codes, codes.itemsize * np.diff(boundaries)
        ).dictionary_encode()
        data, byte_offsets = text_bytes(segments.dictionary)
        ids, offsets = self._encode(
            data.view(codes.dtype), byte_offsets // codes.itemsize
        )

        segment_indices = segments.indices.to_numpy()
        counts = np.diff(offsets)[segment_indices]
        ids = ids[ranges(offsets[segment_indices], counts)]
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        if not self._vocabulary.byte_ids:
            ids, offsets = _collapse_runs(ids, offsets, self._vocabulary.unknown_id)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ids, mask=texts.is_null()
        )

    def _encode(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all segments and the per-segment offsets."""
        positions, states = self._viterbi.best_paths(codes, offsets)
        ids = self._id_of[states]
        counts = np.ones_like(states)
        if self._vocabulary.byte_ids:
            oov_codes = codes[positions[states == 0]]
            counts[states == 0] += np.searchsorted(UTF8_LIMITS, oov_codes, "right")
            oov_bytes = np.frombuffer(
                oov_codes.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids = ids.repeat(counts)
            ids[(states == 0).repeat(counts)] = np.take(
                self._vocabulary.byte_ids, oov_bytes
            )
        return ids, lengths_to_offsets(counts)[np.searchsorted(positions, offsets)]


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) for text in texts])


def _pair_hashes(codes: np.ndarray) -> np.ndarray:
    return (codes[:-1] * MULTIPLIER + codes[1:]) * MULTIPLIER >> np.uint32(
        32 - CACHE_BITS
    )


def _collapse_runs(
    ids: np.ndarray, offsets: np.ndarray, id_: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive occurrences of ``id_`` within each text into a single token."""
    repeats = np.setdiff1d(
        np.flatnonzero((ids[1:] == id_) & (ids[:-1] == id_)) + 1, offsets
    )
    return np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)


class PieceDecoder:
    """Decodes lists of token ids to text, skipping control, out-of-range and null ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        surfaces = [b""] * (vocabulary.size + 1)
        surfaces[vocabulary.unknown_id] = UNKNOWN_SURFACE.encode()
        for piece, token_id in vocabulary.ids.items():
            surfaces[token_id] = piece.replace(SPACE, " ").encode()
        for byte, token_id in enumerate(vocabulary.byte_ids):
            surfaces[token_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._added_prefix = " " if vocabulary.normalise("a").startswith(SPACE) else ""

    def __call__(self, id_lists: pa.Array) -> list[str | None]:
        blank = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(blank).to_numpy()
        data, starts = text_bytes(
            self._surfaces.take(np.where(ids < 0, blank, ids.clip(0, blank)))
        )
        offsets = starts[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)
        )
        return [
            text.removeprefix(self._added_prefix) if is_valid else None
            for text, is_valid in zip(
                texts, id_lists.is_valid().to_pylist(), strict=True
            )
        ]


def encode_and_verify(
    texts: pa.Array, encoder: PieceEncoder, decoder: PieceDecoder
) -> Sequence:
    """Return each text's token ids, token count and whether it round-trips losslessly."""
    ids = encoder(texts)
    pairs = zip(decoder(ids), texts.to_pylist(), strict=True)
    return (
        ids,
        ids.value_lengths().fill_null(0),
        [decoded == text for decoded, text in pairs],
    )


def decode(id_lists: pa.Array, decoder: PieceDecoder) -> Sequence:
    return (decoder(id_lists),)
