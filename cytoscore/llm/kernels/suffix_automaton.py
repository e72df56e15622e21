"""Detect benchmark contamination in texts using a word-level generalised suffix automaton."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import run_offsets
from cytoscore.llm.kernels.words import TokenizedTexts


class SuffixAutomaton:
    """Accepts every substring of the given sequences, using at most two states per word.

    A state represents substrings with the same end positions. ``length`` is the length of its
    longest substring, and ``link`` is its suffix link, to the longest suffix in a different state.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word.

        Every word must occur in one of the indexed sequences.
        """
        transitions = self.moves
        suffix_links = self.link
        lengths = self.length
        state = length = 0
        for word in words:
            while word not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            yield state, length

    def window_states(self, sequence: Sequence[int], width: int) -> set[int]:
        """Return the states of all substrings of length ``width`` in an indexed sequence."""
        state, states = 0, set()
        for end, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.length[self.link[state]] >= width:
                state = self.link[state]
            if end >= width:
                states.add(state)
        return states

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._solid_target(last, word)
        new_state = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the transition's target state, cloning it if it also holds longer substrings."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(
            self.length[state] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, transitions: dict[int, int], suffix_link: int) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.length.append(length)
        return len(self.moves) - 1


class BenchmarkMatcher:
    """Matches word windows from benchmark items in texts, indexing windows by automaton state."""

    def __init__(
        self,
        items: Sequence[tuple[str | None, str]],
        window_size: int,
        item_coverage: float,
    ) -> None:
        words = TokenizedTexts.of(
            pa.array([text for _, text in items], pa.large_string())
        )
        self._vocabulary = words.spellings.unique()
        word_ids = words.numbers(self._vocabulary)
        sequences = [
            word_ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)

        # Per-state bitmask: bit w is set if a w-word window ends there or along its suffix links.
        self._widths = [0] * len(automaton.link)
        self._marks: dict[int, list[tuple[int, str | None]]] = {}
        self._narrowest = window_size
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            if width := min(window_size, math.ceil(item_coverage * len(sequence))):
                self._narrowest = min(self._narrowest, width)
                entry = (width, item_id)
                for state in automaton.window_states(sequence, width):
                    self._marks.setdefault(state, []).append(entry)
                    self._widths[state] |= 1 << width
        for state in np.argsort(automaton.length)[1:].tolist():
            self._widths[state] |= self._widths[automaton.link[state]]

    def __call__(self, texts: pa.Array, previous_bounds: pa.Array) -> Sequence:
        """Scan texts for benchmark matches.

        For each text, return the word count, matched word count, longest match length, matched item
        ids, span bounds and the text with matched spans removed (``None`` if nothing matched).

        Bounds are flattened (start, end) word offsets with exclusive ends. Spans found by other
        matchers are merged in from ``previous_bounds``.
        """
        words = TokenizedTexts.of(texts)
        spans = [
            list(batched(bounds or (), 2)) for bounds in previous_bounds.to_pylist()
        ]
        matches_by_row: list[set[tuple[int, int]]] = [set() for _ in spans]
        width_masks = self._widths
        for row, start, run in self._known_runs(words):
            for end, (state, length) in enumerate(self._automaton.walk(run), start + 1):
                if length >= self._narrowest and (
                    mask := width_masks[state] & ((2 << length) - 1)
                ):
                    spans[row].append((end - mask.bit_length() + 1, end))
                    matches_by_row[row].add((state, length))
        spans = [_merged(hits) for hits in spans]
        return (
            np.diff(words.offsets),
            [sum(end - start for start, end in hits) for hits in spans],
            [
                max((length for _, length in matches), default=0)
                for matches in matches_by_row
            ],
            [self._items(matches) for matches in matches_by_row],
            [[bound for span in hits for bound in span] for hits in spans],
            [
                _remove_word_spans(words, row, hits) if hits else None
                for row, hits in enumerate(spans)
            ],
        )

    def _known_runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, start offset, word ids) for each in-vocabulary run long enough for a window.

        Matches cannot span an out-of-vocabulary word, since it would reset the automaton.
        """
        word_ids = words.numbers(self._vocabulary)
        bounds = np.sort(
            np.concatenate([run_offsets(word_ids >= 0), words.offsets]), kind="stable"
        )
        candidates = np.flatnonzero(np.diff(bounds) >= self._narrowest)
        candidates = candidates[word_ids[bounds[candidates]] >= 0]
        rows = np.searchsorted(words.offsets, bounds[candidates], "right") - 1
        for row, start, end in zip(
            rows, bounds[candidates], bounds[candidates + 1], strict=True
        ):
            yield row, int(start - words.offsets[row]), word_ids[start:end].tolist()

    def _items(self, matches: set[tuple[int, int]]) -> list[str]:
        item_ids, visited = set(), set()
        for state, length in matches:
            while self._widths[state] and (state, length) not in visited:
                visited.add((state, length))
                item_ids.update(
                    id_ for width, id_ in self._marks.get(state, ()) if width <= length
                )
                state = self._automaton.link[state]
                length = self._automaton.length[state]
        return sorted(item_ids - {None})


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove_word_spans(words: TokenizedTexts, row: int, spans: list[list[int]]) -> str:
    word_offset = words.offsets[row]
    position = words.text_offsets[row]
    chunks = []
    for start, end in spans:
        chunks.append(words.data[position : words.starts[word_offset + start]])
        position = words.ends[word_offset + end - 1]
    chunks.append(words.data[position : words.text_offsets[row + 1]])
    return b"".join(chunks).decode()
