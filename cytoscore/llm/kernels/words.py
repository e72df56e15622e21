"""Vectorized word tokenization that avoids creating Python strings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cytoscore.llm.kernels.batches import lengths_to_offsets

# Words consist of ASCII letters, ASCII digits and any non-ASCII bytes. The table lowercases A-Z
# and maps non-word bytes to zero.
CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into values of the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word tokens for a batch of texts. ``starts`` and ``ends`` are byte offsets into ``data``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_offsets = text_bytes(texts)
        case_folded = np.frombuffer(data.tobytes().translate(CASE_FOLD_TABLE), np.uint8)
        in_word = case_folded != 0
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        tokens = binary_array(case_folded[in_word], ends - starts)
        offsets = np.searchsorted(starts, text_offsets)
        return cls(data, text_offsets, starts, ends, offsets, tokens)

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each token's index in ``vocabulary``, or -1 for out-of-vocabulary tokens."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()
