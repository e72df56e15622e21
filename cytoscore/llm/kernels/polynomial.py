"""Polynomial rolling hashes modulo 2**64, with constant-time substring hashing."""

from __future__ import annotations

import numpy as np

# Arbitrary multipliers, which must be odd to be invertible modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
MULTIPLIER = np.uint32(0x9E3779B1)


class PolynomialHash:
    """Hashes bytes b0, b1, ... as ``b0 + b1 * base + b2 * base**2 + ...``."""

    def __init__(self, max_length: int, base: int = BASES[0]) -> None:
        self._powers = _powers(base, max_length + 1)
        self._inverses = _powers(pow(base, -1, 2**64), max_length + 1)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        """Return the hash of every prefix, starting with the empty prefix."""
        prefix_hashes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_hashes[1:])
        return prefix_hashes

    def substrings(
        self,
        prefix_hashes: np.ndarray,
        starts: np.ndarray | slice,
        ends: np.ndarray | slice,
    ) -> np.ndarray:
        return (prefix_hashes[ends] - prefix_hashes[starts]) * self._inverses[starts]


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Reduce hashes to ``n_bits`` bits using multiply-shift, so every input bit contributes."""
    return (hashes * np.uint64(BASES[1])) >> np.uint64(64 - n_bits)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)
