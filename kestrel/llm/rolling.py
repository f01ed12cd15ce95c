"""Hashes of any part of a text from one pass over its bytes."""

from __future__ import annotations

import numpy as np

_VALUES = np.random.default_rng(10).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, up to ``size`` at least."""
    while len(_powers[0]) < size:
        n = len(_powers[0])
        for i, base in enumerate((_BASE, _INVERSE)):
            _powers[i] = np.concatenate([_powers[i], _powers[i] * np.uint64(pow(base, n, 1 << 64))])
    return _powers[0], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a one-to-one mapping."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class PrefixHash:
    """Sums of byte values times powers of a base, so that two of them give a part's hash."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self._inverse = _powers_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def __len__(self) -> int:
        """Bytes of the text and one more: the number of places where a part may end."""
        return len(self._sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the parts from ``starts`` to ``ends``, their length included."""
        sums = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mixed(sums + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position on."""
        count = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:count]) * self._inverse[:count] + np.uint64(size))
