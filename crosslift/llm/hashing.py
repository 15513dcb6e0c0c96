"""64-bit hashes of many stretches of one byte string, all computed at once.

The hash of a stretch is its polynomial in BASE modulo 2**64. Prefix sums over the whole
string give every stretch's polynomial times the power at its start, and BASE is odd, so the
power can be divided out.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
LEAST_POWERS = 5_000_000


class _Powers:
    up = down = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse, kept for the next call."""
    if len(_Powers.up) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, LEAST_POWERS), base, np.uint64)
            steps[0] = 1
            setattr(_Powers, name, np.cumprod(steps, dtype=np.uint64))
    return _Powers.up[:n], _Powers.down[:n]


def stretch_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair; `codes` are uint64 and not 0 inside a stretch."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], dtype=np.uint64, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return hashes ^ (hashes >> np.uint64(29))
