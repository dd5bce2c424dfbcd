"""Hashes of all fixed-length byte windows of a text, in numpy."""

from __future__ import annotations

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Low bits of a packed gram that hold its position inside one block.
_POSITION_BITS = 20
BLOCK = 1 << 16


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash per pair; the order of the two matters."""
    out = left * _A
    out += right
    out ^= out >> np.uint64(32)
    out *= _B
    out ^= out >> np.uint64(29)
    return out


def window_hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length (8 or more), the hash of every window of ``data`` that long.

    Hashes double from 8-byte words upwards; a length between two powers is
    covered by two overlapping windows of the lower power.
    """
    level = data.astype(np.uint64)
    for width in (1, 2, 4):
        level = level[:-width] | (level[width:] << np.uint64(8 * width)) if len(level) > width else level[:0]
    level, width, out = mix(level, level), 8, {}
    while True:
        for length in lengths:
            if width <= length < 2 * width:
                count = max(0, len(data) - length + 1)
                out[length] = mix(level[:count], level[length - width:length - width + count])
        if 2 * width > max(lengths):
            return [out[length] for length in lengths]
        level = mix(level[:-width], level[width:]) if len(level) > width else level[:0]
        width *= 2


def sliding_least(grams: np.ndarray, span: int) -> np.ndarray:
    """Position of the least gram (ties: the first) among each ``span`` neighbours."""
    low = np.uint64((1 << _POSITION_BITS) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:-(span - width)], least[span - width:])
    return (least & low).astype(np.int64)
