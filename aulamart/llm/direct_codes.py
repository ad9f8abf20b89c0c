"""Directly addressable codes: integers of mixed size, any of which can be read on its own."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LOW_BYTE = np.uint32(255)


class Level(NamedTuple):
    """One byte of each value that reaches this level, and which values go on to the next.

    ``more`` holds a bit for each value, in 64-bit words. The number of set bits before a word
    is ``far`` (one entry for 1024 words) plus ``near`` (one for each word).
    """

    chunks: np.ndarray
    more: np.ndarray
    far: np.ndarray
    near: np.ndarray


def encode(values: np.ndarray) -> list[Level]:
    """The levels of some unsigned 32-bit values, lowest byte first."""
    levels, rest = [], values.astype(np.uint32)
    while len(rest):
        chunks, rest = (rest & LOW_BYTE).astype(np.uint8), rest >> np.uint32(8)
        goes_on = rest > 0
        bits = np.packbits(goes_on, bitorder="little")
        more = np.zeros(-(-len(goes_on) // 64) * 8, np.uint8)
        more[: len(bits)] = bits
        more = more.view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(more), dtype=np.int64)[:-1]])
        far = before[::1024]
        levels.append(Level(chunks, more, far.astype(np.uint64), (before - np.repeat(far, 1024)[: len(more)]).astype(np.uint16)))
        rest = rest[goes_on]
    return levels


def read(levels: list[Level], positions: np.ndarray) -> np.ndarray:
    """The values at some positions. Each takes one look at each level that it reaches."""
    values = np.zeros(len(positions), np.uint32)
    at, target = np.asarray(positions, np.int64), None
    for shift, level in enumerate(levels):
        part = level.chunks[at].astype(np.uint32) << np.uint32(8 * shift)
        if target is None:
            values = part
        else:
            values[target] |= part
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        bits = level.more[word]
        goes_on = ((bits >> bit) & np.uint64(1)).astype(bool)
        target = np.flatnonzero(goes_on) if target is None else target[goes_on]
        if not len(target):
            break
        word, below = word[goes_on], (np.uint64(1) << bit[goes_on]) - np.uint64(1)
        at = (level.far[word >> 10] + level.near[word] + np.bitwise_count(bits[goes_on] & below)).astype(np.int64)
    return values
