"""Words and hashes of whole Arrow text columns, computed in numpy without a Python loop over words.

A word is a run of bytes other than space and U+0009 to U+000D; A-Z count as a-z. Null texts
have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = [32, 9, 10, 11, 12, 13]
IS_SPACE = np.isin(np.arange(256), WHITE_SPACE)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Where the words of some texts lie: byte ranges in ``text``, and each text's first word."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; one long text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for row, more in enumerate(sizes):
        if row > start and (size + more > max_bytes or row - start >= max_rows):
            yield start, row
            start, size = row, 0
        size += more
    if len(sizes) > start:
        yield start, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end and each text's offset in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def find_words(column: pa.Array, apart: np.ndarray = IS_SPACE) -> Words:
    """The words of all texts; ``apart`` tells for each byte whether it lies between words."""
    data, offsets = text_bytes(column)
    text = LOWER[data]
    if not len(text):
        none = np.empty(0, np.int64)
        return Words(text, none, none, np.zeros(len(offsets), np.int64))
    inside = ~apart[text]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(text)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(text, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value, one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """MULTIPLIER ** i modulo 2 ** 64 for i < size, and their inverses."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def hash_words(words: Words, ends: list[np.ndarray] | None = None) -> np.ndarray | list[np.ndarray]:
    """A 64-bit hash of each word, from running sums of a polynomial over all bytes.

    With ``ends``, a list of hashes, each of the parts of words up to one array of ends.
    """
    if not len(words.starts):
        none = np.empty(0, np.uint64)
        return none if ends is None else [none] * len(ends)
    powers, inverses = _powers(1 << max(21, int(len(words.text)).bit_length()))
    sums = np.zeros(len(words.text) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[words.text] * powers[: len(words.text)], out=sums[1:])
    before, scale = sums[words.starts], inverses[words.starts]
    if ends is None:
        return mix((sums[words.ends] - before) * scale)
    return [mix((sums[end] - before) * scale) for end in ends]


def shingle_keys(column: pa.Array, width: int) -> np.ndarray:
    """Each text's distinct ``width``-word shingles, sorted: the text's row above 52 bits of hash.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    At most 4096 texts fit.
    """
    words = find_words(column)
    hashes, counts = hash_words(words), words.counts
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(words.first[1:], counts) - np.arange(len(hashes))
    total = np.minimum(left, width).astype(np.uint64)
    for k in range(min(width, len(hashes))):
        part = hashes[k:] * np.uint64(pow(MULTIPLIER, 2 * k + 3, 1 << 64))
        total[: len(total) - k] += np.where(left[: len(total) - k] > k, part, np.uint64(0))
    keep = left >= width
    keep[words.first[:-1][(counts > 0) & (counts < width)]] = True
    return np.unique((rows[keep] << np.uint64(52)) | (mix(total[keep]) >> np.uint64(12)))


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and the well-spread hashes of ``shingle_keys``."""
    return (keys >> np.uint64(52)).astype(np.int64), mix(keys << np.uint64(12))


def sum_by_row(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by row, modulo 2 ** 64."""
    low = np.bincount(rows, (values & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    return low + (np.bincount(rows, (values >> np.uint64(32)).astype(float), n).astype(np.uint64) << np.uint64(32))
