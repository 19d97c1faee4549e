"""Words of whole Arrow text columns, found and hashed with numpy.

Python tasks that look at every word of a large text column cannot afford a
Python object per word.  These helpers read the column's UTF-8 buffer as one
byte array, find word borders by comparing neighbouring bytes, and give each
word a 64-bit hash from running sums, so the cost is a few array passes.

A word is a maximal run of word bytes inside one text.  Upper-case A-Z count
as lower case in hashes; all other characters are taken as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes; a longer text is a
# group of its own.
CHUNK_BYTES = 512 << 10

_BYTES = np.arange(256)
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_CODES = mix(LOWER.astype(np.uint64) + np.uint64(0x1234567))
_EXACT_CODES = mix(_BYTES.astype(np.uint64) + np.uint64(0x1234567))


class Powers:
    """Powers of a base modulo 2**64, kept between calls but never pickled."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def __reduce__(self):
        return Powers, (self.base,)

    def first(self, size: int) -> np.ndarray:
        if len(self.values) < size:
            steps = np.full(size + size // 4, self.base, np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:size]


_UP, _DOWN = Powers(_BASE), Powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of consecutive texts: byte borders, hashes, and each text's words.

    ``first[i]:first[i + 1]`` are the words of text ``i`` of the group.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, codes: np.ndarray = _CODES) -> np.ndarray:
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[self.data] * _UP.first(size), out=sums[1:])
        values = sums[self.end] - sums[self.start]
        return mix(values * _DOWN.first(size + 1)[self.start])

    def exact_hashes(self) -> np.ndarray:
        """Hashes that tell upper from lower case."""
        return self.hashes(_EXACT_CODES)


def text_groups(texts: pa.Array, group_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a text column into ``(first row, bytes, text borders)`` groups.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(borders, borders[row] + group_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[borders[row] : borders[stop]], borders[row : stop + 1] - borders[row]
        row = stop


def find_words(data: np.ndarray, borders: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Word borders in a group of texts; ``word_bytes`` flags the bytes of words."""
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = borders[:-1][borders[:-1] < borders[1:]]
    starts[filled] = inside[filled]
    last = borders[1:][borders[:-1] < borders[1:]] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, borders))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive word hashes; empty if there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[i : i + count]
    return mix(total + np.uint64(length))
