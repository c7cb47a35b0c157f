"""Whole Arrow text columns as numpy arrays: blocks of bytes, words and word hashes.

A word is a run of ASCII letters, digits and non-ASCII characters; the
letters A-Z count as a-z.  Words are hashed with a polynomial over their
bytes, computed for a block of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def _folding() -> np.ndarray:
    """Byte to lower-case byte for word characters, byte to 0 for the others."""
    table = np.arange(256, dtype=np.uint8)
    table[[b for b in range(128) if not chr(b).isalnum()]] = 0
    table[65:91] += 32
    return table


FOLD = _folding()


def text_blocks(
    texts: pa.Array, limit: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a text column into blocks of whole texts of about ``limit`` bytes.

    Yields the UTF-8 bytes of a block and the offsets of its texts in them
    (one more than there are texts).  Null counts as the empty text.  A text
    longer than the limit is a block of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(length, base, _U64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


class Words:
    """The words of a block of texts: their places and which text holds them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        folded = FOLD[data]
        inside = folded != 0
        border = np.zeros(len(data) + 1, bool)
        border[offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | border[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | border[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        #: Word i of text t: first[t] <= i < first[t + 1].
        self.first = np.searchsorted(self.starts, offsets)
        size = BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << len(data).bit_length()
        self._powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(folded.astype(_U64) * self._powers[: len(data)], out=self._sums[1:])

    def hashes(self, letters: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first ``letters`` bytes."""
        ends = self.ends if letters is None else np.minimum(self.ends, self.starts + letters)
        return mixed((self._sums[ends] - self._sums[self.starts]) * self._inverse[self.starts])
