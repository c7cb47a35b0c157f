"""Static range asymmetric numeral coding of 16-bit token ids.

A frequency table gives every id its share of ``1 << SCALE_BITS`` slots.  A
block's ids are dealt to interleaved lanes, each a 64-bit coder state that is
renormalised by 32-bit words; numpy steps all lanes at once.  Blocks share a
table but nothing else, so any block decodes on its own.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
IDS = 1 << 16
_LOW = np.uint64(1 << 31)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale id counts to slots: every id that occurs gets at least one, the sum is exact."""
    used = np.flatnonzero(counts)
    table = np.zeros(IDS, np.uint32)
    if not len(used):
        return table
    slots = 1 << SCALE_BITS
    spare = slots - len(used)
    table[used] = 1 + np.floor(counts[used] / counts[used].sum() * spare).astype(np.uint32)
    table[np.argmax(counts)] += slots - int(table.sum())
    return table


def _begins(table: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(table[:-1], dtype=np.uint64))).astype(np.uint64)


def lanes_for(n_ids: int) -> int:
    """Lanes of a block: enough to fill vector operations, few for short blocks."""
    return int(min(4096, max(1, n_ids // 64)))


class Coder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, table: np.ndarray):
        self._table = table.astype(np.uint64)
        self._begin = _begins(table)
        self._slots: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> bytes:
        """The lanes' final states, then their words in the order of decoding."""
        lanes = lanes_for(len(ids))
        states = np.full(lanes, _LOW, np.uint64)
        written = []
        for start in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            step = ids[start : start + lanes]
            share, begin = self._table[step], self._begin[step]
            own = states[: len(step)]
            full = own >= share << np.uint64(63 - SCALE_BITS)
            written.append((own[full] & _WORD_MASK).astype("<u4"))
            own = np.where(full, own >> _WORD, own)
            whole = own // share
            states[: len(step)] = (whole << _SCALE) + (own - whole * share) + begin
        words = np.concatenate(written[::-1]) if written else np.zeros(0, "<u4")
        return states.astype("<u8").tobytes() + words.tobytes()

    def decode(self, data: bytes, n_ids: int) -> np.ndarray:
        """The ``n_ids`` ids of an encoded block."""
        if self._slots is None:
            self._slots = np.repeat(np.arange(IDS, dtype=np.uint16), self._table.astype(np.int64))
        lanes = lanes_for(n_ids)
        states = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * lanes)
        ids = np.empty(n_ids, np.uint16)
        read, mask = 0, np.uint64((1 << SCALE_BITS) - 1)
        for start in range(0, n_ids, lanes):
            own = states[: min(lanes, n_ids - start)]
            slot = own & mask
            step = self._slots[slot]
            ids[start : start + len(own)] = step
            own = self._table[step] * (own >> _SCALE) + slot - self._begin[step]
            low = np.flatnonzero(own < _LOW)
            own[low] = own[low] << _WORD | words[read : read + len(low)]
            read += len(low)
            states[: len(own)] = own
        return ids
