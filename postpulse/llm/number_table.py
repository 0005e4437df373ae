"""A hash table from 64-bit numbers to numbers that is filled and read by whole arrays."""

from __future__ import annotations

import numpy as np

_FREE = -1


class NumberTable:
    """Open addressing in two arrays, at most half full. The key -1 is not allowed."""

    def __init__(self, capacity: int, kind: type = np.float64):
        self._bits = max(4, (2 * capacity - 1).bit_length())
        self._keys, self._values = np.full(1 << self._bits, _FREE, np.int64), np.zeros(1 << self._bits, kind)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct new keys."""
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == _FREE)
            taken, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._keys[taken], self._values[taken] = keys[placed], values[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], slots[left]
            slots = np.where(self._keys[slots] == _FREE, slots, (slots + 1) & (len(self._keys) - 1))

    def get(self, keys: np.ndarray, absent: float) -> np.ndarray:
        """The value of each key, or ``absent``."""
        found = np.full(len(keys), absent, self._values.dtype)
        waiting, slots = np.arange(len(keys)), self._slots(keys)
        while len(waiting):
            there = self._keys[slots]
            same = there == keys[waiting]
            found[waiting[same]] = self._values[slots[same]]
            on = np.flatnonzero(~same & (there != _FREE))
            waiting, slots = waiting[on], (slots[on] + 1) & (len(self._keys) - 1)
        return found
