"""64-bit hashes of runs of consecutive words, computed over a whole text at once."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = ord(" ")
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; tables for up to a million bytes are kept."""
    table = _powers[base]
    if len(table) < n:
        size = 1 << (n - 1).bit_length()
        table = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base))))
        if size <= 1 << 20:
            _powers[base] = table
    return table[:n]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits can serve as a hash."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums over the bytes before each position, from which ``span_hashes`` takes the hash of any part."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * _power(_BASE, len(data)))))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span, wherever it stands."""
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


class Words:
    """The words of a text: what white space separates, after the caller's own normalising."""

    def __init__(self, text: bytes):
        self.text = b" ".join(text.split())
        data = np.frombuffer(self.text, np.uint8)
        gaps = np.flatnonzero(data == _SPACE)
        self.starts = np.concatenate(([0], gaps + 1)) if len(data) else gaps
        self.ends = np.concatenate((gaps, [len(data)])) if len(data) else gaps
        self._sums = prefix_sums(data)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, size: int) -> np.ndarray:
        """One hash for each run of ``size`` words, in order of their first words."""
        if len(self) < size:
            return np.empty(0, np.uint64)
        return span_hashes(self._sums, self.starts[: len(self) - size + 1], self.ends[size - 1:])

    def run(self, first: int, size: int) -> bytes:
        """The words from number ``first``, joined by single spaces."""
        return self.text[self.starts[first]: self.ends[first + size - 1]]


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer words."""
    words = Words(text)
    return np.unique(words.hashes(min(size, len(words)))) if len(words) else np.empty(0, np.uint64)
