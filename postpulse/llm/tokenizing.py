"""Encoding whole texts with a ``tokenizers`` file, each distinct word once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from postpulse.llm.number_table import NumberTable
from postpulse.llm.word_windows import prefix_sums, span_hashes

#: Words whose ids an encoder remembers unless told otherwise; about 50 bytes each.
REMEMBERED_WORDS = 1 << 19
#: Words whose ids a worker remembers from one task to the next.
KEPT_WORDS = 1 << 20
#: New words that are encoded as one text, since each text takes time of its own.
_JOINED = 16
#: Words that can follow each other in one text without changing their ids, by the rule of ``word_starts``.
_JOINABLE = re.compile(" [A-Za-z0-9À-ÖØ-öø-ÿ]+")
#: Bytes that are cut into words at a time. Finding the words takes many times their memory.
_PART = 1 << 18
_BETWEEN_WORDS = re.compile(rb"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")

_GAP = b"\0\0\0"  # between texts, so that none of them is cut by what its neighbours hold
_SPACE, _LINE = ord(" "), ord("\n")
_ALNUM = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
# Bytes that can begin or end white space: ASCII's, and the first bytes of any longer white space.
_BLANK = np.array([i <= 32 or i in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for i in range(256)])


def load_tokenizer(definition: str, remembered: int = REMEMBERED_WORDS) -> TextEncoder:
    """A new encoder for a tokenizer's JSON. A task that drops its own leaves the worker's memory free for what comes after."""
    return TextEncoder(definition, remembered)


@lru_cache(maxsize=1)
def kept_encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker: most of the time goes to words that it meets for the first time."""
    return load_tokenizer(definition, KEPT_WORDS)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where a text can be cut without changing its ids, in ascending order.

    That is before a single space or line feed between other characters, after such a line feed, and before a full stop or
    comma that follows a letter or digit. White space beyond ASCII, and letters beyond Latin-1, leave parts uncut.
    """
    marks = np.flatnonzero((data == _SPACE) | (data == _LINE) | (data == ord(".")) | (data == ord(",")))
    marks = marks[(marks > 1) & (marks < len(data) - 1)]
    mark, last, before = data[marks], data[marks - 1], data[marks - 2]
    latin = (before == 0xC3) & (last != 0x97) & (last != 0xB7)  # but for the signs of multiplication and division
    letter = _ALNUM[last] | latin
    blank = (mark == _SPACE) | (mark == _LINE)
    filled = letter | (last < 128) & ~_BLANK[last]
    cut = np.where(blank, filled & ~_BLANK[data[marks + 1]], letter)
    return np.sort(np.concatenate((marks[cut], marks[cut & (mark == _LINE)] + 1)))


class TextEncoder:
    """Token ids as little-endian unsigned integers of 16 bits, or 32 if the vocabulary needs them.

    Words repeat far more often than texts. So texts are cut where the tokenizer surely starts a new word, and the ids of
    each word, known by a 64-bit hash, are looked up. It suits tokenizers that keep apart words, and letters and
    punctuation. Special tokens written out in a text get their own ids, as the tokenizer gives them.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self._words = NumberTable(self._remembered, np.int32)
        self._ids, self._ends, self._known = np.empty(1 << 16, self.dtype), np.zeros(1 << 16, np.int64), 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each whole UTF-8 text."""
        ids: list[list[bytes]] = [[] for _ in texts]
        numbers, parts, size = [], [], 0
        for number, text in enumerate(texts):
            for part in _parts(text):
                if size + len(part) > _PART and parts:
                    self._encode_parts(numbers, parts, ids)
                    numbers, parts, size = [], [], 0
                numbers.append(number)
                parts.append(part)
                size += len(part)
        self._encode_parts(numbers, parts, ids)
        return [b"".join(x) for x in ids]

    def _encode_parts(self, numbers: list[int], parts: list[bytes], ids: list[list[bytes]]) -> None:
        if not parts:
            return
        blob = _GAP.join([*parts, b""])
        data = np.frombuffer(blob, np.uint8)
        lengths = np.array([len(part) for part in parts])
        last = np.cumsum(lengths + len(_GAP)) - len(_GAP)
        edges = np.sort(np.concatenate((last - lengths, last, word_starts(data))))
        starts, ends = (np.delete(x, np.searchsorted(edges, last, side="right") - 1) for x in (edges, np.append(edges[1:], len(data))))
        words = self._look_up(blob, starts, ends, span_hashes(prefix_sums(data), starts, ends).view(np.int64))
        begin, sizes = self._ends[words], self._ends[words + 1] - self._ends[words]
        after = np.cumsum(sizes)
        total = int(after[-1])
        found = self._ids[np.repeat(begin - after + sizes, sizes) + np.arange(total)].tobytes()
        first = np.searchsorted(starts, np.append(last - lengths, len(data)))
        cuts = (np.concatenate(([0], after))[first] * self.dtype.itemsize).tolist()
        for number, a, b in zip(numbers, cuts, cuts[1:]):
            ids[number].append(found[a:b])

    def _look_up(self, blob: bytes, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The number under which each word's ids are kept; new words are encoded first."""
        words = self._words.get(codes, -1)
        new = np.flatnonzero(words < 0)
        if not len(new):
            return words
        distinct, at = np.unique(codes[new], return_index=True)
        if self._known + len(distinct) > self._remembered and self._known:
            self._forget()
            return self._look_up(blob, starts, ends, codes)
        at = new[at]
        texts = [blob[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        joinable = np.array([_JOINABLE.fullmatch(text) is not None for text in texts])
        for some, encode in ((joinable, self._encode_joined), (~joinable, self._encode_apart)):
            if some.any():
                self._remember(distinct[some], *encode([texts[i] for i in np.flatnonzero(some).tolist()]))
        return self._words.get(codes, -1)

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids."""
        lists = [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return sizes, np.fromiter(chain.from_iterable(lists), self.dtype, int(sizes.sum()))

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words that can follow each other; where an id begins in the text tells its word."""
        texts = ["".join(words[i: i + _JOINED]) for i in range(0, len(words), _JOINED)]
        found = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        lists = [x.ids for x in found]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        total = int(counts.sum())
        begins = np.fromiter((begin for x in found for begin, _ in x.offsets), np.int64, total)
        begins += np.repeat(np.cumsum([0, *map(len, texts[:-1])]), counts)
        word = np.searchsorted(np.cumsum(np.fromiter(map(len, words), np.int64, len(words))), begins, side="right")
        return np.bincount(word, minlength=len(words)), np.fromiter(chain.from_iterable(lists), self.dtype, total)

    def _remember(self, codes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        end, n = int(self._ends[self._known]), len(codes)
        self._ids, self._ends = _roomy(self._ids, end + len(ids)), _roomy(self._ends, self._known + n + 1)
        self._ids[end: end + len(ids)] = ids
        self._ends[self._known + 1: self._known + 1 + n] = end + np.cumsum(sizes)
        self._words.add(codes, np.arange(self._known, self._known + n))
        self._known += n


def _roomy(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, or a copy of twice the length needed if it is shorter than ``size``."""
    if size <= len(array):
        return array
    return np.concatenate((array, np.zeros(2 * size - len(array), array.dtype)))


def _parts(text: bytes):
    """A long text in parts that start with the space before a word."""
    at = 0
    while len(text) - at > _PART and (space := _BETWEEN_WORDS.search(text, at + _PART // 2)):
        yield text[at: space.start()]
        at = space.start()
    yield text[at:]
