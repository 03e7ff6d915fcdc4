"""Words of many texts at once, as numpy arrays over an Arrow string column.

The UTF-8 bytes of a column are split and hashed in a few vectorised passes, so
a Python task handles tens of megabytes a second without a Python object per
word.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_CHUNK_BYTES = 1 << 20

#: Bytes that separate words: space and the controls 9 to 13.
WHITESPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """The words of a run of texts: word j of text i stands at ``bounds[i] + j``."""

    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # first word of each text, and the number of words at the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def texts(self, at: np.ndarray) -> list[bytes]:
        """The bytes of the words at the given places."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.start[at].tolist(), self.end[at].tolist(), strict=True)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


class _PowerTable:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self._base, self._up, self._down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < count:
            self._up = _powers(self._base, count)
            self._down = _powers(_inverse(self._base), count)
        return self._up, self._down


_byte_powers = _PowerTable(_BASE)
_word_powers = _PowerTable(_STEP)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts (one more than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into runs of whole texts of about ``max_bytes``; a longer text is a run alone."""
    _, bounds = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def split_words(
    texts: pa.Array, separators: np.ndarray = WHITESPACE, lower: bool = False, breaks: Callable[[np.ndarray], np.ndarray] | None = None
) -> Words:
    """Split texts at separator bytes and hash each word, A-Z as a-z when ``lower``.

    ``breaks`` gives more places in the bytes at which a word ends and the next begins.
    """
    data, bounds = text_buffers(texts)
    size = len(data)
    inside = np.zeros(size + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    if breaks is not None:
        edge[breaks(data)] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[65:91] = values[97:123]
    hashes = hash_spans(data, start, end, values)
    return Words(data, np.searchsorted(start, bounds), start, end, hashes)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans hash alike wherever they stand."""
    up, down = _byte_powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def window_hashes(words: Words, length: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows of ``length`` words within one text, and their 64-bit hashes."""
    hashes = words.hash if hashes is None else hashes
    count = len(hashes)
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(count)
    at = np.flatnonzero(left >= length)
    up, down = _word_powers.get(count + 1)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(hashes * up[:count], out=sums[1:])
    return at, mix((sums[at + length] - sums[at]) * down[at])


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(start - (ends - length), length) + np.arange(total)


class HashTable:
    """A map from 64-bit hashes to numbers, looked up many at a time; emptied when it is full."""

    def __init__(self, limit: int = 1_000_000) -> None:
        self._limit = limit
        self.clear()

    def clear(self) -> None:
        self._keys, self._values = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def full(self, more: int) -> bool:
        return len(self._keys) + more > self._limit

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is known, and its value (0 where it is not)."""
        if not len(self._keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        known = self._keys[at] == keys
        return known, np.where(known, self._values[at], 0)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are not yet known, each once."""
        keys, values = np.concatenate([self._keys, keys]), np.concatenate([self._values, values])
        order = np.argsort(keys, kind="stable")
        self._keys, self._values = keys[order], values[order]
