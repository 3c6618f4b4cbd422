"""Whole batches of texts as byte arrays: word positions and word hashes without a per-word loop.

Texts arrive as Arrow string columns. :func:`blocks` cuts a column into blocks
of a few megabytes and joins the texts of a block into one byte buffer, each
followed by a separator, so that numpy finds all words at once and no word
reaches over the end of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text forms a block of its own.
BLOCK_BYTES = 4 << 20
#: The same for work that gathers nothing over a block's texts, and so gains nothing from a larger one but memory in use.
SMALL_BLOCK_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits; other characters count as letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20231101)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Values hashed at once, which keeps the tables of powers small; a longer single range has tables of its own.
_PART = 1 << 17


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    steps = np.stack([np.full(n, _BASE), np.full(n, _INVERSE)])
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


_POWERS = _powers(_PART)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of ``values[start:end]``, equal for equal ranges wherever they stand; both bounds ascend."""
    found, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        base = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, base + _PART, side="right")))
        size = int(ends[until - 1] - base)
        up, down = _POWERS if size <= _PART else _powers(size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values[base : base + size] * up[:size], out=total[1:])
        first = starts[at:until] - base
        found[at:until] = mix((total[ends[at:until] - base] - total[first]) * down[first])
        at = until
    return found


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size`` of all ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@dataclass
class Block:
    """Some texts in one buffer, with the byte range of every word.

    ``first`` has one entry more than there are texts: the words of text ``i``
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts())

    def word_hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        return _range_hashes(_BYTE_VALUE[self.data], self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """Positions of the words that start ``length`` consecutive words of one text."""
        last = np.repeat(self.first[1:], self.counts()) - length
        return np.flatnonzero(np.arange(len(self.starts)) <= last)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words one after another, each followed by one space, and where each word ends."""
        sizes = self.ends - self.starts + 1
        ends = np.cumsum(sizes)
        data = self.data[np.repeat(self.starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        data[ends - 1] = 0x20
        return data, ends - 1


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` consecutive word hashes from each of ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    return _range_hashes(words, starts, starts + length) if length > 1 else words[starts]


def slices(batch: pa.RecordBatch, text_col: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    for a, b in zip(edges, edges[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)


def block(texts: pa.Array, lower: bool = False, separators: np.ndarray = _SPACES) -> Block:
    """Join ``texts`` into one buffer and find their words: runs of bytes outside ``separators``."""
    joined = pc.binary_join_element_wise(
        pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(joined) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    apart = separators[data]
    change = np.flatnonzero(np.diff(apart, prepend=True))
    starts, ends = change[::2], change[1::2]
    return Block(data, offsets, starts, ends, np.searchsorted(starts, offsets))
