"""Whole texts as numpy arrays: words, lines, hashes and word windows of a block of documents.

Texts are handled as UTF-8 bytes.  Every class of characters used here is a set
of ASCII characters or "everything beyond ASCII", so a table of 256 entries
decides it for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024
#: Bytes that are hashed at once, so that tables over single bytes stay small however long a text is.
SEGMENT = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of the words `[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`: digits, a-z and everything beyond ASCII.
LETTERS = np.ones(256, bool)
LETTERS[:0x30] = LETTERS[0x3A:0x61] = LETTERS[0x7B:0x80] = False

#: Bytes of the words `[^\x20\x09-\x0D]+`: everything but ASCII white space.
SOLID = np.ones(256, bool)
SOLID[0x20] = SOLID[0x09:0x0E] = False


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for each salt)."""
    out = values ^ np.uint64(salt)
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return out ^ (out >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64, for one segment."""
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        powers = np.full(SEGMENT, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class Texts:
    """A block of documents: their bytes end to end, and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = False):
        self.data = LOWER[data] if lower else data
        self.offsets = offsets
        self.word_bytes = word_bytes
        self._segment = -1, np.zeros(1, np.uint64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each document."""
        total = np.zeros(len(self), np.result_type(flags.dtype, np.int64))
        some = np.flatnonzero(np.diff(self.offsets))
        if len(some):
            total[some] = np.add.reduceat(flags, self.offsets[some], dtype=total.dtype)
        return total

    @cached_property
    def inside(self) -> np.ndarray:
        """For each byte, whether it belongs to a word."""
        return self.word_bytes[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each word; a word never crosses documents."""
        inside = np.append(self.inside, False)
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        edge = np.zeros_like(inside)
        edge[self.offsets] = True
        return np.flatnonzero(inside & (edge | ~before)), np.flatnonzero(before & (edge | ~inside))

    @cached_property
    def first_word(self) -> np.ndarray:
        """Number of the first word of each document, and of all words at the end."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Number of the document of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte, end and document of each line (split at line feeds) that has a word."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.unique(np.concatenate([self.offsets[:-1], feeds + 1]))
        starts = starts[starts < len(self.data)]
        owner = np.searchsorted(self.offsets, starts, "right") - 1
        ends = np.minimum(np.append(feeds, len(self.data))[np.searchsorted(feeds, starts)], self.offsets[owner + 1])
        solid = np.searchsorted(self.words[0], ends) > np.searchsorted(self.words[0], starts)
        return starts[solid], ends[solid], owner[solid]

    def _prefix(self, base: int) -> np.ndarray:
        """Running hash sums of the segment that begins at ``base``; the last one asked for is kept."""
        if self._segment[0] != base:
            data = self.data[base:base + SEGMENT]
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data] * _powers()[0][:len(data)], out=total[1:])
            self._segment = base, total
        return self._segment[1]

    def _segment_hashes(self, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash sums of the spans that begin in a segment."""
        prefix, stop = self._prefix(base), base + SEGMENT
        total = (prefix[np.minimum(ends, stop) - base] - prefix[starts - base]) * _powers()[1][starts - base]
        for one in np.flatnonzero(ends > stop):
            for at in range(stop, int(ends[one]), SEGMENT):
                codes = _BYTE_CODES[self.data[at:min(at + SEGMENT, int(ends[one]))]]
                shift = pow(_MULTIPLIER, at - int(starts[one]), 1 << 64)
                total[one:one + 1] += (codes * _powers()[0][:len(codes)]).sum(keepdims=True) * np.uint64(shift)
        return total

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes of each span."""
        if len(self.data) < SEGMENT:
            total = self._segment_hashes(0, starts, ends)
        else:
            order, total = np.argsort(starts, kind="stable"), np.empty(len(starts), np.uint64)
            for base in range(0, len(self.data) + 1, SEGMENT):
                part = order[slice(*np.searchsorted(starts, [base, base + SEGMENT], sorter=order))]
                if len(part):
                    total[part] = self._segment_hashes(base, starts[part], ends[part])
        return mix(total + (ends - starts).astype(np.uint64))

    def fourgrams(self, signs: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A 32-bit hash and the document of every four bytes in a row within a document, a segment at a time.

        ``signs`` maps bytes to others first.
        """
        size = len(self.data)
        for base in range(0, size, SEGMENT):
            data = self.data[base:base + SEGMENT + 3]
            data = (data if signs is None else signs[data]).astype(np.uint32)
            count = max(0, len(data) - 3)
            code = np.zeros(count, np.uint32)
            for at in range(4):
                code |= data[at:at + count] << np.uint32(8 * at)
            low, high = np.searchsorted(self.offsets, [base, base + count])
            edges = np.concatenate([[base], self.offsets[low:high], [base + count]])
            owner = np.repeat(np.searchsorted(self.offsets, edges[:-1], "right") - 1, np.diff(edges))
            whole = np.arange(base + 4, base + 4 + count) <= self.offsets[owner + 1]
            yield code[whole] * np.uint32(2654435761), owner[whole]

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(*self.words)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the first word and hash of each run of `size` words within a document."""
        hashes, count = self.word_hashes, len(self.word_hashes) - size + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.word_text[:count] == self.word_text[size - 1:])
        total = np.zeros(len(first), np.uint64)
        for at in range(size):
            total = total * np.uint64(_MULTIPLIER) + hashes[first + at]
        return first, mix(total)


def repeated(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys held by owners: whether the owner holds the key more than once, and whether it held it earlier."""
    keys = mix(keys ^ (owner.astype(np.uint64) * np.uint64(_INVERSE)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    more, again = np.empty(len(keys), bool), np.empty(len(keys), bool)
    more[order], again[order] = same[1:] | same[:-1], same[:-1]
    return more, again


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, word_bytes: np.ndarray, lower: bool = False, most: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The texts of a column in order, whole, at most `most` bytes and BLOCK_TEXTS texts at a time.

    A text beyond `most` bytes makes a block of its own, so memory follows the
    longest text and not the batch.
    """
    data, offsets = byte_column(column)
    at, last = 0, len(offsets) - 1
    while at < last:
        to = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1), at + BLOCK_TEXTS, last)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], word_bytes, lower)
        at = to
