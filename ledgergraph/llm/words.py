"""Hashes of all words of many texts at once, with numpy.

Texts are lower-cased; ASCII letters and digits and all non-ASCII
characters make up words, everything else separates them.  ``verbatim``
words keep their case and end only at ASCII white space.  A word's hash is
a polynomial over its bytes, mixed to 64 bits, so equal words have equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed together; bounds the memory that a long text needs.
SEGMENT_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_POWERS = np.array([pow(_MULTIPLIER, i + 1, 1 << 64) for i in range(1024)], np.uint64)
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_NOT_SPACE = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads a difference in any bit over all 64 (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _shingles(known: dict[int, np.ndarray], n: int) -> np.ndarray:
    """Hashes of ``n`` words in a row from those of half as many, which ``known`` keeps."""
    if n not in known:
        left, right = _shingles(known, n // 2), _shingles(known, n - n // 2)[n // 2 :]
        known[n] = mixed(left[: len(right)] * np.uint64(_MULTIPLIER) + right)
    return known[n]


@dataclass(frozen=True)
class Words:
    """Word hashes of several texts in a row; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def shingles(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on.  Those from the last
        ``n - 1`` words of a text on run into the next text."""
        return _shingles({1: self.hashes}, n)

    def inner(self, text: int, n: int) -> slice:
        """Where the ``n``-word shingles of one text lie in ``shingles(n)``."""
        return slice(self.first[text], max(self.first[text], self.first[text + 1] - n + 1))


def hash_words(texts: list[str], verbatim: bool = False) -> Words:
    encoded = [(t if verbatim else t.lower()).encode() for t in texts]
    in_word = _NOT_SPACE if verbatim else _IN_WORD
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    offsets = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        stop = min(at + SEGMENT_BYTES, len(data))
        while stop < len(data) and in_word[data[stop - 1]]:
            stop += 1
        first, found = _hash_segment(data[at:stop], in_word)
        starts.append(first + at)
        hashes.append(found)
        at = stop
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def _hash_segment(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    sums = np.add.reduceat(letters * _POWERS[place % len(_POWERS)], first)
    return starts, mixed(sums + lengths.astype(np.uint64))


def by_size(batch: pa.RecordBatch, most: int = SEGMENT_BYTES) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts of a batch (id, text), a few at a time: at most ``most`` bytes or one text."""
    total = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + most, "right")))
        part = batch.slice(start, stop - start)
        yield part.column(0).to_numpy(zero_copy_only=False), part.column(1).to_pylist()
        start = stop
