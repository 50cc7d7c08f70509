"""Words of whole text columns as numpy arrays: their places and hashes, without a Python step per word.

Tasks read texts as Arrow string columns.  The functions here work on the
column's UTF-8 bytes, a few megabytes at a time, so memory does not depend on
the size of a batch.  Hashes have 64 bits; operators that need certainty
compare the words themselves afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15 | 1
WRAP = (1 << 64) - 1


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; row ``r`` has words ``first[r]`` to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Which of the 256 bytes lie in the given closed ranges."""
    inside = np.zeros(256, bool)
    for low, high in ranges:
        inside[low:high + 1] = True
    return inside


#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x61, 0x7A), (0x41, 0x5A), (0x80, 0xFF))
#: Anything but ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the boundaries of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    _, bounds, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = max(at + 1, to)
            yield batch.slice(at, to - at)
            at = to


def find_words(column: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of the bytes in ``inside``, row by row; ``lower`` folds A-Z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    own = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, own), np.append(own, False)
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), BASE & WRAP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words, step: int = 1 << 17) -> np.ndarray:
    """One 64-bit hash per word: a polynomial of its bytes, scrambled."""
    out = np.empty(len(words.starts), np.uint64)
    table = powers(int((words.ends - words.starts).max(initial=1)))
    for at in range(0, len(out), step):
        starts, ends = words.starts[at:at + step], words.ends[at:at + step]
        sizes = ends - starts
        heads = np.cumsum(sizes) - sizes
        within = np.arange(sizes.sum()) - np.repeat(heads, sizes)
        values = words.data[np.repeat(starts, sizes) + within].astype(np.uint64) + np.uint64(1)
        out[at:at + step] = np.add.reduceat(values * table[within], heads)
    return scramble(out)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, by joining runs of doubling length."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    run, width, joined, length = hashes, 1, None, 0
    while True:
        if size & width:
            if joined is None:
                joined = run
            else:
                tail = run[length:]
                joined = joined[:len(tail)] * np.uint64(pow(BASE, width, 1 << 64)) + tail
            length += width
        if length == size:
            return scramble(joined[:len(hashes) - size + 1])
        run = run[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + run[width:]
        width *= 2


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words inside a row.

    A row with fewer words, but at least one, has one shingle of all its words.
    """
    counts = words.counts
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - words.first[:-1][row]
    whole = place + size <= counts[row]
    runs = window_hashes(hashes, size)
    found, rows = [runs[whole[:len(runs)]]], [row[whole]]
    for short in range(1, size):
        of = np.flatnonzero(counts == short)
        if len(of):
            found.append(window_hashes(hashes, short)[words.first[of]])
            rows.append(of)
    return np.concatenate(found), np.concatenate(rows)
