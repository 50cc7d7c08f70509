"""Stretches of a text that repeat with a period, and the text with each stretch cut to its first period.

A run is a stretch of words that equals itself moved by its period, at least
``repeats`` periods and ``least`` words long, and as long as possible.  A run
of period p holds two neighbouring points of the grid 0, p, 2p, ... with the
same word, so the grids of all periods, about n log n points, propose every
run.  How far a pair of points agrees, to the right and to the left, is
answered without walking the text: only suffixes at the places of a
difference cover are sorted, a few words are compared until both points reach
such places, and the least common prefix between two sorted suffixes, from a
sparse table, gives the rest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from epiledger.llm.words import slices

LEAST, REPEATS = 12, 2
#: Every distance modulo CYCLE is the difference of two of these places.
CYCLE, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Grid points looked at together.
PAIRS = 1 << 20
FOUND = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def _shifts() -> np.ndarray:
    """For two places modulo CYCLE, the steps until both are in the cover."""
    inside = np.zeros(2 * CYCLE, bool)
    inside[list(COVER)] = inside[[c + CYCLE for c in COVER]] = True
    step = np.arange(CYCLE)
    reached = inside[step[:, None] + step]  # place, steps
    return (reached[:, None] & reached[None]).argmax(2)


SHIFTS = _shifts()
SLOT = np.searchsorted(COVER, np.arange(CYCLE))


def _refine(rank: np.ndarray, key: np.ndarray) -> bool:
    """Order the suffixes that share a rank by ``key``; whether there were any."""
    tied = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
    if not len(tied):
        return False
    order = tied[np.lexsort((key[tied], rank[tied]))]
    old, new = rank[order], key[order]
    first = np.append(True, old[1:] != old[:-1])
    change = first | np.append(True, new[1:] != new[:-1])
    place = np.arange(len(order))
    start = lambda marks: np.maximum.accumulate(np.where(marks, place, 0))
    rank[order] = old + start(change) - start(first)
    return True


class CommonPrefixes:
    """Longest common prefixes of the suffixes of ``words``, whose last word occurs nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        cycles = -(-len(words) // CYCLE)
        places = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        places = places[places < len(words)]
        padded = np.append(words - words.min() + 1, np.zeros(2 * CYCLE, np.int64))
        bits = int(padded.max()).bit_length()
        together = 63 // bits
        rank = np.zeros(len(places), np.int64)
        for at in range(0, CYCLE, together):
            key = np.zeros(len(places), np.int64)
            for k in range(at, min(at + together, CYCLE)):
                key = (key << bits) | padded[places + k]
            if not _refine(rank, key):
                break
        # A place's successor one cycle on is a place too, so ranks of runs of cycles double.
        levels, jump = [], np.arange(len(places)) + len(COVER)
        jump = np.append(np.minimum(jump, len(places)), len(places))
        while True:
            levels.append((rank.copy(), jump))
            if not _refine(rank, np.append(rank, -1)[jump[:-1]]):
                break
            jump = jump[jump]
        self.rank, order = rank, np.empty(len(places), np.int64)
        order[rank] = np.arange(len(places))
        a, b, least = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ranks, jump = levels[level]
            same = np.append(ranks, -1)[a] == np.append(ranks, -2)[b]
            least[same] += CYCLE << level
            a[same], b[same] = jump[a[same]], jump[b[same]]
        ends = np.append(places, len(words))
        least += self.agree(ends[a], ends[b], np.full(len(a), CYCLE))
        self.table = [least]
        while len(self.table[-1]) > 1 << (len(self.table) - 1):
            half = 1 << (len(self.table) - 1)
            self.table.append(np.minimum(self.table[-1][:-half], self.table[-1][half:]))

    def agree(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from ``i`` and ``j`` on, compared one by one up to ``most``."""
        out, active = np.zeros(len(i), np.int64), np.flatnonzero((most > 0) & (np.maximum(i, j) < len(self.words)))
        for k in range(CYCLE):
            active = active[self.words[i[active] + k] == self.words[j[active] + k]]
            out[active] = k + 1
            active = active[most[active] > k + 1]
            if not len(active):
                break
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common prefix of the suffixes at ``i`` and ``j``, pair by pair (``i`` and ``j`` differ)."""
        shift = SHIFTS[i % CYCLE, j % CYCLE]
        out = self.agree(i, j, shift)
        on = np.flatnonzero(out == shift)
        a, b = (self.rank[x // CYCLE * len(COVER) + SLOT[x % CYCLE]] for x in (i[on] + shift[on], j[on] + shift[on]))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            own = level == k
            out[on[own]] += np.minimum(self.table[k][low[own]], self.table[k][high[own] - (1 << int(k))])
        return out


def grid_pairs(words: np.ndarray, sizes: np.ndarray, least: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of neighbouring grid points with the same word, about PAIRS at a time.

    ``words`` holds texts of falling ``sizes``, each behind one separating
    word; a period is tried only on texts long enough for it.
    """
    ends = np.cumsum(sizes + 1) + 1
    found, held = [], 0
    for period in range(1, int(sizes.max(initial=0)) // repeats + 1):
        texts = np.searchsorted(-sizes, -max(least, repeats * period), side="right")
        if not texts:
            break
        grid = words[:ends[texts - 1]:period]
        at = np.flatnonzero(grid[1:] == grid[:-1]) * period
        if len(at):
            found.append((at, np.full(len(at), period)))
            held += len(at)
        if held >= PAIRS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, held = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def _may_reach(words: np.ndarray, at: np.ndarray, period: np.ndarray, length: int) -> np.ndarray:
    """Which pairs agree on ``length`` words in a row that hold the pair itself, by looking at few."""
    padded = np.concatenate([np.full(length, -1), words, np.full(length, -2)])
    at = at + length
    many, kept = np.ones(len(at), np.int64), np.arange(len(at))
    for step in (1, -1):
        active = kept
        for k in range(1, length):
            active = active[padded[at[active] + step * k] == padded[np.minimum(at[active] + period[active] + step * k, len(padded) - 1)]]
            many[active] += 1
    return many >= length


def find_runs(texts: list[np.ndarray], least: int = LEAST, repeats: int = REPEATS) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of all runs of some texts, given as arrays of word numbers from 0 on.

    Runs are ordered by text, start and period, which is the smallest one of the stretch.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    walls = -1 - np.arange(len(texts) + 1)
    words = np.concatenate([x for wall, text in zip(walls, order) for x in ([wall], texts[text])] + [walls[-1:]]).astype(np.int64)
    right = left = None
    runs = np.empty((0, 3), np.int64)
    # Of a run's places, at least this many equal the word a period on.
    equal = min(max((repeats - 1) * p, least - p) for p in range(1, least + 1))
    for at, period in grid_pairs(words, sizes[order], least, repeats):
        near = _may_reach(words, at, period, equal)
        at, period = at[near], period[near]
        if not len(at):
            continue
        if right is None:
            right, left = CommonPrefixes(words), CommonPrefixes(words[::-1].copy())
        start = at - left(len(words) - at, len(words) - at - period)
        end = at + period + right(at, at + period)
        whole = (end - start >= repeats * period) & (end - start >= least)
        runs = np.concatenate([runs, np.stack([start, end, period], 1)[whole]])
        # The smallest period of a stretch comes first; its multiples have the same ends.
        runs = runs[np.lexsort(runs.T[::-1])]
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    heads = np.cumsum(sizes[order] + 1) - sizes[order]
    text = np.searchsorted(heads, runs[:, 0], side="right") - 1
    out = np.stack([order[text], runs[:, 0] - heads[text], runs[:, 1] - runs[:, 0], runs[:, 2]]) if len(runs) \
        else np.empty((4, 0), np.int64)
    return tuple(out[:, np.lexsort((out[3], out[1], out[0]))])


def _examine(column: pa.Array, least: int, repeats: int) -> pa.Array:
    """The runs and the collapsed text of each text of a column."""
    texts = [(t or b"").split() for t in column.cast(pa.binary()).to_pylist()]
    number = defaultdict(count().__next__)
    text, start, length, period = find_runs(
        [np.fromiter(map(number.__getitem__, t), np.int64, len(t)) for t in texts], least, repeats)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    kept = []
    for words, a, b in zip(texts, first, first[1:]):
        if a < b:
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, start[a:b] + period[a:b], 1)
            np.add.at(edge, start[a:b] + length[a:b], -1)
            words = compress(words, np.cumsum(edge)[:-1] == 0)
        kept.append(b" ".join(words))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array([len(t) for t in texts], pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs),
         pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(text: str = "text", least: int = LEAST, repeats: int = REPEATS):
    """Column with the runs of each whole text: (n_words, runs, collapsed).

    Words are what ASCII white space separates.  ``runs`` lists (start,
    length, period) in words, by start and period.  ``collapsed`` is the text
    without the words that follow a run's first period, joined by one space.
    Null and empty texts have no words.  Every row is judged by its own text,
    so repeated rows and ids make no difference.  Memory follows the longest text.
    """
    @F.arrow_udf(FOUND)
    def examined(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [_examine(s.column(0), least, repeats) for s in slices([batch], "text")]
        return pa.concat_arrays(parts) if parts else _examine(texts, least, repeats)

    return examined(F.col(text))


def run_summary(docs, text: str = "text"):
    """Per document its longest run, and digests of all its runs and of its collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; without a run start, length, period and exponent_milli are null.
    """
    runs, longest = F.col("_found.runs"), F.col("_longest")
    order = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                               (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size(runs) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = docs.select("doc_id", periodic_runs(text).alias("_found")).withColumn("_longest", order)
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-longest["start"]).alias("start"),
        longest["length"].alias("length"), (-longest["period"]).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.col("_found.collapsed"), 256).alias("collapsed_sha256"))
