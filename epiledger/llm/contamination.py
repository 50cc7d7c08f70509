"""Benchmark passages in documents, by a prefix-filtered set join.

A window is ``size`` consecutive words of a benchmark item (a shorter item is
one window).  A document holds a window only if it holds each of its words,
so it is enough to join on one: the window's rarest word over all documents,
counted beforehand.  Where a document has that word, the window could only
start a fixed number of words before it and must fit into the text; the
windows that pass these bounds are compared word by word.

The benchmark is the query set: it is sent to the tasks in blocks of bounded
size, and every block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.storage import put_back, set_aside, table
from epiledger.llm.words import ALPHANUMERIC, Words, find_words, hash_words, slices

SIZE = 10
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 16 << 20


class Block(NamedTuple):
    """Windows of some items: (window, place) word hashes, lengths, items and texts."""

    hashes: np.ndarray
    lengths: np.ndarray
    items: list[str]
    texts: list[bytes]

    @property
    def vocabulary(self) -> np.ndarray:
        return np.unique(self.hashes[np.arange(self.hashes.shape[1]) < self.lengths[:, None]])


def words_of(column: pa.Array) -> tuple[Words, np.ndarray]:
    words = find_words(column, ALPHANUMERIC, lower=True)
    return words, hash_words(words)


def joined(words: Words, start: int, length: int) -> bytes:
    own = slice(start, start + length)
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[own], words.ends[own]))


def make_block(rows: list[tuple[str, str]], size: int) -> Block:
    words, hashes = words_of(pa.array([text for _, text in rows], pa.string()))
    starts, lengths, items = [], [], []
    for (item, _), first, last in zip(rows, words.first, words.first[1:]):
        length = min(size, last - first)
        for start in range(first, last - length + 1 if length else first):
            starts.append(start)
            lengths.append(length)
            items.append(item)
    at = np.array(starts, int)[:, None] + np.arange(size)
    return Block(np.append(hashes, np.zeros(size, np.uint64))[at], np.array(lengths, int), items,
                 [joined(words, s, n) for s, n in zip(starts, lengths)])


def blocks(benchmark: DataFrame, size: int, limit: int) -> Iterator[Block]:
    """The benchmark (item_id, text) in blocks of about ``limit`` bytes; at least one."""
    rows, held = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        rows.append((item, text or ""))
        held += len(rows[-1][1].encode())
        if held >= limit:
            yield make_block(rows, size)
            rows, held = [], 0
    yield make_block(rows, size)


class Lookup:
    """Places of 64-bit keys in a sorted array; most misses cost one look into a bit table."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self.seen = keys, np.zeros(1 << 22, bool)
        self.seen[keys >> np.uint64(42)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``values``, index into the keys) of the values that are keys."""
        maybe = np.flatnonzero(self.seen[values >> np.uint64(42)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.keys, values[maybe]), len(self.keys) - 1)
        right = self.keys[at] == values[maybe]
        return maybe[right], at[right]


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        lookup = Lookup(sent.value)
        total = np.zeros(len(sent.value), np.int64)
        for batch in slices(batches, "text"):
            total += np.bincount(lookup.find(words_of(batch.column("text"))[1])[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


def digest(text: str):
    """Column that is equal for equal texts; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_hits(docs: DataFrame, block: Block) -> DataFrame:
    """(doc_id, digest, n_words, hit, items) per document: numbers of its words in windows, and whose windows these are."""
    vocabulary = block.vocabulary
    count = word_counts(docs, vocabulary)
    rarity = count[np.minimum(np.searchsorted(vocabulary, block.hashes), max(len(vocabulary) - 1, 0))] \
        if len(vocabulary) else np.zeros(block.hashes.shape, int)
    rarity = np.where(np.arange(block.hashes.shape[1]) < block.lengths[:, None], rarity, np.iinfo(np.int64).max)
    offset = rarity.argmin(1) if len(rarity) else np.empty(0, int)
    prefix = block.hashes[np.arange(len(offset)), offset]
    order = np.argsort(prefix, kind="stable")
    keys, first = np.unique(prefix[order], return_index=True)
    sent = docs.sparkSession.sparkContext.broadcast((block, offset, order, keys, np.append(first, len(order))))

    def match(batches):
        block, offset, order, keys, first = sent.value
        lookup, size = Lookup(keys), block.hashes.shape[1]
        for batch in slices(batches, "text"):
            words, hashes = words_of(batch.column("text"))
            at, key = lookup.find(hashes)
            many = first[key + 1] - first[key]
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            window = order[np.repeat(first[key], many) + nth]
            start = np.repeat(at, many) - offset[window]
            row = np.searchsorted(words.first, np.repeat(at, many), side="right") - 1
            fits = (start >= words.first[row]) & (start + block.lengths[window] <= words.first[row + 1])
            window, start, row = window[fits], start[fits], row[fits]
            for place in range(size):
                inside = place < block.lengths[window]
                same = ~inside | (hashes[np.where(inside, start + place, 0)] == block.hashes[window, place])
                window, start, row = window[same], start[same], row[same]
            hit, items = np.zeros(len(hashes), bool), [set() for _ in range(batch.num_rows)]
            for w, s, r in zip(window.tolist(), start.tolist(), row.tolist()):
                length = int(block.lengths[w])
                if joined(words, s, length) == block.texts[w]:
                    hit[s:s + length] = True
                    items[r].add(block.items[w])
            places = np.flatnonzero(hit)
            bounds = np.searchsorted(places, words.first)
            own = places - np.repeat(words.first[:-1], np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own, pa.int32())),
                 pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                ["doc_id", "digest", "n_words", "hit", "items"])

    return docs.select(F.col("doc_id").cast("long"), digest("text").alias("digest"), "text").mapInArrow(
        match, "doc_id long, digest string, n_words long, hit array<int>, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = SIZE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, digest, n_words, n_hit, items) for every row of ``docs`` (doc_id, text).

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the items whose windows occur, sorted as text.  Null texts have no
    words; an item without an id marks words but is not listed.  What is found
    depends on the text alone, so ids may be null or repeat.
    """
    found, n = None, 0
    for n, block in enumerate(blocks(benchmark, size, block_bytes), 1):
        own = find_hits(docs, block)
        found = own if found is None else found.union(own)
    if n == 1:
        return found.withColumn("n_hit", F.size("hit").cast("long")).select("doc_id", "digest", "n_words", "n_hit", "items")
    # Each row came once per block, so equal rows are counted and given back.
    return found.groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_set("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.explode(F.sequence(F.lit(1), (F.count(F.lit(1)) / n).cast("int"))).alias("copy")).drop("copy")


def document_contamination(spark, base_dir: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and the items these come from."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def clean_documents(spark, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without any benchmark passage, unchanged."""
    found = contamination(docs, table(spark, base_dir, "benchmark")).where("n_hit > 0").select("digest").distinct()
    return put_back(set_aside(docs).withColumn("digest", digest("text")).join(found, "digest", "left_anti"), docs.columns)
