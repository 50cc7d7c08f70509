"""Passages that repeat across documents, removed from all but the first document.

Every run of ``size`` words is a window.  A window's minimiser is the smallest
hash among its short word groups, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs.  Consecutive windows with one
minimiser travel as a single packed string to the minimiser's bucket, where
sorting brings equal windows together and finds the first document of each.

Before they travel, equal strings of a task are reduced to those of the first
document among them: the others are already known to repeat.  A passage that
a large share of all documents holds so reaches its bucket once per task.

A common line with different text around it gives many different windows one
minimiser.  Buckets are therefore measured first, and the windows of oversized
ones travel singly, as digests, to buckets chosen by the digest.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.storage import numbered, stored, table
from epiledger.llm.words import NOT_SPACE, Words, find_words, hash_words, scramble, slices, window_hashes

SIZE = 50
GROUP = 4  # words under a minimiser
#: Text per bucket, on average; a bucket is held in memory at about 30 times this.
BUCKET_BYTES = 4 << 20
#: A bucket with more text than this many average ones is split.
OVERSIZED = 4
#: Bytes in a bucket for a window that travels as a digest, with its place.
WINDOW_BYTES = 28
SLICE_BYTES = 8 << 20

PACKED = "bucket int, size long, n_windows long, doc binary, start binary, windows binary, known binary, text binary"
RANGE = "doc_id long, start int, end int"


def minimisers(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest group hash in every run of ``size`` words."""
    least, width, goal = window_hashes(hashes, GROUP), 1, size - GROUP + 1
    while width * 2 <= goal:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = goal - width
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def single_spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """All words, each with one space behind it, and where each begins."""
    sizes = words.ends - words.starts + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(begins[-1], 0x20, np.uint8)
    inside = np.ones(len(out), bool)
    inside[begins[1:] - 1] = False
    covered = np.zeros(len(words.data) + 1, np.int8)
    covered[words.starts] += 1
    np.add.at(covered, words.ends, -1)
    out[inside] = words.data[np.cumsum(covered[:-1], dtype=np.int8).astype(bool)]
    return out.tobytes(), begins


def digests_of(text: bytes, begins: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """(window, 2) halves of a digest of the ``size`` words from each place in ``at``."""
    digest = lambda a, b: hashlib.blake2b(text[a:b], digest_size=16).digest()
    return np.frombuffer(b"".join(map(digest, begins[at].tolist(), begins[at + size].tolist())), np.uint64).reshape(-1, 2)


def later_windows(digests: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same digest, for each window."""
    order = np.lexsort((doc, digests[:, 1], digests[:, 0]))
    fresh = np.append(True, (np.diff(digests[order], axis=0) != 0).any(1))[:len(order)]
    head = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    out = np.zeros(len(order), bool)
    out[order] = doc[order] > doc[order[head]]
    return out


def pack(docs: DataFrame, size: int, buckets: int, split: np.ndarray = np.empty(0, np.int64), parts: int = 1) -> DataFrame:
    """Packed strings of (doc_id, text) by bucket, and the ranges already known to repeat.

    Windows of the buckets in ``split`` (ascending) go as digests to ``parts`` more buckets.
    """
    sent = docs.sparkSession.sparkContext.broadcast(split)

    def send(batches):
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, "text", SLICE_BYTES):
            words = find_words(batch.column("text"), NOT_SPACE)
            if len(words.starts) < size:
                continue
            least = minimisers(hash_words(words), size)
            row = np.repeat(np.arange(batch.num_rows), words.counts)
            whole = np.flatnonzero(row[:len(least)] == row[size - 1:])
            if not len(whole):
                continue
            fresh = np.append(True, (np.diff(whole) > 1) | (np.diff(least[whole]) != 0) | (np.diff(row[whole]) != 0))
            heads = np.flatnonzero(fresh)
            first, windows = whole[heads], np.diff(np.append(heads, len(whole)))
            doc = np.asarray(batch.column("doc_id"))[row[first]]
            place = first - words.first[row[first]]
            text, begins = single_spaced(words)
            strings = [text[a:b] for a, b in zip(begins[first].tolist(), begins[first + windows + size - 1].tolist())]
            owner: dict[bytes, int] = {}
            for string, d in zip(strings, doc.tolist()):
                if owner.setdefault(string, d) > d:
                    owner[string] = d
            own = doc == np.fromiter(map(owner.__getitem__, strings), np.int64, len(strings))
            known = np.stack([doc, place, place + windows + size - 1], 1)[~own].astype(np.int64)
            bucket = (least[first] % np.uint64(buckets)).astype(np.int64)
            single = own & np.isin(bucket, sent.value)
            if single.any():
                runs = windows[single]
                nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
                at, d, begin = (np.repeat(x[single], runs) for x in (first, doc, place))
                at, begin = at + nth, begin + nth
                digests = digests_of(text, begins, at, size)
                later = later_windows(digests, d)
                known = np.concatenate([known, np.stack([d, begin, begin + size], 1)[later].astype(np.int64)])
                part = (digests[:, 0] % np.uint64(parts)).astype(np.int64)
                order = np.flatnonzero(~later)[np.argsort(part[~later], kind="stable")]
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
                for a, b in zip(edges, edges[1:]):
                    to = order[a:b]
                    yield pa.RecordBatch.from_pylist([{
                        "bucket": buckets + int(part[to[0]]), "size": len(to) * WINDOW_BYTES, "n_windows": len(to),
                        "doc": d[to].astype(np.int64).tobytes(), "start": begin[to].astype(np.int32).tobytes(),
                        "windows": b"", "known": known.tobytes() if not a else b"", "text": digests[to].tobytes()}], PACKED_SCHEMA)
                own, known = own & ~single, known[:0]
            order = np.flatnonzero(own)[np.argsort(bucket[own], kind="stable")]
            edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                part = order[a:b]
                yield pa.RecordBatch.from_pylist([{
                    "bucket": int(bucket[part[0]]), "size": sum(len(strings[i]) for i in part),
                    "n_windows": int(windows[part].sum()), "doc": doc[part].astype(np.int64).tobytes(),
                    "start": place[part].astype(np.int32).tobytes(), "windows": windows[part].astype(np.int32).tobytes(),
                    "known": known.tobytes() if not a else b"",
                    "text": squeeze(b"".join(strings[i] for i in part))}], PACKED_SCHEMA)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(send, PACKED)


PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("size", pa.int64()), ("n_windows", pa.int64()), *((n, pa.binary()) for n in ("doc", "start", "windows", "known", "text"))])


def repeats_in(group: pa.Table, size: int) -> np.ndarray:
    """(doc, start, end) of the runs of windows in a bucket that an earlier document also has."""
    column = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
    doc, start, windows = column("doc", np.int64), column("start", np.int32), column("windows", np.int32)
    unpack = zstandard.ZstdDecompressor().decompress
    text = np.frombuffer(b"".join(map(unpack, group.column("text").to_pylist())), np.uint8)
    begins = np.append(0, np.flatnonzero(text == 0x20) + 1)
    strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(text)])
    word = np.asarray(strings.dictionary_encode().indices)  # equal numbers, equal words
    hashes = window_hashes(scramble(word.astype(np.uint64) + np.uint64(1)), size)
    lengths = windows.astype(np.int64) + size - 1
    string = np.repeat(np.arange(len(doc)), windows)
    nth = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(lengths) - lengths)[string] + nth
    order = np.lexsort((doc[string], hashes[at]))
    sorted_at, sorted_doc = at[order], doc[string[order]]
    head = np.maximum.accumulate(np.where(np.diff(hashes[sorted_at], prepend=~hashes[sorted_at[:1]]) != 0, np.arange(len(order)), 0))
    later = np.flatnonzero(sorted_doc > sorted_doc[head])
    one, other = sorted_at[later], sorted_at[head[later]]
    same = np.ones(len(later), bool)
    for place in range(size):
        same &= word[one + place] == word[other + place]
    hit = np.sort(order[later[same]])
    fresh = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(string[hit]) != 0))) if len(hit) else hit
    last = np.append(fresh[1:], len(hit)) - 1 if len(hit) else hit
    begin = start[string[hit[fresh]]] + nth[hit[fresh]]
    return np.stack([doc[string[hit[fresh]]], begin, start[string[hit[last]]] + nth[hit[last]] + size], 1)


def repeated_digests(group: pa.Table, size: int) -> np.ndarray:
    """(doc, start, end) of the windows in a bucket of digests that an earlier document also has."""
    column = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), kind)
    doc, start = column("doc", np.int64), column("start", np.int32).astype(np.int64)
    return np.stack([doc, start, start + size], 1)[later_windows(column("text", np.uint64).reshape(-1, 2), doc)]


def packed_evenly(docs: DataFrame, size: int, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Packed strings and digests in buckets of bounded size, and the number of the first bucket of digests."""
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes
    large = (pack(docs, size, buckets).groupBy("bucket").agg(F.sum("size").alias("size"), F.sum("n_windows").alias("n"))
             .where(F.col("size") > OVERSIZED * bucket_bytes).collect())
    parts = 1 + sum(r.n for r in large) * WINDOW_BYTES // bucket_bytes
    return pack(docs, size, buckets, np.array(sorted(r.bucket for r in large), np.int64), parts), buckets


def repeated_ranges(docs: DataFrame, size: int = SIZE, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, start, end): ranges of words of ``docs`` whose windows an earlier document also has."""
    packed, digests_from = packed_evenly(docs, size, bucket_bytes)

    def sort(group: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(group.column("known").to_pylist()), np.int64).reshape(-1, 3)
        repeats = repeats_in if group.column("bucket")[0].as_py() < digests_from else repeated_digests
        found = np.concatenate([known, repeats(group, size)])
        return pa.table({"doc_id": pa.array(found[:, 0], pa.int64()), "start": pa.array(found[:, 1], pa.int32()),
                         "end": pa.array(found[:, 2], pa.int32())})

    return packed.groupBy("bucket").applyInArrow(sort, RANGE)


def remove_ranges(text, ranges):
    """Column (n_words, n_removed, kept): a text without the words in its ranges, single-spaced."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, lists):
            words = (text.as_py() or "").encode().split()
            keep, at, removed = [], 0, 0
            for start, end in sorted((r["start"], r["end"]) for r in own.as_py() or []):
                if end > at:
                    keep += words[at:start]
                    removed += end - max(at, start)
                    at = end
            rows.append((len(words), removed, b" ".join(keep + words[at:]).decode()))
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), (pa.int64(), pa.int64(), pa.string()))],
            ["n_words", "n_removed", "kept"])

    return cut(text, ranges)


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number in ``_at`` that ascends with ``doc_id``, null where that is: the id itself, if none repeats."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    if ids.where("count > 1").isEmpty():
        return docs.withColumn("_at", F.col("doc_id").cast("long"))
    rows = numbered(docs)
    places = stored(rows.where("doc_id is not null").select("doc_id", "_row").orderBy("doc_id", "_row")
                    .select("_row", F.monotonically_increasing_id().alias("_at")), "places")
    return rows.join(places, "_row", "left").drop("_row")


def without_repeats(docs: DataFrame, size: int = SIZE, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``docs`` (doc_id, text).

    A word goes when it lies in a window whose words also start somewhere in a
    document with a smaller id.  Rows that share an id are documents of their
    own, one after the other, so of repeated rows one keeps its words.  Null
    texts have no words; a row without an id keeps its words and removes none
    elsewhere.
    """
    rows = placed(docs.select("doc_id", "text"))
    ranges = (repeated_ranges(rows.select(F.col("_at").alias("doc_id"), "text"), size, bucket_bytes)
              .groupBy(F.col("doc_id").alias("_at")).agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    return (rows.join(ranges, "_at", "left")
            .select("doc_id", remove_ranges("text", "ranges").alias("cut")).select("doc_id", "cut.*"))


def deduplicated_documents(spark, base_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    return without_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
