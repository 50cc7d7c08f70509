"""Token ids of documents in Parquet files made for selective reading.

Files hold the documents in ascending order of their id: one row each with
its id, where its tokens start within the file, their number, and the tokens
as a list column.  Tokens repeat, so they are stored by dictionary; ids and
places rise, so they are stored as differences.  Small row groups with page
indexes let a reader fetch a range of documents, or only the places, without
touching other tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from epiledger.llm.storage import table
from epiledger.llm.words import byte_class, slices, text_bytes
from epiledger.session import new_run_folder

END = 2
#: Words remembered by a Python worker; beyond it only those that occur again stay.
REMEMBERED = 250_000
#: Longest text, in characters, that is remembered.
LONGEST = 64
FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}
#: The split of texts, and no other change to them, for which :func:`word_bounds` holds.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
#: Texts that this split leaves as they are: letters, digits or signs, with or without a space before them.
ONE_WORD = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ɿЀ-ѿ]+|[0-9]+|[!-/:-@\[-`{-~]+)")
#: The character that stands for each byte in a byte-level vocabulary, save that a line end stays one.
LETTER_OF = np.arange(256, dtype="<u2")
LETTER_OF[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = range(256, 324)
LETTER_OF[0x0A] = 0x0A
LETTER, DIGIT, SIGN, SPACE = 1, 2, 3, 4
#: Kind of the character that a byte begins; 0 if it is a control character or the byte doesn't tell.
KIND = np.zeros(256, np.uint8)
KIND[0x21:0x7F] = SIGN
KIND[0x30:0x3A] = DIGIT
KIND[0x41:0x5B] = KIND[0x61:0x7B] = KIND[0xC3:0xCA] = KIND[0xD0:0xD2] = LETTER
KIND[[0x20, 0x0A]] = SPACE
#: Bytes that begin a character which is surely not white space.
VISIBLE = byte_class((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
#: White space beyond ASCII, as numbers of two or three bytes.
WIDE_SPACES = [int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
               + "".join(map(chr, range(0x2000, 0x200B)))]


def word_bounds(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which places in UTF-8 bytes part two words that a byte-level split never joins; ``rows`` are bounds of texts.

    A space belongs to the word behind it.  Where the split depends on more
    than the characters beside a place, as in wide gaps, there is no bound.
    """
    bound = np.zeros(len(data) + 1, bool)
    kind = np.frombuffer(bytearray(data).translate(KIND.tobytes()), np.uint8)
    beyond = np.flatnonzero(data >= 0x80)  # bytes of characters that are not ASCII
    at = beyond[kind[beyond] == LETTER]
    kind[at + 1] = LETTER
    at = at[(data[at] == 0xC3) & (data[at + 1] & 0xDF == 0x97)]  # the signs for times and divided by
    kind[at] = kind[at + 1] = 0
    left, right = kind[:-1], kind[1:]
    bound[1:-1] = (left != right) & (left != 0) & (left != SPACE) & (right != 0) & (data[:-1] != ord("'"))
    at = beyond[:np.searchsorted(beyond, len(data) - 1)]
    at = at[(left[at] == 0) & (right[at] == SPACE)]
    last = data[at - 1].astype(np.int32) << 8 | data[at]
    wide = np.isin(last, WIDE_SPACES) | np.isin(last | data[at - 2].astype(np.int32) << 16, WIDE_SPACES)
    bound[at[~wide] + 1] = True
    bound[rows] = True
    at = np.flatnonzero(data[:-1] == ord("\n"))
    bound[at[bound[at] & VISIBLE[data[at + 1]]] + 1] = True  # a line end alone between two words
    return bound


class Encoder:
    """A tokenizers vocabulary that encodes each different word once.

    The ids of a text are those of its words in turn, as long as these end
    where the vocabulary's own split ends words too.  Texts with special tokens,
    and all texts if the vocabulary splits in another way, are encoded whole.
    A new word that the split leaves whole goes to the vocabulary's model at once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.special = [s.encode() for s in special]
        self.inside = [s for s in special if s == " " or ONE_WORD.fullmatch(s)]  # those that a single word can hold
        self.words: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.by_word = (BYTE_LEVEL.items() <= ({"use_regex": True} | (settings["pre_tokenizer"] or {})).items()
                        and not any(settings.get(x) for x in ("normalizer", "truncation", "padding")))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("i", x.ids).tobytes()
                for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, new: list[str]) -> None:
        """Remember the ids of words not seen before."""
        single = [w for w in new if ONE_WORD.fullmatch(w)] if self.by_word else []
        if self.inside:
            single = [w for w in single if not any(s in w for s in self.inside)]
        if single:
            written = LETTER_OF[np.frombuffer("\n".join(single).encode(), np.uint8)].tobytes().decode("utf-16-le")
            split = self.library.model.tokenize
            self.words.update((w, array("i", [t.id for t in split(x)]).tobytes())
                              for w, x in zip(single, written.split("\n")))
        others = [w for w in new if w not in self.words]
        self.words.update(zip(others, self._ids(others)))

    def bounds(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the parts of texts begin and end that are encoded by themselves."""
        if not self.by_word:
            return np.unique(rows)
        bound, text = word_bounds(data, rows), data.tobytes()
        if special := [s for s in self.special if s in text]:
            for start, end in zip(rows.tolist(), rows[1:].tolist()):
                if any(text.find(s, start, end) >= 0 for s in special):
                    bound[start + 1:end] = False
        return np.flatnonzero(bound)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and the bounds of each text's ids."""
        data, rows = text_bytes(texts)
        bounds = self.bounds(data, rows)
        parts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)),
                                            pa.py_buffer(data)).dictionary_encode()
        met = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > REMEMBERED:
            self.words = {w: self.words[w] for w in met if w in self.words}
        new = [w for w in met if w not in self.words]
        self.learn(new)
        ids = [self.words[w] for w in met]
        for word in new:
            if len(word) > LONGEST:
                del self.words[word]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        found = found.take(parts.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(bounds, rows)]


@lru_cache(2)
def encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
    return Encoder(path)


def write_token_files(docs: DataFrame, tokenizer_path: str, target: str, end: int = END) -> None:
    """Write (doc_id, text) as token files to the new folder ``target``.

    A null text has only the end id.  Documents with equal ids follow each
    other in the order of their texts; a null id comes first.
    """

    def encode(batches):
        place, start = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, bounds = encoder(tokenizer_path).encode(batch.column("text"))
            flat = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_pydict({
                "file": pa.array(np.full(batch.num_rows, place, np.int32)), "doc_id": batch.column("doc_id"),
                "start": pa.array(start + bounds[:-1], pa.int64()), "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "tokens": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))})
            start += int(bounds[-1])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "file int, doc_id long, start long, n_tokens long, tokens array<int>")
     .write.options(**FORMAT).parquet(target))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(file, doc_id, start, n_tokens) with ``start`` counted over all files; reads no tokens."""
    rows = spark.read.parquet(path).select("file", "doc_id", "start", "n_tokens")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # a row per file
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    return (rows.join(F.broadcast(files), "file")
            .select("file", "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens"))


def read_tokens(spark: SparkSession, path: str, low: int | None = None, high: int | None = None) -> DataFrame:
    """(file, doc_id, start, tokens) of the documents from ``low`` to ``high``; ``start`` counts within the file."""
    rows = spark.read.parquet(path).select("file", "doc_id", "start", "tokens")
    if low is not None:
        rows = rows.where(F.col("doc_id") >= low)
    return rows if high is None else rows.where(F.col("doc_id") <= high)


@F.arrow_udf(LongType())
def tokens_crc32(lists: pa.Array) -> pa.Array:
    """CRC-32 of each token list as little-endian unsigned 32-bit numbers."""
    values, bounds = np.asarray(lists.values).astype("<u4"), np.asarray(lists.offsets)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())


def document_tokens(spark, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document, read back from its token files: place, number and checksum of its tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = new_run_folder(spark, "tokens")
    write_token_files(table(spark, base_dir, "documents"), path, target)
    rows = spark.read.parquet(target)
    before = read_index(spark, target).groupBy("file").agg(F.min("start").alias("earlier"))
    return (rows.select("file", "doc_id", "start", "n_tokens", tokens_crc32("tokens").alias("ids_crc32"))
            .join(F.broadcast(before), "file")  # a row per file
            .select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"))
