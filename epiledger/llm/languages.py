"""The language of texts, by filters that answer for all languages at once.

Each language has a Bloom filter of its common n-grams, the most frequent ones
that together make up ``COVERED`` of its text.  The filters share their hash
functions and are stored in slices: a slot holds one bit of every language, so
the slots of an n-gram, combined by AND, give the set of languages that
contain it.  A text's language is the one that contains most of its n-grams,
after taking off what its filter would report by chance.

The filters are learned from a bounded sample: ``SAMPLE_TEXTS`` texts of each
language, of each a stretch of ``SAMPLE_BYTES`` at a random place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.llm.storage import table
from epiledger.llm.words import byte_class, slices, text_bytes

GRAM = 5
SLOTS = 1 << 20
#: Odd factors of the hash functions.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
COVERED = 0.9
SAMPLE_TEXTS, SAMPLE_BYTES = 2_000, 16_384
UNKNOWN = "und"
LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))


class Filters(NamedTuple):
    """``slices[s, l // 64]`` has bit ``l % 64`` if slot ``s`` is set for language ``l``."""

    languages: list[str]
    slices: np.ndarray
    chance: np.ndarray  # how often each language's filter contains an n-gram it never got


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    return [((grams ^ (grams >> np.uint64(29))) * np.uint64(f)) >> shift for f in FACTORS]


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of lower-case text bytes, and where each text's begin.

    All that is no letter counts as one space; a text begins and ends with one.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " ")
    data, offsets = text_bytes(padded)
    letter = LETTERS[data]
    kept = letter | np.append(True, letter[:-1])
    kept[offsets[:-1]] = True
    offsets = np.append(0, np.cumsum(kept))[offsets]
    data = np.where(letter, data, 0x20)[kept].astype(np.uint64)
    grams = np.zeros(max(len(data) - GRAM + 1, 0), np.uint64)
    for k in range(GRAM):
        grams = (grams << np.uint64(8)) | data[k:len(data) - GRAM + 1 + k]
    sizes = np.maximum(np.diff(offsets) - GRAM + 1, 0)
    own = np.zeros(len(grams) + 1, np.int64)
    np.add.at(own, np.minimum(offsets[:-1], len(grams)), sizes > 0)
    np.add.at(own, np.minimum(offsets[:-1] + sizes, len(grams)), -(sizes > 0).astype(int))
    return grams[np.cumsum(own)[:-1] > 0], np.append(0, np.cumsum(sizes))


def build_filters(languages: list[str], grams: list[np.ndarray]) -> Filters:
    """Filters of the given n-grams, language by language."""
    bits = np.zeros((SLOTS, -(-len(languages) // 64) or 1), np.uint64)
    filled = np.zeros(len(languages))
    for i, own in enumerate(grams):
        slots = np.unique(np.concatenate(slots_of(own.astype(np.uint64))))
        bits[slots, i // 64] |= np.uint64(1 << i % 64)
        filled[i] = len(slots) / SLOTS
    return Filters(languages, bits, filled ** len(FACTORS))


def shares(filters: Filters, texts: pa.Array) -> np.ndarray:
    """(text, language): the share of a text's n-grams that the language contains, corrected for chance."""
    grams, first = grams_of(texts)
    slots = slots_of(grams)
    many = np.diff(first)
    some = np.flatnonzero(many)
    out = np.zeros((len(texts), len(filters.languages)))
    for word in range(filters.slices.shape[1]):
        column = np.ascontiguousarray(filters.slices[:, word])
        holders = column[slots[0]]
        for s in slots[1:]:
            holders &= column[s]
        for i in range(word * 64, min(word * 64 + 64, len(filters.languages))):
            if len(some):
                held = ((holders >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64)
                out[some, i] = np.add.reduceat(held, first[some]) / many[some]
    return np.clip((out - filters.chance) / (1 - filters.chance), 0, 1)


def gram_counts(docs: DataFrame, texts: int, size: int) -> DataFrame:
    """(lang, gram, n) over a sample of ``docs`` (doc_id, text, lang), the same on every run."""
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    named = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # Hashes below a bound that twice the texts needed fall under, so that few ids of a large language meet.
    share = 2 * texts / F.col("many")
    chosen = (named.join(F.broadcast(named.groupBy("lang").agg(F.count(F.lit(1)).alias("many"))), "lang")
              .where(F.col("hash") / 2.0 ** 63 < 2 * share - 1)
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= texts).select("doc_id", "lang"))
    length = F.length("text")
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(length - size, F.lit(0)) + 1)
    parts = (docs.join(F.broadcast(chosen), ["doc_id", "lang"])  # at most ``texts`` ids a language
             .select("lang", F.substring("text", start.cast("int"), F.lit(size)).alias("text")))

    def count(batches):
        for batch in slices(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                grams, n = np.unique(grams_of(batch.column("text").filter(pa.array(langs == lang)))[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()),
                                                  "gram": pa.array(grams.astype(np.int64)), "n": pa.array(n)})

    counts = parts.mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, texts: int = SAMPLE_TEXTS, size: int = SAMPLE_BYTES) -> Filters:
    """Filters of the languages that ``docs`` (doc_id, text, lang) name."""
    counts = gram_counts(docs, texts, size).toArrow()  # bounded by the sample
    langs, at = np.unique(np.array(counts.column("lang").to_pylist(), str), return_inverse=True)
    gram, n = counts.column("gram").to_numpy(), counts.column("n").to_numpy()
    common = []
    for i in range(len(langs)):
        order = np.lexsort((gram[at == i], -n[at == i]))
        before = np.cumsum(n[at == i][order]) - n[at == i][order]
        common.append(gram[at == i][order][before < COVERED * n[at == i].sum()])
    return build_filters(langs.tolist(), common)


def language(docs: DataFrame, filters: Filters, text: str = "text"):
    """Column (lang, score) with the language of each whole text and the share of its n-grams found there.

    Null texts and texts without a letter are ``und`` with score 0, as are all
    texts if no language was learned.  Equal shares go to the first language
    by name.  Every row is judged by its own text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(filters))

    @F.arrow_udf("struct<lang:string,score:double>")
    def judged(texts: pa.Array) -> pa.Array:
        own = Filters(*sent.value)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = np.concatenate([np.empty((0, len(own.languages))), *(shares(own, s.column(0)) for s in slices([batch], "text"))])
        best = found.argmax(1)
        return pa.StructArray.from_arrays([pa.array(np.array(own.languages, object)[best], pa.string()),
                                           pa.array(found[np.arange(len(best)), best])], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return none
    return F.when(F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False)), judged(docs[text])).otherwise(none)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a third of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, base_dir, "documents")
    filters = learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language(docs, filters).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
