"""Near-duplicate texts by weighted MinHash over TF-IDF shingles.

A text is the set of its runs of five words, each weighted by its number times
the logarithm of how rare it is.  Improved consistent weighted sampling draws
``BANDS * ROWS`` samples of it; two texts agree in a sample with their weighted
Jaccard similarity as the chance.  Texts that agree in all samples of a band
are candidates, and each candidate pair is verified on the full sets.

Exact copies are joined first and take part as one text.  In a band's bucket
every text is first compared with the one of smallest id only.  Where that
leaves a bucket with texts of several groups, all pairs across groups are
verified there, in blocks.  Texts of one large group never meet in a block
pair, so a stray text among a million near copies costs one copy of each.

Rarity: a shingle in fewer than ``COMMON`` of the texts has the weight of one in
exactly that share.  So only common shingles need a count, and there are never
more than the mean number of shingles per text, divided by ``COMMON``.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.components import components
from epiledger.llm.joins import join_evenly
from epiledger.llm.storage import numbered, put_back, set_aside, stored, table
from epiledger.llm.words import ALPHANUMERIC, find_words, hash_words, scramble, shingles, slices

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 18, 5
COMMON = 0.02
#: Texts of a bucket that are compared with as many others at once.
BLOCK = 256
#: Texts among which a task looks for common shingles at once, at least.
CROWD = 2000
SLICE_BYTES = 1 << 20

#: Random draws for consistent sampling: a shingle's hash picks one per sample.
DRAWS = 1 << 16
_draw = np.random.default_rng(11)
SCALE, LEVEL, SHIFT = _draw.gamma(2, 1, DRAWS), _draw.gamma(2, 1, DRAWS), _draw.uniform(size=DRAWS)
FACTORS = _draw.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sample_order(draw, weight) -> np.ndarray:
    """The value by which a shingle of ``weight`` competes in a sample, as sortable bits above 32 free ones.

    Equal values mean an equal draw at an equal quantised weight, which is
    what makes the samples of two texts agree consistently.
    """
    level = np.floor(np.log(weight) / SCALE[draw] + SHIFT[draw])
    value = LEVEL[draw] * np.exp(-SCALE[draw] * (level - SHIFT[draw] + 1))
    return value.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


def counted_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, their counts, and the boundaries of the texts."""
    words = find_words(column, ALPHANUMERIC, lower=True)
    found, row = shingles(words, hash_words(words), WORDS)
    found = found[np.argsort(row, kind="stable")]
    bounds = np.append(0, np.cumsum(np.bincount(row, minlength=len(column))))
    for start, end in zip(bounds, bounds[1:]):
        found[start:end].sort()
    fresh = np.append(True, found[1:] != found[:-1])[:len(found)]
    fresh[bounds[:-1][bounds[:-1] < len(found)]] = True
    heads = np.flatnonzero(fresh)
    return found[heads], np.diff(np.append(heads, len(found))), np.searchsorted(heads, bounds)


class Rarity:
    """Weights of shingles; ``keys`` are the common ones, ``weights`` theirs."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, common: float = COMMON) -> None:
        order = np.argsort(keys)
        self.keys, self.weights, self.usual = keys[order], weights[order], np.log1p(1 / common)

    def weigh(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        out = np.full(len(found), self.usual)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            out = np.where(self.keys[at] == found, self.weights[at], out)
        return out * counts


def common_shingles(docs: DataFrame, common: float = COMMON) -> Rarity:
    """Weights of the shingles in at least ``common`` of all texts, exactly counted.

    Tasks tell what is at least half as common in a crowd of their texts, with
    its count there.  The other crowds add less than half of ``common`` of all
    texts, so these counts of a common shingle sum up to more than the other
    half.  Few shingles reach that sum, however large the corpus; only these
    go to the driver, and a second pass counts them everywhere.
    """

    def propose(batches):
        held, texts, before = [], 0, None
        for batch in slices(batches, "text"):
            held.append(counted_shingles(batch.column("text"))[0])
            texts += batch.num_rows
            if texts >= CROWD:
                if before:
                    yield often(*before)
                before, held, texts = (held, texts), [], 0
        if before or held:  # what is left over joins the last full crowd
            full, n = before or ([], 0)
            yield often(full + held, n + texts)

    def often(held, texts):
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        own = n >= common / 2 * texts
        return pa.RecordBatch.from_arrays([pa.array(keys[own].view(np.int64)), pa.array(n[own])], ["key", "n"])

    texts = docs.select("text")
    rows = (texts.mapInArrow(propose, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= common / 2 * docs.count()).select("key").toArrow())
    sent = docs.sparkSession.sparkContext.broadcast(np.sort(np.asarray(rows.column("key").combine_chunks()).view(np.uint64)))

    def count(batches):
        total, texts = np.zeros(len(sent.value) + 1, np.int64), 0
        for batch in slices(batches, "text"):
            found = counted_shingles(batch.column("text"))[0]
            at = np.searchsorted(sent.value, found)
            at[at < len(sent.value)] = np.where(sent.value[at[at < len(sent.value)]] == found[at < len(sent.value)],
                                                at[at < len(sent.value)], len(sent.value))
            total += np.bincount(at, minlength=len(total))
            texts += batch.num_rows
        total[-1] = texts
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

    counts = np.zeros(len(sent.value) + 1, np.int64)
    for at, n in texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    own = np.flatnonzero(counts[:-1] >= common * counts[-1])
    return Rarity(sent.value[own], np.log1p(counts[-1] / np.maximum(counts[own], 1)), common)


def band_keys(column: pa.Array, rarity: Rarity, usual: np.ndarray) -> np.ndarray:
    """(text, band) keys; texts without words have zeros.

    ``usual`` is the sample_order of all draws at the usual weight.
    """
    found, counts, bounds = counted_shingles(column)
    out = np.zeros((len(column), BANDS), np.uint64)
    rows = np.flatnonzero(np.diff(bounds))
    if not len(rows):
        return out
    weights = rarity.weigh(found, counts)
    other = np.flatnonzero(weights != rarity.usual)
    keys = np.zeros((len(rows), BANDS), np.uint64)
    for number, factor in enumerate(FACTORS):
        mixed = found * factor
        draw = (mixed >> np.uint64(48)).astype(np.int64)
        order = usual[draw]
        if len(other):
            order[other] = sample_order(draw[other], weights[other])
        order |= (mixed >> np.uint64(16)) & np.uint64(0xFFFFFFFF)
        band, least = number // ROWS, np.minimum.reduceat(order, bounds[rows])
        keys[:, band] = scramble(keys[:, band] + least + np.uint64(band + 1))
    out[rows] = keys
    return out


def signatures(docs: DataFrame, rarity: Rarity) -> DataFrame:
    """(doc_id, digest, bands) of each text with words."""
    sent = docs.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches):
        usual = sample_order(np.arange(DRAWS), sent.value.usual)
        for batch in slices(batches, "text", SLICE_BYTES):
            keys = band_keys(batch.column("text"), sent.value, usual)
            own = np.flatnonzero(keys.any(1))
            texts = batch.column("text").take(pa.array(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(own)),
                 pa.array([hashlib.blake2b(x.as_buffer(), digest_size=16).digest() for x in texts], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * BANDS),
                                          pa.array(keys[own].ravel().view(np.int64)))],
                ["doc_id", "digest", "bands"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sign, "doc_id long, digest binary, bands array<long>"))


def weighted_jaccard(rarity: Rarity, one: pa.Array, two: pa.Array) -> np.ndarray:
    """Sum of the smaller weights over sum of the larger ones, for each pair of texts."""
    (a, na, fa), (b, nb, fb) = counted_shingles(one), counted_shingles(two)
    wa, wb, out = rarity.weigh(a, na), rarity.weigh(b, nb), np.zeros(len(one))
    for i in range(len(one)):
        own, other = slice(fa[i], fa[i + 1]), slice(fb[i], fb[i + 1])
        out[i] = overlap(a[own], wa[own], b[other], wb[other])
    return out


def overlap(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Weighted Jaccard similarity of two ascending sets of shingles."""
    if not len(a) or not len(b):
        return 0.0
    to = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = np.minimum(wa, wb[to])[b[to] == a].sum()
    return both / (wa.sum() + wb.sum() - both)


def verified(pairs: DataFrame, texts: DataFrame, rarity: Rarity, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    sent = pairs.sparkSession.sparkContext.broadcast(rarity)

    def verify(batches):
        for batch in slices(slices(batches, "one"), "two"):
            near = weighted_jaccard(sent.value, batch.column("one"), batch.column("two")) >= similarity
            yield batch.select(["a", "b"]).filter(pa.array(near))

    side = lambda key, text: texts.select(F.col("doc_id").alias(key), F.col("text").alias(text))
    return (join_evenly(pairs, side("a", "one"), "a", by="b").join(side("b", "two"), "b").select("a", "b", "one", "two")
            .mapInArrow(verify, "a long, b long"))


def block_pairs(rows: DataFrame, size: int = BLOCK) -> DataFrame:
    """``rows`` (band, doc_id, component, ...) once for each pair of blocks (i, j) of their bucket that they belong to.

    A component with more than ``size`` texts in a bucket has blocks of its
    own, the smaller ones share theirs.  Two blocks of one large component form
    no pair.  ``left`` tells whether a row is from block i; buckets with a
    single block share a ``part``, others are one.
    """
    sizes = rows.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    blocks = lambda n: F.ceil(n / size).cast("int").alias("blocks")
    large = F.col("n") > size
    owners = (sizes.groupBy("band").agg(
        F.collect_list(F.when(large, F.struct(F.col("component").alias("owner"), blocks(F.col("n"))))).alias("large"),
        F.sum(F.when(large, 0).otherwise(F.col("n"))).alias("small"), F.sum("n").alias("n"))
        .withColumn("owners", F.concat("large", F.array(F.struct(F.lit(None).cast("long").alias("owner"), blocks(F.col("small"))))))
        .select("band", "owners", "n"))
    owners = stored(owners, "owners")
    many = 1 + rows.count() // size

    mine = F.coalesce(F.get(F.filter("owners", lambda o: o.owner == F.col("component")), F.lit(0)), F.element_at("owners", -1))
    met = F.filter("owners", lambda o: (o.blocks > 0) & (o.owner.isNull() | ~o.owner.eqNullSafe(F.col("mine.owner"))))
    single = (F.size("owners") == 1) & (F.col("mine.blocks") == 1)
    return (join_evenly(rows, owners.drop("n"), "band", by="doc_id", counts=owners).withColumn("mine", mine)
            .withColumn("own", F.struct("mine.owner", F.pmod(F.xxhash64("doc_id"), "mine.blocks").cast("int").alias("nth")))
            .withColumn("met", F.explode(met))
            .withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("met.blocks") - 1)))
            .withColumn("other", F.struct("met.owner", "nth"))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .withColumn("left", F.col("own") == F.col("i"))
            .withColumn("part", F.when(single, F.pmod("band", F.lit(many))).otherwise(F.col("band")))
            .drop("owners", "mine", "own", "met", "nth", "other"))


def links_across(rows: DataFrame, rarity: Rarity, similarity: float) -> DataFrame:
    """(a, b): similar texts of one bucket, but of different groups.

    ``rows`` has (band, doc_id, component, bands, text).  Pairs are verified
    where they are found, so only links leave a task, and each text's shingles
    are made once per pair of blocks.  A pair comes from its smallest band only.
    """
    sent = rows.sparkSession.sparkContext.broadcast(rarity)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("band")
        sets, counts, bounds = counted_shingles(group.column("text").combine_chunks())
        weights = sent.value.weigh(sets, counts)
        own = [(sets[a:b], weights[a:b]) for a, b in zip(bounds, bounds[1:])]
        band, ids, component, left = (group.column(n).to_numpy() for n in ("band", "doc_id", "component", "left"))
        bands = np.asarray(group.column("bands").combine_chunks().flatten()).reshape(-1, BANDS)
        single, found = group.column("i")[0].as_py() == group.column("j")[0].as_py(), [(ids[:0], ids[:0])]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(band)) + 1, [len(ids)]])
        for low, high in zip(edges, edges[1:]):
            at = slice(low, high)
            one, two = np.nonzero((ids[at][:, None] < ids[at]) & (component[at][:, None] != component[at])
                                  & (single | (left[at][:, None] != left[at])))
            for start in range(0, len(one), 1 << 16):
                a, b = one[start:start + (1 << 16)] + low, two[start:start + (1 << 16)] + low
                first = ~((bands[a] == bands[b]) & (bands[a] < band[low])).any(1)
                a, b = a[first], b[first]
                near = np.array([overlap(*own[x], *own[y]) >= similarity for x, y in zip(a, b)], bool)
                found.append((ids[a[near]], ids[b[near]]))
        a, b = map(np.concatenate, zip(*found))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return block_pairs(rows).groupBy("part", "i", "j").applyInArrow(compare, "a long, b long")


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, component) for every row of ``docs`` (doc_id unique and not null, text).

    Texts belong to one component when they are equal or a chain of similar
    ones leads from one to the other; texts without words stay alone.
    """
    rarity = common_shingles(docs)
    signed = stored(signatures(docs, rarity), "signatures")
    copies = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"),
                                                 F.count(F.lit(1)).alias("n")), "copies")
    banded = copies.select(F.col("first").alias("doc_id"), F.explode("bands").alias("band"))
    least = stored(banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1"), "bands")
    shared = stored(join_evenly(banded, least.drop("n"), "band", by="doc_id", counts=least), "buckets")
    # The ids grow with the corpus, so they are merged with the texts and not sent to all tasks.
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text")
                   .join(shared.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"), "texts")

    first = shared.where("doc_id <> least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(verified(first, texts, rarity, similarity), "links")
    groups = stored(components(links), "groups")

    split = stored(shared.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", "least", F.coalesce("component", "doc_id").alias("component")), "grouped")
    mixed = stored(split.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
                   .where("x <> y").select("band", "n"), "mixed")
    rest = (join_evenly(split.where("doc_id <> least").drop("least"), mixed.select("band"), "band", by="doc_id", counts=mixed)
            .join(copies.select(F.col("first").alias("doc_id"), "bands"), "doc_id").join(texts, "doc_id"))
    across = links_across(stored(rest, "rest"), rarity, similarity)
    groups = components(links.union(across))

    named = (copies.join(groups, F.col("first") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "first").alias("component")))
    known = join_evenly(signed.select("doc_id", "digest"), named, "digest", by="doc_id", counts=copies).drop("digest")
    return (docs.select("doc_id").join(known, "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("component")))


def row_classes(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(_row, doc_id, component_id, kept) for every row of ``rows`` (_row unique, doc_id, text)."""
    found = text_classes(rows.select(F.col("_row").alias("doc_id"), "text"), similarity)
    own = stored(rows.select("_row", F.col("doc_id").cast("long"))
                 .join(found.withColumnRenamed("doc_id", "_row"), "_row"), "classes")
    # Rows without an id come last, and among rows of one id the number decides.
    first = stored(own.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))["_row"].alias("first"), F.count(F.lit(1)).alias("n")), "first")
    return (join_evenly(own, first.drop("n"), "component", by="_row", counts=first)
            .select("_row", "doc_id", "component_id", (F.col("first") == F.col("_row")).alias("kept")))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, component_id, kept) for every row of ``docs`` (doc_id, text), with repeated and null ids too.

    ``component_id`` is the smallest id of the row's class, null if none has
    one.  One row of each class is kept: one with that id.
    """
    return row_classes(numbered(docs.select("doc_id", "text")), similarity).drop("_row")


def distinct_texts(spark, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    return near_duplicates(table(spark, base_dir, "documents"))


def first_documents(spark, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate class: the one with the smallest id."""
    rows = numbered(set_aside(docs))
    copies = row_classes(rows).where("not kept").select("_row")
    return put_back(rows.join(copies, "_row", "left_anti"), docs.columns)
