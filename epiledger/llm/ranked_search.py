"""The best documents for each of a set of queries, from an index laid out by document length.

A document scores the weight of each query term it holds (rarer terms weigh
more) times a factor that grows with the term's count and falls with the
document's length.  Length enters only through a whole number, the
normaliser, so documents with an equal normaliser form a stratum: there a
term's postings are grouped by count, and each group has one impact, computed
once.  The highest counts of a stratum bound what any of its documents can
score; strata are visited from the highest bounds down, and a query passes over
those that can't reach its best documents so far.

Queries are sent to the tasks in blocks of bounded size; the index of a block
holds the block's terms in all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiledger.llm.contamination import Lookup
from epiledger.llm.storage import stored, table
from epiledger.llm.words import ALPHANUMERIC, find_words, hash_words, slices

BEST = 10
#: Query text handled at once.
BLOCK_BYTES = 1 << 20
#: Strata whose bounds are compared together, and scores (a query and a document each) held at once.
STRATA, SCORES = 256, 1 << 22
#: Share of the normaliser that depends on length, in percent, and its weight against term counts.
LENGTH_SHARE, SATURATION = 90, 8
NO_ID = (1 << 63) - 1


class Queries(NamedTuple):
    """Term ``t`` has the hash ``hashes[t]`` and belongs to the queries ``members[first[t]:first[t + 1]]``."""

    items: list[str]
    hashes: np.ndarray
    first: np.ndarray
    members: np.ndarray


def make_queries(rows: list[tuple]) -> Queries:
    """Queries from (item_id, text) rows; a term counts once in a query."""
    words = find_words(pa.array([text for _, text in rows], pa.string()), ALPHANUMERIC, lower=True)
    hashes, term = np.unique(hash_words(words), return_inverse=True)
    pairs = np.unique(np.stack([term, np.repeat(np.arange(len(rows)), words.counts)], 1), axis=0)
    return Queries([item for item, _ in rows], hashes, np.searchsorted(pairs[:, 0], np.arange(len(hashes) + 1)), pairs[:, 1])


def blocks(items: DataFrame, limit: int = BLOCK_BYTES) -> Iterator[Queries]:
    """The queries (item_id, text) in blocks of about ``limit`` bytes; at least one."""
    rows, held = [], 0
    for item, text in items.select("item_id", "text").toLocalIterator():
        rows.append((item, text))
        held += len((text or "").encode())
        if held >= limit:
            yield make_queries(rows)
            rows, held = [], 0
    yield make_queries(rows)


def term_counts(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of words, and how often it holds which terms."""
    sent = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches):
        lookup, terms = Lookup(sent.value), max(len(sent.value), 1)
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            at, term = lookup.find(hash_words(words)) if len(sent.value) else (np.empty(0, int),) * 2
            row = np.searchsorted(words.first, at, side="right") - 1
            found, n = np.unique(row * terms + term, return_counts=True)
            first = pa.array(np.searchsorted(found, np.arange(batch.num_rows + 1) * terms), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts, pa.int64()),
                 pa.ListArray.from_arrays(first, pa.array(found % terms, pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(n, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


def holders(counts: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def add(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    out = np.zeros(terms, np.int64)
    for term, n in counts.select("terms").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


INDEX = "m long, docs array<long>, terms array<int>, counts array<int>, ends array<int>, places array<int>"


def stratified_index(counts: DataFrame, documents: int, words: int) -> DataFrame:
    """Strata of documents with an equal normaliser ``m``, large ones in several parts.

    ``documents`` and ``words`` are those of the whole corpus.  Group g of a
    stratum is the term ``terms[g]`` occurring ``counts[g]`` times in the documents
    ``docs[places[k]]``, k from ``ends[g - 1]`` up to ``ends[g]``.
    """
    m = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {documents}L) div {max(words, 1)}L")
    # Ranges also cut a stratum that holds many documents, by their ids.
    rows = (counts.where(F.size("terms") > 0).select(m.alias("m"), "doc_id", "terms", "counts")
            .repartitionByRange("m", "doc_id").sortWithinPartitions("m"))

    def lay_out(batches):
        for batch in batches:
            m = batch.column("m").to_numpy()
            heads = np.flatnonzero(np.append(True, m[1:] != m[:-1])) if len(m) else np.empty(0, int)
            bounds = np.append(heads, len(m))
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            row = np.repeat(np.arange(len(m)), sizes)
            stratum = np.searchsorted(heads, row, side="right") - 1
            term, n = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
            order = np.lexsort((row, n, term, stratum))
            row, stratum, term, n = row[order], stratum[order], term[order], n[order]
            last = np.flatnonzero(np.append((np.diff(stratum) != 0) | (np.diff(term) != 0) | (np.diff(n) != 0), len(row) > 0))
            postings = np.searchsorted(stratum, np.arange(len(heads) + 1))
            groups = pa.array(np.searchsorted(stratum[last], np.arange(len(heads) + 1)), pa.int32())
            lists = lambda first, values: pa.ListArray.from_arrays(first, values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(m[heads]), lists(pa.array(bounds, pa.int32()), batch.column("doc_id")),
                 lists(groups, pa.array(term[last], pa.int32())), lists(groups, pa.array(n[last], pa.int32())),
                 lists(groups, pa.array(last + 1 - postings[stratum[last]], pa.int32())),
                 lists(pa.array(postings, pa.int32()), pa.array(row - heads[stratum], pa.int32()))],
                ["m", "docs", "terms", "counts", "ends", "places"])

    return rows.mapInArrow(lay_out, INDEX)


def impacts(counts: np.ndarray, m: int) -> np.ndarray:
    """What a term's weight is multiplied by, for each count, in documents with normaliser ``m``."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + SATURATION * m)


def spread(first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists that begin at ``first``: (place in ``which``, place in the lists' values) of all values of the lists ``which``."""
    many = first[which + 1] - first[which]
    of = np.repeat(np.arange(len(which)), many)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many) + first[which][of]


class Best:
    """The best documents of each query so far; ``least`` is the score that another one must reach."""

    def __init__(self, queries: int, best: int) -> None:
        self.best, self.least = best, np.ones(queries, np.int64)
        self.top = np.empty((0, 3), np.int64)  # query, -score, doc_id

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        top = np.concatenate([self.top, np.stack([query, -score, doc], 1)])
        top = top[np.lexsort(top.T[::-1])]
        nth = np.arange(len(top)) - np.searchsorted(top[:, 0], top[:, 0])
        self.top = top[nth < self.best]
        last = top[nth == self.best - 1]
        self.least[last[:, 0]] = -last[:, 1]


def visit(strata: pa.RecordBatch, queries: Queries, weights: np.ndarray, found: Best) -> None:
    """Add to ``found`` what some strata hold, those with the highest bounds first."""
    many, laid = len(queries.items), []
    bounds = np.zeros((strata.num_rows, many), np.int64)
    for i in range(strata.num_rows):
        docs, terms, counts, ends, places = (strata.column(c)[i].values.to_numpy() for c in ("docs", "terms", "counts", "ends", "places"))
        value = weights[terms] * impacts(counts, strata.column("m")[i].as_py())
        laid.append((docs, terms, value, ends, places))
        highest = np.flatnonzero(np.append(terms[1:] != terms[:-1], True))  # a term's groups rise by count
        of, member = spread(queries.first, terms[highest])
        np.add.at(bounds[i], queries.members[member], value[highest][of])
    for i in np.argsort(-bounds.sum(1), kind="stable"):
        docs, terms, value, ends, places = laid[i]
        reach = np.flatnonzero(bounds[i] >= found.least)
        for active in np.array_split(reach, -(-len(reach) * len(docs) // SCORES)) if len(reach) else []:
            slot = np.full(many, -1)
            slot[active] = np.arange(len(active))
            of, member = spread(queries.first, terms)
            query = slot[queries.members[member]]
            of, query = of[query >= 0], query[query >= 0]
            group, posting = spread(np.append(0, ends), of)
            scores = np.zeros((len(active), len(docs)), np.int64)
            np.add.at(scores.reshape(-1), query[group] * len(docs) + places[posting], value[of][group])
            query, doc = np.nonzero(scores >= found.least[active][:, None])
            if len(query):
                found.add(active[query], scores[query, doc], docs[doc])


def best_documents(index: DataFrame, queries: Queries, weights: np.ndarray, best: int = BEST) -> DataFrame:
    """(query, doc_id, score): the ``best`` documents of each query in every part of the index."""
    sent = index.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches):
        queries, weights = sent.value
        found = Best(len(queries.items), best)
        for batch in batches:
            for at in range(0, batch.num_rows, STRATA):
                visit(batch.slice(at, STRATA), queries, weights, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.top[:, 0]), pa.array(found.top[:, 2]), pa.array(-found.top[:, 1])], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Equal scores are ranked by doc_id, documents without an id last; scores of
    0 are left out.  Null texts have no terms.  Each row of ``items`` is a query
    of its own, also where ids are null or repeat.
    """
    spark, out = docs.sparkSession, None
    for queries in blocks(items, block_bytes):
        counts = stored(term_counts(docs, queries.hashes), "term_counts")
        documents, words = counts.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1)))
                            for df in holders(counts, len(queries.hashes))], np.int64)
        found = best_documents(stratified_index(counts, documents, words), queries, weights, best)
        names = spark.createDataFrame(list(enumerate(queries.items)), T.StructType(
            [T.StructField("query", T.LongType()), T.StructField("item_id", items.schema["item_id"].dataType)]))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        own = (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
               .join(F.broadcast(names), "query")  # a row per query of the block
               .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
        out = own if out is None else out.union(own)
    return out


def benchmark_matches(spark, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
