"""Text quality by a small byte-level convolutional network in numpy.

A text's bytes are cut into overlapping chunks that cover all of it.  Learned
filters slide over the bytes of each chunk, each filter keeps its strongest
response there (max pooling), and a linear layer turns these into the chunk's
evidence.  The mean evidence over all chunks gives one probability.

The network is fitted on the driver to a bounded sample of labelled texts
(``SAMPLE_TEXTS`` of them, ``SAMPLE_CHUNKS`` random chunks of each); scoring
runs over whole texts in Arrow batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.storage import put_back, set_aside, table
from epiledger.llm.words import slices, text_bytes

CHUNK, STEP = 512, 448
WIDTH, STRIDE, DEPTH, FILTERS = 12, 4, 8, 32
BLANK = 256  # fills the last chunk
SAMPLE_TEXTS, SAMPLE_CHUNKS = 10_000, 4
UPDATES, BATCH, RATE = 900, 64, 0.004
THRESHOLD = 0.3


class Network(NamedTuple):
    embed: np.ndarray  # byte -> DEPTH numbers
    filters: np.ndarray  # WIDTH * DEPTH -> FILTERS
    bias: np.ndarray
    weights: np.ndarray  # FILTERS -> evidence
    offset: np.ndarray


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(chunk, byte) codes and each chunk's row; every byte lies in a chunk, an empty text has a blank one."""
    sizes = np.diff(offsets)
    per_row = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
    row = np.repeat(np.arange(len(sizes)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    at = (offsets[:-1][row] + nth * STEP)[:, None] + np.arange(CHUNK)
    inside = at < offsets[1:][row][:, None]
    padded = np.append(data, 0).astype(np.int16)
    return np.where(inside, padded[np.minimum(at, len(data))], BLANK).astype(np.int16), row


def responses(net: Network, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows of embedded bytes, (chunk, place, WIDTH * DEPTH), and what the filters answer there."""
    embedded = net.embed[codes].reshape(len(codes), CHUNK * DEPTH)
    windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * DEPTH, axis=1)[:, ::STRIDE * DEPTH]
    return windows, (windows.reshape(-1, WIDTH * DEPTH) @ net.filters).reshape(*windows.shape[:2], FILTERS)


def evidence(net: Network, codes: np.ndarray) -> np.ndarray:
    return np.maximum(responses(net, codes)[1].max(1) + net.bias, 0) @ net.weights + net.offset


def probability(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(codes: np.ndarray, text: np.ndarray, label: np.ndarray, seed: int = 7) -> Network:
    """Fit to chunks (``codes``), the text number of each, and a 0/1 label per text, by Adam on log loss.

    Without any text, or with texts of one label only, the network answers
    with that label's share everywhere.
    """
    draw = np.random.default_rng(seed)
    share = (label.sum() + 1) / (len(label) + 2)
    scale = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    net = Network(draw.normal(0, 0.5, (BLANK + 1, DEPTH)).astype(np.float32), scale(WIDTH * DEPTH, FILTERS),
                  np.zeros(FILTERS, np.float32), scale(FILTERS), np.float32([np.log(share / (1 - share))]))
    if len(np.unique(label)) < 2:
        return net._replace(weights=net.weights * 0)
    first = np.searchsorted(text, np.arange(len(label) + 1))
    moment, spread, time = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net], 0
    for _ in range(-(-UPDATES * BATCH // len(label))):
        order = draw.permutation(len(label))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in batch])
            of = np.repeat(np.arange(len(batch)), first[batch + 1] - first[batch])
            size = np.bincount(of, minlength=len(batch))
            windows, answers = responses(net, codes[rows])
            place = answers.argmax(1)
            pooled = np.take_along_axis(answers, place[:, None], 1)[:, 0] + net.bias
            active = np.maximum(pooled, 0)
            mean = np.bincount(of, active @ net.weights, len(batch)) / size + net.offset
            error = ((probability(mean) - label[batch]) / len(batch) / size)[of].astype(np.float32)
            back = error[:, None] * net.weights * (pooled > 0)
            best = windows[np.arange(len(rows))[:, None], place]  # chunk, filter, WIDTH * DEPTH
            to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, DEPTH)
            spots = (place * STRIDE)[:, :, None] + np.arange(WIDTH)
            read = codes[rows][np.arange(len(rows))[:, None, None], spots].ravel()
            embed = np.stack([np.bincount(read, part, BLANK + 1) for part in to_bytes.T], 1).astype(np.float32)
            slopes = (embed, np.einsum("cf,cfw->wf", back, best), back.sum(0), error @ active,
                      np.float32([error.sum()]))
            time += 1
            for p, g, m, v in zip(net, slopes, moment, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (m / (1 - 0.9 ** time)) / (np.sqrt(v / (1 - 0.999 ** time)) + 1e-8)
    return net


def score(net: Network, column: pa.Array) -> np.ndarray:
    """The probability of label 1 for each text of a column."""
    data, offsets = text_bytes(column)
    codes, row = chunks_of(data, offsets)
    found = np.concatenate([evidence(net, codes[i:i + 256]) for i in range(0, len(codes), 256)])
    return probability(np.bincount(row, found, len(column)) / np.bincount(row, minlength=len(column)))


def labelled_chunks(docs: DataFrame, labels: DataFrame, texts: int, chunks: int) -> DataFrame:
    """(doc_id, label, codes): random chunks of at most ``texts`` labelled texts, the same on every run."""
    chosen = (labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))

    def cut(batches):
        for batch in slices(batches, "text"):
            codes, row = chunks_of(*text_bytes(batch.column("text")))
            ids = np.array(batch.column("doc_id").to_pylist())
            for r in range(batch.num_rows):
                own = np.flatnonzero(row == r)
                own = np.random.default_rng(int(ids[r]) & 0xFFFFFFFF).permutation(own)[:chunks]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[r]], pa.int64()), "label": batch.column("label").slice(r, 1),
                    "codes": pa.array([codes[own].tobytes()])})

    texts_of = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``texts`` ids
    return texts_of.select(F.col("doc_id").cast("long"), F.col("label").cast("int"), "text").mapInArrow(
        cut, "doc_id long, label int, codes binary")


def learn(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> Network:
    """A network fitted to ``labels`` (doc_id, quality) of ``docs`` (doc_id, text)."""
    rows = sorted(labelled_chunks(docs, labels, texts, SAMPLE_CHUNKS).collect())
    codes = [np.frombuffer(r.codes, np.int16).reshape(-1, CHUNK) for r in rows]
    return fit(np.concatenate([np.empty((0, CHUNK), np.int16), *codes]),
               np.repeat(np.arange(len(rows)), [len(c) for c in codes]), np.array([r.label for r in rows], int))


def score_texts(docs: DataFrame, net: Network, text: str = "text"):
    """Column with the score of each whole text (null: empty)."""
    sent = docs.sparkSession.sparkContext.broadcast(tuple(net))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [score(Network(*sent.value), s.column(0)) for s in slices([batch], "text")]
        return pa.array(np.concatenate([np.empty(0), *parts]), pa.float64())

    return scored(docs[text])


def held_out(doc_id="doc_id"):
    """Whether a document is kept from learning: a fifth of all, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    net = learn(docs, labels.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), score_texts(docs, net).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def good_documents(spark, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the classifier does not reject, unchanged."""
    net = learn(docs, table(spark, base_dir, "labels").where(~held_out()))
    rows = set_aside(docs)
    return put_back(rows.withColumn("score", score_texts(rows, net)).where(F.col("score") >= THRESHOLD), docs.columns)
