"""Near-duplicate vectors by sorted projection passes.

In each pass a vector's key is the string of signs of its products with random
directions, after the mean of its label is taken off, so that keys also tell
vectors apart that all point the same way.  Sorted by label and key, similar
vectors come to lie close together, and each is compared with its neighbours in
a bounded window.  A pair can be far apart in one order, so passes with new
directions follow; a label's number of passes comes from its size, from how
alike its vectors are, and from the share of linked pairs that may be missed.
Labels where further passes still join components get more of them.  The
verified links of all passes together give the components, and within each
component all links are then counted, in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.components import components
from epiledger.llm.storage import stored, table

SIMILARITY = 0.93
WINDOW = 128
MISSED = 1e-3
BITS = 62
#: Vectors of a component that are compared with as many others at once.
BLOCK = 2048
#: Passes that are shuffled together, each with a copy of the vectors.
TOGETHER = 16

ORDER = ("pass", "label", "size", "key", "vec_id")
ROW = "pass int, label int, size int, key long, vec_id long, vector array<double>"


def valid_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can have links."""
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (rows.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def number_of_passes(rows: int, alike: float, similarity: float, window: int, missed: float) -> int:
    """Passes after which a pair at the threshold has met but for a chance of ``missed``.

    Two vectors meet where their keys agree until at most ``window`` of the
    label's ``rows`` are left; each sign agrees by the angle between them once
    the label's mean, whose squared length ``alike`` is the average
    similarity, is taken off.  There are never more passes than would
    compare a vector with all others a few times over.
    """
    left = max(0.0, (similarity - alike) / (1 - alike)) if alike < 1 else 0.0
    agree = 1 - math.acos(min(left, 1.0)) / math.pi
    meet = agree ** max(0.0, math.log2(max(1, rows) / window))
    needed = 1 if meet > 1 - missed else math.ceil(math.log(missed) / math.log1p(-meet))
    return min(needed, 1 + 4 * rows // window)


def matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors from a column of equally long lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # no overflow in the squares
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def by_size(batch: pa.RecordBatch):
    """The rows of a batch by the length of their vectors."""
    size = np.asarray(pc.list_value_length(batch.column("vector")))
    for n in np.unique(size):
        yield int(n), batch.take(pa.array(np.flatnonzero(size == n)))


def label_means(vectors: DataFrame) -> DataFrame:
    """(label, size, many, mean): number and mean unit vector of each label's vectors of a length."""
    def add(batches):
        for batch in batches:
            for n, own in by_size(batch):
                labels, at = np.unique(own.column("label").to_numpy(), return_inverse=True)
                total = np.zeros((len(labels), n))
                np.add.at(total, at, matrix(own.column("vector")))
                yield pa.RecordBatch.from_pydict({
                    "label": pa.array(labels, pa.int32()), "size": pa.array([n] * len(labels), pa.int32()),
                    "many": pa.array(np.bincount(at), pa.int64()), "total": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.select("label", "vector").mapInArrow(add, "label int, size int, many long, total array<double>")
    sums = (parts.select("label", "size", "many", F.posexplode("total").alias("place", "part"))
            .groupBy("label", "size", "place").agg(F.sum("many").alias("many"), F.sum("part").alias("part")))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "part"))), lambda x: x["part"])
    return (sums.groupBy("label", "size").agg(F.max("many").alias("many"), ordered.alias("sum"))
            .select("label", "size", "many", F.transform("sum", lambda x: x / F.col("many")).alias("mean")))


def plan_passes(means: DataFrame, similarity: float, window: int, missed: float) -> DataFrame:
    """``means`` with each label's number of ``passes``."""
    @F.arrow_udf("int")
    def passes(many: pa.Array, alike: pa.Array) -> pa.Array:
        return pa.array([number_of_passes(n, a, similarity, window, missed) for n, a in zip(many.to_pylist(), alike.to_pylist())], pa.int32())

    alike = F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x)
    return means.select("label", "size", "mean", passes("many", alike).alias("passes"))


def with_keys(vectors: DataFrame, plan: DataFrame, first: int, start: int, end: int) -> DataFrame:
    """Each vector once for each of its label's passes from ``start`` to ``end``, with its key there.

    The passes' directions are those numbered from ``first`` on.
    """
    def project(batches):
        for batch in batches:
            for n, rows in by_size(batch):
                passes = rows.column("passes").to_numpy()
                unit = matrix(rows.column("vector")) - rows.column("mean").flatten().to_numpy().reshape(-1, n)
                for number in range(start, min(end, int(passes.max()))):
                    own = np.flatnonzero(passes > number)
                    directions = np.random.default_rng([first + number, n]).normal(size=(n, BITS))
                    keys = (unit[own] @ directions > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                    same = lambda x: pa.array(np.full(len(keys), x, np.int32))
                    label, vec_id, vector = (rows.column(c).take(pa.array(own)) for c in ("label", "vec_id", "vector"))
                    yield pa.RecordBatch.from_arrays([same(number), label, same(n), pa.array(keys), vec_id, vector],
                                                     ["pass", "label", "size", "key", "vec_id", "vector"])

    rows = vectors.withColumn("size", F.size("vector")).join(plan.where(F.col("passes") > start), ["label", "size"])
    return rows.select("label", "vec_id", "vector", "mean", "passes").mapInArrow(project, ROW)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) reduced to one from each node to the smallest it reaches through them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        least, before = np.minimum(root[one], root[two]), root.copy()
        np.minimum.at(root, one, least)
        np.minimum.at(root, two, least)
        root = root[root]
        if (root == before).all():
            own = root != np.arange(len(nodes))
            return nodes[own], nodes[root[own]]


def neighbours(rows: pa.Table, done: int, similarity: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between each row from ``done`` on and the ``window`` rows before it, of one pass, label and size."""
    ids = np.asarray(rows.column("vec_id").combine_chunks())
    group = np.stack([np.asarray(rows.column(n).combine_chunks()) for n in ("pass", "label", "size")], 1)
    found = [(ids[:0], ids[:0])]
    edges = np.concatenate([[0], np.flatnonzero((np.diff(group, axis=0) != 0).any(1)) + 1, [len(ids)]])
    for low, high in zip(edges, edges[1:]):
        if high > max(low, done):
            unit = matrix(rows.column("vector").slice(low, high - low).combine_chunks())
            for start in range(max(low, done), high, 2 * window):
                end, first = min(start + 2 * window, high), max(low, start - window)
                near = unit[start - low:end - low] @ unit[first - low:end - low].T >= similarity
                one, two = np.nonzero(near)
                gap = (one + start) - (two + first)
                one, two = one[(gap > 0) & (gap <= window)] + start, two[(gap > 0) & (gap <= window)] + first
                found.append((ids[one], ids[two]))
    return forest(*map(np.concatenate, zip(*found)))


def links(keyed: DataFrame, similarity: float = SIMILARITY, window: int = WINDOW) -> DataFrame:
    """(a, b): verified links that connect all vectors found close to each other in some pass of ``keyed``."""
    kind = "a long, b long, border int, " + ROW

    def output(a, b, border=None, rows=None):
        blank = lambda n: [pa.nulls(n, f.type) for f in rows.schema]
        own = pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.nulls(len(a), pa.int32()), *blank(len(a))],
                                         ["a", "b", "border", *rows.schema.names])
        yield own
        if border is not None:
            for part in rows.to_batches():
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(np.full(n, border, np.int32)), *part.columns],
                    own.schema.names)

    def scan(batches):
        place, held, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            new = pa.Table.from_batches([batch])
            if seen < window:  # the first rows also meet the last ones of the part before
                yield from output([], [], place - 1, new.slice(0, window - seen))
            seen += len(new)
            rows = new if held is None else pa.concat_tables([held, new])
            yield from output(*neighbours(rows, len(rows) - len(new), similarity, window), rows=rows.slice(0, 0))
            held = rows.slice(max(0, len(rows) - window))
        if held is not None:
            yield from output([], [], place, held)

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(n, "ascending") for n in ORDER])
        a, b = neighbours(rows, 0, similarity, window)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    # Passes are numbered first in the order, so parts of the range follow each other.
    found = stored(keyed.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                   .mapInArrow(scan, kind), "links")
    borders = found.where("border is not null").drop("a", "b").groupBy("border").applyInArrow(
        lambda t: meet(t.drop_columns("border")), "a long, b long")
    return found.where("a is not null").select("a", "b").union(borders)


def link_counts(vectors: DataFrame, groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links): links of each vector within its component; ``groups`` has (vec_id, component_id).

    A component is cut into blocks, and each pair of blocks is one group of
    rows.  Components of a single block share groups.
    """
    blocks = groups.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    many = 1 + groups.count() // BLOCK
    rows = (vectors.join(groups, "vec_id").join(blocks, "component_id")
            .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("component_id", "vec_id", "vector", "side",
                    F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component_id"), F.lit(many))).otherwise(F.col("component_id")).alias("part"),
                    F.when(F.col("side") == 0, F.col("own")).otherwise(F.col("other")).alias("i"),
                    F.when(F.col("side") == 0, F.col("other")).otherwise(F.col("own")).alias("j"),
                    (F.col("blocks") == 1).alias("shared")))

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("component_id", "ascending"), ("side", "ascending")])
        ids, side, group = (np.asarray(rows.column(n).combine_chunks()) for n in ("vec_id", "side", "component_id"))
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(ids)]])
        out = []
        for low, high in zip(edges, edges[1:]):
            unit = matrix(rows.column("vector").slice(low, high - low).combine_chunks())
            left, right = side[low:high] == 0, side[low:high] == 1
            near = (unit[left] @ unit[right].T >= similarity) & (ids[low:high][left][:, None] != ids[low:high][right])
            out.append((ids[low:high][left], near.sum(1)))
        a, n = map(np.concatenate, zip(*out))
        return pa.table({"vec_id": pa.array(a, pa.int64()), "n": pa.array(n, pa.int64())})

    return (rows.groupBy("shared", "part", "i", "j").applyInArrow(count, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n_links")))


def linked_groups(vectors: DataFrame, similarity: float, window: int, missed: float) -> DataFrame:
    """(node, component) of the vectors with links.

    After a label's planned passes a quarter as many check that nothing is
    missing.  While a check still joins components of a label, one of twice the size
    follows there.
    """
    plan = stored(plan_passes(label_means(vectors), similarity, window, missed), "passes")
    labels = vectors.select(F.col("vec_id").alias("a"), "label", F.size("vector").alias("size"))
    groups, first = None, 0
    while True:
        most = plan.agg(F.max("passes")).first()[0] or 0
        found = vectors.select(F.col("vec_id").alias("a"), F.col("vec_id").alias("b")).limit(0)
        for start in range(0, most, TOGETHER):
            found = found.union(links(with_keys(vectors, plan, first, start, start + TOGETHER), similarity, window))
        first += most
        if groups is None:
            groups = stored(components(found), "groups")
            plan = plan.withColumn("passes", F.ceil(F.col("passes") / 4).cast("int"))
            continue
        end = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}"))
        joins = stored(found.join(end("a"), "a", "left").join(end("b"), "b", "left")
                       .select("a", F.coalesce("of_a", "a").alias("one"), F.coalesce("of_b", "b").alias("two"))
                       .where("one <> two"), "joins")
        if joins.isEmpty():
            return groups
        groups = stored(components(groups.toDF("a", "b").union(joins.select("one", "two"))), "groups")
        open_labels = labels.join(joins, "a").select("label", "size").distinct()
        plan = stored(plan.join(open_labels, ["label", "size"], "left_semi").withColumn("passes", 2 * F.col("passes")), "passes")


def near_duplicates(rows: DataFrame, similarity: float = SIMILARITY, window: int = WINDOW, missed: float = MISSED) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id unique, embedding, label).

    Vectors link when their labels and lengths are equal and their cosine is
    at least ``similarity``.  Null, empty and zero vectors, such with null or
    non-finite parts and rows without label or id link with nothing.
    """
    vectors = valid_vectors(rows)
    groups = linked_groups(vectors, similarity, window, missed).select(F.col("node").alias("vec_id"), F.col("component").alias("component_id"))
    return (rows.select("vec_id").join(groups, "vec_id", "left")
            .join(link_counts(vectors, groups, similarity), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", F.col("vec_id").cast("long")).alias("component_id"),
                    (F.col("component_id").isNull() | (F.col("component_id") == F.col("vec_id"))).alias("kept")))


def distinct_vectors(spark, base_dir: str) -> DataFrame:
    """Links, component and whether it is the one to keep, for every embedding."""
    return near_duplicates(table(spark, base_dir, "embeddings"))
