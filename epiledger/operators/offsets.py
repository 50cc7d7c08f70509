"""Consumer-offset bookkeeping for the supply topic."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiledger.operators.decode import distinct_messages
from epiledger.operators.latest import latest_per_key

PARTITION_KEY = ["topic", "partition"]


def offset_ledger(messages: DataFrame, groupid: str) -> DataFrame:
    """Per topic partition with messages, the next offset to read (max + 1).

    Every message counts, rejected or not; ``max`` is unaffected by copies.
    """
    return (messages.groupBy(*PARTITION_KEY)
            .agg((F.max("offset") + 1).alias("offset"))
            .select(*PARTITION_KEY, F.lit(groupid).alias("groupid"), "offset"))


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Each group's stored position per partition: its newest commit.

    Ties on ``committed_at`` go to the greater offset.  A reset (a commit
    lower than an earlier one) is honoured because time decides, not size.
    """
    keys = PARTITION_KEY + ["groupid"]
    return latest_per_key(commits.select(*keys, "committed_at", "offset"), keys,
                          ["committed_at", "offset"], ["offset", "committed_at"])


def stored_positions(commits: DataFrame, groupid: str) -> DataFrame:
    """One group's stored offset per (topic, partition)."""
    return (latest_committed_offsets(commits.where(F.col("groupid") == groupid))
            .select(*PARTITION_KEY, F.col("offset").alias("_stored")))


def split_at_positions(messages: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages before their partition's position in ``stored`` (see :func:`stored_positions`), and the others.

    The position table has one row per topic partition, so Spark broadcasts
    it after checking its size; the message side is never shuffled by its
    (few, skewed) partition values.
    """
    placed = messages.join(stored, PARTITION_KEY, "left")
    before = F.coalesce(F.col("offset") < F.col("_stored"), F.lit(False))
    return placed.where(before).select(*messages.columns), placed.where(~before).select(*messages.columns)


def resume_from_offsets(messages: DataFrame, commits: DataFrame, groupid: str) -> DataFrame:
    """Distinct messages at or after the group's stored offset of their partition."""
    _, unread = split_at_positions(messages, stored_positions(commits, groupid))
    return distinct_messages(unread.select("topic", "partition", "offset", "timestamp", "key", "value"))


def consumer_lag(messages: DataFrame, commits: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """How far each group's stored position trails each partition's end.

    ``pending`` counts distinct offsets at or after the stored offset without
    pairing every message with every group: offsets are counted per bucket of
    ``bucket_width``; buckets wholly after the stored offset contribute their
    counts, and only the stored offset's own bucket is compared offset by
    offset.
    """
    latest = latest_committed_offsets(commits).select(
        *PARTITION_KEY, "groupid", F.col("offset").alias("committed"))
    positions = latest.withColumn("_bucket", F.floor(F.col("committed") / bucket_width))
    offsets = (messages.select(*PARTITION_KEY, "offset").distinct()
               .withColumn("_bucket", F.floor(F.col("offset") / bucket_width)))
    per_bucket = offsets.groupBy(*PARTITION_KEY, "_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                                               (F.max("offset") + 1).alias("_end"))
    ends = per_bucket.groupBy(*PARTITION_KEY).agg(F.max("_end").alias("end_offset"))
    after = (per_bucket.alias("b").join(positions.alias("p"), PARTITION_KEY)
             .where(F.col("b._bucket") > F.col("p._bucket"))
             .groupBy(*PARTITION_KEY, "groupid").agg(F.sum("_n").alias("_after")))
    within = (offsets.join(positions, PARTITION_KEY + ["_bucket"])
              .where(F.col("offset") >= F.col("committed"))
              .groupBy(*PARTITION_KEY, "groupid").agg(F.count(F.lit(1)).alias("_within")))
    return (latest.join(ends, PARTITION_KEY, "left")
            .join(after, PARTITION_KEY + ["groupid"], "left")
            .join(within, PARTITION_KEY + ["groupid"], "left")
            .select(*PARTITION_KEY, "groupid", "committed", "end_offset",
                    (F.col("end_offset") - F.col("committed")).alias("lag"),
                    (F.coalesce(F.col("_after"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0)))
                    .cast("bigint").alias("pending")))


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` JSON from a small (topic, partition, offset) table.

    Only for a new query without a checkpoint; collects one row per partition.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "partition", "offset").collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["offset"])
    return json.dumps(spec)


def repeated_ranges(commits: DataFrame) -> DataFrame:
    """(topic, partition, groupid, first, end, extra): offsets that a group consumed ``extra`` times more than once.

    A group starts at 0.  A commit above its position says that everything up to
    the commit was consumed; one below it moves the position back, so the
    same messages come again.
    """
    group = PARTITION_KEY + ["groupid"]
    in_time = Window.partitionBy(*group).orderBy("committed_at", "offset")
    moves = commits.withColumn("_from", F.coalesce(F.lag("offset").over(in_time), F.lit(0))).where(F.col("offset") > F.col("_from"))
    edges = moves.select(*group, F.explode(F.array(
        F.struct(F.col("_from").alias("first"), F.lit(1).alias("step")),
        F.struct(F.col("offset").alias("first"), F.lit(-1).alias("step")))).alias("_e")).select(*group, "_e.*")
    along = Window.partitionBy(*group).orderBy("first")
    return (edges.groupBy(*group, "first").agg(F.sum("step").alias("step"))
            .select(*group, "first", F.lead("first").over(along).alias("end"), (F.sum("step").over(along) - 1).alias("extra"))
            .where(F.col("extra") > 0))


def in_ranges(messages: DataFrame, ranges: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Each message with every one of the ``ranges`` (topic, partition, first, end, ...) that holds its offset.

    Both sides meet in blocks of offsets, so that a busy partition spreads over
    many keys.  Ranges are cut at the end of their partition first.  They are
    few in each block, so they are what a task looks messages up in.
    """
    ends = messages.groupBy(*PARTITION_KEY).agg(F.max("offset").alias("_last"))
    place = lambda offset: F.floor(offset / block)
    cut = (ranges.join(ends, PARTITION_KEY).where(F.col("first") <= F.col("_last"))
           .withColumn("_block", F.explode(F.sequence(place(F.col("first")), place(F.least(F.col("end") - 1, "_last"))))).drop("_last"))
    return (messages.withColumn("_block", place(F.col("offset"))).join(cut.hint("shuffle_hash"), PARTITION_KEY + ["_block"])
            .where((F.col("offset") >= F.col("first")) & (F.col("offset") < F.col("end"))).drop("_block", "first", "end"))
