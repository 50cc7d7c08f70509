"""Publishing records as topic messages: JSON values, 4-byte keys, routed partitions."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions.keys import int_key_bytes, route_partition
from epiledger.operators.ingest import CASE_RECORD_FIELDS
from epiledger.operators.ranking import rank_rows
from epiledger.schemas import MESSAGE_SCHEMA
from epiledger.sinks.files import child_names, filesystem, read_text, write_text

CLAIMS = "_claims"
# Bytes of a message value by which messages are dealt to ranges of positions; a value can hold a whole history.
VALUE_START = 128


def encode_records(df: DataFrame, key: str, fields: list[str], partitions: int | None = None,
                   partition_col: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Rows as messages ``(key, value[, partition])``, followed by the columns ``keep``.

    ``value`` is the JSON object of ``fields`` (null fields omitted, nested
    text such as a history array kept as an escaped string); ``key`` is the
    integer column encoded as 4 big-endian bytes.  The partition is taken
    from ``partition_col`` or computed as the key's non-negative remainder.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in fields])).cast("binary")
    cols = [int_key_bytes(F.col(key)).alias("key"), value.alias("value")]
    if partition_col is not None:
        cols.append(F.col(partition_col).cast("int").alias("partition"))
    elif partitions is not None:
        cols.append(route_partition(F.col(key), partitions).alias("partition"))
    return df.select(*cols, *(keep or []))


def case_messages_from_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Encode :func:`epiledger.operators.ingest.crawl_records` rows for the case topic."""
    return encode_records(records, "msg_key", sorted(CASE_RECORD_FIELDS), partition_col="part", keep=keep)


def publish_kafka(messages: DataFrame, topic: str, options: dict | None = None) -> None:
    """Write messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    writer = messages.write.format("kafka").option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def claim_positions(spark: SparkSession, path: str, counts: dict[int, int], ends: dict[int, int]) -> dict[int, int]:
    """Reserve ``counts`` positions per partition of the topic dump ``path``; returns where each range starts.

    Claims are numbered folders under ``path``, each with the next free offset
    of every partition.  Moving a finished folder to the next number is one
    step of the file system, and the number belongs to the claim found there
    afterwards; a publisher that comes second takes the number after it.  A
    claim is never given back: a publisher that stops before it wrote leaves a
    gap.  ``ends`` are the next offsets by the stored messages, for a topic
    without claims.  The store must move folders in one step, as HDFS does.
    """
    folder, owner = f"{path.rstrip('/')}/{CLAIMS}", uuid.uuid4().hex
    fs, target = filesystem(spark, folder)
    fs.mkdirs(target)
    while True:
        last = max((int(n) for n in child_names(spark, folder) if n.isdigit()), default=0)
        free = dict(ends)
        if last:
            claimed = json.loads(read_text(spark, f"{folder}/{last}/claim"))["next"]
            free |= {int(p): max(n, free.get(int(p), 0)) for p, n in claimed.items()}
        own = {p: free.get(p, 0) + n for p, n in counts.items()}
        draft = f"{folder}/_{uuid.uuid4().hex}"
        write_text(spark, f"{draft}/claim", json.dumps({"owner": owner, "next": free | own}))
        fs.rename(filesystem(spark, draft)[1], filesystem(spark, f"{folder}/{last + 1}")[1])
        if json.loads(read_text(spark, f"{folder}/{last + 1}/claim"))["owner"] == owner:
            return {p: free.get(p, 0) for p in counts}


def publish_files(messages: DataFrame, path: str, topic: str, order: list[str] | None = None,
                  stored: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame | None:
    """Append messages to a topic dump folder with the Kafka columns.

    Each partition goes on after its highest stored offset, in the order of the
    columns ``order``, then key and value.  ``timestamp`` is the create time if
    the messages have it, else the write time.  Messages without a key go to
    partition 0.  ``stored`` are messages of the topic that lie elsewhere.
    Publishers running at the same time never share a position (see
    :func:`claim_positions`).  With ``keep``, returns the messages just written
    with these columns of ``messages`` beside them.

    Positions come from a distributed ranking of the whole write, less the rank
    where each partition starts, so no task holds a whole partition.
    """
    spark = messages.sparkSession
    fs, folder = filesystem(spark, path)
    fs.mkdirs(folder)
    placed = messages.withColumn("partition", F.coalesce("partition", F.lit(0)))
    before = [F.col(c).asc() for c in ["partition", *(order or []), "key"]]
    ranked = rank_rows(placed, [*before, F.col("value").asc()], "_rank",
                       ranges=[*before, F.substring("value", 1, VALUE_START).asc()])
    sizes = ranked.groupBy("partition").agg(F.min("_rank").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    known = [] if stored is None else [stored.select("partition", "offset")]
    if any(n.endswith(".parquet") for n in child_names(spark, path)):
        known.append(spark.read.schema(MESSAGE_SCHEMA).parquet(path).select("partition", "offset"))
    ends = {}
    for part in known:
        for row in part.groupBy("partition").agg(F.max("offset").alias("last")).collect():  # a row per topic partition
            ends[row["partition"]] = max(row["last"] + 1, ends.get(row["partition"], 0))
    starts = claim_positions(spark, path, {r["partition"]: r["n"] for r in sizes}, ends) if sizes else {}
    shift = spark.createDataFrame([(r["partition"], starts[r["partition"]] - r["first"]) for r in sizes],
                                  "partition int, _shift bigint")
    created = F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp()
    written = ranked.join(F.broadcast(shift), "partition").select(
        F.lit(topic).alias("topic"), "partition", (F.col("_rank") + F.col("_shift")).alias("offset"),
        created.alias("timestamp"), "key", "value", *(keep or []))
    written.drop(*(keep or [])).write.mode("append").parquet(path)
    return written if keep else None


def console_sink(df: DataFrame, mode: str = "append"):
    """Print a stream's batches untruncated (for inspection)."""
    return df.writeStream.format("console").option("truncate", False).outputMode(mode).start()
