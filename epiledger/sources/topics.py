"""Topic sources: a Kafka subscription or a folder of topic dumps, as a stream.

Both expose the Kafka columns ``topic, partition, offset, timestamp, key,
value`` so the decode operators work on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epiledger.schemas import MESSAGE_SCHEMA


def kafka_topic_source(spark: SparkSession, topic: str, options: dict | None = None,
                       starting_offsets: str = "latest", min_partitions: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath).

    ``starting_offsets`` may be 'latest', 'earliest' or Kafka's per-partition
    JSON (see :func:`epiledger.operators.offsets.starting_offsets_json`); it
    only applies to a query without a checkpoint.  ``min_partitions`` splits
    the offset ranges of a topic with few partitions over more tasks, so the
    JSON decoding is spread without a shuffle.
    """
    reader = (spark.readStream.format("kafka")
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_table_source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table of the given schema: a Parquet folder, or one Parquet file.

    New files dropped into the folder become new micro-batches.
    ``files_per_batch`` bounds how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def file_topic_source(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a topic dump (see :func:`file_table_source`)."""
    return file_table_source(spark, path, MESSAGE_SCHEMA, files_per_batch)
