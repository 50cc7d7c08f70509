"""Which messages of a topic a job has consumed, in about a bit per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.sinks.keyed_table import KeyedTable

# Spark's bitmap functions hold this many bits in one value.
BLOCK = 32_768
# Blocks stored in one folder: 4 MB of bitmaps, for 33 million messages.
FOLDER_BLOCKS = 1024

BLOCK_KEY = ["topic", "partition", "block"]


class ConsumedPositions:
    """Consumed positions as a bitmap per block of offsets of a topic partition.

    A position stays known forever, so a message counts once however late a
    copy of it comes.  A batch reads and rewrites only the blocks it touches.
    """

    def __init__(self, path: str, compact_every: int | None = None):
        self.table = KeyedTable(path, BLOCK_KEY, partition_by="folder", compact_every=compact_every)

    @staticmethod
    def _placed(messages: DataFrame) -> DataFrame:
        block = F.floor(F.col("offset") / BLOCK)
        return messages.withColumn("block", block).withColumn(
            "folder", F.concat_ws("-", "partition", F.floor(block / FOLDER_BLOCKS)))

    def _stored(self, placed: DataFrame, batch_id: int) -> DataFrame:
        empty = "topic string, partition int, block bigint, bits binary, folder string"
        return self.table.read(placed.sparkSession, touched=placed.select("folder"), empty=empty,
                               before=batch_id).select(*BLOCK_KEY, "bits")

    def new_messages(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The distinct messages that no batch before ``batch_id`` has consumed."""
        placed = self._placed(messages.dropDuplicates(["topic", "partition", "offset"]))
        bit = (F.col("offset") % BLOCK).cast("int")
        byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        seen = F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False))
        return placed.join(self._stored(placed, batch_id), BLOCK_KEY, "left").where(~seen).select(*messages.columns)

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Record the positions of a batch's messages."""
        placed = self._placed(messages.select("topic", "partition", "offset"))
        own = placed.groupBy(*BLOCK_KEY, "folder").agg(
            F.bitmap_construct_agg((F.col("offset") % BLOCK).cast("bigint")).alias("bits"))
        touched = own.select(*BLOCK_KEY, "folder")
        before = self._stored(placed, batch_id).join(touched, BLOCK_KEY).select(*own.columns)
        self.table.write(own.union(before).groupBy(*BLOCK_KEY, "folder").agg(F.bitmap_or_agg("bits").alias("bits")), batch_id)
