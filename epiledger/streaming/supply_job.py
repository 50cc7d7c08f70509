"""The supply ledger as a stream: running balances, rejects and consumed offsets.

One query does all of it.  Every batch stores the new balances of the items it
moved, then the positions it consumed, and last, per topic partition, the
next offset to read.  A job stopped anywhere in between runs the batch again
from the balances before it, so the stored offsets never run ahead of the
balances and nothing counts twice.

If the stream's checkpoint is lost, the ledger can be restored from the topic
itself: the movements before a group's stored offsets are summed in one batch
job, and the stream goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiledger.operators import decode as D
from epiledger.operators import supplies as S
from epiledger.operators.offsets import offset_ledger, split_at_positions, stored_positions
from epiledger.sinks.files import is_complete, mark_complete
from epiledger.sinks.keyed_table import BASE_BATCH, KeyedTable
from epiledger.sinks.positions import ConsumedPositions
from epiledger.sinks.running_totals import RunningTotals

BATCH_INTERVAL = "10 seconds"
DEFAULT_GROUP = "relief-balance"

# Micro-batches between compactions of each keyed table (about 17 minutes of 10-second batches).
COMPACT_EVERY = 100

BALANCE_DDL = "name string, " + ", ".join(f"{c} bigint" for c in S.LEDGER)
POSITION_DDL = "topic string, partition int, _stored bigint"


class SupplyTables:
    """The tables the supply job keeps under one folder."""

    def __init__(self, root: str, compact_every: int | None = COMPACT_EVERY):
        self.root = root.rstrip("/")
        self.balance = RunningTotals(f"{self.root}/supply_balance", ["name"], S.LEDGER, compact_every)
        self.consumed = ConsumedPositions(f"{self.root}/consumed", compact_every)
        self.rejects = KeyedTable(f"{self.root}/rejects", D.MESSAGE_KEY, compact_every=compact_every)
        self.ledger = KeyedTable(f"{self.root}/offset_ledger", ["topic", "partition", "groupid"], version=["offset"],
                                 compact_every=compact_every)

    def read_balance(self, spark) -> DataFrame:
        return self.balance.read(spark, BALANCE_DDL)

    def read_ledger(self, spark) -> DataFrame:
        ddl = "topic string, partition int, groupid string, offset bigint"
        return self.ledger.read(spark, empty=ddl).select("topic", "partition", "groupid", "offset")

    def read_rejects(self, spark) -> DataFrame:
        ddl = "topic string, partition int, offset bigint, timestamp timestamp, value string, reason string"
        return self.rejects.read(spark, empty=ddl).select(*D.REJECT_COLUMNS)

    # What a restored ledger started from; both are empty for one that began at the topic's start.
    def read_restored_balance(self, spark) -> DataFrame:
        return self._restored(spark, "balance", BALANCE_DDL)

    def read_start(self, spark) -> DataFrame:
        return self._restored(spark, "positions", POSITION_DDL)

    def _restored(self, spark, name: str, ddl: str) -> DataFrame:
        if not self.is_restored(spark):
            return spark.createDataFrame([], ddl)
        return spark.read.schema(ddl).parquet(f"{self.root}/restored/{name}")

    def is_restored(self, spark) -> bool:
        return is_complete(spark, f"{self.root}/restored")


def process_supply_batch(batch: DataFrame, batch_id: int, tables: SupplyTables, groupid: str = DEFAULT_GROUP,
                         repeats: bool = True) -> None:
    """Apply one micro-batch: rejects and balances first, then what was consumed (idempotent per batch id)."""
    _, unread = split_at_positions(batch, tables.read_start(batch.sparkSession))
    parsed = D.parse_supply_messages(unread).persist()
    try:
        tables.rejects.write(parsed.where(F.col("reason").isNotNull()).select(*D.REJECT_COLUMNS), batch_id)
        moves = parsed.where(F.col("reason").isNull()).select(*D.MOVEMENT_COLUMNS)
        if repeats:
            moves = tables.consumed.new_messages(moves, batch_id)
        tables.balance.add(S.supply_balance(S.signed_movements(moves)), batch_id)
        if repeats:
            tables.consumed.add(parsed, batch_id)
        tables.ledger.write(offset_ledger(parsed, groupid), batch_id)
    finally:
        parsed.unpersist()


def start_supply_ledger(messages: DataFrame, root: str, checkpoint: str, groupid: str = DEFAULT_GROUP,
                        trigger: dict | None = None, repeats: bool = True,
                        compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Start the ledger (10-second batches by default); tables live under ``root`` (see :class:`SupplyTables`).

    With ``repeats`` the consumed positions are kept, so that repeated
    messages of a dump count once.  Kafka delivers each position once: pass False.
    """
    tables = SupplyTables(root, compact_every)
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: process_supply_batch(df, batch_id, tables, groupid, repeats))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start()


def restore_supply_ledger(history: DataFrame, commits: DataFrame, root: str, groupid: str = DEFAULT_GROUP) -> None:
    """Restore the balances up to a group's stored offsets into the new folder ``root``.

    ``history`` is the topic as a table.  A ledger started on ``root`` with a
    new checkpoint then skips the messages before those offsets.  Partitions
    without a stored offset are read from their start.  Restoring again, after
    a stop or by mistake, changes nothing once it was complete.
    """
    tables = SupplyTables(root)
    spark = history.sparkSession
    if tables.is_restored(spark):
        return
    positions = f"{tables.root}/restored/positions"
    stored_positions(commits, groupid).write.mode("overwrite").parquet(positions)
    start = spark.read.schema(POSITION_DDL).parquet(positions)
    consumed, _ = split_at_positions(history, start)
    balance = S.supply_balance(S.signed_movements(D.decode_supply_messages(consumed)))
    balance.write.mode("overwrite").parquet(f"{tables.root}/restored/balance")
    restored = spark.read.schema(BALANCE_DDL).parquet(f"{tables.root}/restored/balance")
    tables.balance.table.write(restored, BASE_BATCH)
    tables.ledger.write(start.select("topic", "partition", F.lit(groupid).alias("groupid"), F.col("_stored").alias("offset")),
                        BASE_BATCH)
    mark_complete(spark, f"{tables.root}/restored")
