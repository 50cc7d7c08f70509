"""Sums per key that every micro-batch adds to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.sinks.keyed_table import KeyedTable


class RunningTotals:
    """Totals of the columns ``sums`` per ``keys``; a batch that runs again adds nothing twice.

    Each batch stores the new totals of the keys it touches, computed from the
    totals before it, so keys without new rows keep theirs.
    """

    def __init__(self, path: str, keys: list[str], sums: list[str], compact_every: int | None = None):
        self.keys, self.sums = keys, sums
        self.table = KeyedTable(path, keys, compact_every=compact_every)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add one batch's sums, a row per key; null keys are a key like any other."""
        changes = changes.select(*self.keys, *self.sums)
        old = self.table.read(changes.sparkSession, empty=changes, before=batch_id).alias("old")
        same = reduce(lambda a, b: a & b, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in self.keys])
        totals = changes.alias("new").join(old, same, "left").select(
            *[F.col(f"new.{k}").alias(k) for k in self.keys],
            *[(F.col(f"new.{c}") + F.coalesce(F.col(f"old.{c}"), F.lit(0))).cast("bigint").alias(c) for c in self.sums])
        self.table.write(totals, batch_id)

    def read(self, spark, empty: DataFrame | str) -> DataFrame:
        return self.table.read(spark, empty=empty).select(*self.keys, *self.sums)
