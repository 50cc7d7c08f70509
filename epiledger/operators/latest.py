"""Latest version per key: what a replace-by-key table holds after all writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Written as ``row_number() ... = 1`` over a window per key, which Spark
    plans with a group limit on each task before the shuffle: every task
    keeps one candidate per key, so a hot key (a province with a large share
    of the rows) is reduced before it reaches a single task.  Nulls in
    ``order`` rank lowest; exact copies tie and yield the same row.
    ``columns`` (default: all) lists the payload columns to return.
    """
    payload = [c for c in (columns or df.columns) if c not in keys]
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (df.withColumn("_newest", F.row_number().over(newest_first))
            .where(F.col("_newest") == 1)
            .select(*keys, *payload))
