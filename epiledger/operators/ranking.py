"""Dense 1..n ranking of a whole table by a total order, without one-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.operators.reuse import shared


def rank_rows(df: DataFrame, order: list[Column], rank_col: str = "rank", ranges: list[Column] | None = None) -> DataFrame:
    """Add ``rank_col`` (a bigint) = 1, 2, ... following ``order`` (which should be total).

    A window with no partition would pull every row into one task.  Instead
    the rows are range-partitioned by ``order`` and sorted inside each range;
    ``monotonically_increasing_id`` then numbers rows within a range (its low
    33 bits), a tiny per-range count gives each range its starting rank, and
    that table (one row per range, so bounded by the partition count) is
    broadcast back.

    The numbered rows feed two branches (the counts and the join).  When the
    session has a checkpoint folder they are checkpointed there, so both
    branches read one materialisation whatever a recomputation after a lost
    executor would do; without one, both branches recompute the same
    deterministic plan (a total order, sorted within fixed ranges).

    Spark finds the bounds of the ranges in a sample that it collects.  When
    ``order`` holds long texts, pass ``ranges``: the same order with the texts
    cut short, by which rows are then dealt to ranges.
    """
    numbered = shared(df.repartitionByRange(*(ranges or order))
                      .sortWithinPartitions(*order)
                      .withColumn("_id", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_range", F.shiftright(F.col("_id"), 33)) \
        .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_range"), 33))
    sizes = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = numbered.join(F.broadcast(starts.select("_range", "_start")), "_range")
    return (ranked.withColumn(rank_col, F.col("_start") + F.col("_local") + 1)
            .drop("_id", "_range", "_local", "_start"))
