"""Relief-supply ledger: signed buckets, balances and movement reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import DEFAULT_ZONE, local_text_from_timestamp
from epiledger.operators.ranking import rank_rows
from epiledger.operators.reuse import shared
from epiledger.schemas import BUCKETS, MOVEMENT_KINDS

LEDGER = BUCKETS + ["kc"]


def _sums(columns: list[str]) -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in columns]


def signed_movements(moves: DataFrame) -> DataFrame:
    """Spread each movement into five signed buckets and the stock change ``kc``.

    Inflows (purchased, allocated, donated) are positive; consumption and
    demand are negative, so stock may go below zero.  All values are 64-bit.
    """
    quantity = F.col("quantity").cast("bigint")
    buckets = [F.when(F.col("kind") == kind, quantity * F.lit(sign)).otherwise(F.lit(0).cast("bigint"))
               .alias(bucket) for kind, bucket, sign in MOVEMENT_KINDS]
    with_buckets = moves.select("topic", "partition", "offset", "timestamp", "name", *buckets)
    return with_buckets.withColumn("kc", sum((F.col(b) for b in BUCKETS[1:]), F.col(BUCKETS[0])))


def supply_balance(signed: DataFrame) -> DataFrame:
    """Per item, the running totals of the five buckets and the stock.

    A hot item is combined on the map side before the shuffle, so it never
    concentrates raw rows in one task.
    """
    return signed.groupBy("name").agg(*_sums(LEDGER))


def supply_replay_corrections(repeated: DataFrame) -> DataFrame:
    """Per group and item, what was counted too much.

    ``repeated`` holds signed movements with the ``groupid`` that consumed them
    more than once and ``extra``, the times beyond the first.
    """
    return repeated.groupBy("groupid", "name").agg(
        F.sum("extra").cast("bigint").alias("repeats"),
        *[F.sum(F.col(c) * F.col("extra")).cast("bigint").alias(c) for c in LEDGER])


def supply_deficit_items(balance: DataFrame) -> DataFrame:
    """Items with negative stock, most short first (ties by name)."""
    short = balance.where(F.col("kc") < 0).select("name", "kc", (-F.col("kc")).alias("shortfall"))
    ranked = rank_rows(short, [F.col("kc").asc(), F.col("name").asc()])
    return ranked.select(F.col("rank").cast("int"), "name", "kc", "shortfall")


def supply_daily_movements(moves: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count and unsigned quantity of each kind per item and local day."""
    day = local_text_from_timestamp(F.col("timestamp"), zone)
    return (moves.groupBy("name", day.alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def supply_balance_by_interval(signed: DataFrame, seconds: int = 10) -> DataFrame:
    """Each item's cumulative totals at the end of every interval it moved in.

    Movements are first summed per (item, interval).  The running sum is then
    taken in two levels so that no window spans a whole item: a day-level
    prefix (one row per item and day) gives each day's opening totals, and
    a window per (item, day) adds the intervals inside that day.  A hot item
    thus spreads over as many tasks as it has active days.  With a checkpoint
    folder the per-interval sums are checkpointed, since both levels read them.
    """
    micros = F.unix_micros("timestamp")
    step = seconds * 1_000_000
    start_us = micros - F.pmod(micros, F.lit(step))
    per_interval = (signed.groupBy("name", start_us.alias("_start"))
                    .agg(*_sums(LEDGER))
                    .withColumn("_day", F.floor(F.col("_start") / F.lit(86_400_000_000))))
    # Both levels read the per-interval sums; materialising them once keeps
    # the decode and de-duplication from running for each level.  Spark judges
    # them by the compressed topic, so the join says that they are not broadcast.
    per_interval = shared(per_interval).hint("merge")
    per_day = per_interval.groupBy("name", "_day").agg(*_sums(LEDGER))
    before_day = Window.partitionBy("name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    openings = per_day.select("name", "_day", *[
        F.coalesce(F.sum(c).over(before_day), F.lit(0)).cast("bigint").alias(f"_open_{c}") for c in LEDGER])
    within_day = Window.partitionBy("name", "_day").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_interval.join(openings, ["name", "_day"]).select(
        "name", F.timestamp_micros(F.col("_start")).alias("interval_start"),
        *[(F.col(f"_open_{c}") + F.sum(c).over(within_day)).cast("bigint").alias(c) for c in LEDGER])
    return running


def supply_first_shortfall(by_interval: DataFrame) -> DataFrame:
    """Per item whose running stock ever went below zero, the first such interval.

    ``by_interval`` is :func:`supply_balance_by_interval`; the result carries
    the interval start and the stock at its end.  A ``min`` over a struct is
    combined per task before the shuffle, so a busy item costs one row per task.
    """
    short = by_interval.where(F.col("kc") < 0)
    first = short.groupBy("name").agg(F.min(F.struct("interval_start", "kc")).alias("_f"))
    return first.select("name", F.col("_f.interval_start").alias("interval_start"), F.col("_f.kc").alias("kc"))
