"""Joins in which a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.llm.storage import stored

#: A key with more than one of this many parts of all rows is split.  Fewer than this many keys can be so.
PARTS = 1000


def join_evenly(rows: DataFrame, values: DataFrame, key: str, by: str, counts: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which has each ``key`` at most once, in tasks of even size.

    Rows of a frequent key are dealt to several tasks by their column ``by``,
    and the key's value is copied to each.  ``counts`` (key, n) tells how many
    rows a key has, if that is known; keys that it leaves out are not split.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")) if counts is None else counts.select(key, "n")
    total = counts.agg(F.sum("n")).first()[0] or 1
    hot = F.broadcast(stored(counts.where(F.col("n") > total / PARTS).select(
        key, F.ceil(F.col("n") * PARTS / total).cast("int").alias("_parts")), "frequent"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(by), parts).cast("int")).drop("_parts")
    copied = values.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [key, "_part"]).drop("_part")
