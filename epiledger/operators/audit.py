"""What the saved pages reported, set against what arrived on the case topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiledger.operators import decode as D
from epiledger.operators.ingest import CRAWL_ORDER
from epiledger.schemas import COUNTERS, MESSAGE_ORDER

# A province (without a city name) or one of its cities on one crawl date.
PLACE = ["datetime", "province_id", "cityName"]


def _or_zero(column: str):
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def page_places(provinces: DataFrame, cities: DataFrame) -> DataFrame:
    """Every province and named city on the pages as (place, CRAWL_ORDER, counters)."""
    counters = [_or_zero(c).alias(c) for c in COUNTERS]
    return provinces.select(
        "datetime", _or_zero("locationId").alias("province_id"), F.lit(None).cast("string").alias("cityName"),
        "fetched_ms", "page_id", "pos", F.lit(-1).alias("cpos"), *counters).unionByName(
        cities.where(F.col("cityName").isNotNull()).select(
            "datetime", _or_zero("pid").alias("province_id"), "cityName",
            "fetched_ms", "page_id", F.col("ppos").alias("pos"), "cpos", *counters))


def topic_places(records: DataFrame) -> DataFrame:
    """Every province and named city record of the topic as (place, MESSAGE_ORDER, counters)."""
    provinces, cities = D.province_records(records), D.city_records(records)
    return provinces.select(
        "datetime", F.col("locationId").alias("province_id"), F.lit(None).cast("string").alias("cityName"),
        *MESSAGE_ORDER, *COUNTERS).unionByName(
        cities.where(F.col("cityName").isNotNull()).select(
            "datetime", F.col("pid").alias("province_id"), "cityName", *MESSAGE_ORDER, *COUNTERS))


def publish_audit(pages: DataFrame, topic: DataFrame) -> DataFrame:
    """One row per place on which :func:`page_places` and :func:`topic_places` disagree.

    The newest row of each side counts.  ``status`` is 'lost' when only pages
    have the place, 'extra' when only the topic has it, and 'changed' when a
    counter differs.  Grouping both sides together compares null dates and
    names like any other value, and each task sends one row per place on.
    """
    sides = pages.select(*PLACE, F.struct(*CRAWL_ORDER, *COUNTERS).alias("page")).unionByName(
        topic.select(*PLACE, F.struct(*MESSAGE_ORDER, *COUNTERS).alias("message")), allowMissingColumns=True)
    newest = sides.groupBy(*PLACE).agg(F.max("page").alias("page"), F.max("message").alias("message"))
    differs = reduce(lambda a, b: a | b, [F.col(f"page.{c}") != F.col(f"message.{c}") for c in COUNTERS])
    status = (F.when(F.col("message").isNull(), "lost").when(F.col("page").isNull(), "extra").when(differs, "changed"))
    return newest.withColumn("status", status).where(F.col("status").isNotNull()).select(
        *PLACE, "status", F.col("page.confirmedCount").alias("archived"),
        F.col("message.confirmedCount").alias("published"))


def records_to_publish(records: DataFrame, audit: DataFrame) -> DataFrame:
    """The newest crawled record of every place that ``audit`` calls lost or changed, with its place and status.

    ``records`` are :func:`epiledger.operators.ingest.crawl_records`.
    """
    is_city = F.col("statisticsData").isNull()
    placed = records.where(~is_city | F.col("cityName").isNotNull()).withColumn(
        "province_id", F.coalesce(F.when(is_city, F.col("pid")).otherwise(F.col("locationId")), F.lit(0)))
    wanted = audit.where(F.col("status").isin("lost", "changed")).select(*PLACE, "status")
    # The status joins the group of its place, so that null dates and names match.
    both = placed.select(*PLACE, F.struct(*CRAWL_ORDER, *[c for c in placed.columns if c not in CRAWL_ORDER]).alias("record")) \
        .unionByName(wanted, allowMissingColumns=True)
    newest = both.groupBy(*PLACE).agg(F.max("status").alias("status"), F.max("record").alias("record"))
    return newest.where(F.col("status").isNotNull()).select("status", "record.*")
