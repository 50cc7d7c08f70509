"""The crawl as a stream: pages and fetched histories arrive on their own, in any order.

Spark's stream-stream joins emit a pair once and forget it; here a page may wait
long for its history, and a newer fetch replaces an older one.  Both
streams therefore feed one query that keeps pages and fetches in keyed tables.
A batch completes the provinces on its own pages and those that its
fetches concern, and publishes what is new or has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiledger.operators import ingest as I
from epiledger.operators.latest import latest_per_key
from epiledger.schemas import COUNTERS
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sinks.topic import case_messages_from_records, publish_files

CASE_TOPIC = "epi_cases"
COMPACT_EVERY = 100

_COUNTER_DDL = ", ".join(f"{c} bigint" for c in COUNTERS)
_PROVINCE_DDL = ("page_id bigint, pos int, datetime string, fetched_ms bigint, provinceName string, "
                 f"provinceShortName string, {_COUNTER_DDL}, locationId bigint, statisticsData string")
_CITY_DDL = ("page_id bigint, fetched_ms bigint, ppos int, cpos int, datetime string, provinceShortName string, pid bigint, "
             f"cityName string, {_COUNTER_DDL}, locationId bigint")


class CrawlTables:
    """The tables and the topic dump the crawl keeps under one folder, laid out by crawl month."""

    def __init__(self, root: str, compact_every: int | None = COMPACT_EVERY):
        root = root.rstrip("/")
        kept = {"partition_by": "month", "compact_every": compact_every}
        self.waiting = KeyedTable(f"{root}/waiting", ["page_id", "pos"], **kept)  # provinces with their history's address
        self.fetches = KeyedTable(f"{root}/fetches", ["url", "fetch_date"], version=["fetched_ms", "body"], **kept)
        self.provinces = KeyedTable(f"{root}/provinces", ["page_id", "pos"], **kept)
        self.cities = KeyedTable(f"{root}/cities", ["page_id", "ppos", "cpos"], **kept)
        self.topic = f"{root}/messages"

    def read_provinces(self, spark) -> DataFrame:
        return self.provinces.read(spark, empty=f"{_PROVINCE_DDL}, history_ms bigint, month string").drop("month")

    def read_cities(self, spark) -> DataFrame:
        return self.cities.read(spark, empty=f"{_CITY_DDL}, month string").drop("month")


def _with_month(df: DataFrame, date: str = "datetime") -> DataFrame:
    return df.withColumn("month", F.substring(date, 1, 7))


def process_crawl_batch(batch: DataFrame, batch_id: int, tables: CrawlTables, partitions: int = 3) -> None:
    """Apply one micro-batch of pages and fetches (idempotent per batch id, but for messages published again)."""
    spark, held = batch.sparkSession, []

    def once(df: DataFrame) -> DataFrame:
        held.append(df.persist())
        return df

    try:
        provinces = once(_with_month(I.explode_provinces(batch.where(F.col("page_id").isNotNull()))))
        fetches = once(_with_month(I.latest_fetches(batch.where(F.col("page_id").isNull())), "fetch_date"))
        cities = once(_with_month(I.explode_cities(provinces)))

        # Provinces that waited for, or already have, a history that was now fetched.
        waiting = provinces.drop("cities")
        before = tables.waiting.read(spark, touched=fetches.select("month"), empty=waiting, before=batch_id)
        fetched = fetches.select(F.col("url").alias("statisticsData"), F.col("fetch_date").alias("datetime"))
        concerned = once(waiting.unionByName(before.join(fetched, ["statisticsData", "datetime"], "left_semi")))

        known = tables.fetches.read(spark, touched=concerned.select("month"), empty=fetches, before=batch_id)
        needed = concerned.select(F.col("statisticsData").alias("url"), F.col("datetime").alias("fetch_date")).distinct()
        both = latest_per_key(known.unionByName(fetches).join(needed, ["url", "fetch_date"], "left_semi"),
                                ["url", "fetch_date"], ["fetched_ms", "body"])
        complete = once(I.attach_history(concerned, I.fetch_payloads(both)))
        old = tables.provinces.read(spark, touched=complete.select("month"), empty=complete, before=batch_id)
        same = old.select("page_id", "pos", "statisticsData").hint("merge")  # whole histories: never broadcast
        changed = complete.join(same, ["page_id", "pos", "statisticsData"], "left_anti")

        records = I.route_by_key(I.case_feed(changed, cities), "msg_key", partitions)
        publish_files(case_messages_from_records(records, keep=I.CRAWL_ORDER), tables.topic, CASE_TOPIC, order=I.CRAWL_ORDER)
        tables.cities.write(cities, batch_id)
        tables.provinces.write(complete, batch_id)
        tables.waiting.write(waiting, batch_id)
        tables.fetches.write(fetches, batch_id)
    finally:
        for df in held:
            df.unpersist()


def start_crawl(pages: DataFrame, fetches: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Start the crawl over a stream of saved pages and one of the history fetch log; tables live under ``root``."""
    tables = CrawlTables(root, compact_every)
    writer = (pages.unionByName(fetches, allowMissingColumns=True).writeStream
              .foreachBatch(lambda df, batch_id: process_crawl_batch(df, batch_id, tables))
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
