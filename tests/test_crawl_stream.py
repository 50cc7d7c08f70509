"""The continuous crawl equals the batch crawl in any order of arrival, across stops and replays."""

import os
import random

from pyspark.sql import functions as F

from epiledger.operators import decode as D
from epiledger.operators import ingest as I
from epiledger.plans import ingest, streams
from epiledger.schemas import COUNTERS, TABLE_SCHEMAS
from epiledger.sources.tables import read_table
from epiledger.sources.topics import file_table_source
from epiledger.streaming import crawl_job
from oracle import assert_same, duckdb_over, spark_rows


def test_any_order_of_pages_and_fetches(spark, data_root, scratch):
    base, draw = os.path.join(data_root, "odd"), random.Random(3)
    names, tables = ("feed_pages", "history_fetches"), crawl_job.CrawlTables(f"{scratch}/tables")
    cut = {n: read_table(spark, base, n).withColumn("_part", F.pmod(F.xxhash64("url", "fetched_ms"), F.lit(3))).cache() for n in names}
    for name in names:
        os.makedirs(f"{scratch}/{name}")
    turns = [(name, part) for name in names for part in range(3)]
    draw.shuffle(turns)
    for i in range(0, 6, 2):  # two files arrive, then the job stops
        for name, part in turns[i:i + 2]:
            cut[name].where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        source = lambda n: file_table_source(spark, f"{scratch}/{n}", TABLE_SCHEMAS[n], files_per_batch=1)
        crawl_job.start_crawl(source(names[0]), source(names[1]), f"{scratch}/tables", f"{scratch}/cp",
                              trigger={"availableNow": True}, compact_every=2).awaitTermination()

    provinces = I.explode_provinces(read_table(spark, base, names[0]))
    want = I.attach_history(provinces, I.history_payloads(read_table(spark, base, names[1])))
    assert spark_rows(tables.read_provinces(spark).select(*want.columns)) == spark_rows(want)
    cities = I.explode_cities(provinces)
    assert spark_rows(tables.read_cities(spark).select(*cities.columns)) == spark_rows(cities)

    # The last message of every province and date holds what the newest page and its history say.
    sent = D.province_records(D.case_records(spark.read.schema(TABLE_SCHEMAS["case_messages"]).parquet(tables.topic)))
    assert sent.select("partition", "offset").distinct().count() == sent.count()
    final = {tuple(r) for r in sent.select("datetime", "locationId", *COUNTERS, "statisticsData").collect()}
    assert {tuple(r) for r in want.fillna(0).select("datetime", "locationId", *COUNTERS, "statisticsData").collect()} <= final
    for df in cut.values():
        df.unpersist()


def test_stream_crawl_equals_reference_sql(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert_same(streams.stream_crawl(spark, base), duckdb_over(base), ingest.STREAM_CRAWL_SQL)
