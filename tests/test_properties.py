"""Properties of the operators over the test tables, and the shape of their plans."""

import os

import pytest
from pyspark.sql import functions as F

from epiledger.operators import decode as D
from epiledger.operators import supplies as S
from epiledger.operators.ranking import rank_rows
from epiledger.plans import cases, ingest, supplies
from epiledger.sinks.keyed_table import KeyedTable
from epiledger.sources.tables import read_table
from oracle import spark_rows


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_decoded_and_rejected_partition_the_messages(spark, odd):
    msgs = read_table(spark, odd, "case_messages")
    distinct = msgs.select(*D.MESSAGE_KEY).distinct().count()
    decoded = D.decode_case_messages(msgs)
    rejected = D.case_message_rejects(msgs)
    assert decoded.count() + rejected.count() == distinct
    assert decoded.join(rejected, D.MESSAGE_KEY).count() == 0
    provinces, cities = D.province_records(decoded), D.city_records(decoded)
    assert provinces.count() + cities.count() == decoded.count()
    supply = read_table(spark, odd, "supply_messages")
    assert (D.decode_supply_messages(supply).count() + D.supply_message_rejects(supply).count()
            == supply.select(*D.MESSAGE_KEY).distinct().count())


def test_stock_is_the_sum_of_buckets(spark, odd):
    balance = supplies.supply_balance(spark, odd)
    assert balance.where(F.col("kc") != F.col("cg") + F.col("xb") + F.col("jz") + F.col("xh") + F.col("xq")).count() == 0
    assert balance.where((F.col("cg") < 0) | (F.col("xh") > 0) | (F.col("xq") > 0)).count() == 0


def test_interval_balances_end_at_the_balance(spark, odd):
    by_interval = supplies.supply_balance_by_interval(spark, odd)
    last = by_interval.groupBy("name").agg(F.max_by(F.struct(*S.LEDGER), "interval_start").alias("l")) \
        .select("name", *[F.col(f"l.{c}").alias(c) for c in S.LEDGER])
    assert spark_rows(last) == spark_rows(supplies.supply_balance(spark, odd))


def test_rank_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("v", (F.col("id") * 7919) % 1000)
    ranked = rank_rows(df.repartition(7), [F.col("v").desc(), F.col("id").asc()]).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 5001))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    assert [(r["v"], r["id"]) for r in ordered] == sorted(((r["v"], r["id"]) for r in ranked),
                                                          key=lambda t: (-t[0], t[1]))


def test_keyed_table_replay_and_versions(spark, scratch):
    table = KeyedTable(f"{scratch}/t", ["k"], version=["v"], partition_by="d")
    rows = lambda data: spark.createDataFrame(data, "k int, v int, d string, x string")
    table.write(rows([(1, 5, "a", "new"), (2, 1, "b", "two")]), 0)
    table.write(rows([(1, 3, "a", "old"), (3, 1, None, "three")]), 1)
    first = sorted(tuple(r) for r in table.read(spark).select("k", "v", "d", "x").collect())
    table.write(rows([(1, 3, "a", "old"), (3, 1, None, "three")]), 1)
    assert sorted(tuple(r) for r in table.read(spark).select("k", "v", "d", "x").collect()) == first
    assert first == [(1, 5, "a", "new"), (2, 1, "b", "two"), (3, 1, None, "three")]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cases.national_summary, cases.national_trend, cases.imported_by_province,
                                 supplies.supply_balance, supplies.consumer_lag, ingest.attach_history,
                                 ingest.crawl_ingest])
def test_core_jobs_stay_in_the_jvm(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_prune_columns(spark, odd):
    plan = _plan(cases.national_summary(spark, odd))
    read = [part.split("]")[0].split()[0] for part in plan.split("ReadSchema: ")[1:]]
    assert read == ["struct<partition:int,offset:bigint,timestamp:timestamp,value:binary>"]


@pytest.mark.parametrize("mode", ["version", "replace", "whole"])
def test_compaction_keeps_the_table(spark, scratch, mode):
    kwargs = {"version": dict(version=["v"], partition_by="d"), "replace": dict(replace_by=["d"]),
              "whole": dict(whole=True)}[mode]
    plain = KeyedTable(f"{scratch}/plain", ["k"], **kwargs)
    packed = KeyedTable(f"{scratch}/packed", ["k"], **kwargs)
    rows = lambda data: spark.createDataFrame(data, "k int, v int, d string, x string")
    batches = [[(1, 5, "a", "p"), (2, 1, "b", "q")], [(1, 3, "a", "r"), (3, 1, None, "s")],
               [(2, 9, "b", "t")], [(4, 1, "c", "u")], [(1, 7, "a", "w")]]
    for i, data in enumerate(batches):
        plain.write(rows(data), i)
        packed.write(rows(data), i, compact_every=2)
    packed.write(rows(batches[-1]), len(batches) - 1, compact_every=2)  # a replay after compaction
    cols = ["k", "v", "d", "x"]
    assert packed.generation(spark) == 3
    assert sorted(map(tuple, packed.read(spark).select(*cols).collect())) == \
        sorted(map(tuple, plain.read(spark).select(*cols).collect()))


@pytest.mark.parametrize("job", [ingest.stamp_crawl_date, ingest.history_payloads, supplies.supply_daily_movements,
                                 supplies.supply_balance_by_interval])
def test_results_do_not_depend_on_the_session_zone(spark, odd, job):
    utc = spark_rows(job(spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = spark_rows(job(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
