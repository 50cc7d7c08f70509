"""Long texts and whole topics stay with the executors: they are neither broadcast nor collected in samples."""

import json
import re

from epiledger.operators import decode as D
from epiledger.operators import ingest as I
from epiledger.operators import offsets as O
from epiledger.operators import ranking
from epiledger.operators import supplies as S
from epiledger.sinks.topic import publish_files
from epiledger.streaming import crawl_job
from helpers import T0, fetches, messages, page, wrap_script


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _pages(spark):
    provinces = [{"provinceName": "A", "locationId": 1, "statisticsData": "u", "cities": []}]
    return I.explode_provinces(page(spark, wrap_script(json.dumps(provinces))))


def _stored(df, folder):
    """``df`` as a file, whose size is all that Spark knows of it."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _movements(spark, folder):
    values = [json.dumps({"count": n, "from": "采购", "name": "mask"}, ensure_ascii=False) for n in (5, 7, 9)]
    return S.signed_movements(D.decode_supply_messages(_stored(messages(spark, values), folder)))


def test_histories_are_not_broadcast(spark, scratch):
    log = fetches(spark, [("u", 200, '{"data":[{"dateId":20210201}]}', 1612144800000)])
    attached = I.attach_history(_pages(spark), I.history_payloads(_stored(log, f"{scratch}/log")))
    assert "Broadcast" not in _plan(attached)
    assert [r["statisticsData"] for r in attached.collect()] == ['[{"dateId":20210201}]']


def test_histories_are_sorted_once_where_they_are_merged_in(spark, scratch):
    log = fetches(spark, [("u", 200, '{"data":[{"dateId":20210201}]}', 1612144800000)])
    plan = _plan(I.attach_history(_pages(spark), I.history_payloads(_stored(log, f"{scratch}/log"))))
    assert "SortMergeJoin" in plan
    assert not re.search(r"Sort \[url#\d+ ASC NULLS FIRST, fetch_date#\d+ ASC NULLS FIRST\]", plan)


def test_fetch_log_is_not_broadcast(spark, scratch):
    log = fetches(spark, [("u", 500, None, 1612144800000), ("u", 404, None, 1612144800001)])
    failed = I.fetch_failures(_pages(spark), _stored(log, f"{scratch}/log"))
    assert "Broadcast" not in _plan(failed)
    assert [(r["url"], r["attempts"], r["last_status"]) for r in failed.collect()] == [("u", 2, 404)]


def test_stored_histories_are_not_broadcast_to_find_changes(spark, scratch, monkeypatch):
    plans, publish = [], crawl_job.publish_files
    monkeypatch.setattr(crawl_job, "publish_files", lambda df, *a, **b: plans.append(_plan(df)) or publish(df, *a, **b))
    tables = crawl_job.CrawlTables(f"{scratch}/tables")
    provinces = [{"provinceName": "A", "locationId": 1, "statisticsData": "u", "cities": []}]
    pages = page(spark, wrap_script(json.dumps(provinces)))
    for n, day in enumerate([20210201, 20210202]):
        log = fetches(spark, [("u", 200, '{"data":[{"dateId":%d}]}' % day, 1612144800000 + n)])
        crawl_job.process_crawl_batch((pages if n == 0 else pages.limit(0)).unionByName(log, allowMissingColumns=True), n, tables)
    changes = [line for line in plans[1].splitlines() if "LeftAnti" in line]
    assert changes and not any("Broadcast" in line for line in changes)
    assert [r["statisticsData"] for r in tables.read_provinces(spark).collect()] == ['[{"dateId":20210202}]']


def test_interval_sums_are_not_broadcast(spark, scratch):
    running = S.supply_balance_by_interval(_movements(spark, f"{scratch}/m"))
    assert "Broadcast" not in _plan(running)
    assert [r["kc"] for r in running.collect()] == [21]


def test_messages_are_looked_up_in_ranges_and_not_broadcast(spark, scratch):
    commits = spark.createDataFrame([("t", 0, "g", o, T0.replace(minute=m)) for m, o in enumerate([3, 1, 3])],
                                    "topic string, partition int, groupid string, offset bigint, committed_at timestamp")
    repeated = O.in_ranges(_movements(spark, f"{scratch}/m"), O.repeated_ranges(commits))
    assert "ShuffledHashJoin" in _plan(repeated)
    assert sorted(r["offset"] for r in repeated.collect()) == [1, 2]


def test_published_values_are_cut_short_where_ranges_are_sampled(spark, scratch, monkeypatch):
    seen, shared = [], ranking.shared
    monkeypatch.setattr(ranking, "shared", lambda df: seen.append(_plan(df)) or shared(df))
    values = ["x" * 500 + str(n) for n in (3, 1, 2)]
    publish_files(messages(spark, values).select("key", "value", "partition"), f"{scratch}/t", "t")
    dealt = seen[0].split("rangepartitioning(")[1].splitlines()[0]
    assert "substring(value#" in dealt and ", value#" not in dealt
    stored = spark.read.parquet(f"{scratch}/t").orderBy("offset").collect()
    assert [bytes(r["value"]).decode() for r in stored] == sorted(values)
