"""The archive of saved pages against the case topic: audit, repair and replay; how histories were revised."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from epiledger.operators import audit as A
from epiledger.operators import cases as C
from epiledger.operators import decode as D
from epiledger.operators import ingest as I
from epiledger.plans import cases, ingest
from epiledger.schemas import COUNTERS
from epiledger.sinks.topic import claim_positions, publish_files
from epiledger.sources.tables import read_table
from epiledger.sources.topics import file_topic_source
from epiledger.streaming import case_job
from helpers import T0, as_json, messages, page, wrap_script
from oracle import assert_same, duckdb_over


def record(**fields):
    return as_json({"datetime": "2021-02-01", **fields})


def history(*points):
    return as_json([dict(zip(("dateId", "confirmedCount"), p)) for p in points])


def test_audit_names_lost_extra_and_changed_records(spark):
    feed = [{"locationId": 1, "confirmedCount": 5, "cities": as_json([{"cityName": "a", "confirmedCount": 2}, {"cityName": None}])},
            {"locationId": 2, "confirmedCount": 7}, {"locationId": 2, "confirmedCount": 8}, {"confirmedCount": 3}]
    provinces = I.explode_provinces(page(spark, wrap_script(as_json(feed))))
    topic = [record(locationId=1, confirmedCount=5, statisticsData="[]"), record(locationId=1, confirmedCount=5, deadCount=1, statisticsData="[]"),
             record(locationId=2, confirmedCount=8, statisticsData="[]"), record(pid=1, cityName=" a", confirmedCount=2),
             '{"locationId":0,"confirmedCount":3,"statisticsData":"[]"}']
    found = A.publish_audit(A.page_places(provinces, I.explode_cities(provinces)),
                            A.topic_places(D.case_records(messages(spark, topic))))
    assert {tuple(r) for r in found.collect()} == {
        ("2021-02-01", 1, None, "changed", 5, 5), ("2021-02-01", 1, "a", "lost", 2, None), ("2021-02-01", 1, " a", "extra", None, 2),
        ("2021-02-01", 0, None, "lost", 3, None), (None, 0, None, "extra", None, 3)}


def test_revisions_follow_the_crawls(spark):
    crawls = [("2021-02-01", history((1, 5), (2, 9))), ("2021-02-02", history((1, 5), (1, 6), (2, 9))),
              ("2021-02-03", history((1, 5))), ("2021-02-04", history((1, 5)))]
    values = [record(datetime=day, locationId=1, statisticsData=h) for day, h in crawls]
    values.append(as_json({"locationId": 1, "statisticsData": history((1, 4))}))  # without a date: the oldest
    msgs = messages(spark, values)
    points = C.explode_history(D.province_records(D.case_records(msgs.union(msgs))))
    assert [tuple(r) for r in C.history_revisions(points).collect()] == [(1, "1", 5, 3, 4, 5, "2021-02-03")]


def test_trend_as_shown_keeps_past_days(spark):
    days = [dt.timedelta(days=n) for n in (0, 1, 1, 3)]
    values = [record(locationId=1, statisticsData=history((1, 5))), record(locationId=2, statisticsData=history((1, 10))),
              record(datetime="2021-01-31", locationId=1, statisticsData=history((1, 99))),  # an older crawl, late
              record(datetime="2021-02-04", locationId=1, statisticsData=history((1, 6), (2, 1)))]
    msgs = messages(spark, values, times=[T0 + d for d in days])
    shown = lambda m: {(r["shown_on"], r["dateId"]): r["confirmedCount"] for r in C.trend_as_shown(
        C.explode_history(D.province_records(D.case_records(m)))).collect()}
    expected = {("2021-02-01", "1"): 5, ("2021-02-02", "1"): 15, ("2021-02-04", "1"): 16, ("2021-02-04", "2"): 1}
    assert shown(msgs.union(msgs)) == expected
    assert shown(msgs.where("offset < 3")) == {k: n for k, n in expected.items() if k[0] < "2021-02-04"}
    assert shown(msgs.limit(0)) == {}


@pytest.mark.parametrize("job, sql", [(cases.history_revisions, cases.HISTORY_REVISIONS_SQL), (cases.trend_as_shown, cases.TREND_AS_SHOWN_SQL),
                                      (ingest.publish_audit, ingest.PUBLISH_AUDIT_SQL)])
def test_audits_equal_reference_sql(spark, data_root, job, sql):
    base = os.path.join(data_root, "odd")
    assert_same(job(spark, base), duckdb_over(base), sql)


def test_replaying_the_archive_twice_changes_nothing(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    topic, root = f"{scratch}/topic", f"{scratch}/tables"
    tables = case_job.CaseTables(root)
    for _ in range(2):
        ingest.publish_archive(spark, base, topic)
        stream = file_topic_source(spark, topic, files_per_batch=3)
        case_job.start_case_analytics(stream, root, f"{scratch}/cp", trigger={"availableNow": True}).awaitTermination()
        assert_same(tables.read_national_trend(spark), duckdb_over(base), ingest.ARCHIVE_REPLAY_SQL)
        summary = {r["datetime"]: tuple(r[c] for c in COUNTERS) for r in tables.read_national_summary(spark).collect()}
        # The backfill leaves provinces without an id out; here they share the id 0.
        provinces = I.explode_provinces(read_table(spark, base, "feed_pages")).fillna(0, ["locationId"])
        assert summary == {r["datetime"]: tuple(r[c] for c in COUNTERS) for r in I.backfill_national_summary(provinces).collect()}


def test_a_repaired_topic_lacks_nothing(spark, data_root, scratch):
    base, target = os.path.join(data_root, "odd"), f"{scratch}/repair"
    before = read_table(spark, base, "case_messages")
    audit = {tuple(r)[:4] for r in ingest.publish_audit(spark, base).collect() if r["status"] != "extra"}
    sent = ingest.repair_case_topic(spark, base, target).collect()
    assert {tuple(r)[:4] for r in sent} == audit and len(sent) == len(audit) > 0
    assert all(r["partition"] == r["province_id"] % 3 for r in sent)
    ends = {r[0]: r[1] for r in before.groupBy("partition").agg({"offset": "max"}).collect()}
    for p in {r["partition"] for r in sent}:
        own = sorted(r["offset"] for r in sent if r["partition"] == p)
        assert own == list(range(ends[p] + 1, ends[p] + 1 + len(own)))
    topic = ingest.repaired_topic(spark, base, target)
    provinces = I.explode_provinces(read_table(spark, base, "feed_pages"))
    again = A.publish_audit(A.page_places(provinces, I.explode_cities(provinces)), A.topic_places(D.case_records(topic)))
    assert {r["status"] for r in again.collect()} <= {"extra"}
    assert ingest.repair_case_topic(spark, base, target).count() == 0
    assert ingest.repaired_topic(spark, base, target).count() == topic.count() == before.count() + len(sent)


def test_publishers_at_the_same_time_share_no_position(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        starts = list(pool.map(lambda n: (n, claim_positions(spark, f"{scratch}/t", {0: n, 1: 1}, {0: 100})), range(1, 17)))
    taken = sorted(p for n, start in starts for p in range(start[0], start[0] + n))
    assert taken == list(range(100, 100 + sum(range(1, 17))))
    assert sorted(start[1] for _, start in starts) == list(range(16))
    rows = spark.createDataFrame([(b"k", b"1", 0)], "key binary, value binary, partition int")
    publish_files(rows, f"{scratch}/t", "t")
    assert spark.read.parquet(f"{scratch}/t").first()["offset"] == 236
