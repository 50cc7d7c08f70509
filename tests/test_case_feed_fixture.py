"""Golden case-feed fixture: one saved page through ingest, publish, decode and analytics.

The page, its provinces, cities and history documents are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from epiledger.operators import cases as C
from epiledger.operators import decode as D
from epiledger.operators import ingest as I
from epiledger.operators import views as V
from epiledger.sinks.topic import case_messages_from_records
from helpers import as_json, fetches, messages, page, wrap_script

FEED = [
    {"provinceName": "北京市", "provinceShortName": "北京", "locationId": 110000,
     "statisticsData": "https://example.org/bj.json", "currentConfirmedCount": 10, "confirmedCount": 100,
     "suspectedCount": 2, "curedCount": 85, "deadCount": 5, "cities": [
         {"cityName": "朝阳区", "locationId": 110105, "currentConfirmedCount": 4, "confirmedCount": 60,
          "suspectedCount": 0, "curedCount": 52, "deadCount": 4},
         {"cityName": "境外输入", "currentConfirmedCount": 6, "confirmedCount": 40, "suspectedCount": 2,
          "curedCount": 33, "deadCount": 1}]},
    {"provinceName": "上海市", "provinceShortName": "上海", "locationId": 310000,
     "statisticsData": "https://example.org/sh.json", "currentConfirmedCount": 20, "confirmedCount": 80,
     "suspectedCount": 1, "curedCount": 58, "deadCount": 2, "cities": [
         {"cityName": "境外输入", "currentConfirmedCount": 12, "confirmedCount": 30, "suspectedCount": 1,
          "curedCount": 18, "deadCount": 0},
         {"cityName": "境外输入人员", "currentConfirmedCount": 3, "confirmedCount": 10, "suspectedCount": 0,
          "curedCount": 7, "deadCount": 0},
         {"cityName": "浦东新区", "locationId": 310115, "currentConfirmedCount": 5, "confirmedCount": 35,
          "curedCount": 28, "deadCount": 2}]},
    {"provinceName": "香港", "provinceShortName": "香港", "locationId": 810000,
     "statisticsData": "https://example.org/hk.json", "currentConfirmedCount": 7, "confirmedCount": 50,
     "suspectedCount": 0, "curedCount": 40, "deadCount": 3, "cities": []},
]
HISTORY = {
    "https://example.org/bj.json": {"data": [
        {"dateId": 20210131, "confirmedIncr": 3, "confirmedCount": 96, "suspectedCount": 1, "curedCount": 83,
         "deadCount": 5},
        {"dateId": 20210201, "confirmedIncr": 4, "confirmedCount": 100, "suspectedCount": 2, "curedCount": 85,
         "deadCount": 5}]},
    "https://example.org/sh.json": {"data": [
        {"dateId": 20210201, "confirmedIncr": 6, "confirmedCount": 80, "suspectedCount": 1, "curedCount": 58,
         "deadCount": 2}]},
    "https://example.org/hk.json": {"data": []},
}
# 2021-02-01 09:00 at UTC+8
FETCH_MS = 1612141200000


def _feed(spark, hk_status=200):
    pages = page(spark, wrap_script(as_json(FEED)), fetched_ms=FETCH_MS)
    log = [(url, 200 if "hk" not in url else hk_status, as_json(doc), FETCH_MS + 1000)
           for url, doc in HISTORY.items()]
    return pages, fetches(spark, log)


def _published(spark, hk_status=200):
    pages, log = _feed(spark, hk_status)
    records = I.crawl_records(I.explode_provinces(pages), log)
    encoded = case_messages_from_records(records).collect()
    values = [r["value"] for r in encoded]
    keys = [int.from_bytes(r["key"], "big", signed=True) for r in encoded]
    return records, messages(spark, values, keys=keys)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_crawl_yields_eight_routed_messages(spark):
    records, _ = _published(spark)
    assert records.count() == 8
    routed = {(r["provinceShortName"], r["part"]) for r in records.collect()}
    assert routed == {("北京", 2), ("上海", 1), ("香港", 0)}
    assert records.where(F.col("cityName").isNull()).count() == 3


def test_decode_defaults_and_national_totals(spark):
    _, msgs = _published(spark)
    decoded = D.decode_case_messages(msgs)
    pudong = decoded.where(F.col("cityName") == "浦东新区").first()
    assert pudong["suspectedCount"] == 0
    assert {r["locationId"] for r in decoded.where(F.col("cityName").contains("境外输入")).collect()} == {0}
    assert {r["pid"] for r in decoded.where(F.col("statisticsData").isNotNull()).collect()} == {0}
    provinces = D.province_records(decoded)
    assert _rows(C.national_summary(provinces), "datetime", *C.COUNTERS) == [("2021-02-01", 37, 230, 3, 183, 10)]


def test_trend_imports_and_city_rebuild(spark):
    _, msgs = _published(spark)
    records = D.decode_case_messages(msgs)
    provinces, cities = D.province_records(records), D.city_records(records)
    trend = C.national_trend(C.explode_history(provinces))
    assert _rows(trend, "dateId", *C.TREND_MEASURES) == [
        ("20210131", 3, 96, 1, 83, 5), ("20210201", 10, 180, 3, 143, 7)]
    imported = C.imported_by_province(C.imported_records(cities))
    top = V.top_imported(imported, "2021-02-01", 10).orderBy("rank").collect()
    assert [(r["rank"], r["name"], r["value"]) for r in top] == [(1, "上海", 40), (2, "北京", 40)]
    rebuilt = C.province_from_cities(cities)
    assert _rows(rebuilt, "provinceShortName", "confirmedCount") == [("上海", 75), ("北京", 100)]
    assert C.province_snapshot(provinces).count() == 3
    assert C.city_snapshot(cities, "北京").count() == 2


def test_repeated_crawl_counts_once_only_when_deduplicating(spark):
    _, msgs = _published(spark)
    values = [r["value"] for r in msgs.collect()]
    again = messages(spark, values + values)
    provinces = D.province_records(D.case_records(again))
    raw = _rows(C.national_summary_raw(provinces), "confirmedCount")
    latest = _rows(C.national_summary(provinces), "confirmedCount")
    assert raw == [(460,)] and latest == [(230,)]
    points = C.explode_history(D.distinct_messages(provinces))
    assert _rows(C.national_trend_raw(points), "dateId", "confirmedCount") == [
        ("20210131", 192), ("20210201", 360)]
    assert _rows(C.national_trend(points), "dateId", "confirmedCount") == [
        ("20210131", 96), ("20210201", 180)]


def test_missing_history_keeps_a_province(spark):
    records, _ = _published(spark, hk_status=404)
    hk = records.where(F.col("provinceShortName") == "香港").where(F.col("cityName").isNull()).first()
    assert hk["statisticsData"] == "[]"
    pages, log = _feed(spark, hk_status=404)
    failures = I.fetch_failures(I.explode_provinces(pages), log).collect()
    assert [(r["locationId"], r["attempts"], r["last_status"]) for r in failures] == [(810000, 1, 404)]


@pytest.mark.parametrize("value,reason", [
    ("ccc", "not_json"), ("", "null"), (None, "null"), ('{"confirmedCount":"x"}', "bad_number"),
    ("9", "not_json"), ("[1,2]", "not_json"), ('{"pid":1.5}', "bad_number")])
def test_case_rejects(spark, value, reason):
    msgs = messages(spark, [value])
    rejects = D.case_message_rejects(msgs).collect()
    assert [(r["reason"]) for r in rejects] == [reason]
    assert D.decode_case_messages(msgs).count() == 0
    assert D.city_records(D.case_records(msgs)).count() == 0


def test_page_without_script_gives_nothing(spark):
    pages = page(spark, "<html><body><script>var getAreaStat = [1]</script></body></html>")
    assert I.explode_provinces(pages).count() == 0
    assert I.pages_without_array(pages).count() == 1


def test_missing_day_headline_is_empty(spark):
    _, msgs = _published(spark)
    summary = C.national_summary(D.province_records(D.case_records(msgs)))
    assert V.headline_view(summary, "2021-03-01").count() == 0
    assert V.headline_view(summary, "2021-02-01").count() == 1


def test_published_crawl_decodes_back_to_the_crawl(spark, data_root, scratch):
    import os

    from epiledger.plans import ingest as IP
    from epiledger.schemas import MESSAGE_SCHEMA
    from oracle import spark_rows

    base = os.path.join(data_root, "sf0.01")
    missing = IP.publish_crawl(spark, base, f"{scratch}/topic")
    assert spark_rows(missing) == spark_rows(IP.pages_without_array(spark, base))
    dump = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
    crawl = IP.crawl_ingest(spark, base)
    assert dump.count() == crawl.count()
    assert dump.select("topic", "partition", "offset").distinct().count() == dump.count()
    per_partition = {}
    for r in dump.select("partition", "offset").collect():
        per_partition.setdefault(r["partition"], []).append(r["offset"])
    assert all(sorted(v) == list(range(len(v))) for v in per_partition.values())
    decoded = D.decode_case_messages(dump)
    assert D.case_message_rejects(dump).count() == 0
    fields = ["provinceName", "provinceShortName", "cityName", "currentConfirmedCount", "confirmedCount",
              "suspectedCount", "curedCount", "deadCount", "locationId", "pid", "statisticsData", "datetime"]
    # Absent numbers decode as 0, as the topic decoder defines.
    expected = crawl.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in C.COUNTERS + ["locationId", "pid"]
                              else F.col(c) for c in fields])
    assert spark_rows(decoded.select(*fields)) == spark_rows(expected)
    keys = {(r["partition"], int.from_bytes(r["key"], "big", signed=True) % 3) for r in dump.collect()}
    assert all(p == k for p, k in keys)


def test_trend_gaps_find_missing_days(spark):
    # Histories made up for the test: 20210130 and 20210203 are missing for province 1.
    def history(days):
        return as_json([{"dateId": d, "confirmedCount": i} for i, d in enumerate(days)])

    values = [as_json({"provinceShortName": "甲", "locationId": 1, "datetime": "2021-02-05",
                       "statisticsData": history([20210128, 20210129, 20210131, 20210201, 20210202, "20210204"])}),
              as_json({"provinceShortName": "乙", "locationId": 2, "datetime": "2021-02-05",
                       "statisticsData": history([20210131, 20210201, "bad"])})]
    provinces = D.province_records(D.case_records(messages(spark, values)))
    gaps = C.province_trend_gaps(C.province_daily_series(C.explode_history(provinces)))
    assert sorted(tuple(r) for r in gaps.collect()) == [(1, "20210129", "20210131", 1),
                                                        (1, "20210202", "20210204", 1)]


def test_same_feed_next_day_adds_a_day_but_not_history(spark):
    import json

    _, msgs = _published(spark)
    values = [r["value"].decode("utf-8") for r in msgs.collect()]
    next_day = [json.dumps({**json.loads(v), "datetime": "2021-02-02"}, ensure_ascii=False) for v in values]
    provinces = D.province_records(D.case_records(messages(spark, values + next_day)))
    assert [r[0] for r in sorted(C.national_summary(provinces).select("datetime").collect())] == [
        "2021-02-01", "2021-02-02"]
    points = C.explode_history(D.distinct_messages(provinces))
    assert _rows(C.national_trend(points), "dateId", "confirmedCount") == [("20210131", 96), ("20210201", 180)]
    assert _rows(C.national_trend_raw(points), "dateId", "confirmedCount") == [("20210131", 192), ("20210201", 360)]


def test_keys_round_trip_and_route_non_negative(spark):
    from epiledger.functions.keys import int_from_key_bytes, int_key_bytes, route_partition

    df = spark.createDataFrame([(k,) for k in (0, 1, 110000, -1, -7, 2 ** 31 - 1, -(2 ** 31))], "k long")
    rows = df.select("k", int_key_bytes(F.col("k")).alias("b"), route_partition(F.col("k"), 3).alias("p")).collect()
    for r in rows:
        assert bytes(r["b"]) == r["k"].to_bytes(4, "big", signed=True)
        assert r["p"] == r["k"] % 3
    back = df.select("k", int_from_key_bytes(int_key_bytes(F.col("k"))).alias("k2")).collect()
    assert all(r["k"] == r["k2"] for r in back)


def test_data_script_id_matches_exactly(spark):
    def html(tag):
        return "<html><body>" + tag + 'try { window.x = [{"locationId":1}] }catch(e){}</script></body></html>'

    found = {}
    for i, tag in enumerate(['<script id="getareastat">', '<SCRIPT ID="getAreaStat">', "<script id='getAreaStat'>",
                             '<script data-id="getAreaStat">', '<script id=getAreaStat>', '<script id="getAreaStatX">']):
        found[i] = I.script_blocks(page(spark, html(tag), page_id=i)).count()
    assert found == {0: 0, 1: 1, 2: 1, 3: 0, 4: 1, 5: 0}
