"""Jobs over small topics and tables whose results were worked out by hand.

All provinces, cities, items and amounts are made up for the test.
"""

import datetime as dt

import pytest

from epiledger.operators import cases as C
from epiledger.operators import ingest as I
from epiledger.operators import supplies as S
from epiledger.operators import views as V
from epiledger.plans import cases, supplies
from epiledger.schemas import OFFSET_COMMIT_SCHEMA
from helpers import T0, as_json, messages, page, wrap_script

DAY, NEXT = "2021-02-01", "2021-02-02"


def _province(name, key, confirmed, day=DAY):
    return as_json({"provinceName": name + "省", "provinceShortName": name, "locationId": key,
                    "confirmedCount": confirmed, "statisticsData": "[]", "datetime": day})


def _city(name, pid, confirmed, day=DAY):
    record = {"provinceShortName": "甲", "cityName": name, "pid": pid, "confirmedCount": confirmed, "datetime": day}
    return as_json({k: v for k, v in record.items() if v is not None})


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Province 甲 is crawled twice on the first day, 乙 once on each day; one city is repeated, one has no name."""
    base = str(tmp_path_factory.mktemp("topic"))
    values = [_province("甲", 1, 100), _province("甲", 1, 110), _province("乙", 2, 0), _city("东城", 1, 60),
              _city("境外输入", 1, 22), _city("东城", 1, 70), _province("乙", 2, 8, NEXT), _city(None, 1, 5)]
    messages(spark, values).write.parquet(f"{base}/case_messages.parquet")
    return base


def _rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_provinces_beside_their_cities(spark, topic):
    got = _rows(cases.province_city_reconciliation(spark, topic), "datetime", "locationId", "reported", "from_cities", "gap")
    assert got == [(DAY, 1, 110, 92, 18), (DAY, 2, 0, None, None), (NEXT, 2, 8, None, None)]


def test_imported_share_of_reported_cases(spark, topic):
    got = _rows(cases.imported_share(spark, topic), "datetime", "locationId", "reported", "imported", "share")
    assert got == [(DAY, 1, 110, 22, 0.2), (DAY, 2, 0, 0, None), (NEXT, 2, 8, 0, 0.0)]


def test_coverage_counts_named_cities_once(spark, topic):
    got = _rows(cases.daily_coverage(spark, topic), "datetime", "provinces", "cities", "records")
    assert got == [(DAY, 2, 2, 7), (NEXT, 1, 0, 1)]


def test_latest_state_and_map(spark, topic):
    got = _rows(cases.latest_province_state(spark, topic), "locationId", "datetime", "confirmedCount")
    assert got == [(1, DAY, 110), (2, NEXT, 8)]
    shown = V.map_view(cases.province_snapshot(spark, topic), DAY)
    assert _rows(shown, "name", "value") == [("乙", 0), ("甲", 110)]


def test_repeated_crawls_show_the_change(spark, topic):
    got = _rows(cases.repeated_crawls(spark, topic), "datetime", "locationId", "versions", "first_ts", "last_ts", "changed")
    assert got == [(DAY, 1, 2, T0, T0 + dt.timedelta(seconds=1), True)]


def test_increments_and_weekly_growth(spark):
    series = spark.createDataFrame(
        [(1, "20210201", "甲", 10, 10), (1, "20210202", "甲", 5, 15), (1, "20210204", "甲", 4, 18),
         (1, "20210209", "甲", 2, 20), (2, "20210201", "乙", 7, 3)],
        "locationId long, dateId string, provinceShortName string, confirmedIncr long, confirmedCount long")
    wrong = C.history_increment_check(series)
    assert _rows(wrong, "locationId", "dateId", "prev_dateId", "confirmedIncr", "derived") == [
        (1, "20210204", "20210202", 4, 3)]
    growth = C.province_weekly_growth(series)
    assert _rows(growth, "locationId", "dateId", "new_confirmed", "days_reported") == [
        (1, "20210201", 10, 1), (1, "20210202", 15, 2), (1, "20210204", 19, 3), (1, "20210209", 6, 2),
        (2, "20210201", 7, 1)]


def test_page_archive_totals_take_the_newest_page(spark):
    def saved(number, hour, confirmed):
        feed = [{"locationId": 1, "provinceShortName": "甲", "confirmedCount": confirmed, "curedCount": 1},
                {"locationId": 2 + number, "provinceShortName": "乙", "confirmedCount": 5}]
        return page(spark, wrap_script(as_json(feed)), page_id=number, fetched_ms=1612141200000 + hour * 3_600_000)

    pages = saved(1, 2, 40).unionByName(saved(2, 1, 30)).unionByName(saved(3, 24, 50))
    got = _rows(I.backfill_national_summary(I.explode_provinces(pages)), "datetime", "confirmedCount", "curedCount", "deadCount")
    assert got == [(DAY, 50, 1, 0), (NEXT, 55, 1, 0)]


def test_pending_changes_and_first_shortfall(spark, scratch):
    moves = [("毛毯", "采购", 5), ("毛毯", "消耗", 9), ("毛毯", "捐赠", 2), ("水", "需求", 3), ("毛毯", "采购", 10)]
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 11, 12, 30, 31)]
    topic = messages(spark, [as_json({"name": n, "from": k, "count": c}) for n, k, c in moves], topic="s", times=times)
    topic.write.parquet(f"{scratch}/supply_messages.parquet")
    spark.createDataFrame([("s", 0, "g", 2, T0)], OFFSET_COMMIT_SCHEMA).write.parquet(f"{scratch}/offset_commits.parquet")
    pending = supplies.pending_supply_changes(spark, scratch, "g")
    assert _rows(pending, "name", *S.LEDGER) == [("毛毯", 10, 0, 2, 0, 0, 12), ("水", 0, 0, 0, 0, -3, -3)]
    short = supplies.supply_first_shortfall(spark, scratch)
    assert _rows(short, "name", "interval_start", "kc") == [
        ("毛毯", T0 + dt.timedelta(seconds=10), -2), ("水", T0 + dt.timedelta(seconds=30), -3)]
