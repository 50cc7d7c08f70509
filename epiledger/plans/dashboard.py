"""Dashboard reads: headline, map, imported ranking and top list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiledger.operators import views as V
from epiledger.plans import cases as P

DEFAULT_DAY = "2022-04-15"


def headline_view(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """One day's national totals."""
    return V.headline_view(P.national_summary(spark, base_dir), day)


def map_view(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Cumulative confirmed cases per province for one day."""
    return V.map_view(P.province_snapshot(spark, base_dir), day)


def imported_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """All province-date imported totals ranked from largest to smallest."""
    return V.imported_ranking(P.imported_by_province(spark, base_dir))


def top_imported(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """One day's provinces with the most imported cases."""
    return V.top_imported(P.imported_by_province(spark, base_dir), day, k)


def trend_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """National trend with the dashboard's series labels."""
    return V.trend_view(P.national_trend(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the dashboard reads.

HEADLINE_VIEW_SQL = "SELECT * FROM (" + P.NATIONAL_SUMMARY_SQL + ") WHERE datetime = '2022-04-15'"
MAP_VIEW_SQL = ("SELECT provinceShortName AS name, confirmedCount AS value FROM ("
                + P.PROVINCE_SNAPSHOT_SQL + ") WHERE datetime = '2022-04-15'")
IMPORTED_RANKING_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY confirmedCount DESC, datetime, provinceShortName, pid) AS INTEGER) "
    "AS rank, datetime, provinceShortName, pid, confirmedCount FROM (" + P.IMPORTED_BY_PROVINCE_SQL + ")")
TOP_IMPORTED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY confirmedCount DESC, provinceShortName, pid) AS INTEGER) AS rank, "
    "provinceShortName AS name, confirmedCount AS value FROM (" + P.IMPORTED_BY_PROVINCE_SQL + ") "
    "WHERE datetime = '2022-04-15' ORDER BY rank LIMIT 10")
IMPORTED_RANKING_RAW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY confirmedCount DESC, datetime, provinceShortName, pid) AS INTEGER) "
    "AS rank, datetime, provinceShortName, pid, confirmedCount FROM (" + P.IMPORTED_BY_PROVINCE_RAW_SQL + ")")
TREND_VIEW_SQL = (
    'SELECT dateId, confirmedIncr AS "新增确诊", confirmedCount AS "累计确诊", suspectedCount AS "疑似病例", '
    'curedCount AS "累计治愈", deadCount AS "累计死亡" FROM (' + P.NATIONAL_TREND_SQL + ") ORDER BY dateId")
