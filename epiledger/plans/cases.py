"""Case-topic jobs: decode the topic dump, then build the analytic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.operators import cases as C
from epiledger.operators import decode as D
from epiledger.operators.reuse import shared
from epiledger.sources.tables import read_table

CASE_TOPIC = "case_messages"
DEFAULT_PROVINCE = "澜川"


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CASE_TOPIC)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.case_records(_messages(spark, base_dir))


def _provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.province_records(_records(spark, base_dir))


def _cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.city_records(_records(spark, base_dir))


def _shared_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records for jobs that read provinces and cities; of a history only its presence is kept."""
    present = F.when(F.col("statisticsData").isNotNull(), F.lit(""))
    return shared(_records(spark, base_dir).withColumn("statisticsData", present))


def decode_case_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed case records, one per distinct message, with message position."""
    return D.decode_case_messages(_messages(spark, base_dir))


def case_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case messages that cannot be decoded, with the reason."""
    return D.case_message_rejects(_messages(spark, base_dir))


def province_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct decoded records that carry a history field."""
    return D.distinct_messages(_provinces(spark, base_dir).drop("cityName", "pid"))


def city_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct decoded records without a history field."""
    return D.distinct_messages(_cities(spark, base_dir))


def national_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily national totals, newest record per province and date."""
    return C.national_summary(_provinces(spark, base_dir))


def national_summary_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily national totals summed over every distinct province message."""
    return C.national_summary_raw(_provinces(spark, base_dir))


def explode_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct province message and history point."""
    provinces = D.distinct_messages(_provinces(spark, base_dir))
    return C.explode_history(provinces).drop("timestamp")


def history_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province days whose confirmed count changed from crawl to crawl, and when it settled."""
    return C.history_revisions(C.explode_history(_provinces(spark, base_dir)))


def trend_as_shown(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national trend as it stood at the end of each past day."""
    return C.trend_as_shown(C.explode_history(_provinces(spark, base_dir)))


def national_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily trend, each province-day counted once (newest version)."""
    return C.national_trend(C.explode_history(_provinces(spark, base_dir)))


def national_trend_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily trend summing every point of every distinct message."""
    provinces = D.distinct_messages(_provinces(spark, base_dir).select(
        "topic", "partition", "offset", "timestamp", "datetime", "provinceShortName",
        "locationId", "statisticsData"))
    return C.national_trend_raw(C.explode_history(provinces))


def province_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each province's merged daily history, one version per day."""
    return C.province_daily_series(C.explode_history(_provinces(spark, base_dir)))


def history_increment_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province days whose reported increment disagrees with the cumulative change."""
    return C.history_increment_check(province_daily_series(spark, base_dir))


def province_trend_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing days in each province's merged daily history."""
    return C.province_trend_gaps(province_daily_series(spark, base_dir))


def province_weekly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """New confirmed cases per province over the 7 days ending each day."""
    return C.province_weekly_growth(province_daily_series(spark, base_dir))


def imported_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imported cases as a share of each province's reported confirmed count per crawl date."""
    records = _shared_records(spark, base_dir)
    snapshot = C.province_snapshot(D.province_records(records))
    return C.imported_share(snapshot, C.imported_by_province(C.imported_records(D.city_records(records))))


def imported_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct city records of cases imported from abroad."""
    rows = C.imported_records(_cities(spark, base_dir)).select(
        "topic", "partition", "offset", "timestamp", "provinceShortName", "cityName",
        "confirmedCount", "locationId", "pid", "datetime")
    return D.distinct_messages(rows)


def imported_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imported confirmed cases per province and date, newest row per city."""
    return C.imported_by_province(C.imported_records(_cities(spark, base_dir)))


def imported_by_province_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imported confirmed cases per province and date, every distinct message."""
    return C.imported_by_province_raw(C.imported_records(_cities(spark, base_dir)))


def province_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest province counters per crawl date: the map table."""
    return C.province_snapshot(_provinces(spark, base_dir))


def city_snapshot(spark: SparkSession, base_dir: str, province: str = DEFAULT_PROVINCE) -> DataFrame:
    """Newest counters of every city of one province per crawl date."""
    return C.city_snapshot(_cities(spark, base_dir), province)


def province_from_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province confirmed totals rebuilt from the newest city rows."""
    return C.province_from_cities(_cities(spark, base_dir))


def province_city_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported province confirmed counts beside the sums of their cities."""
    records = _shared_records(spark, base_dir)
    snapshot = C.province_snapshot(D.province_records(records))
    return C.province_city_reconciliation(snapshot, D.city_records(records))


def daily_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl date: provinces, named cities and messages that arrived."""
    return C.daily_coverage(_records(spark, base_dir))


def latest_province_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent counters of every province over all crawl dates."""
    return C.latest_province_state(_provinces(spark, base_dir))


def repeated_crawls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provinces reported more than once for a crawl date, and whether they differ."""
    return C.repeated_crawls(_provinces(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# input tables registered as views under their names.  Tests compare each job
# with its statement; they are written independently of the Spark code.

_INT_FIELDS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount",
               "deadCount", "locationId", "pid"]
_TEXT_FIELDS = ["provinceName", "provinceShortName", "cityName", "statisticsData", "datetime"]
_COUNTERS = _INT_FIELDS[:5]


def _is_int(raw: str) -> str:
    return f"coalesce(regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS BIGINT) IS NOT NULL, false)"


# Every distinct case message, parsed, with its reject reason (null when valid).
CASE_PARSE_SQL = (
    "case_msg AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    "CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt "
    "FROM (SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM case_messages)), "
    "case_obj AS (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_obj "
    "FROM case_msg), "
    "case_raw AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", txt, is_obj, "
    + ", ".join(f"CASE WHEN is_obj THEN json_extract_string(txt, '$.{f}') END AS {f}"
                for f in _TEXT_FIELDS + _INT_FIELDS)
    + " FROM case_obj), "
    "case_parsed AS (SELECT *, CASE WHEN txt IS NULL OR length(txt) = 0 THEN 'null' "
    "WHEN NOT is_obj THEN 'not_json' "
    "WHEN " + " OR ".join(f"({f} IS NOT NULL AND NOT {_is_int(f)})" for f in _INT_FIELDS)
    + " THEN 'bad_number' END AS reason FROM case_raw), "
    "records AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", provinceName, provinceShortName, cityName, "
    + ", ".join(f"coalesce(TRY_CAST({f} AS BIGINT), 0) AS {f}" for f in _INT_FIELDS)
    + ", statisticsData, datetime FROM case_parsed WHERE reason IS NULL), "
    "provinces AS (SELECT * FROM records WHERE statisticsData IS NOT NULL), "
    "cities AS (SELECT * FROM records WHERE statisticsData IS NULL)"
)

# History points of every distinct province message.
HISTORY_POINTS_SQL = (
    "hist AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", datetime, provinceShortName, locationId, "
    "CASE WHEN json_valid(statisticsData) THEN (CASE WHEN json_type(statisticsData) = 'ARRAY' "
    "THEN json_extract(statisticsData, '$[*]') END) END AS arr FROM provinces), "
    "hist_el AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", datetime, provinceShortName, locationId, "
    "unnest(arr) AS el, generate_subscripts(arr, 1) - 1 AS pos FROM hist WHERE arr IS NOT NULL), "
    "points AS (SELECT topic, \"partition\", \"offset\", \"timestamp\", CAST(pos AS INTEGER) AS pos, datetime, "
    "provinceShortName, locationId, json_extract_string(el, '$.dateId') AS dateId, "
    + ", ".join(f"coalesce(CASE WHEN {_is_int(f'json_extract_string(el, {chr(39)}$.{f}{chr(39)})')} "
                f"THEN TRY_CAST(json_extract_string(el, '$.{f}') AS BIGINT) END, 0) AS {f}"
                for f in _COUNTERS + ["confirmedIncr", "currentConfirmedIncr", "curedIncr",
                                      "suspectedCountIncr", "deadIncr"])
    + " FROM hist_el WHERE json_type(el) = 'OBJECT' AND json_extract_string(el, '$.dateId') IS NOT NULL)"
)

_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _COUNTERS)
_TREND = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}"
                   for c in ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"])

DECODE_CASE_MESSAGES_SQL = f"WITH {CASE_PARSE_SQL} SELECT * FROM records"
CASE_MESSAGE_REJECTS_SQL = (f"WITH {CASE_PARSE_SQL} SELECT topic, \"partition\", \"offset\", \"timestamp\", "
                            "txt AS value, reason FROM case_parsed WHERE reason IS NOT NULL")
PROVINCE_RECORDS_SQL = f"WITH {CASE_PARSE_SQL} SELECT * EXCLUDE (cityName, pid) FROM provinces"
CITY_RECORDS_SQL = f"WITH {CASE_PARSE_SQL} SELECT * EXCLUDE (statisticsData) FROM cities"
NATIONAL_SUMMARY_SQL = (
    f"WITH {CASE_PARSE_SQL}, latest AS (SELECT * FROM provinces QUALIFY row_number() OVER ("
    "PARTITION BY datetime, locationId ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1) "
    f"SELECT datetime, {_SUMS} FROM latest GROUP BY datetime")
NATIONAL_SUMMARY_RAW_SQL = f"WITH {CASE_PARSE_SQL} SELECT datetime, {_SUMS} FROM provinces GROUP BY datetime"
EXPLODE_HISTORY_SQL = f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL} SELECT * EXCLUDE (\"timestamp\") FROM points"
_KEPT_POINTS = (
    "kept AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY locationId, dateId "
    "ORDER BY datetime DESC NULLS LAST, \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC, pos DESC) = 1)")
NATIONAL_TREND_SQL = (f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, {_KEPT_POINTS} "
                      f"SELECT dateId, {_TREND} FROM kept GROUP BY dateId")
NATIONAL_TREND_RAW_SQL = (f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL} "
                          f"SELECT dateId, {_TREND} FROM points GROUP BY dateId")
PROVINCE_DAILY_SERIES_SQL = (
    f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, {_KEPT_POINTS} "
    "SELECT locationId, dateId, provinceShortName, currentConfirmedCount, confirmedCount, suspectedCount, "
    "curedCount, deadCount, confirmedIncr, currentConfirmedIncr, curedIncr, suspectedCountIncr, deadIncr FROM kept")
HISTORY_INCREMENT_CHECK_SQL = (
    f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, {_KEPT_POINTS}, "
    "lagged AS (SELECT locationId, dateId, confirmedIncr, "
    "lag(dateId) OVER (PARTITION BY locationId ORDER BY dateId) AS prev_dateId, "
    "confirmedCount - lag(confirmedCount) OVER (PARTITION BY locationId ORDER BY dateId) AS derived FROM kept) "
    "SELECT locationId, dateId, prev_dateId, confirmedIncr, derived FROM lagged "
    "WHERE prev_dateId IS NOT NULL AND confirmedIncr <> derived")
IMPORTED_RECORDS_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT topic, \"partition\", \"offset\", \"timestamp\", provinceShortName, cityName, "
    "confirmedCount, locationId, pid, datetime FROM cities WHERE contains(cityName, '境外输入')")
_LATEST_CITIES = (
    "kept_cities AS (SELECT * FROM cities WHERE cityName IS NOT NULL QUALIFY row_number() OVER ("
    "PARTITION BY datetime, pid, cityName ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1)")
IMPORTED_BY_PROVINCE_SQL = (
    f"WITH {CASE_PARSE_SQL}, {_LATEST_CITIES} SELECT datetime, provinceShortName, pid, "
    "CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount FROM kept_cities "
    "WHERE contains(cityName, '境外输入') GROUP BY datetime, provinceShortName, pid")
IMPORTED_BY_PROVINCE_RAW_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT datetime, provinceShortName, pid, "
    "CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount FROM cities "
    "WHERE contains(cityName, '境外输入') GROUP BY datetime, provinceShortName, pid")
PROVINCE_SNAPSHOT_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT datetime, locationId, provinceShortName, "
    + ", ".join(_COUNTERS) + " FROM provinces QUALIFY row_number() OVER (PARTITION BY datetime, locationId "
    "ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1")
CITY_SNAPSHOT_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT datetime, provinceShortName, cityName, locationId, "
    + ", ".join(_COUNTERS) + " FROM cities WHERE provinceShortName = '澜川' AND cityName IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY datetime, provinceShortName, cityName "
    "ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1")
PROVINCE_FROM_CITIES_SQL = (
    f"WITH {CASE_PARSE_SQL}, {_LATEST_CITIES} SELECT datetime, provinceShortName, "
    "CAST(sum(confirmedCount) AS BIGINT) AS confirmedCount FROM kept_cities GROUP BY datetime, provinceShortName")
PROVINCE_CITY_RECONCILIATION_SQL = (
    f"WITH {CASE_PARSE_SQL}, {_LATEST_CITIES}, "
    "snap AS (SELECT * FROM provinces QUALIFY row_number() OVER (PARTITION BY datetime, locationId "
    "ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1), "
    "sums AS (SELECT datetime, pid, CAST(sum(confirmedCount) AS BIGINT) AS from_cities FROM kept_cities "
    "GROUP BY datetime, pid) "
    "SELECT s.datetime, s.locationId, s.provinceShortName, s.confirmedCount AS reported, c.from_cities, "
    "s.confirmedCount - c.from_cities AS gap FROM snap s LEFT JOIN sums c "
    "ON s.datetime IS NOT DISTINCT FROM c.datetime AND s.locationId = c.pid")
DAILY_COVERAGE_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT datetime, "
    "count(DISTINCT CASE WHEN statisticsData IS NOT NULL THEN locationId END) AS provinces, "
    "count(DISTINCT CASE WHEN statisticsData IS NULL AND cityName IS NOT NULL THEN (pid, cityName) END) AS cities, "
    "count(*) AS records FROM records GROUP BY datetime")
LATEST_PROVINCE_STATE_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT locationId, datetime, provinceName, provinceShortName, "
    + ", ".join(_COUNTERS) + " FROM provinces QUALIFY row_number() OVER (PARTITION BY locationId "
    "ORDER BY datetime DESC NULLS LAST, \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1")
REPEATED_CRAWLS_SQL = (
    f"WITH {CASE_PARSE_SQL} SELECT datetime, locationId, count(*) AS versions, min(\"timestamp\") AS first_ts, "
    "max(\"timestamp\") AS last_ts, min(confirmedCount) <> max(confirmedCount) AS changed FROM provinces "
    "GROUP BY datetime, locationId HAVING count(*) >= 2")
PROVINCE_TREND_GAPS_SQL = (
    f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, {_KEPT_POINTS}, "
    "d AS (SELECT locationId, dateId, TRY_CAST(try_strptime(dateId, '%Y%m%d') AS DATE) AS day FROM kept), "
    "n AS (SELECT locationId, dateId, day, lead(day) OVER (PARTITION BY locationId ORDER BY day) AS nday, "
    "lead(dateId) OVER (PARTITION BY locationId ORDER BY day) AS ndateId FROM d WHERE day IS NOT NULL) "
    "SELECT locationId, dateId AS last_before, ndateId AS first_after, "
    "CAST(date_diff('day', day, nday) - 1 AS BIGINT) AS missing_days FROM n WHERE date_diff('day', day, nday) > 1")
PROVINCE_WEEKLY_GROWTH_SQL = (
    f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, {_KEPT_POINTS}, "
    "d AS (SELECT locationId, dateId, provinceShortName, confirmedIncr, "
    "TRY_CAST(try_strptime(dateId, '%Y%m%d') AS DATE) AS day FROM kept) "
    "SELECT locationId, dateId, provinceShortName, "
    "CAST(sum(confirmedIncr) OVER w AS BIGINT) AS new_confirmed, count(*) OVER w AS days_reported "
    "FROM d WHERE day IS NOT NULL "
    "WINDOW w AS (PARTITION BY locationId ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)")
IMPORTED_SHARE_SQL = (
    f"WITH {CASE_PARSE_SQL}, {_LATEST_CITIES}, "
    "snap AS (SELECT * FROM provinces QUALIFY row_number() OVER (PARTITION BY datetime, locationId "
    "ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1), "
    "imp AS (SELECT datetime, pid, CAST(sum(confirmedCount) AS BIGINT) AS imported FROM kept_cities "
    "WHERE contains(cityName, '境外输入') GROUP BY datetime, pid) "
    "SELECT s.datetime, s.locationId, s.provinceShortName, s.confirmedCount AS reported, "
    "coalesce(i.imported, 0) AS imported, "
    "CASE WHEN s.confirmedCount <> 0 THEN coalesce(i.imported, 0) / s.confirmedCount END AS share "
    "FROM snap s LEFT JOIN imp i ON s.datetime IS NOT DISTINCT FROM i.datetime AND s.locationId = i.pid")
HISTORY_REVISIONS_SQL = (
    f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, "
    "versions AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY locationId, dateId, topic, "
    "\"partition\", \"offset\" ORDER BY pos DESC) = 1), "
    "steps AS (SELECT *, row_number() OVER w AS nth, confirmedCount <> lag(confirmedCount) OVER w AS changed FROM versions "
    "WINDOW w AS (PARTITION BY locationId, dateId ORDER BY datetime NULLS FIRST, \"timestamp\", \"partition\", \"offset\")) "
    "SELECT locationId, dateId, count(*) AS versions, count(*) FILTER (changed) AS changes, "
    "arg_min(confirmedCount, nth) AS first_count, arg_max(confirmedCount, nth) AS last_count, "
    "arg_max_null(datetime, nth) FILTER (changed) AS settled_on FROM steps GROUP BY locationId, dateId "
    "HAVING count(DISTINCT confirmedCount) > 1")
TREND_AS_SHOWN_SQL = (
    f"WITH {CASE_PARSE_SQL}, {HISTORY_POINTS_SQL}, "
    "dated AS (SELECT *, strftime(\"timestamp\" + INTERVAL 8 HOUR, '%Y-%m-%d') AS known FROM points), "
    "days AS (SELECT DISTINCT known AS shown_on FROM dated), "
    "kept AS (SELECT shown_on, p.* FROM days JOIN dated p ON p.known <= shown_on QUALIFY row_number() OVER ("
    "PARTITION BY shown_on, locationId, dateId ORDER BY datetime DESC NULLS LAST, \"timestamp\" DESC, "
    "\"partition\" DESC, \"offset\" DESC, pos DESC) = 1) SELECT shown_on, dateId, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in C.TREND_MEASURES) + " FROM kept GROUP BY shown_on, dateId")
