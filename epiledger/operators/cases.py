"""Case analytics over decoded case records.

Two counting rules are offered.  The "latest" rule keeps, per reporting key,
the record with the greatest (timestamp, partition, offset) -- what a
replace-by-key table holds -- so repeated crawls and re-sent messages count
once.  The "raw" rule sums every distinct message, as a streaming sum over
the topic does, so a second crawl of a date adds its counts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiledger.functions.dates import DEFAULT_ZONE, local_text_from_timestamp
from epiledger.functions.json_values import integer_or_zero, object_array
from epiledger.operators.decode import distinct_messages
from epiledger.operators.latest import latest_per_key
from epiledger.operators.reuse import shared
from epiledger.schemas import COUNTERS, IMPORTED_MARKER, INCREMENTS, MESSAGE_ORDER

TREND_MEASURES = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
POINT_FIELDS = ["dateId"] + COUNTERS + INCREMENTS
POINT_ORDER = ["datetime"] + MESSAGE_ORDER + ["pos"]


def _sums(columns: list[str]) -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in columns]


# ---------------------------------------------------------------- provinces

def latest_province_records(provinces: DataFrame, columns: list[str]) -> DataFrame:
    """Per (datetime, locationId), the newest province record."""
    return latest_per_key(provinces.select("datetime", "locationId", *MESSAGE_ORDER, *columns),
                          ["datetime", "locationId"], MESSAGE_ORDER, columns)


def national_summary(provinces: DataFrame) -> DataFrame:
    """Daily national totals, each province counted once per crawl date."""
    latest = latest_province_records(provinces, COUNTERS)
    return latest.groupBy("datetime").agg(*_sums(COUNTERS))


def national_summary_raw(provinces: DataFrame) -> DataFrame:
    """Daily national totals summed over every distinct province message."""
    rows = distinct_messages(provinces.select("topic", "partition", "offset", "datetime", *COUNTERS))
    return rows.groupBy("datetime").agg(*_sums(COUNTERS))


def province_snapshot(provinces: DataFrame) -> DataFrame:
    """Per (datetime, locationId), the newest counters: the map table."""
    return latest_province_records(provinces, ["provinceShortName"] + COUNTERS)


def latest_province_state(provinces: DataFrame) -> DataFrame:
    """Per province, the newest record over all dates (a later date always wins)."""
    cols = ["datetime", "provinceName", "provinceShortName"] + COUNTERS
    return latest_per_key(provinces.select("locationId", *MESSAGE_ORDER, *cols),
                          ["locationId"], ["datetime"] + MESSAGE_ORDER, cols)


def repeated_crawls(provinces: DataFrame) -> DataFrame:
    """Provinces reported more than once for one crawl date, and whether they differ."""
    rows = distinct_messages(provinces.select(
        "topic", "partition", "offset", "timestamp", "datetime", "locationId", "confirmedCount"))
    return (rows.groupBy("datetime", "locationId")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"),
                 (F.min("confirmedCount") != F.max("confirmedCount")).alias("changed"))
            .where(F.col("versions") >= 2))


# ---------------------------------------------------------------- histories

def _point_array(history: Column) -> Column:
    """History text as array<struct> of points; null entries mark non-objects."""
    return object_array(history, POINT_FIELDS)


def explode_history(provinces: DataFrame) -> DataFrame:
    """One row per province record and history point (``pos`` = array position).

    The parent's datetime, short name and id replace any in the point;
    points without a dateId and non-object elements are skipped; numbers
    accept integer text, anything else counts 0.
    """
    exploded = provinces.select(
        "topic", "partition", "offset", "timestamp", "datetime", "provinceShortName", "locationId",
        F.posexplode(_point_array(F.col("statisticsData"))).alias("pos", "_p"))
    return (exploded.where(F.col("_p").isNotNull() & F.col("_p.dateId").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "pos", "datetime",
                    "provinceShortName", "locationId", F.col("_p.dateId").alias("dateId"),
                    *[integer_or_zero(F.col(f"_p.{c}")).alias(c) for c in COUNTERS + INCREMENTS]))


def province_daily_series(points: DataFrame) -> DataFrame:
    """Per (locationId, dateId), the point of the newest record that carries it."""
    cols = ["provinceShortName"] + COUNTERS + INCREMENTS
    return latest_per_key(points.select("locationId", "dateId", *POINT_ORDER, *cols),
                          ["locationId", "dateId"], POINT_ORDER, cols)


def national_trend(points: DataFrame) -> DataFrame:
    """National daily trend, each province-day counted once (newest version)."""
    kept = latest_per_key(points.select("locationId", "dateId", *POINT_ORDER, *TREND_MEASURES),
                          ["locationId", "dateId"], POINT_ORDER, TREND_MEASURES)
    return kept.groupBy("dateId").agg(*_sums(TREND_MEASURES))


def national_trend_raw(points: DataFrame) -> DataFrame:
    """National daily trend summing every point of every distinct message.

    ``points`` must come from distinct messages (explode after
    :func:`distinct_messages`), so that the shuffle removing copies moves
    whole messages once rather than every exploded point.
    """
    return points.groupBy("dateId").agg(*_sums(TREND_MEASURES))


def history_increment_check(series: DataFrame) -> DataFrame:
    """Province days whose confirmedIncr differs from the change in confirmedCount.

    The window is per province over its distinct days, so its size is
    bounded by the calendar, not by the number of messages.
    """
    by_day = Window.partitionBy("locationId").orderBy("dateId")
    return (series.select("locationId", "dateId", "confirmedIncr", "confirmedCount")
            .withColumn("prev_dateId", F.lag("dateId").over(by_day))
            .withColumn("derived", F.col("confirmedCount") - F.lag("confirmedCount").over(by_day))
            .where(F.col("prev_dateId").isNotNull() & (F.col("confirmedIncr") != F.col("derived")))
            .select("locationId", "dateId", "prev_dateId", "confirmedIncr", "derived"))


def history_revisions(points: DataFrame) -> DataFrame:
    """Province days whose cumulative confirmed count was revised, from the first crawl that gave it to the last.

    A version is what one message says of a day.  The window per province day
    holds one narrow row per crawl.
    """
    message = ["datetime"] + MESSAGE_ORDER
    versions = (points.groupBy("locationId", "dateId", "topic", *message)
                .agg(F.max_by("confirmedCount", "pos").alias("n")))
    in_order = Window.partitionBy("locationId", "dateId").orderBy(*message, "topic")
    version = F.struct(*message, "topic", "n")
    return (versions.withColumn("_changed", F.coalesce(F.col("n") != F.lag("n").over(in_order), F.lit(False)))
            .groupBy("locationId", "dateId").agg(
                F.count(F.lit(1)).alias("versions"), F.count_if("_changed").alias("changes"),
                F.min(version)["n"].alias("first_count"), F.max(version)["n"].alias("last_count"),
                F.max(F.when(F.col("_changed"), version))["datetime"].alias("settled_on"))
            .where(F.col("changes") > 0))


def trend_as_shown(points: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The national trend as it stood at the end of each day on which messages arrived.

    Per province day, each arrival day brings at most one new version; the
    difference to the version shown before is summed over provinces and then
    added up over the arrival days.  Everything after the first aggregation
    is bounded by the calendar and the number of provinces.
    """
    shown = local_text_from_timestamp(F.col("timestamp"), zone)
    best = (points.groupBy("locationId", "dateId", shown.alias("shown_on"))
            .agg(F.max(F.struct(*POINT_ORDER, *TREND_MEASURES)).alias("_v")))
    so_far = Window.partitionBy("locationId", "dateId").orderBy("shown_on")
    current = best.withColumn("_v", F.max("_v").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    change = [(F.col(f"_v.{c}") - F.coalesce(F.lag(f"_v.{c}").over(so_far), F.lit(0))).alias(c) for c in TREND_MEASURES]
    changes = shared(current.select("dateId", "shown_on", *change).groupBy("dateId", "shown_on").agg(*_sums(TREND_MEASURES)))
    days = sorted(r[0] for r in changes.select("shown_on").distinct().collect())
    known = changes.groupBy("dateId").agg(F.min("shown_on").alias("_first")).select(
        "dateId", F.explode(F.filter(F.lit(days).cast("array<string>"), lambda d: d >= F.col("_first"))).alias("shown_on"))
    running = Window.partitionBy("dateId").orderBy("shown_on").rowsBetween(Window.unboundedPreceding, 0)
    return known.join(changes, ["dateId", "shown_on"], "left").select(
        "shown_on", "dateId", *[F.sum(c).over(running).cast("bigint").alias(c) for c in TREND_MEASURES])


# ---------------------------------------------------------------- cities

def imported_records(cities: DataFrame, marker: str = IMPORTED_MARKER) -> DataFrame:
    """City records whose name contains the imported-case marker (exact code points)."""
    return cities.where(F.col("cityName").contains(marker))


def _latest_city_rows(cities: DataFrame, columns: list[str]) -> DataFrame:
    named = cities.where(F.col("cityName").isNotNull())
    return latest_per_key(named.select("datetime", "pid", "cityName", *MESSAGE_ORDER, *columns),
                          ["datetime", "pid", "cityName"], MESSAGE_ORDER, columns)


def imported_by_province(imported: DataFrame) -> DataFrame:
    """Imported confirmed cases per (datetime, province, pid), newest row per city."""
    kept = _latest_city_rows(imported, ["provinceShortName", "confirmedCount"])
    return (kept.groupBy("datetime", "provinceShortName", "pid")
            .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))


def imported_by_province_raw(imported: DataFrame) -> DataFrame:
    """Imported confirmed cases summed over every distinct message."""
    rows = distinct_messages(imported.select(
        "topic", "partition", "offset", "datetime", "provinceShortName", "pid", "confirmedCount"))
    return (rows.groupBy("datetime", "provinceShortName", "pid")
            .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))


def city_snapshot(cities: DataFrame, province: str) -> DataFrame:
    """Newest counters of every named city of one province per crawl date."""
    chosen = cities.where((F.col("provinceShortName") == province) & F.col("cityName").isNotNull())
    keys = ["datetime", "provinceShortName", "cityName"]
    cols = ["locationId"] + COUNTERS
    return latest_per_key(chosen.select(*keys, *MESSAGE_ORDER, *cols), keys, MESSAGE_ORDER, cols)


def province_from_cities(cities: DataFrame) -> DataFrame:
    """Confirmed totals per (datetime, province) rebuilt from the newest city rows."""
    kept = _latest_city_rows(cities, ["provinceShortName", "confirmedCount"])
    return (kept.groupBy("datetime", "provinceShortName")
            .agg(F.sum("confirmedCount").cast("bigint").alias("confirmedCount")))


def province_city_reconciliation(snapshot: DataFrame, cities: DataFrame) -> DataFrame:
    """Each province snapshot beside the sum of its newest city rows.

    Both sides are one row per (datetime, province id), so the join is
    one-to-one; adaptive execution picks its strategy at runtime.
    """
    kept = _latest_city_rows(cities, ["confirmedCount"])
    sums = (kept.groupBy("datetime", "pid")
            .agg(F.sum("confirmedCount").cast("bigint").alias("from_cities")))
    joined = snapshot.alias("s").join(
        sums.alias("c"),
        F.col("s.datetime").eqNullSafe(F.col("c.datetime")) & (F.col("s.locationId") == F.col("c.pid")),
        "left")
    return joined.select(
        F.col("s.datetime").alias("datetime"), F.col("s.locationId").alias("locationId"),
        F.col("s.provinceShortName").alias("provinceShortName"),
        F.col("s.confirmedCount").alias("reported"), F.col("c.from_cities").alias("from_cities"),
        (F.col("s.confirmedCount") - F.col("c.from_cities")).alias("gap"))


def daily_coverage(records: DataFrame) -> DataFrame:
    """Per crawl date: distinct provinces, distinct named cities and distinct messages."""
    is_province = F.col("statisticsData").isNotNull()
    return (records.groupBy("datetime").agg(
        F.count_distinct(F.when(is_province, F.col("locationId"))).alias("provinces"),
        F.count_distinct(F.when(~is_province & F.col("cityName").isNotNull(),
                                F.struct("pid", "cityName"))).alias("cities"),
        F.count_distinct(F.struct("topic", "partition", "offset")).alias("records")))


def province_trend_gaps(series: DataFrame) -> DataFrame:
    """Holes in each province's merged daily history.

    One row per pair of consecutive reported days (by date) more than one
    day apart: the last day before the hole, the first day after it and the
    number of days missing.  Days whose dateId is not a yyyyMMdd date are
    left out.  The window is per province over its distinct days.
    """
    days = (series.select("locationId", "dateId",
                          F.try_to_date(F.col("dateId"), "yyyyMMdd").alias("_day"))
            .where(F.col("_day").isNotNull()))
    by_day = Window.partitionBy("locationId").orderBy("_day")
    nxt = days.withColumn("_next", F.lead("_day").over(by_day)).withColumn(
        "next_dateId", F.lead("dateId").over(by_day))
    return (nxt.where(F.datediff("_next", "_day") > 1)
            .select("locationId", F.col("dateId").alias("last_before"),
                    F.col("next_dateId").alias("first_after"),
                    (F.datediff("_next", "_day") - 1).cast("bigint").alias("missing_days")))


def province_weekly_growth(series: DataFrame, days: int = 7) -> DataFrame:
    """Per province and day, new confirmed cases over the ``days`` days ending that day.

    Built on the merged daily series; days whose dateId is not a yyyyMMdd
    date are left out, and missing days simply contribute nothing.  The
    window is per province over its distinct days.
    """
    dated = (series.select("locationId", "dateId", "provinceShortName", "confirmedIncr",
                           F.try_to_date(F.col("dateId"), "yyyyMMdd").alias("_day"))
             .where(F.col("_day").isNotNull())
             .withColumn("_n", F.unix_date("_day")))
    trailing = Window.partitionBy("locationId").orderBy("_n").rangeBetween(-(days - 1), 0)
    return dated.select("locationId", "dateId", "provinceShortName",
                        F.sum("confirmedIncr").over(trailing).cast("bigint").alias("new_confirmed"),
                        F.count(F.lit(1)).over(trailing).alias("days_reported"))


def imported_share(snapshot: DataFrame, imported: DataFrame) -> DataFrame:
    """Imported confirmed cases beside each province's reported total per crawl date.

    ``snapshot`` is :func:`province_snapshot`, ``imported`` is
    :func:`imported_by_province` (summed over name variants of a province).
    ``share`` is imported / reported, null when the province reports 0.
    """
    totals = (imported.groupBy("datetime", "pid")
              .agg(F.sum("confirmedCount").cast("bigint").alias("imported")))
    joined = snapshot.alias("s").join(
        totals.alias("i"),
        F.col("s.datetime").eqNullSafe(F.col("i.datetime")) & (F.col("s.locationId") == F.col("i.pid")),
        "left")
    imported_col = F.coalesce(F.col("i.imported"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("s.datetime").alias("datetime"), F.col("s.locationId").alias("locationId"),
        F.col("s.provinceShortName").alias("provinceShortName"),
        F.col("s.confirmedCount").alias("reported"), imported_col.alias("imported"),
        F.when(F.col("s.confirmedCount") != 0, imported_col / F.col("s.confirmedCount")).alias("share"))
