"""Page-archive jobs: turn saved feed pages and the fetch log into case records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiledger.functions.keys import route_partition
from epiledger.operators import audit as A
from epiledger.operators import decode as D
from epiledger.operators import ingest as I
from epiledger.operators.reuse import shared
from epiledger.plans.cases import CASE_PARSE_SQL
from epiledger.sinks.files import path_exists
from epiledger.sinks.topic import case_messages_from_records, publish_files, publish_kafka
from epiledger.schemas import MESSAGE_SCHEMA
from epiledger.session import new_run_folder
from epiledger.sources.tables import read_table

CASE_TOPIC = "epi_cases"


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_pages")


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "history_fetches")


def _provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.explode_provinces(_pages(spark, base_dir))


def stamp_crawl_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved page's crawl date (local date of its fetch time)."""
    return I.stamp_crawl_date(_pages(spark, base_dir))


def script_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data-bearing script of each saved page."""
    return I.script_blocks(_pages(spark, base_dir))


def extract_embedded_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bracketed JSON array cut out of each page's data script."""
    return I.extract_embedded_json(I.script_blocks(_pages(spark, base_dir)))


def explode_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dated row per province of every page."""
    return _provinces(spark, base_dir).drop("fetched_ms")


def explode_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dated row per city of every province of every page."""
    return I.explode_cities(_provinces(spark, base_dir)).drop("fetched_ms")


def successful_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """History fetches that succeeded and returned a body."""
    return I.successful_fetches(_fetches(spark, base_dir))


def history_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per history address and local fetch date, the latest good payload."""
    return I.history_payloads(_fetches(spark, base_dir))


def attach_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province rows with their history attached in place of the URL."""
    attached = I.attach_history(_provinces(spark, base_dir), I.history_payloads(_fetches(spark, base_dir)))
    return attached.drop("fetched_ms", "history_ms")


def fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province rows whose history could not be attached, with the day's fetch log."""
    return I.fetch_failures(_provinces(spark, base_dir), _fetches(spark, base_dir))


def crawl_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city case records from the page archive, published on a new copy of the case topic.

    The topic's messages and the list of pages that yield no array are kept
    under the shared checkpoint folder.
    """
    run = new_run_folder(spark, "crawl")
    records = shared(crawl_records(spark, base_dir))
    publish_files(case_messages_from_records(records), f"{run}/messages", CASE_TOPIC)
    pages_without_array(spark, base_dir).write.parquet(f"{run}/pages_without_array")
    return records.select("page_id", "msg_key", "part", *I.CASE_RECORD_FIELDS)


def crawl_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province and city case records from the page archive, ready to publish."""
    return I.crawl_records(_provinces(spark, base_dir), _fetches(spark, base_dir))


def crawl_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The crawl's case topic messages, read back from the topic they were published on."""
    target = f"{new_run_folder(spark, 'crawl')}/messages"
    publish_crawl(spark, base_dir, target)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(target).select("topic", "partition", "key", "value")


def pages_without_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved pages that yield no embedded array."""
    return I.pages_without_array(_pages(spark, base_dir))


def backfill_national_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """National daily totals rebuilt from the page archive alone."""
    return I.backfill_national_summary(_provinces(spark, base_dir))


def publish_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that were lost, added or changed between the saved pages and the case topic."""
    return _audit(spark, base_dir, read_table(spark, base_dir, "case_messages"))


def _audit(spark: SparkSession, base_dir: str, topic: DataFrame) -> DataFrame:
    provinces = shared(_provinces(spark, base_dir))
    return A.publish_audit(A.page_places(provinces, I.explode_cities(provinces)), A.topic_places(D.case_records(topic)))


def repaired_topic(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """The case topic with what :func:`repair_case_topic` has published to ``target``."""
    stored = read_table(spark, base_dir, "case_messages")
    if not path_exists(spark, target):
        return stored
    return stored.unionByName(spark.read.schema(MESSAGE_SCHEMA).parquet(target))


def repair_case_topic(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Publish again, to the dump folder ``target``, every record that was lost or changed on its way.

    Returns a row per published message: its place, why it was published, and
    where it stands on the topic.  The new messages are the latest of the
    topic, so the case tables take them.  Repairing again publishes nothing.
    """
    topic = repaired_topic(spark, base_dir, target)
    wanted = shared(A.records_to_publish(crawl_records(spark, base_dir), _audit(spark, base_dir, topic)))
    last = topic.agg(F.max("timestamp") + F.expr("INTERVAL 1 SECOND")).first()[0]
    created = F.greatest(F.current_timestamp(), F.lit(last).cast("timestamp"))
    messages = case_messages_from_records(
        wanted.withColumn("part", route_partition(F.col("province_id"), 3)).withColumn("timestamp", created),
        keep=["timestamp", *A.PLACE, "status"])
    places = [*A.PLACE, "status"]
    published = publish_files(messages, target, CASE_TOPIC, stored=topic, keep=places)
    sent = D.case_records(published.select(*MESSAGE_SCHEMA.fieldNames())).select("partition", "offset", "confirmedCount")
    return published.select(*places, "partition", "offset").join(sent, ["partition", "offset"]).select(
        *places, "confirmedCount", "partition", "offset")


def case_topic_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair the case topic from the archive of saved pages; returns the messages published."""
    return repair_case_topic(spark, base_dir, f"{new_run_folder(spark, 'repair')}/messages")


def publish_archive(spark: SparkSession, base_dir: str, target: str, topic: str = CASE_TOPIC) -> None:
    """Publish every archived record so that positions and create times carry the age of its page.

    A message is created when its page was fetched, and in each partition newer
    pages stand behind older ones.  Whoever keeps the newest message of a key
    thus keeps the newest page's, also after the archive was published again.
    """
    records = crawl_records(spark, base_dir).withColumn("timestamp", F.timestamp_millis("fetched_ms"))
    messages = case_messages_from_records(records, keep=[*I.CRAWL_ORDER, "timestamp"])
    publish_files(messages, target, topic, order=I.CRAWL_ORDER)


def publish_crawl(spark: SparkSession, base_dir: str, target: str, topic: str = CASE_TOPIC,
                  kafka_options: dict | None = None) -> DataFrame:
    """Publish the crawl of the page archive on the case topic; return pages with no array.

    Rows of :func:`crawl_records` become JSON messages keyed by their 4-byte
    message key and routed to their partition.  With ``kafka_options`` they
    are sent to Kafka topic ``topic`` (``target`` unused); otherwise they are
    appended to the topic dump folder ``target``.
    """
    messages = case_messages_from_records(crawl_records(spark, base_dir))
    if kafka_options is not None:
        publish_kafka(messages, topic, kafka_options)
    else:
        publish_files(messages, target, topic)
    return pages_without_array(spark, base_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

SUCCESSFUL_FETCHES_SQL = (
    "SELECT DISTINCT url, body, fetched_ms FROM history_fetches WHERE status = 200 AND body IS NOT NULL")
STAMP_CRAWL_DATE_SQL = (
    "SELECT page_id, strftime(make_timestamp(fetched_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS datetime "
    "FROM feed_pages")
HISTORY_PAYLOADS_SQL = (
    "WITH ok AS (SELECT DISTINCT url, body, fetched_ms, "
    "strftime(make_timestamp(fetched_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS fetch_date "
    "FROM history_fetches WHERE status = 200 AND body IS NOT NULL), "
    "latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY url, fetch_date "
    "ORDER BY fetched_ms DESC, body DESC) = 1) "
    "SELECT url, fetch_date, fetched_ms, CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' "
    "AND json_type(body, '$.data') IS NOT NULL AND json_type(body, '$.data') <> 'NULL' "
    "THEN CAST(json_extract(body, '$.data') AS VARCHAR) END) END AS payload FROM latest")

_COUNTER_FIELDS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]


def _int_or_null(el: str, field: str) -> str:
    raw = f"json_extract_string({el}, '$.{field}')"
    return f"CASE WHEN regexp_full_match({raw}, '-?[0-9]+') THEN TRY_CAST({raw} AS BIGINT) END"


def _json_text(el: str, field: str) -> str:
    return (f"CASE WHEN json_type({el}, '$.{field}') IS NULL OR json_type({el}, '$.{field}') = 'NULL' THEN NULL "
            f"WHEN json_type({el}, '$.{field}') = 'VARCHAR' THEN json_extract_string({el}, '$.{field}') "
            f"ELSE CAST(json_extract({el}, '$.{field}') AS VARCHAR) END")


# Pages with their crawl date, data script (comments removed first) and embedded array.
PAGE_ARRAYS_SQL = (
    "pg AS (SELECT page_id, fetched_ms, "
    "strftime(make_timestamp(fetched_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS datetime, "
    "regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g') AS visible FROM feed_pages), "
    "scr AS (SELECT page_id, fetched_ms, datetime, "
    "regexp_extract(visible, '(?is)<script(?:\\s[^>]*?)?\\sid\\s*=\\s*(?-i:\"getAreaStat\"|''getAreaStat'')[^>]*>(.*?)(?:</script[\\s/>]|$)', 1) "
    "AS script FROM pg WHERE regexp_matches(visible, "
    "'(?is)<script(?:\\s[^>]*?)?\\sid\\s*=\\s*(?-i:\"getAreaStat\"|''getAreaStat'')[^>]*>')), "
    "arrays AS (SELECT page_id, fetched_ms, datetime, regexp_extract(script, '\\[.*\\]', 0) AS json FROM scr), "
    "els AS (SELECT page_id, fetched_ms, datetime, unnest(l) AS el, generate_subscripts(l, 1) - 1 AS pos "
    "FROM (SELECT *, CASE WHEN json_valid(json) THEN (CASE WHEN json_type(json) = 'ARRAY' "
    "THEN json_extract(json, '$[*]') END) END AS l FROM arrays) WHERE l IS NOT NULL), "
    "prov AS (SELECT page_id, CAST(pos AS INTEGER) AS pos, datetime, fetched_ms, "
    "json_extract_string(el, '$.provinceName') AS provinceName, "
    "json_extract_string(el, '$.provinceShortName') AS provinceShortName, "
    + ", ".join(f"{_int_or_null('el', c)} AS {c}" for c in _COUNTER_FIELDS + ["locationId"]) + ", "
    + _json_text("el", "statisticsData") + " AS statisticsData, " + _json_text("el", "cities") + " AS cities "
    "FROM els WHERE json_type(el) = 'OBJECT'), "
    "cels AS (SELECT page_id, pos AS ppos, datetime, provinceShortName, locationId AS pid, unnest(l) AS el, "
    "generate_subscripts(l, 1) - 1 AS cpos FROM (SELECT *, CASE WHEN json_valid(cities) THEN "
    "(CASE WHEN json_type(cities) = 'ARRAY' THEN json_extract(cities, '$[*]') END) END AS l FROM prov) "
    "WHERE l IS NOT NULL), "
    "city AS (SELECT page_id, ppos, CAST(cpos AS INTEGER) AS cpos, datetime, provinceShortName, pid, "
    "json_extract_string(el, '$.cityName') AS cityName, "
    + ", ".join(f"{_int_or_null('el', c)} AS {c}" for c in _COUNTER_FIELDS + ["locationId"])
    + " FROM cels WHERE json_type(el) = 'OBJECT'), "
    "payloads AS (" + HISTORY_PAYLOADS_SQL + "), "
    "attached AS (SELECT p.*, h.payload FROM prov p LEFT JOIN payloads h "
    "ON p.statisticsData = h.url AND p.datetime = h.fetch_date)"
)

_PROVINCE_COLUMNS = ("page_id, pos, datetime, provinceName, provinceShortName, "
                     + ", ".join(_COUNTER_FIELDS) + ", locationId")

SCRIPT_BLOCKS_SQL = f"WITH {PAGE_ARRAYS_SQL} SELECT page_id, script FROM scr"
EXTRACT_EMBEDDED_JSON_SQL = f"WITH {PAGE_ARRAYS_SQL} SELECT page_id, json FROM arrays"
EXPLODE_PROVINCES_SQL = (f"WITH {PAGE_ARRAYS_SQL} SELECT {_PROVINCE_COLUMNS}, statisticsData, cities "
                         "FROM prov")
EXPLODE_CITIES_SQL = (f"WITH {PAGE_ARRAYS_SQL} SELECT page_id, ppos, cpos, datetime, provinceShortName, pid, "
                      "cityName, " + ", ".join(_COUNTER_FIELDS) + ", locationId FROM city")
ATTACH_HISTORY_SQL = (f"WITH {PAGE_ARRAYS_SQL} SELECT {_PROVINCE_COLUMNS}, "
                      "coalesce(payload, '[]') AS statisticsData FROM attached")
FETCH_FAILURES_SQL = (
    f"WITH {PAGE_ARRAYS_SQL}, log AS (SELECT DISTINCT url, status, body, fetched_ms, "
    "strftime(make_timestamp(fetched_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS fetch_date "
    "FROM history_fetches), stats AS (SELECT url, fetch_date, count(*) AS attempts, "
    "arg_max(status, (fetched_ms, status)) AS last_status FROM log GROUP BY url, fetch_date) "
    "SELECT a.page_id, a.pos, a.datetime, a.locationId, a.statisticsData AS url, "
    "coalesce(s.attempts, 0) AS attempts, s.last_status FROM attached a LEFT JOIN stats s "
    "ON a.statisticsData = s.url AND a.datetime = s.fetch_date WHERE a.payload IS NULL")
CRAWL_INGEST_SQL = (
    f"WITH {PAGE_ARRAYS_SQL} "
    "SELECT page_id, locationId AS msg_key, CAST(((locationId % 3) + 3) % 3 AS INTEGER) AS part, provinceName, "
    "provinceShortName, CAST(NULL AS VARCHAR) AS cityName, " + ", ".join(_COUNTER_FIELDS) + ", locationId, "
    "CAST(NULL AS BIGINT) AS pid, coalesce(payload, '[]') AS statisticsData, datetime FROM attached "
    "UNION ALL SELECT page_id, pid AS msg_key, CAST(((pid % 3) + 3) % 3 AS INTEGER) AS part, "
    "CAST(NULL AS VARCHAR) AS provinceName, provinceShortName, cityName, " + ", ".join(_COUNTER_FIELDS)
    + ", locationId, pid, CAST(NULL AS VARCHAR) AS statisticsData, datetime FROM city")
PAGES_WITHOUT_ARRAY_SQL = (
    f"WITH {PAGE_ARRAYS_SQL} SELECT page_id, url, fetched_ms FROM feed_pages WHERE page_id NOT IN "
    "(SELECT page_id FROM arrays WHERE length(json) > 0)")
BACKFILL_NATIONAL_SUMMARY_SQL = (
    f"WITH {PAGE_ARRAYS_SQL}, kept AS (SELECT * FROM prov WHERE locationId IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY datetime, locationId ORDER BY fetched_ms DESC, page_id DESC, "
    "pos DESC) = 1) SELECT datetime, "
    + ", ".join(f"CAST(sum(coalesce({c}, 0)) AS BIGINT) AS {c}" for c in _COUNTER_FIELDS)
    + " FROM kept GROUP BY datetime")

# Trend of the newest archived history per province and day.
ARCHIVE_REPLAY_SQL = (
    f"WITH {PAGE_ARRAYS_SQL}, hist AS (SELECT *, json_extract(payload, '$[*]') AS l FROM attached "
    "WHERE payload IS NOT NULL AND json_type(payload) = 'ARRAY'), "
    "pts AS (SELECT coalesce(locationId, 0) AS loc, fetched_ms, page_id, pos, unnest(l) AS el, "
    "generate_subscripts(l, 1) AS nth FROM hist), "
    "kept AS (SELECT *, json_extract_string(el, '$.dateId') AS dateId FROM pts WHERE json_type(el) = 'OBJECT' "
    "AND json_extract_string(el, '$.dateId') IS NOT NULL QUALIFY row_number() OVER (PARTITION BY loc, "
    "json_extract_string(el, '$.dateId') ORDER BY fetched_ms DESC, page_id DESC, pos DESC, nth DESC) = 1) SELECT dateId, "
    + ", ".join(f"CAST(sum(coalesce({_int_or_null('el', c)}, 0)) AS BIGINT) AS {c}"
                for c in ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"])
    + " FROM kept GROUP BY dateId")

_OR_ZERO = ", ".join(f"coalesce({c}, 0) AS {c}" for c in _COUNTER_FIELDS)
PUBLISH_AUDIT_SQL = (
    f"WITH {CASE_PARSE_SQL}, {PAGE_ARRAYS_SQL}, "
    f"p AS (SELECT datetime, coalesce(locationId, 0) AS province_id, NULL AS cityName, fetched_ms, page_id, pos, -1 AS cpos, {_OR_ZERO} "
    f"FROM prov UNION ALL SELECT city.datetime, coalesce(pid, 0), cityName, fetched_ms, page_id, ppos, cpos, {_OR_ZERO} "
    "FROM city JOIN feed_pages USING (page_id) WHERE cityName IS NOT NULL), "
    "pn AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY datetime, province_id, cityName "
    "ORDER BY fetched_ms DESC, page_id DESC, pos DESC, cpos DESC) = 1), "
    "t AS (SELECT datetime, locationId AS province_id, NULL AS cityName, \"timestamp\", \"partition\", \"offset\", "
    + ", ".join(_COUNTER_FIELDS) + " FROM provinces UNION ALL SELECT datetime, pid, cityName, \"timestamp\", \"partition\", "
    "\"offset\", " + ", ".join(_COUNTER_FIELDS) + " FROM cities WHERE cityName IS NOT NULL), "
    "tn AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY datetime, province_id, cityName "
    "ORDER BY \"timestamp\" DESC, \"partition\" DESC, \"offset\" DESC) = 1) "
    "SELECT CASE WHEN pn.province_id IS NULL THEN tn.datetime ELSE pn.datetime END AS datetime, "
    "coalesce(pn.province_id, tn.province_id) AS province_id, coalesce(pn.cityName, tn.cityName) AS cityName, "
    "CASE WHEN tn.province_id IS NULL THEN 'lost' WHEN pn.province_id IS NULL THEN 'extra' ELSE 'changed' END AS status, "
    "pn.confirmedCount AS archived, tn.confirmedCount AS published FROM pn FULL JOIN tn "
    "ON coalesce(pn.datetime, '?') = coalesce(tn.datetime, '?') AND pn.province_id = tn.province_id "
    "AND coalesce('=' || pn.cityName, '') = coalesce('=' || tn.cityName, '') "
    "WHERE pn.province_id IS NULL OR tn.province_id IS NULL OR "
    + " OR ".join(f"pn.{c} <> tn.{c}" for c in _COUNTER_FIELDS))

# Province records with their histories, as the continuous crawl leaves them.
STREAM_CRAWL_SQL = (
    f"WITH {PAGE_ARRAYS_SQL} SELECT a.page_id, a.pos, a.datetime, a.locationId, a.confirmedCount, "
    "CASE WHEN a.payload IS NOT NULL THEN h.fetched_ms END AS history_ms, "
    "CASE WHEN json_type(a.payload) = 'ARRAY' THEN CAST(json_array_length(a.payload) AS BIGINT) ELSE 0 END AS points "
    "FROM attached a LEFT JOIN payloads h ON a.statisticsData = h.url AND a.datetime = h.fetch_date")
