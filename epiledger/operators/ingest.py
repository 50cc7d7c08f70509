"""Ingest of saved feed pages and the history fetch log into case records.

The crawler's per-page work -- find the data script, cut out the embedded
JSON array, flatten provinces and cities, fetch each province's history --
is expressed as column expressions and joins over a table of pages and a
table of fetches, so a whole archive is processed in one plan and all
parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.dates import DEFAULT_PATTERN, DEFAULT_ZONE, local_text_from_millis
from epiledger.functions.json_values import computed_once, integer_or_null, object_array, parse_value
from epiledger.functions.keys import route_partition
from epiledger.operators.decode import keep_last_of_repeated_keys
from epiledger.operators.latest import latest_per_key
from epiledger.operators.reuse import shared
from epiledger.schemas import COUNTERS

DATA_SCRIPT_ID = "getAreaStat"

# Markup tokens in document order: comments, raw-text elements (whose
# content is not markup, so a "</p>" or "<!--" inside a script is text),
# other declarations and ordinary start/end tags.  Scanning tokens from the
# start of the page is what keeps a script inside an HTML comment, or a tag
# inside an attribute value, from being taken for a real element.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP_TOKEN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|textarea|title|xmp|iframe|noembed|noframes)(?=[\s/>])" + _TAG_BODY
    + r">.*?(?:</\1(?=[\s/>])[^>]*>|\z)"
    r"|<[!?][^>]*>"
    r"|</?[a-z]" + _TAG_BODY + ">")

# A line's leftmost '[' through the last ']' on that line.
EMBEDDED_ARRAY = r"\[.*\]"

PROVINCE_FIELDS = ["provinceName", "provinceShortName"] + COUNTERS + [
    "locationId", "statisticsData", "cities"]
CITY_FIELDS = ["cityName"] + COUNTERS + ["locationId"]


# One attribute of a start tag: its name, and its value if it has one.
ATTRIBUTE = r"""[^\s=/>"']++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"']++))?+"""


def _first_id(token: Column) -> Column:
    """The first ``id`` attribute of a script token; the names of tag and attribute ignore case, the value does not."""
    tag = F.regexp_extract(token, r"(?is)^<script" + _TAG_BODY + ">", 0)
    ids = F.filter(F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 0), lambda a: a.rlike(r"(?i)^id(?:\s*=|$)"))
    return F.regexp_extract(F.try_element_at(ids, F.lit(1)), r"""(?is)^id\s*=\s*(["']?)(.*)\1$""", 2)


def stamp_crawl_date(pages: DataFrame, zone: str = DEFAULT_ZONE,
                     pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Each page with ``datetime``, its fetch time as a local date in ``zone``."""
    return pages.select("page_id", local_text_from_millis(F.col("fetched_ms"), zone, pattern)
                        .alias("datetime"))


def script_blocks(pages: DataFrame, script_id: str = DATA_SCRIPT_ID, keep: list[str] | None = None) -> DataFrame:
    """Per page, the body of the first ``<script id=script_id>`` outside comments, with the page's columns ``keep``."""
    tokens = F.regexp_extract_all(F.col("html"), F.lit(MARKUP_TOKEN), 0)
    matching = F.filter(tokens, lambda t: t.rlike(r"(?i)^<script[\s/]") & t.contains(script_id)
                        & (_first_id(t) == script_id))
    keep = ["page_id", *(keep or [])]
    return (pages.select(*keep, F.try_element_at(matching, F.lit(1)).alias("_tok"))
            .where(F.col("_tok").isNotNull())
            .select(*keep, F.regexp_extract(
                F.col("_tok"), r"(?is)^<script" + _TAG_BODY + r">(.*?)(?:</script(?=[\s/>])[^>]*>)?\z", 1)
                .alias("script")))


def extract_embedded_json(scripts: DataFrame) -> DataFrame:
    """Cut the bracketed array out of each script; '' when no line has one."""
    return scripts.select("page_id", F.regexp_extract("script", EMBEDDED_ARRAY, 0).alias("json"))


def _province_rows(arrays: DataFrame) -> DataFrame:
    """Explode ``json`` of (page_id, datetime, fetched_ms, json) into province rows."""
    exploded = arrays.select(
        "page_id", "datetime", "fetched_ms",
        F.posexplode(object_array(F.col("json"), PROVINCE_FIELDS)).alias("pos", "_p"))
    return exploded.where(F.col("_p").isNotNull()).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "datetime", "fetched_ms",
        F.col("_p.provinceName").alias("provinceName"),
        F.col("_p.provinceShortName").alias("provinceShortName"),
        *[integer_or_null(F.col(f"_p.{c}")).alias(c) for c in COUNTERS],
        integer_or_null(F.col("_p.locationId")).alias("locationId"),
        F.col("_p.statisticsData").alias("statisticsData"),
        F.col("_p.cities").alias("cities"))


def explode_provinces(pages: DataFrame, script_id: str = DATA_SCRIPT_ID,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """One dated row per province object of each page's embedded array.

    Keeps ``fetched_ms`` so callers can order versions of a province.
    """
    scripts = script_blocks(pages, script_id, ["fetched_ms"])
    return _province_rows(scripts.select(
        "page_id", "fetched_ms", local_text_from_millis(F.col("fetched_ms"), zone).alias("datetime"),
        F.regexp_extract("script", EMBEDDED_ARRAY, 0).alias("json")))


def explode_cities(provinces: DataFrame) -> DataFrame:
    """One row per city object of each province's ``cities`` array; ``fetched_ms`` is kept."""
    exploded = provinces.select(
        "page_id", "fetched_ms", F.col("pos").alias("ppos"), "datetime", "provinceShortName",
        F.col("locationId").alias("pid"),
        F.posexplode(object_array(F.col("cities"), CITY_FIELDS)).alias("cpos", "_c"))
    return exploded.where(F.col("_c").isNotNull()).select(
        "page_id", "fetched_ms", "ppos", F.col("cpos").cast("int").alias("cpos"), "datetime", "provinceShortName", "pid",
        F.col("_c.cityName").alias("cityName"),
        *[integer_or_null(F.col(f"_c.{c}")).alias(c) for c in COUNTERS],
        integer_or_null(F.col("_c.locationId")).alias("locationId"))


def successful_fetches(fetches: DataFrame) -> DataFrame:
    """Distinct fetches with status 200 and a body (bodies are not inspected)."""
    ok = fetches.where((F.col("status") == 200) & F.col("body").isNotNull())
    return ok.select("url", "body", "fetched_ms").dropDuplicates(["url", "fetched_ms", "body"])


def latest_fetches(fetches: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """(url, fetch_date, fetched_ms, body): the latest good fetch per address and local date."""
    good = fetches.where((F.col("status") == 200) & F.col("body").isNotNull())
    ok = good.select("url", "body", "fetched_ms").withColumn(
        "fetch_date", local_text_from_millis(F.col("fetched_ms"), zone))
    return latest_per_key(ok, ["url", "fetch_date"], ["fetched_ms", "body"], ["fetched_ms", "body"])


def fetch_payloads(latest: DataFrame) -> DataFrame:
    """(url, fetch_date, fetched_ms, payload): the ``data`` member of each fetched body, null if it has none.

    The rows keep the order in which the latest fetches were found, so a merge
    by address and date need not sort the long texts again.
    """
    keep_last_of_repeated_keys(latest)
    return latest.select("url", "fetch_date", "fetched_ms", computed_once(parse_value(F.col("body")), _data_member).alias("payload"))


def _data_member(value: Column) -> Column:
    """The ``data`` member of a VARIANT object as JSON text; null if it is absent or null."""
    data = F.variant_get(value, "$.data", "variant")
    return F.when(F.schema_of_variant(value).startswith("OBJECT") & data.isNotNull() & ~F.is_variant_null(data), F.to_json(data))


def history_payloads(fetches: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per (url, local fetch date), the ``data`` member of the latest good fetch.

    A later body without usable data is not replaced by an earlier one: the
    latest fetch is chosen first, its payload read second.
    """
    return fetch_payloads(latest_fetches(fetches, zone))


def attach_history(provinces: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replace each province's history URL with the payload fetched on its crawl date.

    A missing fetch, a null payload or a null URL gives '[]', so the row
    stays a province; ``history_ms``, the payload's fetch time, is then null.
    ``payloads`` is unique per (url, fetch_date), so the left join keeps exactly
    one row per province row.  Histories are long texts whose size Spark guesses
    far too low, so they are merged in and never broadcast.
    """
    p = provinces.alias("p")
    h = payloads.select("url", "fetch_date", "payload", "fetched_ms").hint("merge").alias("h")
    joined = p.join(h, (F.col("p.statisticsData") == F.col("h.url"))
                    & (F.col("p.datetime") == F.col("h.fetch_date")), "left")
    cols = [c for c in provinces.columns if c not in ("statisticsData", "cities")]
    return joined.select(*[F.col(f"p.{c}").alias(c) for c in cols],
                         F.coalesce(F.col("h.payload"), F.lit("[]")).alias("statisticsData"),
                         F.when(F.col("h.payload").isNotNull(), F.col("h.fetched_ms")).alias("history_ms"))


def fetch_failures(provinces: DataFrame, fetches: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Province rows whose history fell back to '[]', with that day's fetch log.

    Repeated log rows are removed on a digest of the body, so the shuffle
    moves fixed-size keys instead of whole response bodies.  The log's sums grow
    with addresses and days, so they are merged in and never broadcast.
    """
    attached = attach_history(provinces.withColumn("_url", F.col("statisticsData")),
                              history_payloads(fetches, zone))
    failed = attached.where("history_ms is null").select("page_id", "pos", "datetime", "locationId",
                                                 F.col("_url").alias("url"))
    log = (fetches.select("url", "status", "fetched_ms",
                          F.sha2(F.col("body"), 256).alias("_digest"),
                          F.col("body").isNull().alias("_no_body"))
           .dropDuplicates(["url", "status", "fetched_ms", "_digest", "_no_body"])
           .withColumn("fetch_date", local_text_from_millis(F.col("fetched_ms"), zone)))
    stats = (log.groupBy("url", "fetch_date")
             .agg(F.count(F.lit(1)).alias("attempts"),
                  F.max(F.struct("fetched_ms", "status")).getField("status").alias("last_status")))
    joined = failed.alias("f").join(
        stats.hint("merge").alias("s"), (F.col("f.url") == F.col("s.url")) & (F.col("f.datetime") == F.col("s.fetch_date")),
        "left")
    return joined.select(
        "f.page_id", "f.pos", "f.datetime", "f.locationId", F.col("f.url").alias("url"),
        F.coalesce(F.col("s.attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("s.last_status").alias("last_status"))


# Age of a crawled record: a later page wins, then a later place on the page.
CRAWL_ORDER = ["fetched_ms", "page_id", "pos", "cpos"]

CASE_RECORD_FIELDS = ["provinceName", "provinceShortName", "cityName"] + COUNTERS + [
    "locationId", "pid", "statisticsData", "datetime"]


def case_feed(province_rows: DataFrame, city_rows: DataFrame) -> DataFrame:
    """Province and city case records as one feed with its message key, copies kept.

    A province is keyed by its own id; a city by its province's id
    (``pid``), so that a province and its cities share a topic partition.
    ``CRAWL_ORDER`` tells which of two records is newer.
    """
    provinces = province_rows.select(
        "fetched_ms", "page_id", "pos", F.lit(-1).alias("cpos"), F.col("locationId").alias("msg_key"), "provinceName", "provinceShortName",
        F.lit(None).cast("string").alias("cityName"), *COUNTERS, "locationId",
        F.lit(None).cast("bigint").alias("pid"), "statisticsData", "datetime")
    cities = city_rows.select(
        "fetched_ms", "page_id", F.col("ppos").alias("pos"), "cpos", F.col("pid").alias("msg_key"), F.lit(None).cast("string").alias("provinceName"),
        "provinceShortName", "cityName", *COUNTERS, "locationId", "pid",
        F.lit(None).cast("string").alias("statisticsData"), "datetime")
    return provinces.unionByName(cities)


def route_by_key(df: DataFrame, key: str = "msg_key", partitions: int = 3, column: str = "part") -> DataFrame:
    """Add the topic partition of each row: its key's non-negative remainder."""
    return df.withColumn(column, route_partition(F.col(key), partitions))


def crawl_records(provinces: DataFrame, fetches: DataFrame, partitions: int = 3,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Province and city case records ready to publish, with message key and partition.

    Provinces carry the history attached for their crawl date (see
    :func:`attach_history`); cities come from each province's ``cities``.
    """
    provinces = shared(provinces)
    attached = attach_history(provinces, history_payloads(fetches, zone))
    routed = route_by_key(case_feed(attached, explode_cities(provinces)), "msg_key", partitions)
    return routed.select(*CRAWL_ORDER, "msg_key", "part", *CASE_RECORD_FIELDS)


def pages_without_array(pages: DataFrame, script_id: str = DATA_SCRIPT_ID) -> DataFrame:
    """Pages that yield no embedded array: no data script, or no bracketed text."""
    arrays = extract_embedded_json(script_blocks(pages, script_id))
    usable = arrays.where(F.length("json") > 0).select("page_id")
    return pages.select("page_id", "url", "fetched_ms").join(usable, "page_id", "left_anti")


def backfill_national_summary(provinces: DataFrame) -> DataFrame:
    """National daily totals from the page archive: newest page per province and date."""
    rows = provinces.where(F.col("locationId").isNotNull())
    latest = latest_per_key(rows.select("datetime", "locationId", "fetched_ms", "page_id", "pos", *COUNTERS),
                            ["datetime", "locationId"], ["fetched_ms", "page_id", "pos"], COUNTERS)
    return latest.groupBy("datetime").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in COUNTERS])
