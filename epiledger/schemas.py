"""Fixed record schemas: the wire format of the topics and the feed.

Field names are those of the feed and the message producers, because they
are the wire format shared with other systems.
"""

from pyspark.sql import types as T

# The five case counters, in the order the feed lists them.
COUNTERS = ["currentConfirmedCount", "confirmedCount", "suspectedCount",
            "curedCount", "deadCount"]

# Daily increments carried by each history point.
INCREMENTS = ["confirmedIncr", "currentConfirmedIncr", "curedIncr",
              "suspectedCountIncr", "deadIncr"]

# Integer fields of a case record: counters plus the two ids.
CASE_INT_FIELDS = COUNTERS + ["locationId", "pid"]

# Text fields of a case record.
CASE_TEXT_FIELDS = ["provinceName", "provinceShortName", "cityName",
                    "statisticsData", "datetime"]

# One message of a topic dump, as a Kafka source exposes it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

OFFSET_COMMIT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("groupid", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("html", T.StringType()),
])

HISTORY_FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_ms", T.LongType()),
])

TABLE_SCHEMAS = {
    "case_messages": MESSAGE_SCHEMA,
    "supply_messages": MESSAGE_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
    "feed_pages": FEED_PAGE_SCHEMA,
    "history_fetches": HISTORY_FETCH_SCHEMA,
}

# Supply movement kinds: wire value, bucket column, sign applied to stock.
# 采购 purchased, 下拨 allocated, 捐赠 donated add stock;
# 消耗 consumed and 需求 demanded remove it.
MOVEMENT_KINDS = [
    ("采购", "cg", 1),
    ("下拨", "xb", 1),
    ("捐赠", "jz", 1),
    ("消耗", "xh", -1),
    ("需求", "xq", -1),
]
BUCKETS = [bucket for _, bucket, _ in MOVEMENT_KINDS]

# City-name marker of cases imported from abroad.
IMPORTED_MARKER = "境外输入"

# Version order of case records: a later create time wins, then the higher
# partition and offset; copies of one message tie exactly.
MESSAGE_ORDER = ["timestamp", "partition", "offset"]
