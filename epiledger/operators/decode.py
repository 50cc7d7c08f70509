"""Decode topic messages into typed records, and list the ones that cannot be.

Each message is checked once, with JVM-side JSON functions, and given a
reject reason or none; decoded rows and rejects are two filters of the same
plan, so together they are exactly the input messages.  Nothing here
deduplicates: callers drop verbatim repeats with :func:`distinct_messages`
after they have pruned the columns they do not need, which keeps the shuffle
narrow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiledger.functions.json_values import integer_or_null, integer_or_zero, is_bad_integer, parse_object, parse_value
from epiledger.schemas import CASE_INT_FIELDS, CASE_TEXT_FIELDS, MOVEMENT_KINDS

MESSAGE_KEY = ["topic", "partition", "offset"]
POSITION = ["topic", "partition", "offset", "timestamp"]

CASE_RECORD_COLUMNS = POSITION + [
    "provinceName", "provinceShortName", "cityName",
    "currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount",
    "deadCount", "locationId", "pid", "statisticsData", "datetime"]

MOVEMENT_COLUMNS = POSITION + ["name", "kind", "quantity"]
REJECT_COLUMNS = POSITION + ["value", "reason"]


def distinct_messages(df: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset); repeats are verbatim copies."""
    return df.dropDuplicates(MESSAGE_KEY)


def parse_once(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """Project ``keep`` plus ``parsed`` columns, evaluating each parse once per row.

    Filters on parsed fields would otherwise be pushed below the projection
    with the parse expression substituted into every field reference (and
    ``from_json`` further split per field), parsing the same text many times.
    Emitting the parsed values through ``inline`` of a one-element array
    makes them generator output, which predicates cannot be pushed beneath.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in parsed.items()]))
    return df.select(*keep, F.inline(packed))


def parse_case_messages(messages: DataFrame) -> DataFrame:
    """All messages with decoded case fields and ``reason`` (null when valid).

    Reasons, first that applies: 'null' (no bytes), 'not_json' (not a JSON
    object), 'bad_number' (a present counter or id that is neither a JSON
    integer nor integer text).  Absent or null numbers decode as 0.
    """
    text = F.col("value").cast("string")
    parsed = parse_once(messages, POSITION, {"_text": text, "_r": parse_object(text, CASE_TEXT_FIELDS + CASE_INT_FIELDS)})
    bad_number = reduce(lambda a, b: a | b,
                        [is_bad_integer(F.col(f"_r.{name}")) for name in CASE_INT_FIELDS])
    reason = (F.when(F.col("_text").isNull() | (F.length("_text") == 0), F.lit("null"))
              .when(F.col("_r").isNull(), F.lit("not_json"))
              .when(bad_number, F.lit("bad_number")))
    fields = [F.col(f"_r.{name}").alias(name) for name in CASE_TEXT_FIELDS] + \
             [integer_or_zero(F.col(f"_r.{name}")).alias(name) for name in CASE_INT_FIELDS]
    return parsed.select(*POSITION, F.col("_text").alias("value"), reason.alias("reason"), *fields)


def case_records(messages: DataFrame) -> DataFrame:
    """Decoded case records (every message copy; see :func:`distinct_messages`)."""
    return (parse_case_messages(messages)
            .where(F.col("reason").isNull())
            .select(*CASE_RECORD_COLUMNS))


def case_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not case records, with the reason."""
    return (parse_case_messages(messages)
            .where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def decode_case_messages(messages: DataFrame) -> DataFrame:
    """Distinct decoded case records, keyed by message position."""
    return distinct_messages(case_records(messages))


def case_message_rejects(messages: DataFrame) -> DataFrame:
    """Distinct undecodable case messages with their reason."""
    return distinct_messages(case_rejects(messages))


def province_records(records: DataFrame) -> DataFrame:
    """Records that carry a history field, even '[]' or unparsable text."""
    return records.where(F.col("statisticsData").isNotNull())


def city_records(records: DataFrame) -> DataFrame:
    """Records without a history field; they are treated as cities."""
    return records.where(F.col("statisticsData").isNull()).drop("statisticsData")


def keep_last_of_repeated_keys(df: DataFrame) -> None:
    """Have VARIANT parsing take the last value of a repeated key, as other JSON parsing does, in the session of ``df``."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_supply_messages(messages: DataFrame,
                          kinds: list[str] | None = None) -> DataFrame:
    """All supply messages with ``name, kind, quantity`` and ``reason``.

    The value is parsed once into a VARIANT, which keeps JSON types, so a
    name that is a number is told apart from one that is text.  Reasons,
    first that applies: 'null', 'not_json', 'no_name', 'bad_kind' (not
    exactly one of the movement kinds, no trimming) and 'bad_count'.
    """
    keep_last_of_repeated_keys(messages)
    kinds = kinds or [kind for kind, _, _ in MOVEMENT_KINDS]
    text = F.col("value").cast("string")
    parsed = parse_once(messages, POSITION, {"_text": text, "_v": parse_value(text)})
    is_object = F.expr("schema_of_variant(_v)").startswith("OBJECT")
    name_type = F.expr("schema_of_variant(variant_get(_v, '$.name'))")
    name = F.expr("try_variant_get(_v, '$.name', 'string')")
    kind = F.expr("try_variant_get(_v, '$.from', 'string')")
    raw_count = F.expr("try_variant_get(_v, '$.count', 'string')")
    count_type = F.expr("schema_of_variant(variant_get(_v, '$.count'))")
    count = F.when(count_type.isin("BIGINT", "STRING"), integer_or_null(raw_count))
    reason = (F.when(F.col("_text").isNull() | (F.length("_text") == 0), F.lit("null"))
              .when(F.col("_v").isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
              .when(F.coalesce(name_type != "STRING", F.lit(True)), F.lit("no_name"))
              .when(~F.coalesce(kind.isin(*kinds), F.lit(False)), F.lit("bad_kind"))
              .when(count.isNull(), F.lit("bad_count")))
    return parsed.select(*POSITION, F.col("_text").alias("value"), reason.alias("reason"),
                         name.alias("name"), kind.alias("kind"), count.alias("quantity"))


def movements(messages: DataFrame) -> DataFrame:
    """Accepted supply movements (every message copy)."""
    return (parse_supply_messages(messages)
            .where(F.col("reason").isNull())
            .select(*MOVEMENT_COLUMNS))


def supply_rejects(messages: DataFrame) -> DataFrame:
    """Supply messages that are not valid movements, with the reason."""
    return (parse_supply_messages(messages)
            .where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def decode_supply_messages(messages: DataFrame) -> DataFrame:
    """Distinct accepted movements keyed by message position."""
    return distinct_messages(movements(messages))


def supply_message_rejects(messages: DataFrame) -> DataFrame:
    """Distinct rejected supply messages with their reason."""
    return distinct_messages(supply_rejects(messages))
