"""JSON field helpers built on Spark's JSON functions.

Records are decoded with every field read as text: Spark then hands back a
JSON number's digits, a JSON string's content and a nested value's raw JSON,
so numbers, integer text and malformed values can be told apart with plain
Column predicates instead of per-row code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-string integer: optional minus sign and digits, nothing else.
INTEGER_TEXT = r"\A-?[0-9]+\z"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end"


def text_struct(fields: list[str]) -> T.StructType:
    """A struct schema reading each named field as text."""
    return T.StructType([T.StructField(name, T.StringType()) for name in fields])


def computed_once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sealed(text: Column, before: str, after: str) -> Column:
    """``text`` as the first element of a JSON array whose second one, between ``before`` and ``after``, is its checksum.

    Spark's parser stops at the end of the first value, so text behind a value,
    even text that closes an array itself, goes unseen.  Only one whole value
    leaves this array with two elements and the checksum in its place, which no
    text can hold in advance.
    """
    return F.concat(F.lit("["), text, F.lit("," + before), F.xxhash64(text).cast("string"), F.lit(after + "]"))


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_object(text: Column, fields: list[str]) -> Column:
    """The named fields of a JSON object as text; null unless the text is exactly one object."""
    pair = F.from_json(_sealed(text, '{"%s":"' % _END, '"}'), T.ArrayType(text_struct([*fields, _END])), STRICT)
    whole = lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[_END] == _seal(text))
    return computed_once(pair, lambda p: F.when(whole(p), F.get(p, F.lit(0))))


def parse_value(text: Column) -> Column:
    """Any JSON value as a VARIANT; null unless the text is exactly one value.

    Of a repeated key the last counts, given the session setting
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    pair = F.try_parse_json(_sealed(text, '"', '"'))
    whole = lambda p: F.try_variant_get(p, "$[1]", "string") == _seal(text)
    return computed_once(pair, lambda p: F.when(whole(p), F.variant_get(p, "$[0]", "variant")))


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object (empty objects included)."""
    return F.json_object_keys(text).isNotNull()


def _try_bigint(raw: Column) -> Column:
    """The 64-bit integer a JSON integer or integer text holds, else null."""
    return F.when(raw.rlike(INTEGER_TEXT), raw.try_cast(T.LongType()))


def is_bad_integer(raw: Column) -> Column:
    """True when a present (non-null) value is not an integer or integer text."""
    return raw.isNotNull() & _try_bigint(raw).isNull()


def integer_or_zero(raw: Column) -> Column:
    """Integer value, with absent, null or malformed values as 0."""
    return F.coalesce(_try_bigint(raw), F.lit(0).cast("bigint"))


def integer_or_null(raw: Column) -> Column:
    """Integer value, null when absent or not an integer."""
    return _try_bigint(raw)


def object_array(text: Column, fields: list[str]) -> Column:
    """The named fields of each object of a JSON array, as text; null unless the text is exactly one array.

    Elements that are not objects become null entries (so positions are kept
    and callers skip them).  The usual case, an array of objects, is parsed in
    one pass; only when that fails is each element parsed on its own.
    """
    element = text_struct([*fields, _END])
    pair = F.from_json(_sealed(text, '[{"%s":"' % _END, '"}]'), T.ArrayType(T.ArrayType(element)), STRICT)
    whole = lambda p: (F.size(p) == 2) & (F.get(F.get(p, F.lit(1)), F.lit(0))[_END] == _seal(text))
    objects = computed_once(pair, lambda p: F.when(whole(p), F.get(p, F.lit(0))))

    values = F.from_json(_sealed(text, '"', '"'), T.ArrayType(T.StringType()), STRICT)
    one = lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == _seal(text))
    array = computed_once(values, lambda p: F.when(one(p), F.get(p, F.lit(0))))
    by_element = F.transform(F.from_json(array, T.ArrayType(T.StringType())),
                             lambda e: F.when(is_json_object(e), F.from_json(e, element)))
    return F.when(text.rlike(r"^\s*\["), F.coalesce(objects, by_element))
