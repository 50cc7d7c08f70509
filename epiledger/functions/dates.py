"""Calendar dates of epoch times in a given zone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "+08:00"
DEFAULT_PATTERN = "yyyy-MM-dd"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def zone_id(zone: str) -> str:
    """Normalise 'UTC+8' / 'GMT+08:00' / '+8' style offsets to '+08:00'.

    Region ids such as 'Asia/Shanghai' pass through unchanged.
    """
    z = zone.strip()
    for prefix in ("UTC", "GMT"):
        if z.upper().startswith(prefix) and len(z) > len(prefix) and z[len(prefix)] in "+-":
            z = z[len(prefix):]
    if z and z[0] in "+-":
        sign, body = z[0], z[1:]
        hours, _, minutes = body.partition(":")
        return f"{sign}{int(hours):02d}:{int(minutes or 0):02d}"
    return z


def local_text_from_millis(millis: Column, zone: str = DEFAULT_ZONE,
                           pattern: str = DEFAULT_PATTERN) -> Column:
    """Format epoch milliseconds as local time text in ``zone``.

    The instant is built as a zone-less UTC wall time and converted with an
    explicit source zone, so the session time zone never enters the result.
    """
    utc_wall = F.timestamp_add("MILLISECOND", millis, F.expr(_EPOCH_NTZ))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone_id(zone)), utc_wall)
    return F.date_format(local, pattern)


def local_text_from_timestamp(ts: Column, zone: str = DEFAULT_ZONE,
                              pattern: str = DEFAULT_PATTERN) -> Column:
    """Format a TIMESTAMP instant as local time text in ``zone``."""
    micros = F.unix_micros(ts)
    utc_wall = F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone_id(zone)), utc_wall)
    return F.date_format(local, pattern)
