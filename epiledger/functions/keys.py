"""Message keys and topic routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_key_bytes(key: Column) -> Column:
    """A 4-byte big-endian two's-complement encoding of an integer key.

    ``hex`` of a negative long gives 16 hex digits, so the last 8 digits are
    exactly the 32-bit two's-complement form.
    """
    return F.unhex(F.substring(F.lpad(F.hex(key.cast("bigint")), 16, "0"), 9, 8))


def int_from_key_bytes(key: Column) -> Column:
    """Decode a 4-byte big-endian signed key back to an integer."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    return F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)


def route_partition(key: Column, partitions: int) -> Column:
    """Topic partition of a key: its non-negative remainder by ``partitions``.

    This decides where a message is published; it is never used to shape a
    Spark shuffle.
    """
    return F.pmod(key, F.lit(partitions)).cast("int")
