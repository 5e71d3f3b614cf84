"""Newest-first row keys of the wide-column cell table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wharf.functions.times import LONG_MAX, millis_timestamp, seconds_timestamp


def reverse_time_key(entity: Column, epoch: Column) -> Column:
    """``entity#(2^63-1 - epoch)``: a later time gives a smaller key, so rows sort newest first.

    Rides use epoch seconds and telemetry epoch milliseconds.  A null entity or time, or a
    time that would overflow, gives a null key.
    """
    reversed_time = F.try_subtract(F.lit(LONG_MAX), epoch)
    return F.concat(entity, F.lit("#"), reversed_time.cast("string"))


def key_entity(row_key: Column) -> Column:
    """Text before the last ``#`` of a row key; null when there is none."""
    return F.when(row_key.contains("#"), F.regexp_extract(row_key, r"^(.*)#", 1))


def key_epoch(row_key: Column) -> Column:
    """The epoch value encoded after the last ``#``: 2^63-1 minus the stored number."""
    suffix = F.regexp_extract(row_key, r"#([0-9]+)\z", 1)
    return F.try_subtract(F.lit(LONG_MAX), F.when(suffix != "", suffix.try_cast("bigint")))


def key_time(row_key: Column, unit: str) -> Column:
    """Instant encoded in a row key, reading the epoch in ``"seconds"`` or ``"millis"``."""
    epoch = key_epoch(row_key)
    return seconds_timestamp(epoch) if unit == "seconds" else millis_timestamp(epoch)
