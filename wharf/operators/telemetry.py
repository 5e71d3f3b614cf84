"""Telemetry messages: comma-separated readings to typed rows, cells, means and rejects.

A line is ``device_id,epoch_ms,temp,lat,lon`` with no header and no quoting.  It is split on
every comma with trailing empty fields dropped.  The two consumers validate differently:

- cells need five fields and an integer time from 0 up, and never parse the temperature;
- means need three fields and a finite decimal temperature, and never parse the time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.keys import reverse_time_key
from wharf.functions.text import fence, field, finite_decimal_or_null, integer_or_null, split_fields
from wharf.functions.times import epoch_millis_iso, millis_timestamp

# Cell layout of a reading: every cell is in family cf1.
TELEMETRY_FAMILY = "cf1"
TELEMETRY_CELL_LAYOUT = [("ts", "cf1_ts"), ("temp", "temp_text"), ("lat", "lat_text"), ("lon", "lon_text")]


def split_readings(messages: DataFrame) -> DataFrame:
    """Add the positional fields of each line, keeping every input column.

    Added: ``n_fields``, ``device_id`` (field 1 unchanged), ``epoch_ms`` (field 2 when it is an
    integer), ``reading_time``, ``temp_text``, ``temp`` (field 3 trimmed when a finite decimal),
    ``lat_text`` and ``lon_text`` (fields 4 and 5 unchanged).
    """
    f = F.col("_f")
    staged = fence(messages, _f=split_fields(F.col("value")))
    epoch_ms = integer_or_null(field(f, 2))
    typed = staged.select(
        *messages.columns,
        F.size(f).alias("n_fields"),
        field(f, 1).alias("device_id"),
        epoch_ms.alias("epoch_ms"),
        millis_timestamp(epoch_ms).alias("reading_time"),
        field(f, 3).alias("temp_text"),
        finite_decimal_or_null(field(f, 3)).alias("temp"),
        field(f, 4).alias("lat_text"),
        field(f, 5).alias("lon_text"),
    )
    return typed


PARSED_TELEMETRY_COLUMNS = ["seq", "publish_time", "device_id", "epoch_ms", "reading_time",
                            "temp_text", "temp", "lat_text", "lon_text", "n_fields"]


def parse_telemetry(messages: DataFrame) -> DataFrame:
    """One typed row per delivery whose line has at least one field, redeliveries kept."""
    return split_readings(messages).where(F.col("n_fields") >= 1).select(*PARSED_TELEMETRY_COLUMNS)


def _cells_reason():
    return (F.when(F.col("n_fields") < 5, F.lit("fewer than 5 fields"))
             .when(F.col("epoch_ms").isNull(), F.lit("time not an integer"))
             .when(F.col("epoch_ms") < 0, F.lit("time before 1970")))


def _mean_reason():
    return (F.when(F.col("n_fields") < 3, F.lit("fewer than 3 fields"))
             .when(F.col("temp").isNull(), F.lit("temperature not a finite number")))


def telemetry_cells(messages: DataFrame) -> DataFrame:
    """Four cell writes per storable line under ``device_id#(2^63-1 - epoch_ms)``.

    Returns ``seq``, ``row_key``, ``family``, ``qualifier``, ``value``, ``publish_time``;
    redeliveries are kept.  ``cf1:ts`` is the time as UTC ISO text, the other cells are the
    fields unchanged, empty text included.
    """
    r = split_readings(messages).where(_cells_reason().isNull())
    cells = F.array(*[
        F.struct(F.lit(TELEMETRY_FAMILY).alias("family"), F.lit(q).alias("qualifier"), F.col(src).alias("value"))
        for q, src in TELEMETRY_CELL_LAYOUT
    ])
    return (r.withColumn("cf1_ts", epoch_millis_iso(F.col("epoch_ms")))
             .select("seq", "publish_time",
                     reverse_time_key(F.col("device_id"), F.col("epoch_ms")).alias("row_key"),
                     F.inline(cells))
             .select("seq", "row_key", "family", "qualifier", "value", "publish_time"))


def cell_rejects(messages: DataFrame) -> DataFrame:
    """``seq`` and ``reason`` of each delivery that gives no cells."""
    return split_readings(messages).select("seq", _cells_reason().alias("reason")).where(F.col("reason").isNotNull())


def counted_readings(messages: DataFrame) -> DataFrame:
    """Lines that count toward a device mean: ``device_id``, ``temp`` and every input column."""
    return split_readings(messages).where(_mean_reason().isNull())


def telemetry_rejects(messages: DataFrame) -> DataFrame:
    """Per branch (``cells`` or ``mean``) the deliveries that fail it, with a reason."""
    r = split_readings(messages)
    branches = F.array(
        F.struct(F.lit("cells").alias("branch"), _cells_reason().alias("reason")),
        F.struct(F.lit("mean").alias("branch"), _mean_reason().alias("reason")),
    )
    return (r.select("seq", F.col("value").alias("raw"), F.inline(branches))
             .where(F.col("reason").isNotNull())
             .select("seq", "branch", "raw", "reason"))


def device_means(counted: DataFrame, *group_cols) -> DataFrame:
    """Mean temperature and reading count per device (and any extra grouping columns).

    ``avg`` aggregates partially on the map side, so a busy device never gathers in one task.
    """
    return (counted.groupBy(*group_cols, "device_id")
                   .agg(F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("readings")))


def readings(messages: DataFrame, columns: Sequence[str] = PARSED_TELEMETRY_COLUMNS) -> DataFrame:
    """``message_id`` and ``columns`` of readings with time and temperature, one per message (smallest ``seq``)."""
    r = (split_readings(messages)
         .where(F.col("epoch_ms").isNotNull() & F.col("temp").isNotNull()))
    first = r.groupBy("message_id").agg(F.min_by(F.struct(*columns), F.col("seq")).alias("_first"))
    return first.select("message_id", "_first.*")
