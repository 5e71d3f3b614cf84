"""Ride messages: JSON ride points to typed rows, rejects and cell writes.

A ride message is valid when its payload is one JSON object (single quotes allowed, unknown or
wrong-case keys ignored) holding ``ride_id`` text and an ISO-8601 ``timestamp`` with an offset,
not before 1970.  Numbers may arrive as numeric text, and integer fields must be whole
(``3.0`` is 3).  The payload is parsed once, every field as text, and typed afterwards, so one
``from_json`` serves validation, typing and the reject reasons.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.keys import reverse_time_key
from wharf.functions.text import fence, finite_decimal_or_null, java_text, trim_json_space
from wharf.functions.times import attribute_event_time, iso_offset_timestamp

# Payload fields of a ride point, in message order.
RIDE_FIELDS = ["ride_id", "point_idx", "latitude", "longitude", "timestamp",
               "meter_reading", "meter_increment", "ride_status", "passenger_count"]
DOUBLE_FIELDS = ["latitude", "longitude", "meter_reading", "meter_increment"]
INT_FIELDS = ["point_idx", "passenger_count"]

# Cell layout of a ride point: (family, qualifier, source column, rendered as number).
RIDE_CELL_LAYOUT = [
    ("geo", "lat", "latitude", True),
    ("geo", "lon", "longitude", True),
    ("meta", "ts", "timestamp_text", False),
    ("meta", "status", "ride_status", False),
    ("fare", "meter", "meter_reading", True),
    ("fare", "meterinc", "meter_increment", True),
    ("fare", "psngrs", "passenger_count", True),
]

_PAYLOAD_SCHEMA = "array<struct<" + ", ".join(f"`{f}`: string" for f in RIDE_FIELDS) + ">>"
_INT_MAX = 2147483647


# Follows the payload in the array it is parsed in; only a single object keeps it in second place.
_END_MARK = "\u2404end of payload"
# A ride_id that may not be text; objects inside the payload can have the key as well.
_UNQUOTED_RIDE_ID = r"""["']ride_id["']\s*:\s*[^"'\s]"""


def _payload(value: Column) -> Column:
    """Parse the payload as the first element of a JSON array, so that text after it shows."""
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"ride_id":"{_END_MARK}"}}]')), _PAYLOAD_SCHEMA,
                       {"allowNonNumericNumbers": "false"})


def _ride_id_is_text(value: Column) -> Column:
    """Whether ``ride_id`` is a JSON string; only payloads where it looks otherwise are parsed again."""
    kind = F.schema_of_variant(F.from_json(value, "struct<ride_id: variant>", {"allowNonNumericNumbers": "false"})["ride_id"])
    return ~value.rlike(_UNQUOTED_RIDE_ID) | F.coalesce(kind == "STRING", F.lit(False))


def _whole_int(d: Column) -> Column:
    """A number as an integer, null unless it is whole and within 32 bits."""
    return F.when((d == F.floor(d)) & (F.abs(d) <= _INT_MAX), d.cast("int"))


def parse_ride_payloads(messages: DataFrame) -> DataFrame:
    """Add typed ride columns and ``reason`` (null when the ride is valid) to messages.

    Keeps every input column.  Added columns: ``ride_id``, ``point_idx``, ``latitude``,
    ``longitude``, ``timestamp_text``, ``point_time`` (UTC, microseconds), ``epoch_seconds``,
    ``meter_reading``, ``meter_increment``, ``ride_status``, ``passenger_count``, ``attr_time``
    (event time from the ``ts`` attribute) and ``reason``.
    """
    staged = fence(messages, _body=trim_json_space(F.col("value")), _arr=_payload(F.col("value")))
    staged = staged.withColumn("_p", F.when((F.size("_arr") == 2) & (F.get(F.col("_arr"), 1)["ride_id"] == _END_MARK), F.get(F.col("_arr"), 0)))
    p = F.col("_p")
    # Typed once behind a fence; the reasons look at the results.
    typed = fence(staged, ride_id=p["ride_id"], timestamp_text=p["timestamp"], ride_status=p["ride_status"],
                  point_time=iso_offset_timestamp(p["timestamp"]), **{f: finite_decimal_or_null(p[f]) for f in DOUBLE_FIELDS + INT_FIELDS},
                  attr_time=attribute_event_time(F.col("attributes")))
    typed = typed.withColumns({f: _whole_int(F.col(f)) for f in INT_FIELDS})
    checks: list[tuple[Column, str]] = [
        (F.col("_body") == "", "empty payload"),
        (~F.col("_body").startswith("{"), "not a JSON object"),
        (F.col("_arr").isNull(), "malformed or truncated JSON"),
        (~F.col("_body").endswith("}") | p.isNull(), "not a single JSON object"),
        (F.col("ride_id").isNull(), "missing ride_id"),
        (~_ride_id_is_text(F.col("value")), "ride_id not text"),
        (F.col("timestamp_text").isNull(), "missing timestamp"),
        (F.col("point_time").isNull(), "timestamp not ISO-8601 with offset"),
        (F.col("point_time") < F.lit("1970-01-01 00:00:00").cast("timestamp"), "timestamp before 1970"),
        *((p[f].isNotNull() & F.col(f).isNull(), f"{f} not a number") for f in DOUBLE_FIELDS),
        *((p[f].isNotNull() & F.col(f).isNull(), f"{f} not a whole number") for f in INT_FIELDS),
    ]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    keep = [c for c in typed.columns if c not in ("_body", "_arr", "_p")]
    return typed.select(*keep, reason.alias("reason"), F.unix_seconds("point_time").alias("epoch_seconds"))


PARSED_RIDE_COLUMNS = ["seq", "message_id", "publish_time", "attr_time", "ride_id", "point_idx",
                       "latitude", "longitude", "timestamp_text", "point_time", "epoch_seconds",
                       "meter_reading", "meter_increment", "ride_status", "passenger_count"]


def parse_rides(messages: DataFrame) -> DataFrame:
    """Valid ride deliveries as typed ride points, one row per delivery (redeliveries kept)."""
    return parse_ride_payloads(messages).where(F.col("reason").isNull()).select(*PARSED_RIDE_COLUMNS)


def ride_rejects(messages: DataFrame, require_event_time: bool = True) -> DataFrame:
    """Deliveries the ride ingest cannot turn into cells: ``seq``, ``raw`` and ``reason``.

    With ``require_event_time`` a valid ride without a usable ``ts`` attribute is rejected too,
    as the streaming ingest windows on that time.
    """
    parsed = parse_ride_payloads(messages)
    reason = F.col("reason")
    if require_event_time:
        reason = F.coalesce(reason, F.when(F.col("attr_time").isNull(), F.lit("no usable ts attribute")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("seq", F.col("value").alias("raw"), "reason"))


def accepted_rides(messages: DataFrame, require_event_time: bool = True) -> DataFrame:
    """Parsed valid rides, optionally also requiring a usable event-time attribute."""
    parsed = parse_ride_payloads(messages).where(F.col("reason").isNull())
    if require_event_time:
        parsed = parsed.where(F.col("attr_time").isNotNull())
    return parsed


def ride_cells(rides: DataFrame) -> DataFrame:
    """Unpivot ride points to cell writes under ``ride_id#(2^63-1 - epoch seconds)``.

    Takes parsed rides (with ``seq`` and ``publish_time``) and returns ``seq``, ``row_key``,
    ``family``, ``qualifier``, ``value``, ``publish_time``.  A null field writes no cell, an
    empty string does.  Numbers are rendered as the JVM prints them.
    """
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                 (java_text(F.col(src)) if numeric else F.col(src)).alias("value"))
        for fam, qual, src, numeric in RIDE_CELL_LAYOUT
    ])
    return (rides.select("seq", "publish_time",
                         reverse_time_key(F.col("ride_id"), F.col("epoch_seconds")).alias("row_key"),
                         F.inline(cells))
                 .where(F.col("value").isNotNull() & F.col("row_key").isNotNull())
                 .select("seq", "row_key", "family", "qualifier", "value", "publish_time"))


def ride_points(messages: DataFrame, columns: Sequence[str] = PARSED_RIDE_COLUMNS) -> DataFrame:
    """``message_id`` and ``columns`` of valid ride points, one per message: the smallest ``seq``.

    Implemented as a keyed ``min_by`` on ``seq``, which aggregates partially on the map side,
    so a message delivered many times never gathers in one task.  Only ``columns`` are shuffled.
    """
    rides = parse_rides(messages)
    rest = [c for c in columns if c != "message_id"]
    first = rides.groupBy("message_id").agg(F.min_by(F.struct(*rest), F.col("seq")).alias("_first"))
    return first.select("message_id", *[F.col(f"_first.{c}").alias(c) for c in rest])


def ride_id_of_payload(value: Column) -> Column:
    """``ride_id`` of a payload that is a JSON object with ``ride_id`` text, else null.

    A lighter test than full validity, used for counting rides per window.
    """
    body = trim_json_space(value)
    arr = _payload(value)
    ok = body.startswith("{") & body.endswith("}") & (F.size(arr) == 2) & (F.get(arr, 1)["ride_id"] == _END_MARK)
    return F.when(ok, F.get(arr, 0)["ride_id"])
