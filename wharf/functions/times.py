"""Time expressions: ISO-8601 parsing, epoch conversions and bucket starts.

All expressions assume the session time zone is UTC (see ``wharf.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a required offset; seconds and a fraction of up to 9 digits optional.
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"
# RFC 3339 date-time: seconds required, fraction optional, offset required.
RFC3339_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# Epoch milliseconds of 10000-01-01T00:00:00Z; larger values are not turned into instants.
MAX_RENDERED_MILLIS = 253402300800000
# Epoch milliseconds of 2000-01-01T00:00:00Z, and of the 400 years after which dates recur.
FIRST_MILLIS_OF_2000 = 946684800000
CYCLE_MILLIS = 146097 * 86400000
LONG_MAX = 9223372036854775807


def iso_offset_timestamp(c: Column) -> Column:
    """Parse ISO-8601 text with an offset to a UTC instant (microseconds); null if it fails.

    Text without an offset, with a space instead of ``T``, or naming an impossible date gives
    null.  Fractions beyond microseconds are cut.
    """
    return F.try_to_timestamp(c, F.lit(ISO_OFFSET_PATTERN))


def rfc3339_timestamp(c: Column) -> Column:
    """Parse RFC 3339 text (seconds required) to a UTC instant; null if it fails."""
    return F.try_to_timestamp(c, F.lit(RFC3339_PATTERN))


def millis_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to an instant; null outside years 0001-9999 instead of an overflow."""
    return F.when(
        (ms > F.lit(-62135596800000)) & (ms < F.lit(MAX_RENDERED_MILLIS)), F.timestamp_millis(ms)
    )


def seconds_timestamp(s: Column) -> Column:
    """Epoch seconds to an instant; null outside years 0001-9999."""
    return F.when(
        (s > F.lit(-62135596800)) & (s < F.lit(MAX_RENDERED_MILLIS // 1000)), F.timestamp_seconds(s)
    )


def attribute_event_time(attributes: Column, name: str = "ts") -> Column:
    """Event time carried in a message attribute.

    A string of digits is epoch milliseconds; other text must be RFC 3339.  Anything else
    (``soon``, ``-1``, ``1.7e12``, empty) or a missing attribute gives null, and such messages
    have no usable event time.
    """
    raw = F.try_element_at(attributes, F.lit(name))
    digits = raw.rlike(r"^[0-9]+\z")
    as_millis = millis_timestamp(F.when(digits, raw.try_cast("bigint")))
    return F.when(digits, as_millis).otherwise(rfc3339_timestamp(raw))


def epoch_millis_iso(ms: Column) -> Column:
    """Render epoch milliseconds as UTC ``yyyy-MM-ddTHH:mm:ss[.fff]Z``.

    The fraction keeps milliseconds without trailing zeros and is left out when the instant is
    a whole second.  Years past 9999 have a plus sign, as in ISO 8601.  Spark's instants end
    before the largest 64-bit number of milliseconds, so such times are moved back by whole
    400-year cycles of the calendar, rendered, and the years added again.
    """
    cycles = F.when(ms >= MAX_RENDERED_MILLIS, F.floor((ms - F.lit(FIRST_MILLIS_OF_2000)) / F.lit(CYCLE_MILLIS))).otherwise(F.lit(0)).cast("bigint")
    ts = millis_timestamp(ms - cycles * F.lit(CYCLE_MILLIS))
    year = F.year(ts) + cycles * 400
    frac = F.lpad(F.pmod(ms, F.lit(1000)).cast("string"), 3, "0")
    frac = F.regexp_replace(frac, "0+$", "")
    return F.concat(
        F.when(cycles > 0, F.concat(F.lit("+"), year.cast("string"))).otherwise(F.date_format(ts, "yyyy")),
        F.date_format(ts, "-MM-dd'T'HH:mm:ss"),
        F.when(frac == "", F.lit("")).otherwise(F.concat(F.lit("."), frac)),
        F.lit("Z"),
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(ts)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(width)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two instants in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
