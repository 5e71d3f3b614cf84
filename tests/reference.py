"""Plain-Python reference implementations used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

ISO_OFFSET = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|z|[+-]\d{2}:\d{2})")
RFC3339 = re.compile(r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|z|[+-]\d{2}:\d{2})")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def requote(text: str) -> str:
    """Rewrite single-quoted JSON strings as double-quoted ones."""
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c in "\"'":
            j, buf = i + 1, []
            while j < len(text) and text[j] != c:
                if text[j] == "\\" and j + 1 < len(text):
                    buf.append(text[j:j + 2])
                    j += 2
                    continue
                buf.append(text[j])
                j += 1
            body = "".join(buf)
            if c == "'":
                body = body.replace("\\'", "'").replace('"', '\\"')
            out.append('"' + body + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return "".join(out)


def lenient_object(value: str):
    """Parse a payload that is one JSON object, single quotes allowed; None if it is not."""
    body = value.strip(" \t\n\r")
    if not body.startswith("{"):
        return None
    for candidate in (body, requote(body)):
        try:
            obj = json.loads(candidate)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def parse_instant(text, pattern=ISO_OFFSET):
    """UTC instant (microseconds cut) of ISO-8601 text with an offset, or None."""
    if not isinstance(text, str):
        return None
    m = pattern.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None
    micros = int((frac or "").ljust(9, "0")[:6] or 0)
    if off in ("Z", "z"):
        delta = dt.timedelta(0)
    else:
        sign = 1 if off[0] == "+" else -1
        delta = sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    if int(off[1:3] if off not in ("Z", "z") else 0) > 18:
        return None
    return (base - delta).replace(tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def attr_time(attributes):
    raw = (attributes or {}).get("ts")
    if raw is None:
        return None
    if re.fullmatch(r"[0-9]+", raw):
        ms = int(raw)
        if not (-62135596800000 < ms < 253402300800000):
            return None
        return EPOCH + dt.timedelta(milliseconds=ms)
    return parse_instant(raw, RFC3339)


def _number(v):
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        return float(v), True
    if isinstance(v, str):
        try:
            return float(v.strip()), True
        except ValueError:
            return None, False
    return None, False


def ride(value: str):
    """Typed ride dict for a valid payload, else None."""
    obj = lenient_object(value)
    if obj is None:
        return None
    rid, ts = obj.get("ride_id"), obj.get("timestamp")
    if rid is None or not isinstance(rid, str) or ts is None:
        return None
    t = parse_instant(ts)
    if t is None or t < EPOCH:
        return None
    out = {"ride_id": rid, "timestamp_text": ts, "point_time": t,
           "epoch_seconds": math.floor((t - EPOCH).total_seconds()), "ride_status": obj.get("ride_status")}
    for f in ("latitude", "longitude", "meter_reading", "meter_increment"):
        v, ok = _number(obj.get(f))
        if not ok:
            return None
        out[f] = v
    for f in ("point_idx", "passenger_count"):
        v, ok = _number(obj.get(f))
        if not ok or (v is not None and (v != math.floor(v) or abs(v) > 2147483647)):
            return None
        out[f] = None if v is None else int(v)
    return out


def java_double(x: float) -> str:
    """JVM text of a double: shortest digits, ``.0`` when whole, exponent form outside [1e-3, 1e7)."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    lead, exp = f"{x:e}".split("e") if "e" not in repr(x) else repr(x).split("e")
    if "." not in lead:
        lead += ".0"
    return f"{lead}E{int(exp)}"


RIDE_LAYOUT = [("geo", "lat", "latitude"), ("geo", "lon", "longitude"), ("meta", "ts", "timestamp_text"),
               ("meta", "status", "ride_status"), ("fare", "meter", "meter_reading"),
               ("fare", "meterinc", "meter_increment"), ("fare", "psngrs", "passenger_count")]


def ride_cells(r: dict):
    key = f"{r['ride_id']}#{9223372036854775807 - r['epoch_seconds']}"
    cells = []
    for fam, qual, src in RIDE_LAYOUT:
        v = r[src]
        if v is None:
            continue
        if isinstance(v, float):
            v = java_double(v)
        elif isinstance(v, int):
            v = str(v)
        cells.append((key, fam, qual, v))
    return cells


DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def telemetry_fields(value: str):
    stripped = value.rstrip(",")
    return [] if stripped == "" else stripped.split(",")


def telemetry_temp(field):
    if field is None:
        return None
    t = field.strip(" \t\n\r\f\v")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def telemetry_epoch(field):
    if field is None or not re.fullmatch(r"[+-]?[0-9]+", field):
        return None
    v = int(field)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def log_line(content: str):
    """(insert_id, status) of a good export file, else None."""
    body = content[1:] if content.startswith("﻿") else content
    body = body.strip(" \t\n\r")
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    h = obj.get("httpRequest")
    if not isinstance(h, dict):
        return None
    s = h.get("status")
    if not isinstance(s, int) or isinstance(s, bool):
        return None
    return obj.get("insertId"), s
