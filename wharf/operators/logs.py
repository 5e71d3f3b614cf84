"""Request-log export files: whole-file JSON entries to typed rows, status lines and rejects.

A file is good when its text, after one optional leading byte-order mark and surrounding white
space, is a single JSON object whose ``httpRequest.status`` is a JSON integer.  ``insertId``
may be absent or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.text import DECIMAL_PATTERN, fence, trim_json_space
from wharf.functions.times import iso_offset_timestamp

_ENTRY_SCHEMA = (
    "array<struct<insertId: string, "
    "httpRequest: struct<status: int, requestMethod: string, requestUrl: string, remoteIp: string, "
    "userAgent: string, responseSize: string, latency: string>, timestamp: string>>"
)
_LOOSE_SCHEMA = "array<struct<insertId: string, httpRequest: string>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Follows the entry in the array it is parsed in; only a single object keeps it in second place.
_END_MARK = "\u2404end of file"


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit(f',{{"insertId":"{_END_MARK}"}}]'))


def _is_single(entries: Column) -> Column:
    return (F.size(entries) == 2) & F.coalesce(F.get(entries, 1)["insertId"] == _END_MARK, F.lit(False))


def _reason(body: Column, entry_arr: Column) -> Column:
    """Why a file yields no status line; null for good files.

    The strict parse types ``status`` as an integer, so a text, fractional or boolean status
    comes back null or fails the whole parse; a second, loose parse, evaluated only for
    rejected files, names the failure.
    """
    loose = F.from_json(_wrapped(body), _LOOSE_SCHEMA, _STRICT)
    http_raw = F.when(_is_single(loose), F.get(loose, 0)["httpRequest"])
    status_raw = F.from_json(http_raw, "status string", _STRICT)["status"]
    entry = F.get(entry_arr, 0)
    failed_parse = (
        F.when(loose.isNull(), F.lit("not JSON or cut short"))
         .when(~_is_single(loose) | ~body.endswith("}"), F.lit("not a single JSON object"))
         .when(http_raw.isNull(), F.lit("no httpRequest"))
         .when(~http_raw.startswith("{"), F.lit("httpRequest not an object"))
         .when(status_raw.isNull(), F.lit("no status"))
         .otherwise(F.lit("status not an integer"))
    )
    return (
        F.when(body == "", F.lit("empty"))
         .when(~body.startswith("{"),
               F.when(F.from_json(_wrapped(body), "array<string>", _STRICT).isNull(), F.lit("not JSON or cut short"))
                .otherwise(F.lit("not an object")))
         .when(entry_arr.isNull(), failed_parse)
         .when(~_is_single(entry_arr) | ~body.endswith("}") | entry.isNull(), F.lit("not a single JSON object"))
         .when(entry["httpRequest"].isNull(), failed_parse)
         .when(entry["httpRequest"]["status"].isNull(), failed_parse)
    )


def classify_log_files(files: DataFrame) -> DataFrame:
    """Add ``reason`` (null for good files) and the parsed ``_entry`` struct to each file row."""
    body = trim_json_space(F.regexp_replace(F.col("content"), "^\\x{FEFF}", ""))
    staged = fence(files, _body=body)
    staged = fence(staged, _arr=F.from_json(_wrapped(F.col("_body")), _ENTRY_SCHEMA, _STRICT))
    return (fence(staged, reason=_reason(F.col("_body"), F.col("_arr")), _entry=F.get(F.col("_arr"), 0))
            .drop("_body", "_arr"))


def log_rejects(files: DataFrame) -> DataFrame:
    """Files that yield no status line: ``path``, ``size_bytes`` and ``reason``."""
    return (classify_log_files(files).where(F.col("reason").isNotNull())
            .select("path", "size_bytes", "reason"))


def _numeric_text(c: Column) -> Column:
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_log_entries(files: DataFrame) -> DataFrame:
    """Typed request entries, one per good file.

    ``response_size`` is the ``responseSize`` text as a long when it is all digits,
    ``latency_seconds`` the ``latency`` text without its trailing ``s`` when numeric, and
    ``event_time`` the entry ``timestamp`` as a UTC instant.
    """
    e = F.col("_entry")
    h = e["httpRequest"]
    latency = h["latency"]
    return (classify_log_files(files).where(F.col("reason").isNull()).select(
        "path",
        e["insertId"].alias("insert_id"),
        h["status"].alias("http_status"),
        h["requestMethod"].alias("method"),
        h["requestUrl"].alias("url"),
        h["remoteIp"].alias("remote_ip"),
        h["userAgent"].alias("user_agent"),
        F.when(h["responseSize"].rlike(r"^[0-9]+\z"), h["responseSize"].try_cast("bigint")).alias("response_size"),
        F.when(latency.endswith("s"), _numeric_text(F.regexp_replace(latency, r"s\z", ""))).alias("latency_seconds"),
        iso_offset_timestamp(e["timestamp"]).alias("event_time"),
    ))


def status_line(insert_id: Column, status: Column) -> Column:
    """``insertId:  status`` with two spaces; a missing id prints as ``null``."""
    return F.format_string("%s:  %d", insert_id, status)


def log_lines(files: DataFrame) -> DataFrame:
    """One status line per good file: ``path``, ``insert_id``, ``http_status``, ``line``."""
    e = F.col("_entry")
    good = classify_log_files(files).where(F.col("reason").isNull())
    return good.select(
        "path",
        e["insertId"].alias("insert_id"),
        e["httpRequest"]["status"].alias("http_status"),
        status_line(e["insertId"], e["httpRequest"]["status"]).alias("line"),
    )


def first_file_per_insert_id(entries: DataFrame) -> DataFrame:
    """Keep one entry per non-null ``insert_id`` (smallest ``path``) and every null-id entry.

    Retried and copied exports repeat an id.  One keyed ``min_by`` on ``path`` does both cases
    in a single pass: entries with an id group by the id, entries without
    one group by their own path.  It aggregates map-side, so an id copied many times never
    gathers in one task.
    """
    rest = [c for c in entries.columns if c not in ("insert_id", "path")]
    own_key = F.when(F.col("insert_id").isNull(), F.col("path"))
    first = (entries.groupBy("insert_id", own_key.alias("_own"))
             .agg(F.min_by(F.struct("path", *rest), F.col("path")).alias("_first")))
    return first.select("_first.path", "insert_id", *[F.col(f"_first.{c}").alias(c) for c in rest])


def url_host(url: Column) -> Column:
    """Host of a URL: text between ``://`` and the next ``/``, ``?``, ``#`` or ``:``, lower-cased."""
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#:]*)", 1)))


def url_path(url: Column) -> Column:
    """URL up to, not including, the first ``?`` or ``#``."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def status_class(status: Column) -> Column:
    """First digit of the status followed by ``xx``, e.g. ``4xx``."""
    return F.concat(F.substring(status.cast("string"), 1, 1), F.lit("xx"))
