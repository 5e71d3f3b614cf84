"""Request-log queries over exported log files (one row per file: path, size, time, content).

"Entries" are good log files parsed to request entries; of files sharing a non-null insert id
only the one with the smallest path counts, and entries without an insert id all count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.operators import logs as logops
from wharf.operators.ordered import sessions
from wharf.session import ensure_utc, read_table


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "log_files")


def parse_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good exported files as typed request entries, one per file."""
    return logops.parse_log_entries(_files(spark, tables_dir))


def entries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """``path``, ``insert_id`` and the named columns of entries, without retried and copied exports."""
    return logops.first_file_per_insert_id(parse_log_entries(spark, tables_dir).select("path", "insert_id", *columns))


def log_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file that yields no status line, with what failed."""
    return logops.log_rejects(_files(spark, tables_dir))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``insertId:  status`` line per good file, copies included."""
    return logops.log_lines(_files(spark, tables_dir))


def log_dedup_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per insert id (smallest path) plus every entry without an id."""
    return entries(spark, tables_dir, "http_status", "event_time").select("path", "insert_id", "http_status", "event_time")


def log_duplicate_insert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert ids found in two or more good files, with how many distinct contents they carry."""
    ensure_utc(spark)
    files = logops.classify_log_files(read_table(spark, tables_dir, "log_files")).where(F.col("reason").isNull())
    files = files.select("path", F.sha2("content", 256).alias("digest"), F.col("_entry.insertId").alias("insert_id")).where(F.col("insert_id").isNotNull())
    g = files.groupBy("insert_id").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("digest").alias("distinct_contents"),
        F.min("path").alias("first_path"))
    return g.where(F.col("files") >= 2)


def log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per HTTP status code."""
    return entries(spark, tables_dir, "http_status").groupBy("http_status").agg(F.count(F.lit(1)).alias("entries"))


def log_status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per UTC hour and status class (``2xx``, ``4xx``...)."""
    e = entries(spark, tables_dir, "event_time", "http_status").where(F.col("event_time").isNotNull())
    return e.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"),
                     logops.status_class(F.col("http_status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("entries"))


def log_error_rate_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested host: requests, server (5xx) and client (4xx) errors, and the server error rate."""
    e = entries(spark, tables_dir, "url", "http_status").withColumn("host", logops.url_host(F.col("url")))
    s = F.col("http_status")
    g = e.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.between(400, 499), 1)).alias("client_errors"))
    return g.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def log_top_urls(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most requested URL paths; ties by path in code point order.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k, so only ``top`` rows per
    partition reach the final step.
    """
    e = entries(spark, tables_dir, "url").where(F.col("url").isNotNull())
    g = e.groupBy(logops.url_path(F.col("url")).alias("url_path")).agg(F.count(F.lit(1)).alias("entries"))
    topk = g.orderBy(F.col("entries").desc(), F.col("url_path").asc()).limit(top)
    w = Window.orderBy(F.col("entries").desc(), F.col("url_path").asc())
    return topk.select(F.row_number().over(w).alias("rank"), "url_path", "entries")


def log_latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: requests with a latency, and approximate 50th, 95th and 99th percentile latency."""
    e = entries(spark, tables_dir, "url", "latency_seconds").where(F.col("latency_seconds").isNotNull())
    e = e.withColumn("host", logops.url_host(F.col("url")))
    g = e.groupBy("host").agg(F.count(F.lit(1)).alias("requests"),
                              F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], 10000).alias("_q"))
    return g.select("host", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def log_distinct_clients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: entries and an estimate of distinct client addresses (HyperLogLog++, 1%)."""
    e = entries(spark, tables_dir, "event_time", "remote_ip").where(F.col("event_time").isNotNull() & F.col("remote_ip").isNotNull())
    return e.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), F.approx_count_distinct("remote_ip", 0.01).alias("clients"))


def log_slow_requests(spark: SparkSession, tables_dir: str, limit_seconds: float = 1.0) -> DataFrame:
    """Requests with a latency above ``limit_seconds``."""
    e = entries(spark, tables_dir, "url", "http_status", "latency_seconds").where(F.col("latency_seconds") > F.lit(float(limit_seconds)))
    return e.select("path", "insert_id", "url", "http_status", "latency_seconds")


def log_client_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    """Sessions of each client address, split by more than ``gap_minutes`` of silence."""
    e = entries(spark, tables_dir, "event_time", "remote_ip", "http_status").where(F.col("event_time").isNotNull() & F.col("remote_ip").isNotNull())
    failed = F.when(F.col("http_status") >= 500, 1).otherwise(0)
    return sessions(e, ["remote_ip"], "event_time", gap_minutes * 60, requests=F.lit(1), errors=failed)


def log_request_rate_anomalies(spark: SparkSession, tables_dir: str, deviations: float = 3.0) -> DataFrame:
    """UTC minutes whose entry count exceeds the mean plus ``deviations`` standard deviations.

    The mean and population deviation cover every minute from the first to the last entry,
    empty minutes counting 0.  They come from the sums of the non-empty minutes and the span,
    so the empty minutes are never materialized; only those three sums reach the driver.
    """
    e = entries(spark, tables_dir, "event_time").where(F.col("event_time").isNotNull())
    per_min = (e.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"))
                .agg(F.count(F.lit(1)).alias("entries")))
    span = per_min.agg(
        ((F.unix_seconds(F.max("minute_start")) - F.unix_seconds(F.min("minute_start"))) / 60 + 1).alias("m"),
        F.sum("entries").alias("s1"), F.sum(F.col("entries") * F.col("entries")).alias("s2")).first()
    if span["m"] is None:
        return per_min.select("minute_start", "entries", F.lit(None).cast("double").alias("mean"),
                              F.lit(None).cast("double").alias("std")).limit(0)
    mean = span["s1"] / span["m"]
    std = max(span["s2"] / span["m"] - mean * mean, 0.0) ** 0.5
    return (per_min.where(F.col("entries") > F.lit(mean + deviations * std))
                   .select("minute_start", "entries", F.lit(mean).alias("mean"), F.lit(std).alias("std")))


def glob_to_regex(pattern: str) -> str:
    """Translate a path glob to an anchored regular expression.

    ``*`` matches any run of characters except ``/``, ``?`` one such character, and ``[..]``
    one character of a set or range (``[!..]`` negates); everything else is literal.
    """
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = pattern.find("]", i + 2)
            if j == -1:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + r"\z"


DEFAULT_EXPORT_GLOB = "exports/requests/2026/05/0[45]/*/*.json"


def scan_file_glob(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_EXPORT_GLOB) -> DataFrame:
    """Export files whose path matches ``pattern``, with their sizes; no match is an error."""
    files = _files(spark, tables_dir).select("path", "size_bytes")
    matched = files.where(F.col("path").rlike(glob_to_regex(pattern)))
    if matched.isEmpty():
        raise FileNotFoundError(f"no export file matches {pattern!r}")
    return matched


# Shared DuckDB fragment: export files with their JSON body and whether they give a status line.
_LOG_BODIES_SQL = """
  SELECT path, size_bytes, content, body,
         CASE WHEN json_valid(body)
              THEN json_type(body) = 'OBJECT'
                   AND coalesce(json_type(body, '$.httpRequest') = 'OBJECT', false)
                   AND coalesce(json_type(body, '$.httpRequest.status') IN ('BIGINT', 'UBIGINT'), false)
              ELSE false END AS good
  FROM (
    SELECT *, regexp_replace(regexp_replace(content, '^\\x{FEFF}', ''), '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g') AS body
    FROM log_files
  )
"""

# Reference SQL (DuckDB) for entries per HTTP status, one entry per insert id (smallest path).
STATUS_COUNTS_SQL = f"""
WITH good AS (
  SELECT path, body ->> '$.insertId' AS insert_id, CAST(body ->> '$.httpRequest.status' AS INTEGER) AS http_status
  FROM ({_LOG_BODIES_SQL}) WHERE good
), kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY path) AS rn
                 FROM good WHERE insert_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT *, 1 AS rn FROM good WHERE insert_id IS NULL
)
SELECT http_status, count(*) AS entries FROM kept GROUP BY http_status
"""

# Reference SQL (DuckDB) for export files that yield no status line.
REJECTED_FILES_SQL = f"""
SELECT path, size_bytes, 'no status line' AS reason FROM ({_LOG_BODIES_SQL}) WHERE NOT good
"""
