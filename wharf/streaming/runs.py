"""Replay a folder of tables through the streaming jobs and read their results back.

Each function takes ``(spark, tables_dir)``, streams the named table from that folder
with an ``availableNow`` trigger into fresh folders under the session's checkpoint root,
waits for the backlog to drain, and returns the job's output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators import cells as cellops
from wharf.session import ensure_utc, read_table, work_dir
from wharf.sinks.cell_table import CellTable
from wharf.sources.streams import message_stream, published_from
from wharf.streaming import alerts, jobs, tables


def _replay(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Stream one table of the folder; spread each micro-batch over every core.

    A table stored as one large row group arrives as a single partition, so the stream is
    redistributed round-robin before any parsing.
    """
    ensure_utc(spark)
    # A pattern matches a table stored as one file as well as a folder of part files.
    stream = message_stream(spark, f"{tables_dir.rstrip('/')}/{table}[.]parquet")
    return stream.repartition(_parallelism(spark))


def _wait(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def job_stream_archive_query(spark: SparkSession, tables_dir: str, window_seconds: int = 5, shards: int = 1,
                             allowed_delay: str = "0 seconds") -> DataFrame:
    """Archive the ride stream per closed 5-second event-time window; return the archived rows."""
    base = work_dir(spark, "stream-archive")
    msgs = jobs.with_event_time(_replay(spark, tables_dir, "ride_messages"))
    _wait(jobs.archive_windows(msgs, f"{base}/out", f"{base}/ck/archive", "event_time", window_seconds, shards,
                               allowed_delay, available_now=True),
          jobs.reject_missing_event_time(msgs, f"{base}/rejects", f"{base}/ck/rejects", available_now=True))
    return spark.read.parquet(f"{base}/out/rows").select("window_start", "shard", "value")


def stream_telemetry_archive_query(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                                   allowed_delay: str = "0 seconds") -> DataFrame:
    """Archive raw telemetry lines per closed 1-minute publish-time window; return the rows."""
    base = work_dir(spark, "telemetry-archive")
    msgs = _replay(spark, tables_dir, "telemetry_messages")
    _wait(jobs.archive_windows(msgs, f"{base}/out", f"{base}/ck", "publish_time", window_seconds, 1,
                               allowed_delay, available_now=True))
    return spark.read.parquet(f"{base}/out/rows").select("window_start", "value")


def job_ride_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream rides into the cell table; return its final state after all upserts."""
    base = work_dir(spark, "ride-ingest")
    msgs = _replay(spark, tables_dir, "ride_messages")
    _wait(jobs.ingest_ride_cells(msgs, f"{base}/out", f"{base}/ck", available_now=True))
    return jobs.read_ride_cells(spark, f"{base}/out")


def job_telemetry_stream_query(spark: SparkSession, tables_dir: str, start_at: str | None = None,
                               allowed_delay: str = "0 seconds") -> DataFrame:
    """Run both telemetry branches; return the closed 30-second device means."""
    base = work_dir(spark, "telemetry-stream")
    msgs = published_from(_replay(spark, tables_dir, "telemetry_messages"), start_at)
    _wait(*jobs.telemetry_fan_out(msgs, f"{base}/out", f"{base}/ck", 30, allowed_delay, available_now=True))
    return spark.read.parquet(f"{base}/out/means")


def stream_ride_window_counts_query(spark: SparkSession, tables_dir: str, window_seconds: int = 5,
                                    allowed_delay: str = "0 seconds") -> DataFrame:
    """Deliveries per closed event-time window, each emitted once."""
    base = work_dir(spark, "window-counts")
    msgs = jobs.with_event_time(_replay(spark, tables_dir, "ride_messages"))
    _wait(jobs.window_counts(msgs, f"{base}/out", f"{base}/ck", window_seconds, allowed_delay, available_now=True))
    return spark.read.parquet(f"{base}/out")


def stream_ride_dedup_query(spark: SparkSession, tables_dir: str, retention_seconds: int = 3600) -> DataFrame:
    """Ride deliveries with redeliveries dropped: the first delivery of each message."""
    base = work_dir(spark, "ride-dedup")
    _wait(jobs.dedup_messages(_replay(spark, tables_dir, "ride_messages"), f"{base}/out", f"{base}/ck", retention_seconds,
                              available_now=True))
    return spark.read.parquet(f"{base}/out/rows").select("seq", "message_id", "publish_time", "value")


def _ride_state(spark: SparkSession, tables_dir: str) -> str:
    base = work_dir(spark, "ride-state")
    _wait(jobs.latest_ride_state(_replay(spark, tables_dir, "ride_messages"), f"{base}/out", f"{base}/ck",
                                 available_now=True))
    return f"{base}/out"


def stream_ride_latest_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's newest known point and message count after the whole stream."""
    out = _ride_state(spark, tables_dir)
    return jobs.resolve_ride_state(spark, out).select(
        "ride_id", "point_time", "ride_status", "latitude", "longitude", "meter_reading", "points")


def stream_ride_status_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per latest status after the whole stream."""
    out = _ride_state(spark, tables_dir)
    counts = spark.read.parquet(f"{out}/status_counts")
    last = counts.agg(F.max("batch_id")).first()[0]
    return counts.where(F.col("batch_id") == last).select("ride_status", "rides")


def stream_ride_sessions_query(spark: SparkSession, tables_dir: str, allowed_delay: str = "2 days") -> DataFrame:
    """Closed event-time sessions of each ride."""
    base = work_dir(spark, "ride-sessions")
    _wait(jobs.ride_sessions(_replay(spark, tables_dir, "ride_messages"), f"{base}/out", f"{base}/ck",
                             allowed_delay=allowed_delay, available_now=True))
    return spark.read.parquet(f"{base}/out")


def stream_telemetry_alerts_query(spark: SparkSession, tables_dir: str, threshold: float = 35.0) -> DataFrame:
    """Alerts raised when a device's temperature rises above ``threshold``."""
    base = work_dir(spark, "telemetry-alerts")
    _wait(jobs.temperature_alerts(_replay(spark, tables_dir, "telemetry_messages"), f"{base}/out", f"{base}/ck",
                                  threshold, available_now=True))
    return spark.read.parquet(f"{base}/out/alerts").drop("batch_id")


DEFAULT_TAIL_START = "2026-05-07 00:00:00"


def stream_topic_tail_query(spark: SparkSession, tables_dir: str, start_at: str = DEFAULT_TAIL_START) -> DataFrame:
    """Telemetry deliveries published from the fixed ``start_at`` on."""
    base = work_dir(spark, "topic-tail")
    _wait(jobs.tail_from(_replay(spark, tables_dir, "telemetry_messages"), f"{base}/out", f"{base}/ck", start_at,
                         available_now=True))
    return spark.read.parquet(f"{base}/out")


def stream_subscription_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the ride stream from its earliest retained message into a Parquet table."""
    base = work_dir(spark, "subscription")
    msgs = _replay(spark, tables_dir, "ride_messages")
    q = msgs.writeStream.format("parquet").option("path", f"{base}/out").option(
        "checkpointLocation", f"{base}/ck").trigger(availableNow=True).start()
    _wait(q)
    return spark.read.parquet(f"{base}/out")


def telemetry_fan_out_cells_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both telemetry branches; return the cell branch's final table state."""
    base = work_dir(spark, "fan-out")
    msgs = _replay(spark, tables_dir, "telemetry_messages")
    _wait(*jobs.telemetry_fan_out(msgs, f"{base}/out", f"{base}/ck", available_now=True))
    writes = spark.read.parquet(f"{base}/out/cells_branch/cells")
    return cellops.resolve_writes(writes, writes.count())


def job_cell_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the stored cell table up to date from both message streams; return its current cells."""
    base = work_dir(spark, "cell-table")
    table = CellTable(spark, f"{base}/table")
    table.create(read_table(spark, tables_dir, "cell_store"))
    _wait(*tables.keep_cell_table(_replay(spark, tables_dir, "ride_messages"), _replay(spark, tables_dir, "telemetry_messages"),
                                  table, f"{base}/rejects", f"{base}/ck", available_now=True))
    return table.read()


def stream_overdue_rides_query(spark: SparkSession, tables_dir: str, limit_seconds: int = 7200, delay_seconds: int = 86400) -> DataFrame:
    """Pickups whose ride did not end within the limit."""
    base = work_dir(spark, "overdue-rides")
    _wait(alerts.overdue_rides(_replay(spark, tables_dir, "ride_messages"), f"{base}/out", f"{base}/ck", limit_seconds, delay_seconds,
                               available_now=True))
    return spark.read.parquet(f"{base}/out/alerts").select("seq", "ride_id", "pickup_time", "deadline")
