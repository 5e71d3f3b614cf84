"""Batch jobs that write outputs, and queries that run them and read the results back.

Each ``*_query`` function takes ``(spark, tables_dir)``, runs the job into a fresh folder
under the session's checkpoint root, and returns the job's result as a DataFrame.  Jobs never
replace an output that exists: a second run needs another folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.keys import key_entity
from wharf.functions.text import java_text
from wharf.operators import cells as cellops
from wharf.operators import logs as logops
from wharf.operators import rides as rideops
from wharf.operators import telemetry as tele
from wharf.operators.deliveries import count_fates, ride_deliveries, telemetry_deliveries
from wharf.session import count_rows, ensure_utc, read_table, work_dir
from wharf.sinks.files import publish_snapshot, read_snapshot, write_text

# Cells that one row of a table gives at most.
CELLS_PER_ROW = {"cell_store": 1, "ride_messages": len(rideops.RIDE_CELL_LAYOUT), "telemetry_messages": len(tele.TELEMETRY_CELL_LAYOUT)}


def most_cells(spark: SparkSession, tables_dir: str, *names: str) -> int:
    """How many cells the named tables give at most, without parsing them."""
    return sum(CELLS_PER_ROW[name] * count_rows(spark, tables_dir, name) for name in names)


def run_log_extract(files: DataFrame, out_dir: str) -> DataFrame:
    """Status lines of good export files to ``out_dir/lines`` (text) and bad files to ``out_dir/rejects``.

    ``files`` has one row per file (``path``, ``size_bytes``, ``content``), from
    ``sources.files.read_whole_files`` or an export table.  The classified files are kept
    once so the two outputs share one parse.  Returns the lines with their file paths.
    """
    classified = logops.classify_log_files(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = classified.where(F.col("reason").isNull())
        e = F.col("_entry")
        lines = good.select("path", e["insertId"].alias("insert_id"), e["httpRequest"]["status"].alias("http_status"),
                            logops.status_line(e["insertId"], e["httpRequest"]["status"]).alias("line"))
        write_text(lines.select("line"), f"{out_dir}/lines")
        (classified.where(F.col("reason").isNotNull()).select("path", "size_bytes", "reason")
                   .write.parquet(f"{out_dir}/rejects"))
        lines.write.parquet(f"{out_dir}/lines_by_path")
    finally:
        classified.unpersist()
    return lines.sparkSession.read.parquet(f"{out_dir}/lines_by_path")


def job_log_extract_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the log extract over the export table; return one line per good file."""
    ensure_utc(spark)
    return run_log_extract(read_table(spark, tables_dir, "log_files"), work_dir(spark, "log-extract"))


def run_telemetry_batch(lines: DataFrame, out_dir: str) -> DataFrame:
    """Mean temperature per device over telemetry lines (``value``), written as ``device_id,avg_temp``.

    Lines that cannot count toward a mean go to ``out_dir/rejects`` with a reason.
    """
    msgs = lines if "seq" in lines.columns else lines.withColumn("seq", F.monotonically_increasing_id())
    means = tele.device_means(tele.counted_readings(msgs))
    result = means.select("device_id", "avg_temp", "readings",
                          F.concat(F.col("device_id"), F.lit(","), java_text(F.col("avg_temp"))).alias("line"))
    result.write.parquet(f"{out_dir}/means")
    saved = lines.sparkSession.read.parquet(f"{out_dir}/means")
    write_text(saved.select("line"), f"{out_dir}/lines")
    (tele.telemetry_rejects(msgs).where(F.col("branch") == "mean").select("seq", "raw", "reason")
         .write.parquet(f"{out_dir}/rejects"))
    return saved


def job_telemetry_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the telemetry batch job over every delivered line; return the device means."""
    ensure_utc(spark)
    return run_telemetry_batch(read_table(spark, tables_dir, "telemetry_messages"), work_dir(spark, "telemetry-batch"))


def run_telemetry_cells(messages: DataFrame, out_dir: str, rows: int = 0) -> DataFrame:
    """Cell table of telemetry lines to ``out_dir/cells``, and lines that give no cells to ``out_dir/rejects``.

    ``rows``: how many cells the lines write at most, if known.
    """
    cellops.resolve_writes(tele.telemetry_cells(messages), rows).write.parquet(f"{out_dir}/cells")
    tele.telemetry_rejects(messages).where("branch = 'cells'").select("seq", "raw", "reason").write.parquet(f"{out_dir}/rejects")
    return messages.sparkSession.read.parquet(f"{out_dir}/cells")


def telemetry_cells_current_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every storable telemetry line in arrival order; return the cell table."""
    ensure_utc(spark)
    return run_telemetry_cells(read_table(spark, tables_dir, "telemetry_messages"), work_dir(spark, "telemetry-cells"),
                               most_cells(spark, tables_dir, "telemetry_messages"))


def run_backfill(store: DataFrame, writes: DataFrame, table_root: str, rows: int = 0) -> DataFrame:
    """Merge cell writes into the existing table and publish the result as a new snapshot.

    The merged table replaces the old one atomically and is stored sorted by row key.  Running
    it again over the same inputs gives the same table.  ``rows``: how many cells both have at most, if known.
    """
    merged = cellops.merge_writes_into_store(store, writes, rows)
    publish_snapshot(merged, table_root, sort_by=["row_key"], rows=rows)
    return read_snapshot(store.sparkSession, table_root)


def ride_ingest_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole ride history into the existing cell table; return the merged state."""
    ensure_utc(spark)
    writes = rideops.ride_cells(rideops.parse_rides(read_table(spark, tables_dir, "ride_messages")))
    return run_backfill(read_table(spark, tables_dir, "cell_store"), writes, work_dir(spark, "ride-backfill"),
                        most_cells(spark, tables_dir, "cell_store", "ride_messages"))


def telemetry_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every telemetry line into the existing cell table; return the merged state."""
    ensure_utc(spark)
    writes = tele.telemetry_cells(read_table(spark, tables_dir, "telemetry_messages"))
    return run_backfill(read_table(spark, tables_dir, "cell_store"), writes, work_dir(spark, "telemetry-backfill"),
                        most_cells(spark, tables_dir, "cell_store", "telemetry_messages"))


def run_compaction(store: DataFrame, table_root: str, keep: int = 2) -> DataFrame:
    """Keep the newest ``keep`` versions per cell and publish them atomically as the table."""
    publish_snapshot(cellops.newest_versions(store, keep), table_root, sort_by=["row_key"], rows=store.count())
    return read_snapshot(store.sparkSession, table_root)


def cell_version_compaction_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the existing cell table to two versions per cell; return the compacted table."""
    ensure_utc(spark)
    return run_compaction(read_table(spark, tables_dir, "cell_store"), work_dir(spark, "compaction"))


def ride_prefix_scan_query(spark: SparkSession, tables_dir: str, ride_id: str | None = None) -> DataFrame:
    """One ride's rows from the ingested ride cell table, newest point first.

    The ingested table is stored sorted by row key, so the prefix filter prunes row groups.
    Without ``ride_id`` the ride with the most rows is read, of equals the smallest id.
    """
    ensure_utc(spark)
    accepted = rideops.accepted_rides(read_table(spark, tables_dir, "ride_messages"), require_event_time=True)
    root, most = work_dir(spark, "ride-cells"), most_cells(spark, tables_dir, "ride_messages")
    publish_snapshot(cellops.resolve_writes(rideops.ride_cells(accepted), most), root, sort_by=["row_key"], rows=most)
    table = read_snapshot(spark, root)
    if ride_id is None:
        rows = table.select("row_key").distinct().groupBy(key_entity(F.col("row_key")).alias("ride_id")).count()
        busiest = rows.orderBy(F.col("count").desc(), "ride_id").first()
        ride_id = busiest["ride_id"] if busiest else ""
    return cellops.rows_with_prefix(table, ride_id)


def sink_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the status lines of the export table as text files and read the lines back."""
    ensure_utc(spark)
    out = work_dir(spark, "text-sink")
    write_text(logops.log_lines(read_table(spark, tables_dir, "log_files")).select("line"), out)
    return spark.read.text(out)


def job_ingest_reconcile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account for every delivery of both streams, per UTC day of publishing."""
    ensure_utc(spark)
    rides, telemetry = (read_table(spark, tables_dir, name) for name in ("ride_messages", "telemetry_messages"))
    of_rides = count_fates(rides, ride_deliveries(rides)).select(F.lit("rides").alias("stream"), "*")
    return of_rides.unionByName(count_fates(telemetry, telemetry_deliveries(telemetry)).select(F.lit("telemetry").alias("stream"), "*"))
