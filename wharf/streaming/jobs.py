"""Streaming jobs: archives, cell ingest, window counts, dedup, per-ride state and alerts.

Every job takes a streaming DataFrame of messages and folders for its output and checkpoint,
and returns the started ``StreamingQuery`` (or queries).  Exactly-once output comes from the
file sink's commit log, or, for ``foreachBatch`` sinks, from writing each batch to a folder of
its own in overwrite mode so a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.functions.keys import reverse_time_key
from wharf.functions.times import attribute_event_time
from wharf.operators import cells as cellops
from wharf.operators import logs as logops
from wharf.operators import rides as rideops
from wharf.operators import telemetry as tele
from wharf.operators.ordered import with_previous
from wharf.sinks.files import has_snapshot, publish_snapshot, read_snapshot, write_batch
from wharf.streaming.seen import SeenIds, publish_hour


def start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _spread(df: DataFrame, parallelism: int | None) -> DataFrame:
    return df.repartition(parallelism) if parallelism else df


def with_event_time(messages: DataFrame, attribute: str = "ts") -> DataFrame:
    """Add ``event_time`` from a message attribute (epoch milliseconds or RFC 3339 text)."""
    return messages.withColumn("event_time", attribute_event_time(F.col("attributes"), attribute))


def archive_windows(messages: DataFrame, out_dir: str, checkpoint: str, time_col: str = "event_time",
                    window_seconds: int = 5, shards: int = 1, allowed_delay: str = "0 seconds",
                    available_now: bool = False) -> StreamingQuery:
    """Archive message payloads unchanged into text files per closed event-time window.

    Windows are epoch-aligned ``[start, start + window_seconds)`` of ``time_col``.  A window is
    written once, when the watermark (latest time seen minus ``allowed_delay``) passes its
    end, and messages arriving after that are dropped.  Payloads are counted per
    ``(window, value)`` in state, so no window is ever held as one array, and restored with
    their multiplicity when written.

    Each micro-batch writes the windows it closed under ``text/batch_id=N/`` with one folder
    per window (``window_id=<epoch seconds>``, and ``shard=<k>`` below it when ``shards`` > 1)
    holding at most ``shards`` files, one line per message.  A replayed batch overwrites its
    own folder.  A Parquet copy in ``rows/batch_id=N`` keeps payloads byte-exact, since a text
    line cannot hold a payload that contains a line break.
    """
    counted = (messages.where(F.col(time_col).isNotNull())
               .withWatermark(time_col, allowed_delay)
               .groupBy(F.window(time_col, f"{window_seconds} seconds").alias("w"), "value")
               .agg(F.count(F.lit(1)).alias("n")))
    folders = ["window_id", "shard"] if shards > 1 else ["window_id"]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(F.col("w.start").alias("window_start"),
                             F.explode(F.array_repeat("value", F.col("n").cast("int"))).alias("value"))
                     .withColumn("window_id", F.unix_seconds("window_start"))
                     .withColumn("shard", F.pmod(F.xxhash64("value"), F.lit(shards)).cast("int"))
                     .repartition("window_id", "shard")
                     .persist())
        try:
            (rows.select(*folders, "value").write.mode("overwrite").partitionBy(*folders)
                 .text(f"{out_dir}/text/batch_id={batch_id}"))
            write_batch(rows.select("window_start", "shard", "value"), f"{out_dir}/rows", batch_id)
        finally:
            rows.unpersist()

    return start(counted.writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now)


def reject_missing_event_time(messages: DataFrame, out_dir: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Append messages without a usable event time to a Parquet rejects table."""
    rejects = (messages.where(F.col("event_time").isNull())
               .select("seq", F.col("value").alias("raw"), F.lit("no usable event time").alias("reason")))
    return start(rejects.writeStream.format("parquet").option("path", out_dir), checkpoint, available_now)


def ingest_ride_cells(messages: DataFrame, out_dir: str, checkpoint: str, parallelism: int | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Parse rides and append their cell writes, one folder per micro-batch, sorted by row key.

    Accepted rides need a valid payload and a usable ``ts`` attribute; late rides are kept.
    Cells go to ``cells/batch_id=N`` and rejects (``seq``, ``raw``, ``reason``) to
    ``rejects/batch_id=N``.  ``read_ride_cells`` gives the current table; ``compact_ride_cells``
    keeps it quick to read.
    """
    parsed = rideops.parse_ride_payloads(_spread(messages, parallelism))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = batch.where(F.col("reason").isNull() & F.col("attr_time").isNotNull())
            # A ride's cells share its row key: rides are spread, and only then unfold to cells.
            key = reverse_time_key(F.col("ride_id"), F.col("epoch_seconds"))
            write_batch(rideops.ride_cells(ok.repartitionByRange(key).sortWithinPartitions(key)),
                        f"{out_dir}/cells", batch_id)
            reason = F.coalesce(F.col("reason"), F.when(F.col("attr_time").isNull(), F.lit("no usable ts attribute")))
            rej = batch.withColumn("reason", reason).where(F.col("reason").isNotNull())
            write_batch(rej.select("seq", F.col("value").alias("raw"), "reason"), f"{out_dir}/rejects", batch_id)
        finally:
            batch.unpersist()

    return start(parsed.writeStream.foreachBatch(write), checkpoint, available_now)


CELL_WRITE_SCHEMA = "row_key string, family string, qualifier string, value string, publish_time timestamp, seq long"


def _ride_cell_writes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The winning write of each cell, over the compacted table and the batches after it."""
    log = _with_snapshot(spark.read.schema(f"{CELL_WRITE_SCHEMA}, batch_id int").parquet(f"{out_dir}/cells"), f"{out_dir}/cells_snapshot")
    return cellops.newest_writes(log, log.count())


def read_ride_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ride cell table: the compacted table, if any, and the micro-batches written after it."""
    return _ride_cell_writes(spark, out_dir).drop("publish_time", "seq")


def compact_ride_cells(spark: SparkSession, out_dir: str) -> str:
    """Publish the current ride cells as a table sorted by row key, from which later reads start."""
    upto = spark.read.parquet(f"{out_dir}/cells").agg(F.max("batch_id")).first()[0]
    return publish_snapshot(_ride_cell_writes(spark, out_dir).withColumn("batch_id", F.lit(upto)), f"{out_dir}/cells_snapshot", sort_by=["row_key"])


def _with_snapshot(log: DataFrame, root: str, upto: int | None = None) -> DataFrame:
    """The newest snapshot at ``root`` and the rows of ``log`` from later micro-batches.

    The whole log where there is no snapshot, or only one that goes past ``upto``.  The filter on
    ``batch_id`` prunes the older folders.
    """
    if not has_snapshot(log.sparkSession, root):
        return log
    snapshot = read_snapshot(log.sparkSession, root)
    included = snapshot.agg(F.max("batch_id")).first()[0]
    if included is None or (upto is not None and included > upto):
        return log
    return snapshot.select(*log.columns).unionByName(log.where(F.col("batch_id") > F.lit(included)))


def ingest_telemetry_cells(messages: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Append telemetry cell writes and per-branch rejects, one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        cells = tele.telemetry_cells(batch)
        write_batch(cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "qualifier"),
                    f"{out_dir}/cells", batch_id)
        write_batch(tele.telemetry_rejects(batch), f"{out_dir}/rejects", batch_id)

    return start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


def window_means(messages: DataFrame, out_dir: str, checkpoint: str, window_seconds: int = 30,
                 allowed_delay: str = "0 seconds", available_now: bool = False) -> StreamingQuery:
    """Mean temperature per device per closed publish-time window, appended to Parquet."""
    counted = tele.counted_readings(messages)
    means = (counted.withWatermark("publish_time", allowed_delay)
             .groupBy(F.window("publish_time", f"{window_seconds} seconds").alias("w"), "device_id")
             .agg(F.avg("temp").alias("avg_temp"), F.count(F.lit(1)).alias("readings"))
             .select(F.col("w.start").alias("window_start"), "device_id", "avg_temp", "readings"))
    return start(means.writeStream.outputMode("append").format("parquet").option("path", out_dir),
                  checkpoint, available_now)


def telemetry_fan_out(messages: DataFrame, out_dir: str, checkpoint_dir: str, window_seconds: int = 30,
                      allowed_delay: str = "0 seconds", available_now: bool = False) -> list[StreamingQuery]:
    """Feed one telemetry stream to two independent queries: raw cells, and window means.

    Each branch has its own checkpoint, so each resumes on its own after a stop.
    """
    return [
        ingest_telemetry_cells(messages, f"{out_dir}/cells_branch", f"{checkpoint_dir}/cells", available_now),
        window_means(messages, f"{out_dir}/means", f"{checkpoint_dir}/means", window_seconds, allowed_delay,
                     available_now),
    ]


def window_counts(messages: DataFrame, out_dir: str, checkpoint: str, window_seconds: int = 5,
                  allowed_delay: str = "0 seconds", available_now: bool = False) -> StreamingQuery:
    """Deliveries per closed event-time window, each window emitted once to Parquet."""
    counts = (messages.where(F.col("event_time").isNotNull())
              .withWatermark("event_time", allowed_delay)
              .groupBy(F.window("event_time", f"{window_seconds} seconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.col("w.start").alias("window_start"), "messages"))
    return start(counts.writeStream.outputMode("append").format("parquet").option("path", out_dir),
                  checkpoint, available_now)


def dedup_messages(messages: DataFrame, out_dir: str, checkpoint: str, retention_seconds: int = 3600,
                   delay_seconds: int = 86400, available_now: bool = False) -> StreamingQuery:
    """Drop redelivered messages; kept deliveries land once in ``out_dir/rows``.

    A delivery goes when one that arrived earlier has the same ``message_id`` and a publish time
    within ``retention_seconds``.  A first delivery is kept however late it comes.  Ids are held until
    the stream is ``delay_seconds`` and the retention ahead of them, so a redelivery that is later still is kept too.
    """
    reach = -(-retention_seconds // 3600)
    seen = SeenIds(f"{out_dir}/seen", "message_id string, publish_time timestamp", retention_seconds + delay_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "message_id", "publish_time", "value", publish_hour().alias("publish_hour")).persist()
        try:
            hours = [r[0] for r in batch.select("publish_hour").distinct().collect()]
            near_hours = sorted({h + k for h in hours for k in range(-reach, reach + 1)})
            known = seen.read(batch.sparkSession, batch_id, near_hours)
            # Seen ids sort before every delivery of this batch.
            every = (batch.unionByName(known.select("message_id", "publish_time"), allowMissingColumns=True)
                          .withColumn("_order", F.coalesce("seq", F.lit(-1))))
            width = retention_seconds * 1_000_000
            near = Window.partitionBy("message_id").orderBy(F.unix_micros("publish_time")).rangeBetween(-width, width)
            kept = every.withColumn("_first", F.min("_order").over(near)).where(
                F.col("seq").isNotNull() & (F.col("message_id").isNull() | (F.col("_first") == F.col("seq"))))
            write_batch(kept.select("seq", "message_id", "publish_time", "value"), f"{out_dir}/rows", batch_id)
            seen.add(batch.where("message_id is not null").select("message_id", "publish_time", "publish_hour").distinct(), batch_id, hours)
        finally:
            batch.unpersist()

    return start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


RIDE_STATE_SCHEMA = ("point_time timestamp, seq long, ride_status string, latitude double, longitude double, "
                     "meter_reading double, points long")
RIDE_STATE_FIELDS = ["point_time", "seq", "ride_status", "latitude", "longitude", "meter_reading", "points"]
STATUS_COUNTS_SCHEMA = "ride_status string, rides long"


def latest_ride_state(messages: DataFrame, out_dir: str, checkpoint: str, delay_seconds: int = 7 * 86400,
                      snapshot_every: int = 100, available_now: bool = False) -> StreamingQuery:
    """Maintain each ride's newest point and its number of distinct messages, and status counts.

    Each micro-batch writes to ``state/batch_id=N``, for every ride it holds, the newest point by
    ``(point_time, seq)`` over all deliveries and how many messages are new.  Both are aggregates
    that Spark combines before the shuffle, so a busy ride does not meet in one task, and readers
    combine the batches the same way.  Every ``snapshot_every`` batches they are folded into a snapshot,
    so that a batch looks up its rides in that and few folders.  ``status_counts/batch_id=N`` holds the
    previous counts plus this batch's changes.

    No point is too late.  New messages are told from redeliveries, which keep their publish time, by
    their ids; a redelivery published over ``delay_seconds`` before the newest message may count again.
    """
    seen = SeenIds(f"{out_dir}/seen", "ride_id string, message_id string", delay_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id > 0 and batch_id % snapshot_every == 0:
            compact_ride_state(spark, out_dir, batch_id - 1)
        rides = rideops.parse_ride_payloads(batch).where(F.col("reason").isNull()).withColumn("publish_hour", publish_hour())
        rides = rides.select("ride_id", "message_id", "publish_hour", *RIDE_STATE_FIELDS[:-1]).persist()
        try:
            ids = rides.select("ride_id", "message_id", "publish_hour").distinct()
            hours = [r[0] for r in rides.select("publish_hour").distinct().collect()]
            new = ids.join(seen.read(spark, batch_id, hours), ["ride_id", "message_id", "publish_hour"], "left_anti").persist()
            seen.add(new, batch_id, hours)
            newest = rides.groupBy("ride_id").agg(F.max(F.struct(*RIDE_STATE_FIELDS[:-1])).alias("_s"))
            points = new.groupBy("ride_id").agg(F.count("message_id").alias("points"))
            write_batch(newest.join(points, "ride_id", "left").select("ride_id", "_s.*", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")),
                        f"{out_dir}/state", batch_id)
            new.unpersist()
            changed = spark.read.schema(f"ride_id string, {RIDE_STATE_SCHEMA}").parquet(f"{out_dir}/state/batch_id={batch_id}")
            write_batch(_status_counts(spark, out_dir, changed, batch_id).coalesce(1), f"{out_dir}/status_counts", batch_id)
        finally:
            rides.unpersist()

    return start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


def _status_counts(spark: SparkSession, out_dir: str, changed: DataFrame, batch_id: int) -> DataFrame:
    """Rides per latest status after a micro-batch: the counts before it, and the changes of its rides."""
    status, one = F.col("_s.ride_status").alias("ride_status"), F.lit(1).cast("bigint")
    point = F.struct(*RIDE_STATE_FIELDS[:-1])
    if batch_id == 0:
        return changed.groupBy("ride_status").agg(F.count(F.lit(1)).alias("rides"))
    old = _ride_state_log(spark, out_dir, batch_id - 1).join(changed.select("ride_id"), "ride_id", "left_semi")
    both = (old.select("ride_id", point.alias("old"), point.alias("_s")).unionByName(changed.select("ride_id", point.alias("_s")), allowMissingColumns=True)
               .groupBy("ride_id").agg(F.max("old").alias("old"), F.max("_s").alias("_s")))
    moves = both.select(F.inline(F.array(F.struct(status, one.alias("rides")), F.struct(
        F.col("old.ride_status").alias("ride_status"), F.when(F.col("old").isNull(), 0 * one).otherwise(-one).alias("rides")))))
    before = spark.read.schema(STATUS_COUNTS_SCHEMA).parquet(f"{out_dir}/status_counts/batch_id={batch_id - 1}")
    return before.unionByName(moves).groupBy("ride_status").agg(F.sum("rides").alias("rides")).where(F.col("rides") != 0)


def _ride_state_log(spark: SparkSession, out_dir: str, upto: int | None) -> DataFrame:
    """State rows of the newest snapshot that is not newer than ``upto``, and of the micro-batches after it."""
    log = spark.read.schema(f"ride_id string, {RIDE_STATE_SCHEMA}, batch_id int").parquet(f"{out_dir}/state").select("ride_id", *RIDE_STATE_FIELDS, "batch_id")
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    return _with_snapshot(log, f"{out_dir}/state_snapshot", upto)


def resolve_ride_state(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Ride state after micro-batch ``upto``, or after the last: newest points, and messages added up."""
    best = _ride_state_log(spark, out_dir, upto).groupBy("ride_id").agg(F.max(F.struct(*RIDE_STATE_FIELDS[:-1])).alias("_s"), F.sum("points").alias("points"))
    return best.select("ride_id", "_s.*", "points")


def compact_ride_state(spark: SparkSession, out_dir: str, upto: int | None = None) -> str:
    """Publish the ride state after micro-batch ``upto``, or after the last, as a snapshot.

    Later reads start from the snapshot and only the batch folders written after it.
    """
    if upto is None:
        upto = spark.read.parquet(f"{out_dir}/state").agg(F.max("batch_id")).first()[0]
    state = resolve_ride_state(spark, out_dir, upto).withColumn("batch_id", F.lit(upto))
    return publish_snapshot(state, f"{out_dir}/state_snapshot", sort_by=["ride_id"])


def ride_sessions(messages: DataFrame, out_dir: str, checkpoint: str, gap: str = "2 minutes",
                  allowed_delay: str = "2 days", retention: str = "1 hour",
                  available_now: bool = False) -> StreamingQuery:
    """Event-time sessions of each ride, split by gaps over ``gap``, emitted once closed.

    Rides need a valid payload and a usable event time; redeliveries are dropped first.  A
    session ends at its last point plus ``gap``.  Points are merged to sessions before the shuffle,
    so that a busy ride sends few rows to its task.
    """
    messages.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    rides = rideops.parse_ride_payloads(messages).where(F.col("reason").isNull() & F.col("attr_time").isNotNull())
    sessions = (rides.withColumn("event_time", F.col("attr_time"))
                .withWatermark("event_time", allowed_delay)
                .dropDuplicatesWithinWatermark(["message_id"])
                .groupBy("ride_id", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("points"))
                .select("ride_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "points"))
    return start(sessions.writeStream.outputMode("append").format("parquet").option("path", out_dir),
                  checkpoint, available_now)


def temperature_alerts(messages: DataFrame, out_dir: str, checkpoint: str, threshold: float = 35.0,
                       available_now: bool = False, chunk: int = 1 << 16) -> StreamingQuery:
    """Alert when a device's temperature rises above ``threshold``, to ``alerts/batch_id=N``.

    An alert is a reading above the threshold whose predecessor, in ``seq`` order, was not.
    Readings are compared within chunks of ``seq`` values, so a busy device spreads over several
    tasks.  Between micro-batches only each device's last temperature is carried, in
    ``last/batch_id=N``; a batch reads that of the batch before it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, schema = batch.sparkSession, "device_id string, temp double"
        readings = (tele.split_readings(batch).where((F.col("n_fields") >= 1) & F.col("temp").isNotNull())
                        .select("seq", "device_id", "reading_time", "temp").persist())
        try:
            before = (spark.read.schema(schema).parquet(f"{out_dir}/last/batch_id={batch_id - 1}") if batch_id > 0
                      else spark.createDataFrame([], schema))
            steps = with_previous(readings, ["device_id"], ["seq"], ["temp"], F.floor(F.col("seq") / F.lit(chunk)))
            # Only the first reading of a device in this batch has none before it.
            first = (steps.where("prev_temp is null").drop("prev_temp")
                          .join(before.withColumnRenamed("temp", "prev_temp"), "device_id", "left"))
            rises = (F.col("temp") > threshold) & F.coalesce(F.col("prev_temp") <= threshold, F.lit(True))
            alerts = steps.where("prev_temp is not null").unionByName(first).where(rises)
            write_batch(alerts.select("seq", "device_id", "reading_time", "temp"), f"{out_dir}/alerts", batch_id)
            every = readings.select("device_id", "seq", "temp").unionByName(before, allowMissingColumns=True)
            last = every.groupBy("device_id").agg(F.max(F.struct("seq", "temp")).alias("_last"))
            write_batch(last.select("device_id", "_last.temp"), f"{out_dir}/last", batch_id)
        finally:
            readings.unpersist()

    return start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


def log_file_lines(files: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Turn each newly landed export file into its status line exactly once.

    ``files`` is a stream of file records (``path``, ``size_bytes``, ``content``), from a
    watched folder or an export feed.  Lines append as text and, with their paths, as Parquet;
    bad files go to ``rejects``.  Processed files are remembered in the checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = logops.classify_log_files(batch).persist()
        try:
            e = F.col("_entry")
            good = batch.where(F.col("reason").isNull()).select(
                "path", e["insertId"].alias("insert_id"), e["httpRequest"]["status"].alias("http_status"),
                logops.status_line(e["insertId"], e["httpRequest"]["status"]).alias("line"))
            write_batch(good, f"{out_dir}/lines_by_path", batch_id)
            write_batch(good.select("line"), f"{out_dir}/lines", batch_id, fmt="text")
            write_batch(batch.where(F.col("reason").isNotNull()).select("path", "size_bytes", "reason"),
                        f"{out_dir}/rejects", batch_id)
        finally:
            batch.unpersist()

    return start(files.writeStream.foreachBatch(write), checkpoint, available_now)


def tail_from(messages: DataFrame, out_dir: str, checkpoint: str, start_at: str,
              available_now: bool = False) -> StreamingQuery:
    """Keep deliveries published at or after the fixed ``start_at``; append them to Parquet."""
    kept = (messages.where(F.col("publish_time") >= F.lit(start_at).cast("timestamp"))
            .select("seq", "publish_time", "value"))
    return start(kept.writeStream.format("parquet").option("path", out_dir), checkpoint, available_now)
