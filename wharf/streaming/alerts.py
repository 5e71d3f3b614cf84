"""Streaming alerts that need memory: rides that do not end in time, and hosts with many server errors.

Each micro-batch writes its state to a folder of its own and reads that of the batch before it, so a replayed
batch rewrites the same files and a restarted job goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.functions.times import floor_to, iso_offset_timestamp
from wharf.operators import logs as logops
from wharf.operators import rides as rideops
from wharf.sinks.files import publish_snapshot, write_batch
from wharf.streaming.jobs import start


def _state_before(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What the micro-batch before ``batch_id`` left in ``root``."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch_id={batch_id - 1}")


PENDING_SCHEMA = "message_id string, seq long, ride_id string, pickup_time timestamp, deadline timestamp"
DROPOFFS_SCHEMA = "ride_id string, slot long, first timestamp, last timestamp"


def overdue_rides(messages: DataFrame, out_dir: str, checkpoint: str, limit_seconds: int = 7200, delay_seconds: int = 86400,
                  available_now: bool = False) -> StreamingQuery:
    """Alert once, in ``alerts/batch_id=N``, for each pickup without a dropoff of its ride within ``limit_seconds``.

    An alert falls due when a message is published more than ``delay_seconds`` after the deadline;
    until then late pickups and dropoffs count.  ``pending`` holds the pickups that are neither ended nor due.
    ``dropoffs`` holds, per ride and slot of ``limit_seconds``, only the first and the last dropoff: a pickup has ended in
    time if the last one of its own slot is not before it, or the first one of the next slot not after its
    deadline.  So a busy ride makes no pairs.  Both forget what can raise or prevent no alert any more.
    A checkpoint belongs to one ``limit_seconds``.
    """
    limit, delay = limit_seconds * 1_000_000, delay_seconds * 1_000_000
    slot = lambda time: F.floor(F.unix_micros(time) / F.lit(limit))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = lambda name, schema: _state_before(spark, f"{out_dir}/{name}", schema, batch_id)
        # Clocks are the latest publish times in microseconds, before and after this batch.
        clocks = state("clock", "latest long")
        before = clocks.agg(F.max("latest")).first()[0]
        clocks = clocks.unionByName(batch.agg(F.max(F.unix_micros("publish_time")).alias("latest"))).agg(F.max("latest").alias("latest"))
        now = clocks.first()[0]
        is_due = lambda deadline, clock: F.lit(False) if clock is None else F.unix_micros(deadline) + delay < clock
        rides = (rideops.parse_ride_payloads(batch).where("reason is null and ride_status in ('pickup', 'dropoff')")
                        .select("message_id", "seq", "ride_id", "ride_status", "point_time").persist())
        pickups = (rides.where("ride_status = 'pickup'").withColumnRenamed("point_time", "pickup_time").drop("ride_status")
                        .withColumn("deadline", F.timestamp_micros(F.unix_micros("pickup_time") + limit))
                        .where(~is_due("deadline", before)))
        own = F.when(F.col("message_id").isNull(), F.col("seq"))
        pickups = (state("pending", PENDING_SCHEMA).unionByName(pickups).groupBy("message_id", own.alias("_own"))
                   .agg(F.min(F.struct("seq", "ride_id", "pickup_time", "deadline")).alias("_p")).select("message_id", "_p.*"))
        dropoffs = (rides.where("ride_status = 'dropoff'")
                         .select("ride_id", slot("point_time").alias("slot"), F.col("point_time").alias("first"), F.col("point_time").alias("last"))
                         .unionByName(state("dropoffs", DROPOFFS_SCHEMA))
                         .groupBy("ride_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")).persist())
        same = dropoffs.select("ride_id", "slot", "last")
        following = dropoffs.select("ride_id", (F.col("slot") - 1).alias("slot"), "first")
        in_time = F.coalesce(F.col("last") >= F.col("pickup_time"), F.lit(False)) | F.coalesce(F.col("first") <= F.col("deadline"), F.lit(False))
        running = (pickups.withColumn("slot", slot("pickup_time")).join(same, ["ride_id", "slot"], "left")
                          .join(following, ["ride_id", "slot"], "left").where(~in_time)
                          .select("message_id", "seq", "ride_id", "pickup_time", "deadline").persist())
        try:
            write_batch(running.where(is_due("deadline", now)).drop("message_id"), f"{out_dir}/alerts", batch_id)
            write_batch(running.where(~is_due("deadline", now)), f"{out_dir}/pending", batch_id)
            # The last pickup that a dropoff can end begins with it.
            latest_deadline = F.timestamp_micros((F.col("slot") + 2) * limit)
            write_batch(dropoffs.where(~is_due(latest_deadline, now)), f"{out_dir}/dropoffs", batch_id)
            write_batch(clocks, f"{out_dir}/clock", batch_id)
        finally:
            for kept in (running, dropoffs, rides):
                kept.unpersist()

    return start(messages.writeStream.foreachBatch(write), checkpoint, available_now)


COUNTS_SCHEMA = "hour_start timestamp, host string, requests long, server_errors long"


def error_alerts(files: DataFrame, out_dir: str, checkpoint: str, limit: float = 0.2, available_now: bool = False) -> StreamingQuery:
    """Keep a live table, the snapshot at ``alerts``, of the UTC hours and hosts whose share of server errors is above ``limit``.

    ``files`` is a stream of whole export files.  Of files that share an insert id only the first to
    arrive counts, by modification time and then path; ids are remembered for good.  ``counts`` holds all hours and hosts after
    each micro-batch, so files that come late correct their hour, and a row goes when its share falls.
    """
    group, numbers = ["hour_start", "host"], ["requests", "server_errors"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, e = batch.sparkSession, F.col("_entry")
        entries = logops.classify_log_files(batch).where("reason is null").select(
            e["insertId"].alias("insert_id"), "modified_time", "path",
            floor_to(iso_offset_timestamp(e["timestamp"]), 3600).alias("hour_start"), logops.url_host(e["httpRequest"]["requestUrl"]).alias("host"),
            e["httpRequest"]["status"].between(500, 599).cast("long").alias("server_errors"))
        own = F.when(F.col("insert_id").isNull(), F.col("path"))
        first = (entries.groupBy("insert_id", own.alias("_own"))
                 .agg(F.min(F.struct("modified_time", "path", *group, "server_errors")).alias("_first")).select("insert_id", "_first.*"))
        if batch_id > 0:
            seen = spark.read.schema("insert_id string, batch_id int").parquet(f"{out_dir}/seen").where(F.col("batch_id") < batch_id)
            first = first.join(seen.select("insert_id"), "insert_id", "left_anti")
        first = first.persist()
        try:
            write_batch(first.where("insert_id is not null").select("insert_id"), f"{out_dir}/seen", batch_id)
            before = _state_before(spark, f"{out_dir}/counts", COUNTS_SCHEMA, batch_id)
            added = first.where("hour_start is not null").select(*group, F.lit(1).cast("long").alias("requests"), "server_errors")
            write_batch(before.unionByName(added).groupBy(*group).agg(*[F.sum(n).alias(n) for n in numbers]), f"{out_dir}/counts", batch_id)
        finally:
            first.unpersist()
        counts = _state_before(spark, f"{out_dir}/counts", COUNTS_SCHEMA, batch_id + 1)
        rated = counts.withColumn("error_rate", F.col("server_errors") / F.col("requests"))
        publish_snapshot(rated.where(F.col("error_rate") > limit), f"{out_dir}/alerts")

    return start(files.writeStream.foreachBatch(write), checkpoint, available_now)
