"""Ride queries: parsing, cells, per-ride summaries, map grids and trip flows.

"Points" are valid ride deliveries, one per ``message_id`` (the smallest ``seq``); ride ids
match case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.geo import grid_cell, haversine_km
from wharf.functions.times import attribute_event_time, floor_to, seconds_between
from wharf.operators import cells as cellops
from wharf.operators import rides as rideops
from wharf.operators.ordered import prior_max, time_bucket, with_previous
from wharf.session import ensure_utc, read_table

# Order of a ride's points: time, then point index (null first), then arrival.
RIDE_ORDER = ["point_time", "point_idx", "seq"]
# What ``trips`` reads of ride points.
TRIP_COLUMNS = ["ride_id", "point_time", "seq", "latitude", "longitude", "ride_status"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "ride_messages")


def points(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Valid ride points, one per message, with the named columns or all."""
    return rideops.ride_points(_messages(spark, tables_dir), columns or rideops.PARSED_RIDE_COLUMNS)


def parse_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid ride delivery as a typed ride point."""
    return rideops.parse_rides(_messages(spark, tables_dir))


def ride_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries the ride ingest cannot turn into cells, with the first failed check."""
    return rideops.ride_rejects(_messages(spark, tables_dir), require_event_time=True)


def ride_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell writes of every valid ride delivery, before any upsert."""
    rides = rideops.parse_rides(_messages(spark, tables_dir))
    return rideops.ride_cells(rides).drop("publish_time")


def ride_cell_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cell table after upserting all accepted ride deliveries in arrival order."""
    accepted = rideops.accepted_rides(_messages(spark, tables_dir), require_event_time=True)
    return cellops.resolve_writes(rideops.ride_cells(accepted))


def ride_ingest_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cells of the whole ride history into the existing cell table."""
    rides = rideops.parse_rides(_messages(spark, tables_dir))
    store = read_table(spark, tables_dir, "cell_store")
    return cellops.merge_writes_into_store(store, rideops.ride_cells(rides))


def ride_dedup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: the first delivery of each valid ride message."""
    return points(spark, tables_dir, "seq", "ride_id", "point_time", "point_idx")


def ride_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ride: points, time span, largest meter and passenger count, and whether it ended."""
    return trip_summary(points(spark, tables_dir, "ride_id", "point_time", "meter_reading", "passenger_count", "ride_status"))


def trip_summary(p: DataFrame) -> DataFrame:
    """Per-ride summary of ride points."""
    s = p.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("point_time").alias("first_time"),
        F.max("point_time").alias("last_time"),
        F.max("meter_reading").alias("max_meter"),
        F.max("passenger_count").alias("max_passengers"),
        F.bool_or(F.coalesce(F.col("ride_status") == "dropoff", F.lit(False))).alias("has_dropoff"),
    )
    return s.select("ride_id", "points", "first_time", "last_time",
                    seconds_between(F.col("last_time"), F.col("first_time")).alias("duration_seconds"),
                    "max_meter", "max_passengers", "has_dropoff")


def ride_latest_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's newest point; ties to the larger point index (null lowest), then larger seq."""
    fields = [*RIDE_ORDER, "latitude", "longitude", "ride_status", "meter_reading"]
    best = points(spark, tables_dir, "ride_id", *fields).groupBy("ride_id").agg(F.max(F.struct(*fields)).alias("_b"))
    return best.select("ride_id", *[F.col(f"_b.{c}").alias(c) for c in
                                    ["point_time", "point_idx", "latitude", "longitude", "ride_status", "meter_reading"]])


def _located(p: DataFrame) -> DataFrame:
    return p.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def _legs(p: DataFrame) -> DataFrame:
    """Consecutive located points of each ride, skew-safe, with their distance in km."""
    loc = _located(p)
    prev = with_previous(loc, ["ride_id"], RIDE_ORDER, ["seq", "latitude", "longitude", "point_time"],
                         time_bucket(F.col("point_time")))
    return (prev.where(F.col("prev_seq").isNotNull())
                .withColumn("km", haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                                               F.col("latitude"), F.col("longitude")))
                .withColumn("seconds", seconds_between(F.col("point_time"), F.col("prev_point_time"))))


def ride_trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path length of each ride over its ordered located points."""
    return trip_distance(points(spark, tables_dir, "ride_id", *RIDE_ORDER, "latitude", "longitude"))


def trip_distance(p: DataFrame) -> DataFrame:
    """Per-ride path length (km) and located point count of ride points.

    Legs are summed inside each minute of a ride; the legs between minutes come from the first
    and last located point of each, so a long ride is never ordered in one task.
    """
    place = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct(*RIDE_ORDER, "latitude", "longitude"))
    within = Window.partitionBy("ride_id", "_minute").orderBy(*RIDE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    between = Window.partitionBy("ride_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    km = lambda a, b: haversine_km(F.col(f"{a}.latitude"), F.col(f"{a}.longitude"), F.col(f"{b}.latitude"), F.col(f"{b}.longitude"))
    minutes = (p.select("ride_id", *RIDE_ORDER, time_bucket(F.col("point_time")).alias("_minute"), place.alias("_place"))
                .withColumn("_before", F.last("_place", ignorenulls=True).over(within))
                .groupBy("ride_id", "_minute").agg(F.sum(km("_before", "_place")).alias("_km"), F.count("_place").alias("_located"),
                                                   F.min("_place").alias("_first"), F.max("_place").alias("_last"))
                .withColumn("_before", F.last("_last", ignorenulls=True).over(between)))
    return minutes.groupBy("ride_id").agg(
        (F.coalesce(F.sum("_km"), F.lit(0.0)) + F.coalesce(F.sum(km("_before", "_first")), F.lit(0.0))).alias("km"),
        F.sum("_located").alias("located_points"))


def ride_speed_outliers(spark: SparkSession, tables_dir: str, limit_kmh: float = 150.0) -> DataFrame:
    """Consecutive points of a ride whose implied speed exceeds ``limit_kmh``."""
    legs = _legs(points(spark, tables_dir, "ride_id", *RIDE_ORDER, "latitude", "longitude")).where(F.col("seconds") > 0)
    legs = legs.withColumn("kmh", F.col("km") / (F.col("seconds") / F.lit(3600.0)))
    return legs.where(F.col("kmh") > F.lit(float(limit_kmh))).select(
        "ride_id", F.col("prev_seq").alias("seq_from"), F.col("seq").alias("seq_to"), "km", "seconds", "kmh")


def ride_fare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending (dropoff with a meter) per UTC hour: count, revenue and average fare."""
    ends = points(spark, tables_dir, "point_time", "ride_status", "meter_reading").where((F.col("ride_status") == "dropoff") & F.col("meter_reading").isNotNull())
    g = ends.groupBy(F.date_trunc("hour", "point_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("meter_reading").alias("revenue"))
    return g.withColumn("avg_fare", F.col("revenue") / F.col("trips"))


def ride_active_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rides and points per UTC minute."""
    p = points(spark, tables_dir, "ride_id", "point_time")
    return p.groupBy(F.date_trunc("minute", "point_time").alias("minute_start")).agg(
        F.countDistinct("ride_id").alias("rides"), F.count(F.lit(1)).alias("points"))


def ride_geo_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and distinct rides per 0.01-degree map cell."""
    p = _located(points(spark, tables_dir, "ride_id", "latitude", "longitude"))
    return p.groupBy(grid_cell(F.col("latitude")).alias("cell_lat"), grid_cell(F.col("longitude")).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("points"), F.countDistinct("ride_id").alias("rides"))


def ride_status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's status sequence: first and last status, counts, and points after the first dropoff.

    A ride's points are ranked and counted per minute, and the minutes are then put in order, so
    a hot ride's points spread over several tasks.
    """
    p = points(spark, tables_dir, "ride_id", *RIDE_ORDER, "ride_status").withColumn("_minute", time_bucket(F.col("point_time")))
    placed = F.struct(*RIDE_ORDER, "ride_status")
    status = F.col("ride_status")
    minutes = (p.withColumn("_place", F.row_number().over(Window.partitionBy("ride_id", "_minute").orderBy(*RIDE_ORDER)))
                .groupBy("ride_id", "_minute").agg(
        F.min(placed).alias("_first"), F.max(placed).alias("_last"), F.count(F.lit(1)).alias("_points"),
        F.count(F.when(status == "pickup", 1)).alias("pickups"),
        F.count(F.when(status == "dropoff", 1)).alias("dropoffs"),
        F.count(F.when(~status.isin("pickup", "enroute", "dropoff"), 1)).alias("other_status"),
        F.min(F.when(status == "dropoff", F.col("_place"))).alias("_ended")))
    before = Window.partitionBy("ride_id").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    after = F.when(F.count("_ended").over(before) > 0, F.col("_points")).otherwise(F.col("_points") - F.col("_ended"))
    return (minutes.withColumn("_after", after).groupBy("ride_id").agg(
                F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("pickups").alias("pickups"),
                F.sum("dropoffs").alias("dropoffs"), F.coalesce(F.sum("_after"), F.lit(0)).alias("after_dropoff"),
                F.sum("other_status").alias("other_status"))
            .select("ride_id", F.col("_first.ride_status").alias("first_status"), F.col("_last.ride_status").alias("last_status"),
                    "pickups", "dropoffs", "after_dropoff", "other_status"))


def trips(p: DataFrame) -> DataFrame:
    """Per ride: earliest located pickup and latest located dropoff, as cells and times."""
    loc = _located(p)
    pt = F.struct("point_time", "seq", "latitude", "longitude")
    t = loc.groupBy("ride_id").agg(
        F.min(F.when(F.col("ride_status") == "pickup", pt)).alias("o"),
        F.max(F.when(F.col("ride_status") == "dropoff", pt)).alias("d"))
    t = t.where(F.col("o").isNotNull() & F.col("d").isNotNull())
    return t.select(
        "ride_id",
        grid_cell(F.col("o.latitude")).alias("o_lat"), grid_cell(F.col("o.longitude")).alias("o_lon"),
        grid_cell(F.col("d.latitude")).alias("d_lat"), grid_cell(F.col("d.longitude")).alias("d_lon"),
        seconds_between(F.col("d.point_time"), F.col("o.point_time")).alias("seconds"))


def ride_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between pickup and dropoff cells, with their mean duration."""
    t = trips(points(spark, tables_dir, *TRIP_COLUMNS))
    return t.groupBy("o_lat", "o_lon", "d_lat", "d_lon").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("seconds").alias("avg_seconds"))


def ride_distinct_rides_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and an estimate of distinct rides per UTC day (HyperLogLog++, 1% error)."""
    p = points(spark, tables_dir, "ride_id", "point_time")
    return p.groupBy(F.to_date("point_time").alias("day")).agg(
        F.count(F.lit(1)).alias("points"), F.approx_count_distinct("ride_id", 0.01).alias("rides"))


def ride_fare_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ends per UTC day with approximate median and 90th percentile fare."""
    ends = points(spark, tables_dir, "point_time", "ride_status", "meter_reading").where((F.col("ride_status") == "dropoff") & F.col("meter_reading").isNotNull())
    g = ends.groupBy(F.to_date("point_time").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("meter_reading", [0.5, 0.9], 10000).alias("_q"))
    return g.select("day", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def event_times(messages: DataFrame) -> DataFrame:
    """Deliveries with a usable event time from the ``ts`` attribute, as ``event_time``."""
    return (messages.withColumn("event_time", attribute_event_time(F.col("attributes")))
                    .where(F.col("event_time").isNotNull()))


def ride_window_counts(spark: SparkSession, tables_dir: str, window_seconds: int = 5) -> DataFrame:
    """Deliveries and distinct rides per epoch-aligned tumbling event-time window."""
    m = event_times(_messages(spark, tables_dir))
    m = m.withColumn("ride_id", rideops.ride_id_of_payload(F.col("value")))
    ws = floor_to(F.col("event_time"), window_seconds)
    g = m.groupBy(ws.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("ride_id").alias("rides"))
    return g.select("window_start",
                    (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
                    "messages", "rides")


def ride_late_messages(spark: SparkSession, tables_dir: str, window_seconds: int = 5,
                       allowed_delay_ms: int = 0) -> DataFrame:
    """Deliveries a windowed job drops as late: window end at or before the arrival-order watermark.

    The watermark of a delivery is the greatest event time among all deliveries that arrived
    before it (smaller ``seq``) minus the allowed delay.
    """
    m = event_times(_messages(spark, tables_dir)).withColumn("_et", F.unix_micros("event_time"))
    m = prior_max(m, "seq", "_et", "_prior")
    wm = F.col("_prior") - F.lit(allowed_delay_ms * 1000)
    ws = F.unix_micros(floor_to(F.col("event_time"), window_seconds))
    late = m.where(F.col("_prior").isNotNull() & (ws + F.lit(window_seconds * 1_000_000) <= wm))
    return late.select(
        "seq", "event_time", F.timestamp_micros(ws).alias("window_start"),
        F.timestamp_micros(wm).alias("watermark"),
        F.floor((wm - F.col("_et")) / 1000).cast("bigint").alias("lag_ms"))


def iso_to_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride payload's timestamp text with its whole epoch seconds (null when unparseable)."""
    parsed = rideops.parse_ride_payloads(_messages(spark, tables_dir))
    return parsed.where(F.col("timestamp_text").isNotNull()).select("seq", "timestamp_text", "epoch_seconds")


def ride_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-first row key of every valid ride delivery."""
    from wharf.functions.keys import reverse_time_key

    r = rideops.parse_rides(_messages(spark, tables_dir))
    return r.select("seq", "ride_id", "epoch_seconds",
                    reverse_time_key(F.col("ride_id"), F.col("epoch_seconds")).alias("row_key"))


def render_cell_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ride cells with their stored text (JVM number rendering)."""
    cells = rideops.ride_cells(rideops.parse_rides(_messages(spark, tables_dir)))
    numeric = ["lat", "lon", "meter", "meterinc", "psngrs"]
    return cells.where(F.col("qualifier").isin(numeric)).select("seq", "family", "qualifier", "value")


def event_time_from_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every delivery from its ``ts`` attribute (null when missing or unusable)."""
    m = _messages(spark, tables_dir)
    return m.select("seq", attribute_event_time(F.col("attributes")).alias("event_time"))


def tumbling_windows(spark: SparkSession, tables_dir: str, window_seconds: int = 5) -> DataFrame:
    """Epoch-aligned tumbling event-time window of every delivery with a usable event time."""
    m = event_times(_messages(spark, tables_dir))
    w = F.window("event_time", f"{window_seconds} seconds")
    return m.select("seq", "event_time", w.start.alias("window_start"), w.end.alias("window_end"))


def ride_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of publishing: deliveries with an event time, and how far publishing lagged it.

    Lag is ``publish_time - event_time`` in milliseconds; the median and 95th percentile are
    approximate (rank error 1/10,000), the maximum exact.
    """
    m = event_times(_messages(spark, tables_dir))
    lag = F.floor((F.unix_micros("publish_time") - F.unix_micros("event_time")) / 1000).cast("bigint")
    g = m.withColumn("lag_ms", lag).groupBy(F.date_trunc("hour", "publish_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("lag_ms", [0.5, 0.95], 10000).alias("_q"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > 30_000, 1)).alias("over_30s"))
    return g.select("hour_start", "deliveries", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p95_lag_ms"),
                    "max_lag_ms", "over_30s")
