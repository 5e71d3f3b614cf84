"""Trip queries: the trips table, and what is made of it."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.geo import grid_cell, haversine_km
from wharf.functions.near import cell_of, cells_around
from wharf.functions.text import finite_decimal_or_null
from wharf.operators import rides as rideops
from wharf.operators import telemetry as tele
from wharf.operators import trips as tripops
from wharf.plans.rides import points
from wharf.session import ensure_utc, read_table, work_dir

#: The parts of the full distance within which the nearest reading is searched, one after the other.
SEARCH_STEPS = (64, 16, 4, 1)


def write_trips(messages: DataFrame, out_dir: str) -> None:
    """Split the rides of messages into trips: tables ``trips``, and ``other_points`` of those that belong to none."""
    spark = messages.sparkSession
    tripops.assign_trips(rideops.ride_points(messages, tripops.POINT_COLUMNS)).write.parquet(f"{out_dir}/points")
    assigned = spark.read.parquet(f"{out_dir}/points")
    tripops.trips(assigned).write.parquet(f"{out_dir}/trips")
    assigned.where("trip_seq is null").drop("trip_seq", "km").write.parquet(f"{out_dir}/other_points")


def job_trip_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trips table of all ride messages and return it."""
    ensure_utc(spark)
    out = work_dir(spark, "trips")
    write_trips(read_table(spark, tables_dir, "ride_messages"), out)
    return spark.read.parquet(f"{out}/trips")


def trip_pool_partners(spark: SparkSession, tables_dir: str, km: float = 2.0, minutes: int = 15) -> DataFrame:
    """For each trip the other trip it could best have shared a cab with."""
    return tripops.best_partners(tripops.complete(job_trip_table_query(spark, tables_dir)), km, minutes)


def job_trip_publish_query(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Write trip statistics whose groups cover ``k`` rides at least, and how many trips are withheld; return the former."""
    out = work_dir(spark, "trip-statistics")
    groups, withheld = tripops.share_groups(tripops.complete(job_trip_table_query(spark, tables_dir)), k)
    groups.write.parquet(f"{out}/groups")
    withheld.agg(F.count("*").alias("withheld_trips")).write.parquet(f"{out}/withheld")
    return spark.read.parquet(f"{out}/groups")


def ride_pickup_temperature(spark: SparkSession, tables_dir: str, km: float = 10.0, minutes: int = 30) -> DataFrame:
    """Each pickup with the reading of the nearest device within ``km`` and the ``minutes`` before; nulls where there is none."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    pickups = (points(spark, tables_dir, "seq", "ride_id", "point_time", "latitude", "longitude", "ride_status").where((F.col("ride_status") == "pickup") & located)
               .select("seq", "ride_id", F.col("point_time").alias("pickup_time"), "latitude", "longitude").checkpoint())
    readings = tele.readings(read_table(spark, tables_dir, "telemetry_messages"), ["seq", "device_id", "reading_time", "temp", "lat_text", "lon_text"])
    readings = readings.select(F.col("seq").alias("reading_seq"), "device_id", "reading_time", "temp",
                               finite_decimal_or_null(F.col("lat_text")).alias("lat"), finite_decimal_or_null(F.col("lon_text")).alias("lon"))
    return nearest_reading(pickups, readings.dropna(subset=["reading_time", "lat", "lon"]), km, minutes)


def nearest_reading(pickups: DataFrame, readings: DataFrame, km: float, minutes: int) -> DataFrame:
    """Pickups with the nearest fitting reading; of equally near ones the latest, then the one of the larger ``reading_seq``.

    The search begins close to each pickup and goes on further away only for those without a find, so
    a pickup among many devices is not compared with all of them.
    """
    readings, left, found = readings.checkpoint(), pickups, None
    for part in SEARCH_STEPS:
        best = nearest_within(left, readings, km / part, minutes).checkpoint()
        left = left.join(best, "seq", "left_anti")
        found = best if found is None else found.union(best)
    return pickups.join(found, "seq", "left").select("seq", "ride_id", "pickup_time", "_r.device_id", "_r.reading_time", "_r.temp", "_r.km")


def nearest_within(pickups: DataFrame, readings: DataFrame, km: float, minutes: int) -> DataFrame:
    """``seq`` of the pickups with a fitting reading within ``km``, and the nearest one as ``_r``.  Both sides meet in cells of space and time."""
    width = minutes * 60
    slot = lambda t: F.floor(F.unix_seconds(t) / width)
    asked = (pickups.withColumn("cell", F.explode(cells_around(F.col("latitude"), F.col("longitude"), km)))
                    .withColumn("slot", F.explode(F.array(slot("pickup_time"), slot("pickup_time") - 1))))
    held = readings.withColumns({"cell": cell_of(F.col("lat"), F.col("lon"), km), "slot": slot("reading_time")})
    age = F.unix_micros("pickup_time") - F.unix_micros("reading_time")
    fits = (asked.join(held, ["cell", "slot"]).where((age >= 0) & (age <= width * 1_000_000))
                 .withColumn("km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))).where(F.col("km") <= km))
    order = F.struct("km", age.alias("age"), (-F.col("reading_seq")).alias("late"), "device_id", "reading_time", "temp")
    return fits.groupBy("seq").agg(F.min(order).alias("_r"))


def ride_dropoff_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Getis-Ord score of each 0.01-degree cell and day with a dropoff."""
    drops = points(spark, tables_dir, "ride_status", "point_time", "latitude", "longitude").where("ride_status = 'dropoff' and latitude is not null and longitude is not null")
    return hotspots(drops.select(grid_cell(F.col("latitude")).alias("cell_lat"), grid_cell(F.col("longitude")).alias("cell_lon"), F.to_date("point_time").alias("day")))


def hotspots(drops: DataFrame) -> DataFrame:
    """Dropoffs per cell and day and their Getis-Ord score over the box that holds all of them.

    Only cells with dropoffs are stored; empty ones enter by their number.  The score is null where
    all cells are equal, or the neighbourhood is the whole box.
    """
    axes = ["cell_lat", "cell_lon", "_day"]
    cells = drops.groupBy("cell_lat", "cell_lon", "day").agg(F.count("*").alias("dropoffs")).withColumn("_day", F.unix_date("day").cast("long")).checkpoint()
    box = cells.agg(F.sum("dropoffs").alias("sum"), F.sum(F.col("dropoffs") * F.col("dropoffs")).alias("squares"),
                    *[f(a).alias(f"{a}_{f.__name__}") for a in axes for f in (F.min, F.max)]).first()
    if box["sum"] is None:
        return cells.select("cell_lat", "cell_lon", "day", "dropoffs", F.lit(None).cast("double").alias("z"))
    low, high = ([box[f"{a}_{end}"] for a in axes] for end in ("min", "max"))
    n = reduce(lambda size, side: size * (side[1] - side[0] + 1), zip(low, high), 1)
    mean, spread = box["sum"] / n, max(0.0, (n * box["squares"] - box["sum"] ** 2) / n**2) ** 0.5
    steps = F.array(*[F.struct(*[F.lit(s).alias(f"s{k}") for k, s in enumerate(step)]) for step in product((-1, 0, 1), repeat=3)])
    reached = (cells.select(*axes, "dropoffs", F.inline(steps)).groupBy(*[(F.col(a) + F.col(f"s{k}")).alias(a) for k, a in enumerate(axes)])
                    .agg(F.sum("dropoffs").alias("_total")))
    inside = [F.lit(3) - (F.col(a) == lo).cast("int") - (F.col(a) == hi).cast("int") for a, lo, hi in zip(axes, low, high)]
    w = inside[0] * inside[1] * inside[2]
    score = (F.col("_total") - mean * w) / (spread * F.sqrt((float(n) * w - w * w) / max(1, n - 1)))
    known = F.lit(n * box["squares"] != box["sum"] ** 2) & (w < n)
    return cells.join(reached, axes).select("cell_lat", "cell_lon", "day", "dropoffs", F.when(known, score).alias("z"))
