"""Trips: the runs of a ride's points from a pickup to its dropoff, and comparisons between trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.geo import haversine_km
from wharf.functions.near import cell_of, cells_around
from wharf.functions.times import floor_to, seconds_between
from wharf.operators.ordered import time_bucket, with_latest_before

#: Order of a ride's points: time, then point index (null first), then arrival.
RIDE_ORDER = ["point_time", "point_idx", "seq"]
#: What the trips are made from.
POINT_COLUMNS = ["seq", "ride_id", "point_time", "point_idx", "latitude", "longitude", "ride_status", "meter_reading"]


def assign_trips(points: DataFrame) -> DataFrame:
    """Add ``trip_seq`` to ride points, the ``seq`` of the pickup that began their trip, and ``km`` from the point before.

    A trip begins at every pickup and ends with the first dropoff after it, or before the next
    pickup.  ``trip_seq`` is null for points outside.  ``km`` is null for a trip's first point with
    coordinates and for points without.
    """
    place = F.struct(*RIDE_ORDER)
    pickup, located = F.col("ride_status") == "pickup", F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    seen = with_latest_before(points, ["ride_id"], RIDE_ORDER, time_bucket(F.col("point_time")),
                              _change=F.when(F.col("ride_status").isin("pickup", "dropoff"), F.struct(place.alias("place"), pickup.alias("pickup"), "seq")),
                              _from=F.when(located, F.struct(place.alias("place"), "latitude", "longitude")))
    trip = F.when(pickup, F.col("seq")).when(F.col("_change.pickup"), F.col("_change.seq"))
    same = ~F.coalesce(pickup, F.lit(False)) & F.col("_change.pickup") & (F.col("_from.place") >= F.col("_change.place"))
    km = F.when(same & located, haversine_km(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude")))
    return seen.select(*points.columns, trip.alias("trip_seq"), km.alias("km"))


def trips(assigned: DataFrame) -> DataFrame:
    """One row for each trip of points with ``trip_seq``; the dropoff columns are null while a trip is unfinished."""
    begin, end = F.col("seq") == F.col("trip_seq"), F.col("ride_status") == "dropoff"
    fields = lambda when, *names: F.max(F.when(when, F.struct(*names)))
    return (assigned.where("trip_seq is not null").groupBy("trip_seq")
            .agg(fields(begin, "ride_id", "point_time", "latitude", "longitude").alias("_a"),
                 fields(end, "point_time", "latitude", "longitude", "meter_reading").alias("_b"),
                 F.count("*").alias("points"), F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"))
            .select("trip_seq", "_a.ride_id", F.col("_a.point_time").alias("pickup_time"), F.col("_a.latitude").alias("pickup_lat"), F.col("_a.longitude").alias("pickup_lon"),
                    F.col("_b.point_time").alias("dropoff_time"), F.col("_b.latitude").alias("dropoff_lat"), F.col("_b.longitude").alias("dropoff_lon"),
                    F.col("_b.meter_reading").alias("fare"), "points", "km"))


def complete(trips: DataFrame) -> DataFrame:
    """Finished trips with all four coordinates."""
    return trips.dropna(subset=["dropoff_time", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"])


def best_partners(trips: DataFrame, km: float = 2.0, minutes: int = 15) -> DataFrame:
    """For each complete trip the other ride's trip that it could best share a cab with: ``trip_seq, partner_seq, pickup_km, dropoff_km``.

    Both pickups lie within ``km`` and ``minutes``, both dropoffs within ``km``.  Trips meet in cells of
    pickup place, pickup time and dropoff place at once, so a busy place makes no pairs of trips that
    go elsewhere; only the best partner is kept while pairs are made.
    """
    slot = lambda t: F.floor(F.unix_seconds(t) / (minutes * 60))
    own = trips.select("trip_seq", "ride_id", "pickup_time", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    stored = own.select(*[F.col(c).alias(f"_{c}") for c in own.columns], cell_of(F.col("pickup_lat"), F.col("pickup_lon"), km).alias("start"),
                        cell_of(F.col("dropoff_lat"), F.col("dropoff_lon"), km).alias("end"), slot(F.col("pickup_time")).alias("slot"))
    asked = (own.withColumn("start", F.explode(cells_around(F.col("pickup_lat"), F.col("pickup_lon"), km)))
                .withColumn("end", F.explode(cells_around(F.col("dropoff_lat"), F.col("dropoff_lon"), km)))
                .withColumn("slot", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: slot(F.col("pickup_time")) + k))))
    near = asked.join(stored, ["start", "end", "slot"]).where(F.col("ride_id") != F.col("_ride_id"))
    near = near.where(F.abs(F.unix_micros("pickup_time") - F.unix_micros("_pickup_time")) <= minutes * 60_000_000)
    distance = lambda place: haversine_km(F.col(f"{place}_lat"), F.col(f"{place}_lon"), F.col(f"_{place}_lat"), F.col(f"_{place}_lon"))
    pairs = near.select("trip_seq", F.col("_trip_seq").alias("partner_seq"), distance("pickup").alias("pickup_km"), distance("dropoff").alias("dropoff_km"))
    pairs = pairs.where((F.col("pickup_km") <= km) & (F.col("dropoff_km") <= km))
    best = F.min(F.struct((F.col("pickup_km") + F.col("dropoff_km")).alias("sum"), "partner_seq", "pickup_km", "dropoff_km"))
    return pairs.groupBy("trip_seq").agg(best.alias("_b")).select("trip_seq", "_b.partner_seq", "_b.pickup_km", "_b.dropoff_km")


#: Steps of coarseness: how many 0.01-degree cells a zone is wide, and the period in seconds.
LEVELS = ((1, 3600), (5, 86400), (25, 86400))


def share_groups(trips: DataFrame, k: int = 5) -> tuple[DataFrame, DataFrame]:
    """Groups of complete trips that cover at least ``k`` rides, and the trips that no group covers.

    Trips are grouped by pickup zone, dropoff zone and period.  Those in groups of fewer rides are
    grouped again at the next, coarser of ``LEVELS``.
    """
    group = ["o_lat", "o_lon", "d_lat", "d_lon", "period_start"]
    zone = lambda c, factor: F.floor(F.floor(F.col(c) / 0.01) / factor)
    published, left = None, trips.checkpoint()
    for level, (factor, seconds) in enumerate(LEVELS, 1):
        zoned = left.withColumns({"o_lat": zone("pickup_lat", factor), "o_lon": zone("pickup_lon", factor), "d_lat": zone("dropoff_lat", factor),
                                  "d_lon": zone("dropoff_lon", factor), "period_start": floor_to(F.col("pickup_time"), seconds)})
        # Rides are counted first, so that a busy group is added up by ride and not gathered.
        rides = zoned.groupBy(*group, "ride_id").agg(F.count("*").alias("trips"), F.sum("fare").alias("fares"), F.count("fare").alias("paid"),
                                                     F.sum(seconds_between(F.col("dropoff_time"), F.col("pickup_time"))).alias("seconds"))
        groups = rides.groupBy(*group).agg(F.count("*").alias("rides"), *[F.sum(c).alias(c) for c in ("trips", "fares", "paid", "seconds")]).where(F.col("rides") >= k)
        rows = groups.select(F.lit(level).alias("level"), *group, "trips", (F.col("fares") / F.when(F.col("paid") > 0, F.col("paid"))).alias("avg_fare"),
                             (F.col("seconds") / F.col("trips")).alias("avg_seconds"))
        published = rows if published is None else published.union(rows)
        left = zoned.join(groups.select(*group), group, "left_anti").select(*trips.columns).checkpoint()
    return published, left
