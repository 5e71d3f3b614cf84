"""Trips and what is made of them, against plain loops over the same points."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wharf.operators import trips as tripops
from wharf.plans import trips as plans
from wharf.plans.rides import points


def km_between(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def plain_trips(rows):
    rides, out, outside = defaultdict(list), {}, set()
    for r in rows:
        rides[r["ride_id"]].append(r)
    for ride in rides.values():
        trip = None
        for r in sorted(ride, key=lambda r: (r["point_time"], r["point_idx"] is not None, r["point_idx"] or 0, r["seq"])):
            if r["ride_status"] == "pickup":
                trip = out[r["seq"]] = {"start": r, "end": None, "points": 0, "km": 0.0, "at": None}
            if trip is None:
                outside.add(r["seq"])
                continue
            trip["points"] += 1
            if r["latitude"] is not None and r["longitude"] is not None:
                if trip["at"]:
                    trip["km"] += km_between(*trip["at"], r["latitude"], r["longitude"])
                trip["at"] = r["latitude"], r["longitude"]
            if r["ride_status"] == "dropoff":
                trip["end"], trip = r, None
    return out, outside


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_equal_a_loop_over_each_ride(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected, outside = plain_trips(points(spark, tables, *tripops.POINT_COLUMNS).collect())
    found = {r["trip_seq"]: r for r in plans.job_trip_table_query(spark, tables).collect()}
    assert found.keys() == expected.keys() and outside
    for seq, trip in expected.items():
        row, start, end = found[seq], trip["start"], trip["end"] or defaultdict(lambda: None)
        assert (row["ride_id"], row["pickup_time"], row["pickup_lat"], row["pickup_lon"], row["points"]) == (
            start["ride_id"], start["point_time"], start["latitude"], start["longitude"], trip["points"])
        assert (row["dropoff_time"], row["dropoff_lat"], row["dropoff_lon"], row["fare"]) == (end["point_time"], end["latitude"], end["longitude"], end["meter_reading"])
        assert math.isclose(row["km"], trip["km"], rel_tol=1e-9, abs_tol=1e-9)


def test_partners_equal_comparing_every_pair(spark, sf001):
    trips = tripops.complete(plans.job_trip_table_query(spark, sf001)).cache()
    rows, expected = trips.collect(), {}
    for a in rows:
        fits = []
        for b in rows:
            if a["ride_id"] != b["ride_id"] and abs((a["pickup_time"] - b["pickup_time"]).total_seconds()) <= 3600:
                start, end = (km_between(a[f"{p}_lat"], a[f"{p}_lon"], b[f"{p}_lat"], b[f"{p}_lon"]) for p in ("pickup", "dropoff"))
                if start <= 5 and end <= 5:
                    fits.append((start + end, b["trip_seq"]))
        if fits:
            expected[a["trip_seq"]] = min(fits)[1]
    assert expected and {r["trip_seq"]: r["partner_seq"] for r in tripops.best_partners(trips, 5.0, 60).collect()} == expected


def test_published_groups_cover_enough_rides_and_lose_no_trip(spark, sf001):
    trips = tripops.complete(plans.job_trip_table_query(spark, sf001)).cache()
    groups, withheld = tripops.share_groups(trips, 3)
    published, left, expected = groups.collect(), trips.collect(), []
    for level, (factor, seconds) in enumerate(tripops.LEVELS, 1):
        found = defaultdict(list)
        for t in left:
            zone = tuple(math.floor(math.floor(t[c] / 0.01) / factor) for c in ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"))
            found[zone, int(t["pickup_time"].timestamp()) // seconds].append(t)
        large = {g: ts for g, ts in found.items() if len({t["ride_id"] for t in ts}) >= 3}
        expected += [(level, *zone, len(ts)) for (zone, _), ts in large.items()]
        left = [t for g, ts in found.items() if g not in large for t in ts]
    assert published and sorted((r["level"], r["o_lat"], r["o_lon"], r["d_lat"], r["d_lon"], r["trips"]) for r in published) == sorted(expected)
    assert withheld.count() == len(left) == trips.count() - sum(r["trips"] for r in published)


def test_nearest_reading_equals_brute_force(spark):
    # Made-up places on both sides of the date line and near a pole.
    start = "2026-05-04 00:00:00"
    place = [(k * 37 % 101 * 0.0031 + (89.5 if k % 5 == 0 else 10), (179.9 + k * 53 % 97 * 0.0023 + 180) % 360 - 180) for k in range(120)]
    rides = [(k, f"r{k}", 600 * (k % 9), *place[k]) for k in range(60)]
    sent = [(k, f"d{k % 4}", 600 * (k % 9) - 60 * (k % 40), float(k), *place[-1 - k]) for k in range(120)] + [(500, "d9", 0, 1.0, *place[0]), (501, "d9", 0, 2.0, *place[0])]
    at = lambda c: F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + F.col(c))
    pickups = spark.createDataFrame(rides, "seq long, ride_id string, s long, latitude double, longitude double").withColumn("pickup_time", at("s")).drop("s")
    readings = spark.createDataFrame(sent, "reading_seq long, device_id string, s long, temp double, lat double, lon double").withColumn("reading_time", at("s")).drop("s")
    expected = {}
    for seq, _, t, lat, lon in rides:
        fits = [(km_between(lat, lon, y, x), t - s, -n, temp) for n, _, s, temp, y, x in sent if 0 <= t - s <= 1800 and km_between(lat, lon, y, x) <= 10]
        expected[seq] = min(fits)[3] if fits else None
    found = {r["seq"]: r["temp"] for r in plans.nearest_reading(pickups, readings, 10.0, 30).collect()}
    assert found == expected and None in expected.values() and len(set(expected.values())) > 10


def test_only_pickups_without_a_near_reading_search_further(spark, monkeypatch):
    # Made-up places north of each pickup; the last has no reading within reach.
    offsets = [0.0005, 0.003, 0.015, 0.07, 0.2]
    at = "timestamp'2026-05-04 00:10:00' as"
    pickups = spark.createDataFrame([(k, f"r{k}", 10.0, float(k)) for k in range(5)], "seq long, ride_id string, latitude double, longitude double").selectExpr("*", f"{at} pickup_time")
    rows = [(9 * k + n, f"d{n}", float(n), 10.0 + step, float(k)) for k in range(5) for n, step in enumerate(offsets[k:])]
    readings = spark.createDataFrame(rows, "reading_seq long, device_id string, temp double, lat double, lon double").selectExpr("*", f"{at} reading_time")
    asked, search = [], plans.nearest_within
    monkeypatch.setattr(plans, "nearest_within", lambda left, *rest: asked.append(left.count()) or search(left, *rest))
    found = {r["seq"]: r["km"] for r in plans.nearest_reading(pickups, readings, 10.0, 30).collect()}
    assert asked == [5, 4, 3, 2] and found[4] is None
    assert all(math.isclose(found[k], km_between(10.0, 0, 10.0 + offsets[k], 0), rel_tol=1e-6) for k in range(4))


def test_hotspots_equal_the_full_box(spark):
    days = ["2026-05-04", "2026-05-05", "2026-05-07"]
    drops = [(k % 5, k * k % 7 - 3, days[k % 3]) for k in range(60)] + [(2, 0, days[0])] * 20
    frame = spark.createDataFrame(drops, "cell_lat long, cell_lon long, day string").withColumn("day", F.to_date("day"))
    counts = defaultdict(int)
    for lat, lon, day in drops:
        counts[lat, lon, int(day[-1])] += 1
    sides = [range(min(x), max(x) + 1) for x in zip(*counts)]
    box = [(a, b, c) for a in sides[0] for b in sides[1] for c in sides[2]]
    n, mean = len(box), sum(counts.values()) / len(box)
    spread = math.sqrt(sum((counts.get(c, 0) - mean) ** 2 for c in box) / n)
    rows = plans.hotspots(frame).collect()
    assert len(rows) == len([c for c in counts if counts[c]])
    for r in rows:
        cell = r["cell_lat"], r["cell_lon"], r["day"].day
        around = [c for c in box if all(abs(x - y) <= 1 for x, y in zip(c, cell))]
        w = len(around)
        z = (sum(counts.get(c, 0) for c in around) - mean * w) / (spread * math.sqrt((n * w - w * w) / (n - 1)))
        assert r["dropoffs"] == counts[cell] and math.isclose(r["z"], z, rel_tol=1e-9)
    assert [r["z"] for r in plans.hotspots(frame.limit(1)).collect()] == [None] and plans.hotspots(frame.limit(0)).count() == 0
