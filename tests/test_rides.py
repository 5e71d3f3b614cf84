"""Ride parsing, cells, upserts and per-ride queries."""

from __future__ import annotations

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from tests import reference as ref
from tests.conftest import messages_df
from wharf.operators import rides as rideops
from wharf.plans import rides as rideplans
from wharf.session import read_table

# Made-up ride points: one with every field, one without a status and an index.
RIDE = "a11ce000-1111-4222-8333-444455556666"
FULL = ('{"ride_id":"%s","point_idx":12,"latitude":40.5,"longitude":-73.75,"timestamp":"2026-05-04T03:15:20.25-04:00",'
        '"meter_reading":8.125,"meter_increment":0.0625,"ride_status":"pickup","passenger_count":2}' % RIDE)
SPARSE = '{"ride_id":"%s","latitude":40.5,"timestamp":"2026-05-04T07:15:21Z"}' % RIDE
TS = {"ts": "1777878920250"}


def test_full_and_sparse_rides_become_cells(spark):
    df = messages_df(spark, [(1, "m1", "2026-05-04 07:15:22", TS, FULL), (2, "m2", "2026-05-04 07:15:23", TS, SPARSE)])
    cells = rideops.ride_cells(rideops.parse_rides(df)).collect()
    seconds = int(datetime(2026, 5, 4, 7, 15, 20, tzinfo=timezone.utc).timestamp())
    written = {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in cells}
    first, second = (f"{RIDE}#{2**63 - 1 - seconds - k}" for k in (0, 1))
    assert written == {(first, "geo", "lat"): "40.5", (first, "geo", "lon"): "-73.75", (first, "meta", "ts"): "2026-05-04T03:15:20.25-04:00",
                       (first, "meta", "status"): "pickup", (first, "fare", "meter"): "8.125", (first, "fare", "meterinc"): "0.0625",
                       (first, "fare", "psngrs"): "2", (second, "geo", "lat"): "40.5", (second, "meta", "ts"): "2026-05-04T07:15:21Z"}


def test_values_of_the_wrong_type_are_rejected(spark):
    time = '"timestamp":"2026-05-04T00:00:00Z"'
    bad = ['{"ride_id":5,%s}', '{"ride_id":true,%s}', '{"ride_id":{"a":1},%s}', '{"ride_id":"r",%s}] {}', '{"ride_id":"r",%s},{"ride_id":"s"}',
           '{"ride_id":"r","latitude":"NaN",%s}', '{"ride_id":"r","latitude":NaN,%s}', '{"ride_id":"r","longitude":"Infinity",%s}',
           '{"ride_id":"r","meter_reading":"3.5f",%s}', '{"ride_id":"r","point_idx":"3d",%s}', "{'ride_id':7,%s}"]
    good = ["{'ride_id':'r1','extra':{'ride_id':7},%s}", '{"ride_id":"5",%s}', '{"ride_id":"r","latitude":"3.5",%s}', '{"extra":{"ride_id":5},"ride_id":"r",%s}']
    df = messages_df(spark, [(i, f"m{i}", "2026-05-04 00:00:00", {}, v % time) for i, v in enumerate(bad + good)])
    assert sorted(r["seq"] for r in rideops.parse_rides(df).collect()) == list(range(len(bad), len(bad) + len(good)))


def test_dirty_payloads(spark):
    rows = [
        (1, "a", "2026-05-04 00:00:00", TS, '{"ride_id":"r1","point_idx":"51","timestamp":"2026-05-04T00:00:00Z","passenger_count":3.0}'),
        (2, "b", "2026-05-04 00:00:00", TS, '{"ride_id":"r1","point_idx":44.5,"timestamp":"2026-05-04T00:00:00Z"}'),
        (3, "c", "2026-05-04 00:00:00", TS, '[{"ride_id":"r1","timestamp":"2026-05-04T00:00:00Z"}]'),
        (4, "d", "2026-05-04 00:00:00", TS, 'null'),
        (5, "e", "2026-05-04 00:00:00", TS, '{}'),
        (6, "f", "2026-05-04 00:00:00", TS, '   '),
        (7, "g", "2026-05-04 00:00:00", TS, '{"ride_id":"r1","timestamp":"2026-05-04T00:00:00Z"} trailing'),
        (8, "h", "2026-05-04 00:00:00", TS, '{"ride_id":"r1","timestamp":"2026-05-04T00:00"}'),
        (9, "i", "2026-05-04 00:00:00", TS, '{"ride_id":"r1","timestamp":"1969-12-31T23:59:59.5Z"}'),
        (10, "j", "2026-05-04 00:00:00", TS, '{"ride_id":"r1","Ride_Status":"x","timestamp":"2026-05-04T00:00-04:00"}'),
        (11, "k", "2026-05-04 00:00:00", {"ts": "soon"}, '{"ride_id":"r1","timestamp":"2026-05-04T00:00:00Z"}'),
        (12, "l", "2026-05-04 00:00:00", TS, '{"ride_id": "r1", "timest'),
        (13, "m", "2026-05-04 00:00:00", TS, '\n {"ride_id":"r1","ride_status":"","timestamp":"2026-05-04T00:00:00.123456789Z"}\n'),
    ]
    df = messages_df(spark, rows)
    valid = {r["seq"]: r for r in rideops.parse_rides(df).collect()}
    assert set(valid) == {1, 10, 11, 13}
    assert valid[1]["point_idx"] == 51 and valid[1]["passenger_count"] == 3
    assert valid[10]["ride_status"] is None
    assert str(valid[13]["point_time"]) == "2026-05-04 00:00:00.123456"
    rejected = {r["seq"]: r["reason"] for r in rideops.ride_rejects(df).collect()}
    assert set(rejected) == {2, 3, 4, 5, 6, 7, 8, 9, 11, 12}
    assert all(rejected.values())
    cells = {(r["qualifier"], r["value"]) for r in rideops.ride_cells(rideops.parse_rides(df)).where("seq = 13").collect()}
    assert ("status", "") in cells


def _reference_rides(pdf: pd.DataFrame):
    out = {}
    for row in pdf.itertuples():
        r = ref.ride(row.value)
        if r is not None:
            out[row.seq] = r
    return out


def test_parse_matches_reference_on_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        m = read_table(spark, folder, "ride_messages")
        pdf = m.select("seq", "value").toPandas()
        expected = _reference_rides(pdf)
        got = {r["seq"]: r for r in rideops.parse_rides(m).collect()}
        assert set(got) == set(expected), folder
        for seq, e in expected.items():
            g = got[seq]
            for f in ("ride_id", "point_idx", "latitude", "longitude", "timestamp_text", "epoch_seconds",
                      "meter_reading", "meter_increment", "ride_status", "passenger_count"):
                assert g[f] == e[f], (seq, f, g[f], e[f])
            assert g["point_time"].replace(tzinfo=None) == e["point_time"].replace(tzinfo=None), seq


def test_cells_and_rejects_match_reference(spark, sf001):
    m = read_table(spark, sf001, "ride_messages")
    pdf = m.select("seq", "publish_time", "attributes", "value").toPandas()
    expected_cells, accepted = set(), set()
    for row in pdf.itertuples():
        r = ref.ride(row.value)
        if r is None:
            continue
        for c in ref.ride_cells(r):
            expected_cells.add((row.seq,) + c)
        if ref.attr_time(dict(row.attributes) if row.attributes is not None else {}) is not None:
            accepted.add(row.seq)
    got = {tuple(r) for r in rideops.ride_cells(rideops.parse_rides(m)).select("seq", "row_key", "family", "qualifier", "value").collect()}
    assert got == expected_cells
    rejected = {r["seq"] for r in rideops.ride_rejects(m).collect()}
    assert rejected == set(pdf["seq"]) - accepted


def test_points_are_first_deliveries(spark, sf001):
    p = rideplans.ride_dedup_points(spark, sf001)
    assert p.count() == p.select("message_id").distinct().count()
    firsts = (rideops.parse_rides(read_table(spark, sf001, "ride_messages"))
              .groupBy("message_id").agg(F.min("seq").alias("seq")))
    assert p.join(firsts, ["message_id", "seq"]).count() == p.count()
