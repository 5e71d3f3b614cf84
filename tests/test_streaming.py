"""Streaming jobs: restarts on one checkpoint, closed windows, late data and idempotent batches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import messages_df
from wharf.sources.streams import message_stream
from wharf.streaming import jobs
from wharf.streaming.seen import SeenIds


def _land(spark, folder, name, rows):
    messages_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, name))


def _ride(i, ts_ms, ride="r1"):
    return ('{"ride_id":"%s","point_idx":%d,"latitude":40.7,"longitude":-73.9,'
            '"timestamp":"2026-05-04T00:00:%02d.000Z","meter_reading":3.5}' % (ride, i, (ts_ms // 1000) % 60))


def test_archive_resumes_and_drops_late_rows(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    t0 = 1777852800000  # 2026-05-04T00:00:00Z
    first = [(i, f"m{i}", "2026-05-04 00:00:00", {"ts": str(t0 + i * 1000)}, f"v{i}") for i in range(12)]
    first.append((12, "m12", "2026-05-04 00:00:00", {}, "no-time"))
    _land(spark, land, "b1", first)

    def run():
        msgs = jobs.with_event_time(message_stream(spark, land + "/*"))
        jobs.archive_windows(msgs, out, ck, window_seconds=5, available_now=True).awaitTermination()

    run()
    rows1 = spark.read.parquet(f"{out}/rows")
    # Events at 0..11 s: windows [0,5) and [5,10) closed; [10,15) still open.
    assert sorted(r["value"] for r in rows1.collect()) == [f"v{i}" for i in range(10)]
    late_and_new = [(20, "m20", "2026-05-04 00:00:30", {"ts": str(t0 + 2000)}, "late"),
                    (21, "m21", "2026-05-04 00:00:30", {"ts": str(t0 + 30000)}, "v30"),
                    (22, "m22", "2026-05-04 00:00:30", {"ts": str(t0 + 11000)}, "v11")]
    _land(spark, land, "b2", late_and_new)
    run()
    values = sorted(r["value"] for r in spark.read.parquet(f"{out}/rows").collect())
    # The second run closes [10,15) with v10, v11 (twice delivered here once) and drops the late row.
    assert values == sorted([f"v{i}" for i in range(12)] + ["v11"])
    assert "late" not in values
    windows = [w for b in os.listdir(f"{out}/text") if b.startswith("batch_id=")
               for w in os.listdir(f"{out}/text/{b}") if w.startswith("window_id=")]
    assert len(windows) == len(set(windows)) == 3


def test_dedup_keeps_late_first_deliveries_and_writes_rows_once(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    batches = [[(1, "a", "2026-05-04 06:00:00", {}, "x"), (2, "b", "2026-05-04 06:00:01", {}, "y"), (3, "a", "2026-05-04 06:00:00", {}, "x")],
               [(4, "a", "2026-05-04 06:00:00", {}, "x"), (5, "late", "2026-05-04 01:00:00", {}, "z")],
               [(6, "late", "2026-05-04 01:00:00", {}, "z"), (7, "b", "2026-05-04 07:30:00", {}, "again, out of reach")]]
    for number, rows in enumerate(batches):
        _land(spark, land, f"b{number}", rows)
        jobs.dedup_messages(message_stream(spark, land + "/*"), out, ck, available_now=True).awaitTermination()
    assert sorted(r["seq"] for r in spark.read.parquet(f"{out}/rows").collect()) == [1, 2, 5, 7]


def test_ride_state_takes_late_points_and_redeliveries(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    point = lambda ride, minute, status: '{"ride_id":"%s","timestamp":"2026-05-04T00:%02d:00Z","ride_status":"%s"}' % (ride, minute, status)
    batches = [[(1, "a", "2026-05-04 00:01:00", {}, point("r", 1, "pickup")), (2, "b", "2026-05-04 05:00:00", {}, point("other", 1, "pickup"))],
               [(3, "c", "2026-05-04 00:09:00", {}, point("r", 9, "dropoff")), (4, "d", "2026-05-04 00:09:00", {}, point("r", 9, "enroute"))],
               [(5, "c", "2026-05-04 00:09:00", {}, point("r", 9, "dropoff"))]]
    for number, rows in enumerate(batches):
        _land(spark, land, f"b{number}", rows)
        jobs.latest_ride_state(message_stream(spark, land + "/*"), out, ck, available_now=True).awaitTermination()
    state = {r["ride_id"]: (r["ride_status"], r["seq"], r["points"]) for r in jobs.resolve_ride_state(spark, out).collect()}
    assert state == {"r": ("dropoff", 5, 3), "other": ("pickup", 2, 1)}
    counts = spark.read.parquet(f"{out}/status_counts").where("batch_id = 2").collect()
    assert {r["ride_status"]: r["rides"] for r in counts} == {"dropoff": 1, "pickup": 1}


def test_alerts_carry_state_across_batches(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    lines = ["d1,1,30", "d1,2,36", "d1,3,37", "d2,1,40", "d1,4,20"]
    _land(spark, land, "b1", [(i, f"m{i}", "2026-05-04 00:00:00", {}, v) for i, v in enumerate(lines)])
    run = lambda: jobs.temperature_alerts(message_stream(spark, land + "/*"), out, ck, 35.0, available_now=True, chunk=2).awaitTermination()
    run()
    _land(spark, land, "b2", [(10, "x", "2026-05-04 00:00:01", {}, "d1,5,38"), (11, "y", "2026-05-04 00:00:01", {}, "d2,2,41")])
    run()
    _land(spark, land, "b3", [(20, "z", "2026-05-04 00:00:02", {}, "d2,3,50"), (21, "w", "2026-05-04 00:00:02", {}, "d3,1,34")])
    run()
    got = sorted(r["seq"] for r in spark.read.parquet(f"{out}/alerts").collect())
    assert got == [1, 3, 10]


def test_ride_state_counts_follow_status_changes(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")

    def point(ride, sec, status):
        return ('{"ride_id":"%s","timestamp":"2026-05-04T00:00:%02dZ","ride_status":"%s","latitude":40.7,'
                '"longitude":-73.9}' % (ride, sec, status))

    _land(spark, land, "b1", [(1, "a", "2026-05-04 00:00:01", {}, point("r1", 1, "pickup")),
                              (2, "b", "2026-05-04 00:00:02", {}, point("r2", 2, "enroute")),
                              (3, "a", "2026-05-04 00:00:01", {}, point("r1", 1, "pickup"))])
    run = lambda: jobs.latest_ride_state(message_stream(spark, land + "/*"), out, ck, available_now=True).awaitTermination()
    run()
    _land(spark, land, "b2", [(4, "c", "2026-05-04 00:00:09", {}, point("r1", 9, "dropoff")),
                              (5, "d", "2026-05-04 00:00:09", {}, point("r2", 0, "pickup"))])
    run()
    state = {r["ride_id"]: (r["ride_status"], r["points"]) for r in jobs.resolve_ride_state(spark, out).collect()}
    assert state == {"r1": ("dropoff", 2), "r2": ("enroute", 2)}
    counts = spark.read.parquet(f"{out}/status_counts")
    last = counts.agg({"batch_id": "max"}).first()[0]
    got = {r["ride_status"]: r["rides"] for r in counts.where(f"batch_id = {last}").collect()}
    assert got == {"dropoff": 1, "enroute": 1}


def test_ride_state_compaction_keeps_the_same_state(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")

    def point(ride, sec, status):
        return '{"ride_id":"%s","timestamp":"2026-05-04T00:00:%02dZ","ride_status":"%s"}' % (ride, sec, status)

    def run():
        jobs.latest_ride_state(message_stream(spark, land + "/*"), out, ck, available_now=True).awaitTermination()

    _land(spark, land, "b1", [(1, "a", "2026-05-04 00:00:01", {}, point("r1", 1, "pickup"))])
    run()
    jobs.compact_ride_state(spark, out)
    _land(spark, land, "b2", [(2, "b", "2026-05-04 00:00:05", {}, point("r1", 5, "dropoff")),
                              (3, "c", "2026-05-04 00:00:05", {}, point("r2", 5, "pickup"))])
    run()
    state = {r["ride_id"]: (r["ride_status"], r["points"]) for r in jobs.resolve_ride_state(spark, out).collect()}
    assert state == {"r1": ("dropoff", 2), "r2": ("pickup", 1)}


def test_old_ids_go_and_results_stay(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    ride = lambda k: '{"ride_id":"r%d","timestamp":"2026-05-04T%02d:00:00Z","ride_status":"%s"}' % (k % 2, k, "pickup" if k < 4 else "dropoff")
    for k in range(8):
        # Each hour brings a new message and the one of the hour before once more.
        rows = [(10 * k + j, f"m{i}", f"2026-05-04 {i:02d}:30:00", {}, ride(i)) for j, i in enumerate([k, max(k - 1, 0)])]
        _land(spark, land, f"b{k}", rows)
    stream = message_stream(spark, land + "/*", max_files_per_trigger=1)
    jobs.dedup_messages(stream, f"{out}/dedup", str(tmp_path / "ck1"), delay_seconds=3600, available_now=True).awaitTermination()
    jobs.latest_ride_state(stream, f"{out}/state", str(tmp_path / "ck2"), delay_seconds=3600, snapshot_every=3, available_now=True).awaitTermination()
    assert sorted(r["message_id"] for r in spark.read.parquet(f"{out}/dedup/rows").collect()) == [f"m{k}" for k in range(8)]
    state = {r["ride_id"]: (r["ride_status"], r["points"]) for r in jobs.resolve_ride_state(spark, f"{out}/state").collect()}
    assert state == {"r0": ("dropoff", 4), "r1": ("dropoff", 4)}
    counts = spark.read.parquet(f"{out}/state/status_counts")
    assert [tuple(r) for r in counts.where("batch_id = 7").select("ride_status", "rides").collect()] == [("dropoff", 2)]
    assert [tuple(r) for r in counts.where("batch_id = 2").select("ride_status", "rides").collect()] == [("pickup", 2)]
    for name, most in (("dedup", 5), ("state", 4)):
        held = {f for f in os.listdir(f"{out}/{name}/seen/ids") if f.startswith("batch_id")}
        assert "batch_id=0" not in held and "batch_id=7" in held and len(held) <= most


def test_seen_ids_of_an_hour_are_stored_together(spark, tmp_path):
    root = str(tmp_path / "seen")
    seen = SeenIds(root, "message_id string", 7200)
    # Messages without a publish time have the hour -1; one id is null and one comes twice.
    rows = [(None if k == 5 else f"m{k % 39}", k % 4 - 1) for k in range(40)]
    seen.add(spark.createDataFrame(rows, "message_id string, publish_hour int").repartition(8), 0, [-1, 0, 1, 2])
    files = {hour: [f for f in os.listdir(f"{root}/ids/batch_id=0/publish_hour={hour}") if f.endswith(".parquet")] for hour in (-1, 0, 1, 2)}
    assert all(len(names) == 1 for names in files.values())
    assert sorted(map(tuple, seen.read(spark, 1, [-1, 0, 1, 2]).collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, seen.read(spark, 1, [0]).collect()), key=str) == sorted((r for r in rows if r[1] == 0), key=str)
    # A batch without ids changes nothing.
    seen.add(spark.createDataFrame([], "message_id string, publish_hour int"), 1, [])
    assert seen.read(spark, 2, [-1, 0, 1, 2]).count() == 40
