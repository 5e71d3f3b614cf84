"""Plan shape: one parse per payload, no Python UDFs in batch queries, no shuffle in log extraction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import messages_df
from wharf.operators import logs as logops
from wharf.operators import rides as rideops
from wharf.plans import logs, rides, telemetry
from wharf.session import read_table
from wharf.sources.streams import message_stream
from wharf.streaming import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ride_parse_runs_from_json_once(spark, sf001):
    plan = _plan(rideops.parse_rides(read_table(spark, sf001, "ride_messages")))
    # The ids of suspect payloads are looked up by a second, small parse.
    assert plan.count("from_json(ArrayType(") == 1 and plan.count("from_json(") == 2


def test_log_lines_need_no_shuffle(spark, sf001):
    files = read_table(spark, sf001, "log_files").repartition(8)
    plan = _plan(logops.log_lines(files))
    assert plan.count("Exchange") == 1


def test_dedup_shuffles_only_what_a_query_reads(spark, sf001):
    plan = _plan(rides.ride_active_per_minute(spark, sf001))
    first = next(line for line in plan.split("\n") if "partial_min_by" in line)
    assert "point_time" in first and "latitude" not in first and "ride_status" not in first


def test_ordered_queries_need_few_shuffles(spark, sf001):
    for query in (rides.ride_trip_distance, rides.ride_status_profile, telemetry.telemetry_device_sessions, logs.log_client_sessions):
        plan = _plan(query(spark, sf001))
        assert plan.count("Exchange hashpartitioning") <= 3, query.__name__


def test_stored_rides_are_spread_before_they_unfold_to_cells(spark, tmp_path, monkeypatch):
    # Made-up rides: one delivered twice, one without fields, one without an event time, and a text that is no ride.
    ride = '{"ride_id":"%s","timestamp":"2026-05-04T00:00:%02dZ","latitude":%d}'
    rows = [(1, "a", "2026-05-04 00:00:01", {"ts": "1777852801000"}, ride % ("r2", 1, 40)), (2, "a", "2026-05-04 00:00:01", {"ts": "1777852801000"}, ride % ("r2", 1, 40)),
            (3, "b", "2026-05-04 00:00:02", {"ts": "1777852802000"}, '{"ride_id":"r1","timestamp":"2026-05-04T00:00:02Z"}'),
            (4, "c", "2026-05-04 00:00:03", {}, ride % ("r1", 3, 41)), (5, "d", "2026-05-04 00:00:04", {"ts": "1777852804000"}, "no ride"), (6, "e", "2026-05-04 00:00:05", {}, None)]
    messages_df(spark, rows).write.parquet(str(tmp_path / "land"))
    plans, write = [], jobs.write_batch
    monkeypatch.setattr(jobs, "write_batch", lambda df, root, batch_id: (plans.append(_plan(df)), write(df, root, batch_id)))
    out = str(tmp_path / "out")
    jobs.ingest_ride_cells(message_stream(spark, str(tmp_path / "land")), out, str(tmp_path / "ck"), available_now=True).awaitTermination()
    assert plans[0].index("Generate inline(array(struct(family") < plans[0].index("rangepartitioning")
    stored = spark.read.parquet(f"{out}/cells").select("seq", "row_key", "qualifier", "value", F.col("_metadata.file_name").alias("file")).collect()
    key = lambda ride, second: f"{ride}#{2**63 - 1 - 1777852800 - second}"
    assert sorted(r[:4] for r in stored) == [(k, key("r2", 1), *cell) for k in (1, 2) for cell in (("lat", "40.0"), ("ts", "2026-05-04T00:00:01Z"))] + [
        (3, key("r1", 2), "ts", "2026-05-04T00:00:02Z")]
    for file in {r["file"] for r in stored}:
        keys = [r["row_key"] for r in stored if r["file"] == file]
        assert keys == sorted(keys)
    rejects = {r["seq"]: (r["raw"], r["reason"]) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects.keys() == {4, 5, 6} and rejects[4] == (rows[3][4], "no usable ts attribute") and rejects[5] == ("no ride", "not a JSON object") and rejects[6][0] is None
