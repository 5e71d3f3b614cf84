"""Streaming alerts and the stream of whole files: restarts, late arrivals and any batch boundaries."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import reference as ref
from tests.conftest import messages_df
from tests.test_deliveries import deliveries, micros
from wharf.session import read_table
from wharf.sinks.files import read_snapshot
from wharf.sources.streams import message_stream
from wharf.sources.whole_files import find_files, read_all_files, watch_files
from wharf.streaming.alerts import error_alerts, overdue_rides

HOUR = 3_600_000_000


def overdue(rows, limit=2 * HOUR, delay=24 * HOUR):
    """``seq`` of every pickup that is due and has no dropoff in time, counting all messages."""
    clock, seen, points = max(r[2] for r in rows), set(), []
    for seq, message, _, _, value in rows:
        ride = ref.ride(value)
        if ride and message not in seen:
            points.append((seq, ride["ride_id"], ride["ride_status"], micros(ride["point_time"])))
            seen.add(message)
    ends = {}
    for _, ride, status, time in points:
        if status == "dropoff":
            ends.setdefault(ride, []).append(time)
    return sorted(seq for seq, ride, status, time in points if status == "pickup" and time + limit + delay < clock
                  and not any(time <= end <= time + limit for end in ends.get(ride, [])))


@pytest.mark.parametrize("limit_minutes", [120, 7])
def test_overdue_rides_equal_a_plain_loop_for_any_batches(spark, sf001, tmp_path, limit_minutes):
    rows, table = deliveries(spark, sf001, "ride_messages"), read_table(spark, sf001, "ride_messages")
    expected = overdue(rows, limit_minutes * HOUR // 60)
    assert len(expected) > 10
    for cuts in (1, 3):
        base, edges = str(tmp_path / str(cuts)), [rows[k * len(rows) // cuts][0] for k in range(cuts)] + [2 ** 63 - 1]
        for part in range(cuts):
            table.where(F.col("seq").between(edges[part], edges[part + 1] - 1)).coalesce(1).write.parquet(f"{base}/in/part{part}")
            # A new query for each part: the job stops and resumes from its checkpoint.
            overdue_rides(message_stream(spark, f"{base}/in/*"), f"{base}/out", f"{base}/ck", limit_minutes * 60, available_now=True).awaitTermination()
        alerts = spark.read.parquet(f"{base}/out/alerts")
        assert sorted(r["seq"] for r in alerts.collect()) == expected
        pending = spark.read.parquet(f"{base}/out/pending/batch_id={cuts - 1}").count()
        assert pending <= sum((ref.ride(r[4]) or {}).get("ride_status") == "pickup" for r in rows) - len(expected)


def test_alerts_fall_due_once_and_state_is_forgotten(spark, tmp_path):
    def point(seq, message, published, ride, status, time):
        # Made-up ride points.
        value = json.dumps({"ride_id": ride, "timestamp": f"2026-05-04T{time}Z", "ride_status": status})
        return seq, message, f"2026-05-{published}", {}, value

    batches = [
        [point(1, "a", "04 10:00:00", "late end", "pickup", "10:00:00"), point(2, "b", "04 10:00:00", "no end", "pickup", "10:00:00"),
         point(3, "c", "04 10:00:00", "edge", "pickup", "10:00:00"), point(4, "d", "04 12:00:00", "edge", "dropoff", "12:00:00")],
        [point(5, "e", "05 12:00:00", "late end", "dropoff", "11:00:00"), point(6, "b", "04 10:00:00", "no end", "pickup", "10:00:00")],
        [(7, "f", "2026-05-05 12:00:01", {}, "not a ride")],
        [point(8, "b", "04 10:00:00", "no end", "pickup", "10:00:00"), (9, "g", "2026-05-09 00:00:00", {}, "")],
    ]
    alerts = []
    for k, batch in enumerate(batches):
        messages_df(spark, batch).coalesce(1).write.parquet(f"{tmp_path}/in/part{k}")
        overdue_rides(message_stream(spark, f"{tmp_path}/in/*"), f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True).awaitTermination()
        alerts.append([r["seq"] for r in spark.read.parquet(f"{tmp_path}/out/alerts").collect()])
    assert alerts == [[], [], [2], [2]]
    assert all(spark.read.parquet(f"{tmp_path}/out/{state}/batch_id=3").count() == 0 for state in ("pending", "dropoffs"))


def write_file(folder, name, text, modified):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    os.utime(path, (modified, modified))


def test_whole_files_of_any_name_are_read_once(spark, tmp_path):
    folder = str(tmp_path / "in")
    names = ["a/_hidden.json", "a/.dot.json", "b/empty.json", "b/with space (1).json"]
    for k, name in enumerate(names):
        write_file(folder, name, "" if "empty" in name else f"{name}\r\né", 100 + k)
    rows = read_all_files(spark, f"{folder}/*/*.json").orderBy("modified_time").collect()
    assert [(r["path"], r["content"]) for r in rows] == [(f"{folder}/{n}", "" if "empty" in n else f"{n}\r\né") for n in names]
    assert [r["size_bytes"] for r in rows] == [os.path.getsize(f"{folder}/{n}") for n in names]
    assert [f[0] for f in find_files(f"file:{folder}/b/w*")] == [f"{folder}/{names[3]}"]
    with pytest.raises(Exception, match="no file matches"):
        read_all_files(spark, f"{folder}/*.txt").collect()

    def run():
        files = watch_files(spark, folder, f"{tmp_path}/arrivals")
        files.writeStream.format("parquet").option("path", f"{tmp_path}/out").option("checkpointLocation", f"{tmp_path}/ck").trigger(availableNow=True).start().awaitTermination()
        return sorted(r["path"][len(folder) + 1:] for r in spark.read.parquet(f"{tmp_path}/out").collect())

    assert run() == sorted(names) and run() == sorted(names)
    # It arrives late, with an older time than the files before it.
    write_file(folder, "a/_late.json", "x", 50)
    assert run() == sorted([*names, "a/_late.json"])


def test_error_alerts_follow_late_files_and_ignore_copies(spark, tmp_path):
    def entry(insert_id, status, host="h.test", minute=5):
        # Made-up log entries.
        return json.dumps({"insertId": insert_id, "timestamp": f"2026-05-04T01:{minute:02d}:00Z",
                           "httpRequest": {"status": status, "requestUrl": f"https://{host}/x" if host else None}})

    steps = [[entry("a", 500), entry("b", 200), entry(None, 503, None), "cut {"],
             [entry("a", 500, minute=6), entry("c", 200), entry("d", 200), entry(None, 503, None)],
             [entry("e", 200), entry("b", 500), entry("f", 200, None)]]
    expected = [{("h.test", 2, 1), (None, 1, 1)}, {("h.test", 4, 1), (None, 2, 2)}, {(None, 3, 2)}]
    for together in (False, True):
        base, number = str(tmp_path / str(together)), 0
        for k, texts in enumerate(steps):
            for text in texts:
                number += 1
                write_file(f"{base}/in", f"_{number}.json", text, 1000 + number)
            if not together or k == len(steps) - 1:
                files = watch_files(spark, f"{base}/in", f"{base}/arrivals")
                error_alerts(files, f"{base}/out", f"{base}/ck", available_now=True).awaitTermination()
                rows = read_snapshot(spark, f"{base}/out/alerts").collect()
                assert {(r["host"], r["requests"], r["server_errors"]) for r in rows} == expected[k]


def test_error_alerts_equal_a_plain_loop(spark, odd, tmp_path):
    files = read_table(spark, odd, "log_files")
    rows = sorted(files.selectExpr("unix_micros(modified_time)", "path", "content").collect())
    seen, total, errors = set(), Counter(), Counter()
    for _, _, content in rows:
        line = ref.log_line(content)
        if line is None or line[0] in seen:
            continue
        if line[0] is not None:
            seen.add(line[0])
        entry = json.loads(content.lstrip("﻿"))
        time, url = ref.parse_instant(entry.get("timestamp")), entry["httpRequest"].get("requestUrl")
        if time:
            host = url.split("://", 1)[1] if url and "://" in url else None
            for end in "/?#:":
                host = host and host.split(end, 1)[0]
            group = (micros(time) // HOUR, host and host.lower())
            total[group] += 1
            errors[group] += 500 <= line[1] <= 599
    expected = {(hour, host, n, errors[hour, host]) for (hour, host), n in total.items() if errors[hour, host] / n > 0.2}
    files.coalesce(1).write.parquet(f"{tmp_path}/in")
    error_alerts(spark.readStream.schema(files.schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/ck", available_now=True).awaitTermination()
    got = read_snapshot(spark, f"{tmp_path}/out/alerts").selectExpr("unix_micros(hour_start)", "host", "requests", "server_errors").collect()
    assert {(r[0] // HOUR, *r[1:]) for r in got} == expected and len(got) == len(expected) > 10
