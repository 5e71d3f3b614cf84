"""Streams over stored tables: a table may be one file or a folder of part files."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from tests.conftest import messages_df
from wharf.streaming import runs

START_MS = 1777852800000  # 2026-05-04T00:00:00Z


def _rides():
    """Made-up points of two rides, the last one days later so that windows and sessions close."""
    for i, (ride, second, day, status) in enumerate([("r1", 0, 4, "pickup"), ("r2", 7, 4, "pickup"), ("r1", 20, 4, "dropoff"), ("r2", 40, 9, "enroute")]):
        value = ('{"ride_id":"%s","point_idx":%d,"latitude":40.7,"longitude":-73.9,"timestamp":"2026-05-%02dT00:00:%02d.000Z",'
                 '"meter_reading":3.5,"meter_increment":0.1,"ride_status":"%s","passenger_count":1}' % (ride, i, day, second, status))
        yield i, f"m{i}", f"2026-05-{day:02} 00:00:{second:02}", {"ts": str(START_MS + (day - 4) * 86_400_000 + second * 1000)}, value


def _telemetry():
    """Made-up readings of one device."""
    for i, (day, temp) in enumerate([(4, 20.0), (7, 36.5), (9, 21.0)]):
        yield i, f"t{i}", f"2026-05-{day:02} 00:00:00", {}, f"d1,{START_MS + (day - 4) * 86_400_000},{temp},40.7,-73.9"


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same two tables as folders of part files, and as single files."""
    parts, single = (str(tmp_path_factory.mktemp(name)) for name in ("parts", "single"))
    for name, rows in (("ride_messages", list(_rides())), ("telemetry_messages", list(_telemetry()))):
        df = messages_df(spark, rows)
        df.repartition(2).write.parquet(f"{parts}/{name}.parquet")
        df.coalesce(1).write.parquet(f"{single}/written/{name}")
        shutil.copy(glob.glob(f"{single}/written/{name}/*.parquet")[0], os.path.join(single, f"{name}.parquet"))
    return parts, single


@pytest.mark.parametrize("query", [
    runs.stream_ride_window_counts_query,
    runs.job_ride_ingest_query,
    runs.job_telemetry_stream_query,
    runs.job_stream_archive_query,
    runs.telemetry_fan_out_cells_query,
    runs.stream_overdue_rides_query,
    runs.stream_ride_dedup_query,
    runs.stream_ride_sessions_query,
    runs.stream_ride_latest_state_query,
    runs.stream_ride_status_counts_query,
    runs.stream_telemetry_alerts_query,
    runs.stream_telemetry_archive_query,
    runs.stream_subscription_query,
    runs.stream_topic_tail_query,
])
def test_part_files_stream_like_one_file(spark, layouts, query):
    of_parts, of_one = (sorted(map(str, query(spark, folder).collect())) for folder in layouts)
    assert of_parts == of_one and of_parts
