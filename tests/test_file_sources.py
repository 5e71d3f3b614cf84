"""File readers, and the batch jobs that start from files, on invented files."""

import json

import pytest

from tests.conftest import messages_df
from wharf.plans import jobs
from wharf.sources.files import list_files, read_text_lines, read_whole_files
from wharf.sources.streams import from_kafka


def test_log_extract_starts_from_a_folder_of_files(spark, tmp_path):
    folder = tmp_path / "exports" / "a"
    folder.mkdir(parents=True)
    # Made-up export files.
    (folder / "1.json").write_text(json.dumps({"insertId": "first", "httpRequest": {"status": 204}}, indent=1))
    (folder / "2.json").write_text(json.dumps({"httpRequest": {"status": 503}}))
    (folder / "3.json").write_text('{"insertId": "cut')
    (folder / "4.txt").write_text("not an export")
    found = jobs.run_log_extract(read_whole_files(spark, f"{tmp_path}/exports/*/*.json"), f"{tmp_path}/out")
    assert sorted(r["line"] for r in found.collect()) == ["first:  204", "null:  503"]
    assert sorted(r["value"] for r in spark.read.text(f"{tmp_path}/out/lines").collect()) == ["first:  204", "null:  503"]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert [(r["path"].rsplit("/", 1)[1], r["size_bytes"]) for r in rejects] == [("3.json", 17)]


def test_telemetry_batch_starts_from_text_files(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    # Made-up readings: device, epoch milliseconds, temperature, latitude, longitude.
    (folder / "a.txt").write_text("d1,1700000000000,10.0,1.0,2.0\nd2,1700000000000,7.5,1.0,2.0\n")
    (folder / "b.txt").write_text("d1,1700000001000,20.0,1.0,2.0\nbroken\n")
    means = jobs.run_telemetry_batch(read_text_lines(spark, str(folder)), f"{tmp_path}/out")
    assert {r["device_id"]: (r["avg_temp"], r["readings"]) for r in means.collect()} == {"d1": (15.0, 2), "d2": (7.5, 1)}
    assert [r["raw"] for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()] == ["broken"]


def test_lines_keep_carriage_returns(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\ntwo\rhalf\n\nlast")
    assert sorted(r["value"] for r in read_text_lines(spark, str(tmp_path)).collect()) == ["", "last", "one\r", "two\rhalf"]


def test_listing_names_files_and_refuses_an_empty_match(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    assert [(r["path"].rsplit("/", 1)[1], r["size_bytes"]) for r in list_files(spark, f"{tmp_path}/*.json").collect()] == [("a.json", 2)]
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{tmp_path}/empty")


def test_telemetry_cells_come_with_rejects(spark, tmp_path):
    lines = ["d,1000,20.5,1,2", "d,1000,21.5,1,2", "d,soon,20,1,2", "d,1000"]
    messages = messages_df(spark, [(i, f"m{i}", "2026-05-04 00:00:00", {}, v) for i, v in enumerate(lines)])
    cells = jobs.run_telemetry_cells(messages, str(tmp_path / "out"))
    assert [r["value"] for r in cells.where("qualifier = 'temp'").collect()] == ["21.5"] and cells.count() == 4
    assert sorted(r["seq"] for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()) == [2, 3]


def test_broker_records_become_messages(spark):
    records = spark.sql("""
        SELECT binary('v') AS value, 'rides' AS topic, 3 AS partition, 7L AS offset, timestamp'2026-05-04 00:00:00' AS timestamp,
               array(named_struct('key', 'ts', 'value', binary('4')), named_struct('key', 'message_id', 'value', binary('m')), named_struct('key', 'ts', 'value', binary('5'))) AS headers
        UNION ALL SELECT null, 'rides', 3, 8L, timestamp'2026-05-04 00:00:01', null""")
    rows = from_kafka(records).orderBy("seq").select("seq", "message_id", "attributes", "value").collect()
    assert [tuple(r) for r in rows] == [(7, "m", {"message_id": "m", "ts": "5"}, "v"), (8, "rides/3/8", {}, None)]
