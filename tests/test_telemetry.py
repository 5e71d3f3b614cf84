"""Telemetry parsing, cells, means and rejects, against fixture values and a Python reference."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import reference as ref
from tests.conftest import messages_df
from wharf.operators import telemetry as tele
from wharf.plans import telemetry as teleplans
from wharf.session import read_table

LINES = ["d1,1530815278000,20.50,40.1,-73.9", "d1,1530815278770,21.5,40.1,-73.9", "d1,1530815280000,30,40.1,-73.9"]


def _msgs(spark, lines, start="2018-07-05 18:27:58"):
    return messages_df(spark, [(i, f"m{i}", start, {}, v) for i, v in enumerate(lines)])


def test_fixture_lines_give_keys_times_and_means(spark):
    df = _msgs(spark, LINES)
    cells = {(r["row_key"], r["qualifier"]): r["value"] for r in tele.telemetry_cells(df).collect()}
    assert cells[("d1#9223370506039497807", "ts")] == "2018-07-05T18:27:58Z"
    assert cells[("d1#9223370506039497037", "ts")] == "2018-07-05T18:27:58.77Z"
    assert cells[("d1#9223370506039495807", "ts")] == "2018-07-05T18:28:00Z"
    assert cells[("d1#9223370506039497807", "temp")] == "20.50"
    mean = tele.device_means(tele.counted_readings(df)).first()
    assert (mean["device_id"], mean["avg_temp"], mean["readings"]) == ("d1", 24.0, 3)


def test_windowed_means_split_on_the_boundary(spark):
    rows = [(0, "a", "2018-07-05 18:27:58", {}, LINES[0]), (1, "b", "2018-07-05 18:27:59", {}, LINES[1]),
            (2, "c", "2018-07-05 18:28:00", {}, LINES[2])]
    df = messages_df(spark, rows)
    from wharf.functions.times import floor_to
    got = {str(r["window_start"]): r["avg_temp"] for r in
           tele.device_means(tele.counted_readings(df).withColumn("window_start", floor_to(F.col("publish_time"), 30)),
                             "window_start").collect()}
    assert got == {"2018-07-05 18:27:30": 21.0, "2018-07-05 18:28:00": 30.0}


def test_two_consumers_validate_differently(spark):
    cases = {
        "d2,1,5.0": (False, True),
        "d2,1,5.0,40.1,": (False, True),
        "d2,1,5.0,,-73.9": (True, True),
        "d2,x,5.0,40.1,-73.9": (False, True),
        "d2,1,hot,40.1,-73.9": (True, False),
        "d2,1,5.0,40.1,-73.9,extra": (True, True),
    }
    df = _msgs(spark, list(cases))
    rejects = {(r["seq"], r["branch"]) for r in tele.telemetry_rejects(df).collect()}
    for i, (line, (cells_ok, mean_ok)) in enumerate(cases.items()):
        assert ((i, "cells") not in rejects) == cells_ok, line
        assert ((i, "mean") not in rejects) == mean_ok, line
    lat = {r["value"] for r in tele.telemetry_cells(df).where("seq = 2 AND qualifier = 'lat'").collect()}
    assert lat == {""}


def test_parse_cells_and_means_match_reference(spark, sf001, odd):
    for folder in (sf001, odd):
        m = read_table(spark, folder, "telemetry_messages")
        pdf = m.select("seq", "value").toPandas()
        exp_parse, exp_cells, exp_sums = {}, set(), {}
        for row in pdf.itertuples():
            f = ref.telemetry_fields(row.value)

            def get(i, f=f):
                return f[i - 1] if len(f) >= i else None
            if f:
                exp_parse[row.seq] = (get(1), ref.telemetry_epoch(get(2)), get(3), ref.telemetry_temp(get(3)),
                                      get(4), get(5), len(f))
            ep = ref.telemetry_epoch(get(2))
            if len(f) >= 5 and ep is not None and ep >= 0:
                key = f"{f[0]}#{9223372036854775807 - ep}"
                for q, v in (("temp", f[2]), ("lat", f[3]), ("lon", f[4])):
                    exp_cells.add((row.seq, key, q, v))
            t = ref.telemetry_temp(get(3))
            if len(f) >= 3 and t is not None:
                s, n = exp_sums.get(f[0], (0.0, 0))
                exp_sums[f[0]] = (s + t, n + 1)
        got = {r["seq"]: (r["device_id"], r["epoch_ms"], r["temp_text"], r["temp"], r["lat_text"], r["lon_text"],
                          r["n_fields"]) for r in tele.parse_telemetry(m).collect()}
        assert got == exp_parse, folder
        got_cells = {(r["seq"], r["row_key"], r["qualifier"], r["value"])
                     for r in tele.telemetry_cells(m).where("qualifier != 'ts'").collect()}
        assert got_cells == exp_cells, folder
        means = {r["device_id"]: (r["avg_temp"], r["readings"]) for r in tele.device_means(tele.counted_readings(m)).collect()}
        assert set(means) == set(exp_sums)
        for dev, (s, n) in exp_sums.items():
            assert means[dev][1] == n and abs(means[dev][0] - s / n) < 1e-9


def test_group_by_device_keeps_every_line(spark, sf001):
    g = teleplans.group_by_device(spark, sf001)
    total = g.agg(F.sum("n_lines")).first()[0]
    assert total == read_table(spark, sf001, "telemetry_messages").count()
    for r in g.collect():
        assert r["lines"] == sorted(r["lines"], key=lambda s: s.encode("utf-8"))
