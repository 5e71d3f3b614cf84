"""Telemetry analytics against pandas computations over the deduplicated readings."""

from __future__ import annotations

import math

import pandas as pd

from wharf.plans import telemetry as teleplans


def _readings(spark, folder) -> pd.DataFrame:
    return teleplans.readings(spark, folder).toPandas()


def test_delivery_delay_gaps_and_spikes(spark, sf001):
    r = _readings(spark, sf001)
    pub_ms = r["publish_time"].map(lambda t: int(pd.Timestamp(t).value // 1_000_000))
    r = r.assign(delay=pub_ms - r["epoch_ms"])
    got = {x["device_id"]: x for x in teleplans.telemetry_delivery_delay(spark, sf001).collect()}
    for dev, g in r.groupby("device_id"):
        d = sorted(g["delay"])
        p50 = next(v for i, v in enumerate(d) if (i + 1) * 2 >= len(d))
        x = got[dev]
        assert (x["readings"], x["late"], x["max_delay_ms"], x["p50_delay_ms"]) == (len(d), sum(v > 60000 for v in d), max(d), p50)
    gaps = set()
    for dev, g in r.groupby("device_id"):
        ms = sorted(set(g["epoch_ms"]))
        for a, b in zip(ms, ms[1:]):
            if b - a > 600_000:
                gaps.add((dev, a, b))
    got = {(x["device_id"], int(pd.Timestamp(x["gap_start"]).value // 1_000_000), int(pd.Timestamp(x["gap_end"]).value // 1_000_000))
           for x in teleplans.telemetry_silent_gaps(spark, sf001).collect()}
    assert got == gaps
    spikes = set()
    for dev, g in r.groupby("device_id"):
        if len(g) < 10:
            continue
        m, s = g["temp"].mean(), g["temp"].std(ddof=0)
        if s > 0:
            spikes |= set(g[(g["temp"] - m).abs() > 4 * s]["seq"])
    assert {x["seq"] for x in teleplans.telemetry_temp_spikes(spark, sf001).collect()} == spikes


def test_sliding_windows_cover_five_minutes(spark, sf001):
    r = _readings(spark, sf001)
    got = {(pd.Timestamp(x["window_start"]), x["device_id"]): (x["readings"], x["avg_temp"])
           for x in teleplans.telemetry_sliding_avg(spark, sf001).collect()}
    expected = {}
    for row in r.itertuples():
        base = pd.Timestamp(row.reading_time).floor("min")
        for k in range(5):
            key = (base - pd.Timedelta(minutes=k), row.device_id)
            n, s = expected.get(key, (0, 0.0))
            expected[key] = (n + 1, s + row.temp)
    assert set(got) == set(expected)
    for key, (n, s) in expected.items():
        assert got[key][0] == n and math.isclose(got[key][1], s / n, rel_tol=1e-9)


def test_gateway_health_counts(spark, sf001):
    from wharf.session import read_table

    m = read_table(spark, sf001, "telemetry_messages").toPandas()
    m["gateway"] = m["attributes"].map(lambda a: dict(a or {}).get("gateway") or "none")
    m["hour_start"] = m["publish_time"].dt.floor("h")
    got = {(r["gateway"], pd.Timestamp(r["hour_start"])): (r["deliveries"], r["redeliveries"])
           for r in teleplans.telemetry_gateway_health(spark, sf001).collect()}
    for (gw, hour), g in m.groupby(["gateway", "hour_start"]):
        key = (gw, pd.Timestamp(hour).tz_localize(None) if pd.Timestamp(hour).tzinfo else pd.Timestamp(hour))
        assert got[key] == (len(g), len(g) - g["message_id"].nunique())
