"""Per-ride and per-window queries against pandas computations over the same points."""

from __future__ import annotations

import math

import pandas as pd

from tests import reference as ref
from wharf.plans import rides as rideplans
from wharf.session import read_table


def _points(spark, folder) -> pd.DataFrame:
    return rideplans.points(spark, folder).toPandas()


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(x))


def _ordered(p):
    p = p.assign(_idx=p["point_idx"].fillna(-(2 ** 40)))
    return p.sort_values(["ride_id", "point_time", "_idx", "seq"])


def test_trip_distance_and_speed(spark, sf001):
    p = _points(spark, sf001)
    loc = _ordered(p[p["latitude"].notna() & p["longitude"].notna()])
    km, fast = {}, set()
    for rid, g in loc.groupby("ride_id"):
        rows = list(g.itertuples())
        km[rid] = sum(_hav(a.latitude, a.longitude, b.latitude, b.longitude) for a, b in zip(rows, rows[1:]))
        for a, b in zip(rows, rows[1:]):
            secs = (b.point_time - a.point_time).total_seconds()
            if secs > 0 and _hav(a.latitude, a.longitude, b.latitude, b.longitude) / (secs / 3600) > 150:
                fast.add((a.seq, b.seq))
    got = {r["ride_id"]: r["km"] for r in rideplans.ride_trip_distance(spark, sf001).collect()}
    assert set(got) == set(p["ride_id"])
    for rid, v in got.items():
        assert math.isclose(v, km.get(rid, 0.0), rel_tol=1e-9, abs_tol=1e-9), rid
    got_fast = {(r["seq_from"], r["seq_to"]) for r in rideplans.ride_speed_outliers(spark, sf001).collect()}
    assert got_fast == fast


def test_status_profile(spark, sf001):
    p = _ordered(_points(spark, sf001))
    got = {r["ride_id"]: r for r in rideplans.ride_status_profile(spark, sf001).collect()}
    for rid, g in p.groupby("ride_id"):
        st = [None if (isinstance(s, float) and math.isnan(s)) else s for s in g["ride_status"]]
        r = got[rid]
        assert (r["first_status"], r["last_status"]) == (st[0], st[-1])
        assert r["pickups"] == st.count("pickup") and r["dropoffs"] == st.count("dropoff")
        after = len(st) - st.index("dropoff") - 1 if "dropoff" in st else 0
        assert r["after_dropoff"] == after
        assert r["other_status"] == sum(1 for s in st if s is not None and s not in ("pickup", "enroute", "dropoff"))


def test_late_messages_follow_arrival_order(spark, sf001):
    m = read_table(spark, sf001, "ride_messages").select("seq", "attributes").toPandas().sort_values("seq")
    best, late = None, set()
    for row in m.itertuples():
        t = ref.attr_time(dict(row.attributes) if row.attributes is not None else {})
        if t is None:
            continue
        us = int((t - ref.EPOCH) / pd.Timedelta(microseconds=1))
        end = (us // 5_000_000) * 5_000_000 + 5_000_000
        if best is not None and end <= best:
            late.add(row.seq)
        best = us if best is None else max(best, us)
    got = {r["seq"] for r in rideplans.ride_late_messages(spark, sf001).collect()}
    assert got == late


def test_latest_point_and_summary(spark, sf001):
    p = _points(spark, sf001)
    latest = {r["ride_id"]: r for r in rideplans.ride_latest_point(spark, sf001).collect()}
    summary = {r["ride_id"]: r for r in rideplans.ride_trip_summary(spark, sf001).collect()}
    p = p.assign(_idx=p["point_idx"].fillna(-(2 ** 40)))
    for rid, g in p.groupby("ride_id"):
        best = g.sort_values(["point_time", "_idx", "seq"]).iloc[-1]
        assert latest[rid]["point_time"] == best["point_time"].to_pydatetime()
        s = summary[rid]
        assert s["points"] == len(g)
        assert s["has_dropoff"] == bool((g["ride_status"] == "dropoff").any())
        assert math.isclose(s["duration_seconds"], (g["point_time"].max() - g["point_time"].min()).total_seconds())
