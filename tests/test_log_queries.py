"""Log analytics against pandas computations over the parsed entries."""

from __future__ import annotations

import math
import re

import pandas as pd

from wharf.plans import logs as logplans


def _entries(spark, folder) -> pd.DataFrame:
    e = logplans.parse_log_entries(spark, folder).toPandas()
    with_id = e[e["insert_id"].notna()].sort_values("path").drop_duplicates("insert_id", keep="first")
    return pd.concat([with_id, e[e["insert_id"].isna()]])


def _host(url):
    if url is None or (isinstance(url, float) and math.isnan(url)) or "://" not in url:
        return None
    return re.match(r"[^/?#:]*", url.split("://", 1)[1]).group(0).lower()


def test_top_urls_and_hosts(spark, sf001):
    e = _entries(spark, sf001)
    paths = e[e["url"].notna()]["url"].map(lambda u: re.match(r"[^?#]*", u).group(0))
    counts = paths.value_counts()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r["rank"], r["url_path"], r["entries"]) for r in logplans.log_top_urls(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, p, n) for i, (p, n) in enumerate(ranked)]
    e = e.assign(host=e["url"].map(_host))
    got = {r["host"]: (r["requests"], r["server_errors"], r["client_errors"])
           for r in logplans.log_error_rate_by_host(spark, sf001).collect()}
    for host, g in e.groupby("host", dropna=False):
        key = None if (isinstance(host, float) and math.isnan(host)) else host
        s = g["http_status"]
        assert got[key] == (len(g), int(((s >= 500) & (s <= 599)).sum()), int(((s >= 400) & (s <= 499)).sum()))


def test_client_sessions_and_rate_anomalies(spark, sf001):
    e = _entries(spark, sf001)
    e = e[e["event_time"].notna()]
    sessions = set()
    for ip, g in e[e["remote_ip"].notna()].sort_values("event_time").groupby("remote_ip"):
        start = prev = None
        n = 0
        for t in g["event_time"]:
            if prev is None or (t - prev).total_seconds() > 1800:
                if start is not None:
                    sessions.add((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        sessions.add((ip, start, prev, n))
    got = {(r["remote_ip"], pd.Timestamp(r["session_start"]), pd.Timestamp(r["session_end"]), r["requests"])
           for r in logplans.log_client_sessions(spark, sf001).collect()}
    assert got == sessions
    minutes = e["event_time"].dt.floor("min")
    counts = minutes.value_counts()
    full = counts.reindex(pd.date_range(minutes.min(), minutes.max(), freq="min"), fill_value=0)
    mean, std = full.mean(), full.std(ddof=0)
    expected = {t for t, c in counts.items() if c > mean + 3 * std}
    got = logplans.log_request_rate_anomalies(spark, sf001).collect()
    assert {pd.Timestamp(r["minute_start"]) for r in got} == expected
    for r in got:
        assert math.isclose(r["mean"], mean) and math.isclose(r["std"], std, rel_tol=1e-9)


def test_duplicate_insert_ids_count_files_and_contents(spark, sf001):
    good = logplans.parse_log_entries(spark, sf001).select("path", "insert_id").toPandas().dropna()
    texts = spark.read.parquet(f"{sf001}/log_files.parquet").select("path", "content").toPandas()
    groups = good.merge(texts, on="path").groupby("insert_id")
    expected = {(i, len(g), g["content"].nunique(), g["path"].min()) for i, g in groups if len(g) > 1}
    assert expected
    assert {tuple(r) for r in logplans.log_duplicate_insert_ids(spark, sf001).collect()} == expected
