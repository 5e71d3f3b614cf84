"""The fates of deliveries and the cells rebuilt from a text archive, against plain Python loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tests import reference as ref
from tests.conftest import messages_df
from wharf.operators.deliveries import count_fates, ride_deliveries
from wharf.plans import jobs
from wharf.session import read_table


def micros(time: dt.datetime) -> int:
    return (time - ref.EPOCH) // dt.timedelta(microseconds=1)


def deliveries(spark, folder, table):
    """Rows of a message table in order: seq, message_id, publish time in microseconds, attributes, value."""
    rows = read_table(spark, folder, table).selectExpr("seq", "message_id", "unix_micros(publish_time)", "attributes", "value").collect()
    return sorted(map(tuple, rows))


def row_key(table, attributes, value):
    if table == "ride_messages":
        ride = ref.ride(value)
        return ride and ref.attr_time(attributes) and f"{ride['ride_id']}#{2 ** 63 - 1 - ride['epoch_seconds']}"
    fields = ref.telemetry_fields(value)
    epoch = ref.telemetry_epoch(fields[1]) if len(fields) >= 5 else None
    return None if epoch is None or epoch < 0 else f"{fields[0]}#{2 ** 63 - 1 - epoch}"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_delivery_has_one_fate(spark, request, tables):
    folder, expected = request.getfixturevalue(tables), defaultdict(Counter)
    for stream, table in (("rides", "ride_messages"), ("telemetry", "telemetry_messages")):
        seen, last = set(), {}
        for seq, message, published, attributes, value in deliveries(spark, folder, table):
            day = (stream, (ref.EPOCH + dt.timedelta(microseconds=published)).date())
            expected[day]["deliveries"] += 1
            key = row_key(table, attributes, value)
            if message in seen:
                expected[day]["redelivered"] += 1
            elif not key:
                expected[day]["rejected"] += 1
            else:
                loser = min(last.get(key, (published, seq, day)), (published, seq, day))
                if key in last:
                    expected[loser[2]]["overwritten"] += 1
                last[key] = max(last.get(key, (published, seq, day)), (published, seq, day))
            seen.add(message)
        for _, _, day in last.values():
            expected[day]["stored"] += 1
    got = {(r["stream"], r["day"]): Counter({k: v for k, v in r.asDict().items() if k not in ("stream", "day") and v})
           for r in jobs.job_ingest_reconcile_query(spark, folder).collect()}
    assert got == dict(expected)


def test_messages_without_an_id_are_their_own(spark):
    rows = [(seq, None, "2026-05-04 00:00:00", {"ts": "1"}, "made up, not a ride") for seq in range(3)]
    messages = messages_df(spark, rows)
    assert [tuple(r)[1:] for r in count_fates(messages, ride_deliveries(messages)).collect()] == [(3, 0, 3, 0, 0)]
    nothing = messages.limit(0)
    assert count_fates(nothing, ride_deliveries(nothing)).count() == 0


def rebuilt(rows):
    """Cells of archived messages: per cell the later window wins, then the larger value."""
    best = {}
    for _, _, _, attributes, value in rows:
        time, ride = ref.attr_time(attributes), ref.ride(value.replace("\r", " ").replace("\n", " "))
        if time and ride:
            for *cell, text in ref.ride_cells(ride):
                best[tuple(cell)] = max(best.get(tuple(cell), (-2 ** 63, "")), (micros(time) // 5_000_000, text))
    return {(*cell, text) for cell, (_, text) in best.items()}
