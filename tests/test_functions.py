"""Column functions: field splitting, number recognition, time text and row keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.functions import keys, text, times


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_drops_only_trailing_empty_fields(spark):
    cases = {
        "a,,b,,": ["a", "", "b"],
        ",,,": [],
        "": [],
        "d1,1,5.0,,-73.9": ["d1", "1", "5.0", "", "-73.9"],
        "a,b,,\r": ["a", "b", "", "\r"],
        "bare-device": ["bare-device"],
    }
    for line, expected in cases.items():
        assert _one(spark, text.split_fields, line) == expected, line


def test_finite_decimal_accepts_numbers_and_rejects_words(spark):
    good = {"20.50": 20.5, " 21.4": 21.4, "1e1": 10.0, "-3": -3.0, "+.5": 0.5, "7.": 7.0}
    bad = ["hot", "", "NaN", "n/a", "inf", "Infinity", "1e999", "1,5", "--1"]
    for raw, value in good.items():
        assert _one(spark, text.finite_decimal_or_null, raw) == value, raw
    for raw in bad:
        assert _one(spark, text.finite_decimal_or_null, raw) is None, raw


def test_integer_text(spark):
    assert _one(spark, text.integer_or_null, "1530815278000") == 1530815278000
    assert _one(spark, text.integer_or_null, "+12") == 12
    for raw in [" 12", "12.0", "x", "", "99999999999999999999"]:
        assert _one(spark, text.integer_or_null, raw) is None, raw


def test_epoch_millis_iso_trims_fraction(spark):
    cases = {1530815278000: "2018-07-05T18:27:58Z", 1530815278770: "2018-07-05T18:27:58.77Z",
             1530815280000: "2018-07-05T18:28:00Z", 1530815280001: "2018-07-05T18:28:00.001Z"}
    for ms, iso in cases.items():
        assert _one(spark, times.epoch_millis_iso, ms, "v long") == iso


def test_iso_offset_parse_and_ride_keys(spark):
    # Expected suffixes are 2^63-1 minus the whole epoch seconds of each timestamp.
    cases = {
        "2026-05-04T03:15:20.25-04:00": "ride-7#9223372035076896887",
        "2026-05-04T07:15:20Z": "ride-7#9223372035076896887",
        "2024-02-29T23:59:59.123456789+05:30": "ride-7#9223372035145544408",
        "2026-05-04T03:15-04:00": "ride-7#9223372035076896907",
    }
    for ts, key in cases.items():
        df = spark.createDataFrame([(ts,)], "t string").select(
            keys.reverse_time_key(F.lit("ride-7"), F.unix_seconds(times.iso_offset_timestamp(F.col("t")))).alias("k"))
        assert df.first()["k"] == key
    for bad in ["2018-07-05T14:27:58", "2018-02-30T00:00:00Z", "2018-07-05 14:27:58Z", ""]:
        assert _one(spark, times.iso_offset_timestamp, bad) is None, bad


def test_attribute_event_time(spark):
    df = spark.createDataFrame(
        [({"ts": "1530815278770"},), ({"ts": "2018-07-05T18:27:58.770000Z"},), ({"ts": "soon"},), ({"ts": "1.7e12"},),
         ({},), ({"ts": ""},), ({"ts": "-1"},)], "a map<string,string>")
    got = [r["t"] for r in df.select(times.attribute_event_time(F.col("a")).alias("t")).collect()]
    assert str(got[0]) == "2018-07-05 18:27:58.770000"
    assert got[0] == got[1]
    assert got[2:] == [None, None, None, None, None]


def test_java_number_text(spark):
    df = spark.createDataFrame([(21.0,), (1e-4,), (1e7,), (0.001,), (9999999.0,), (0.022087425,)], "d double")
    got = [r["s"] for r in df.select(text.java_text(F.col("d")).alias("s")).collect()]
    assert got == ["21.0", "1.0E-4", "1.0E7", "0.001", "9999999.0", "0.022087425"]


def test_key_time_round_trip(spark):
    df = spark.createDataFrame([("d1#9223370506039497037",), ("ride#9223372035323960529",), ("nohash",)], "k string")
    r = df.select(keys.key_entity(F.col("k")).alias("e"), keys.key_epoch(F.col("k")).alias("n")).collect()
    assert (r[0]["e"], r[0]["n"]) == ("d1", 1530815278770)
    assert (r[1]["e"], r[1]["n"]) == ("ride", 1530815278)
    assert (r[2]["e"], r[2]["n"]) == (None, None)


def test_millis_past_year_9999_render_with_a_sign(spark):
    rows = spark.createDataFrame([(253402300799999,), (253402300800000,), (9223372036854775807,)], "ms long")
    got = [r[0] for r in rows.select(times.epoch_millis_iso(F.col("ms"))).collect()]
    assert got == ["9999-12-31T23:59:59.999Z", "+10000-01-01T00:00:00Z", "+292278994-08-17T07:12:55.807Z"]
