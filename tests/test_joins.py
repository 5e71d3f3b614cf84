"""Salted joins give exactly the rows of a plain join."""

from __future__ import annotations

from wharf.operators.joins import salted_join


def test_salted_join_equals_plain_join(spark):
    rows = [("hot", i, float(i)) for i in range(200)] + [("cold", 1000 + i, 1.0) for i in range(5)] + [("lost", 2000, 2.0)]
    detail = spark.createDataFrame(rows, "k string, seq long, v double")
    per_key = spark.createDataFrame([("hot", 10.0), ("cold", 20.0), ("unused", 30.0)], "k string, s double")
    plain = detail.join(per_key, "k")
    salted = salted_join(detail, per_key, ["k"], "seq", salts=7).select(*plain.columns)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert salted.count() == 205
    assert salted_join(detail, per_key, ["k"], "seq").count() == 205
