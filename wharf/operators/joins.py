"""Joins of per-key summaries back onto detail rows that stay parallel for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_join(rows: DataFrame, per_key: DataFrame, keys: Sequence[str], salt_source: str,
                salts: int | None = None, how: str = "inner") -> DataFrame:
    """Join detail ``rows`` with ``per_key`` (at most one row per key) on ``keys``.

    Each detail row gets a salt from a hash of ``salt_source`` (a column that varies within a
    key, such as ``seq``), and each per-key row is repeated once per salt, so the rows of one
    hot key are shuffled to ``salts`` different tasks: by default as many as a shuffle has
    partitions.  The per-key side grows by that factor, never with the detail rows.
    """
    salts = salts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_source)), F.lit(salts)).cast("int"))
    salted_keys = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_rows.join(salted_keys, [*keys, "_salt"], how).drop("_salt")
