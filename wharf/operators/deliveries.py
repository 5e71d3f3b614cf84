"""What became of each delivery of a message stream: redelivered, rejected, overwritten or stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.functions.keys import reverse_time_key
from wharf.operators import rides as rideops
from wharf.operators import telemetry as tele


def ride_deliveries(messages: DataFrame) -> DataFrame:
    """``seq, message_id, publish_time`` of ride deliveries and the row key of their cells, null where they give none."""
    usable = F.col("reason").isNull() & F.col("attr_time").isNotNull()
    key = F.when(usable, reverse_time_key(F.col("ride_id"), F.col("epoch_seconds")))
    return rideops.parse_ride_payloads(messages).select("seq", "message_id", "publish_time", key.alias("row_key"))


def telemetry_deliveries(messages: DataFrame) -> DataFrame:
    """The same of telemetry deliveries."""
    key = F.when((F.col("n_fields") >= 5) & (F.col("epoch_ms") >= 0), reverse_time_key(F.col("device_id"), F.col("epoch_ms")))
    return tele.split_readings(messages).select("seq", "message_id", "publish_time", key.alias("row_key"))


def count_fates(messages: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per UTC day of publishing, how many deliveries had each fate: ``day, deliveries, redelivered, rejected, overwritten, stored``.

    ``keyed`` holds the deliveries of ``messages`` with their row keys.  The first delivery of a
    message counts, the others are redelivered; a message without an id is its own.  Of the first deliveries
    with one row key the last published is stored (of equals, the one with the largest ``seq``), and the others
    are overwritten.  Only the first and the stored deliveries are counted, and the other groups are what is
    left, so that every step is an aggregation that Spark begins before the shuffle.
    """
    own = F.when(F.col("message_id").isNull(), F.col("seq"))
    first = keyed.groupBy("message_id", own.alias("_own")).agg(F.min(F.struct("seq", "publish_time", "row_key")).alias("_first")).select("_first.*")
    stored = (first.where("row_key is not null").groupBy("row_key").agg(F.max(F.struct("publish_time", "seq")).alias("_last"))
                   .select("_last.publish_time"))
    levels = ["all", "first", "keyed", "stored"]

    def counted(rows: DataFrame, **levels_of_row) -> DataFrame:
        counts = [F.coalesce(F.sum(levels_of_row.get(level, F.lit(0))), F.lit(0)).cast("long").alias(level) for level in levels]
        return rows.groupBy(F.to_date("publish_time").alias("day")).agg(*counts)

    every = (counted(messages, all=F.lit(1))
             .unionByName(counted(first, first=F.lit(1), keyed=F.col("row_key").isNotNull().cast("int")))
             .unionByName(counted(stored, stored=F.lit(1))))
    total = every.groupBy("day").agg(*[F.sum(level).alias(level) for level in levels])
    return total.select("day", F.col("all").alias("deliveries"), (F.col("all") - F.col("first")).alias("redelivered"),
                        (F.col("first") - F.col("keyed")).alias("rejected"), (F.col("keyed") - F.col("stored")).alias("overwritten"), "stored")
