"""Message stream sources.

Jobs read messages as ``seq, message_id, publish_time, attributes, value``.  The file source
replays a folder of Parquet message files; a broker source only needs its columns mapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.schemas import MESSAGES


def table_stream(spark: SparkSession, folder: str, schema=MESSAGES, name_filter: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files landing in ``folder`` (optionally only names matching a glob).

    The stream starts from the earliest retained file, takes files oldest first, and with a
    checkpoint resumes after the last processed file on restart.
    """
    reader = spark.readStream.schema(schema)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def message_stream(spark: SparkSession, folder: str, name_filter: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of messages (``seq, message_id, publish_time, attributes, value``) from Parquet files."""
    return table_stream(spark, folder, MESSAGES, name_filter, max_files_per_trigger)


def _attributes(headers: Column) -> Column:
    """Headers as a map of text; of a repeated name the last."""
    headers = F.coalesce(headers, F.array().cast("array<struct<key:string,value:binary>>"))
    later_keys = lambda i: F.slice(headers["key"], i + 2, F.size(headers))
    last = F.filter(headers, lambda h, i: ~F.array_contains(later_keys(i), h["key"]))
    return F.map_from_entries(F.transform(last, lambda h: F.struct(h["key"], h["value"].cast("string"))))


def decode_records(records: DataFrame) -> DataFrame:
    """Broker records keyed by message id as messages with their ``topic``.

    Takes ``topic``, ``key``, ``value``, ``offset``, ``timestamp`` and ``headers``, keys and values as UTF-8 bytes, of a
    live stream or of a stored table.  Headers become attributes; payloads are not parsed.
    """
    return records.select("topic", F.col("offset").alias("seq"), F.col("key").cast("string").alias("message_id"),
                          F.col("timestamp").alias("publish_time"), _attributes(F.col("headers")).alias("attributes"),
                          F.col("value").cast("string").alias("value"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records (``value``, ``headers``, ``timestamp``, ``offset``) to messages.

    Headers become string attributes, of a repeated key the last; the broker time is the publish time and the offset is
    the arrival order.  The message id is ``topic/partition/offset`` unless a ``message_id``
    header is present.
    """
    attrs = _attributes(F.col("headers"))
    default_id = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(
        F.col("offset").alias("seq"),
        F.coalesce(F.try_element_at(attrs, F.lit("message_id")), default_id).alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        attrs.alias("attributes"),
        F.col("value").cast("string").alias("value"),
    )


def published_from(messages: DataFrame, start_at: str | None) -> DataFrame:
    """Messages published at or after the fixed instant ``start_at`` (all when ``None``).

    Keeping ``start_at`` a job argument rather than "now" keeps it fixed across restarts.
    """
    if start_at is None:
        return messages
    return messages.where(F.col("publish_time") >= F.lit(start_at).cast("timestamp"))
