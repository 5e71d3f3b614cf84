"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("value", T.StringType()),
])

LOG_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_time", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

CELL_STORE = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("write_time", T.TimestampType()),
])

# Cell writes produced by the ingest jobs before any upsert.
CELL_WRITES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
])
