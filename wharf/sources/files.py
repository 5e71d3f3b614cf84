"""File sources: whole files as records, text files as lines, and glob listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, glob: str) -> DataFrame:
    """Each matching file as one record: ``path``, ``size_bytes``, ``modified_time``, ``content``.

    Files are decoded as UTF-8 and decompressed by extension.  Spark's file listing skips
    names starting with ``_`` or ``.`` and every file is held whole in one task's memory.
    """
    df = spark.read.text(glob, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_time"),
        F.col("value").alias("content"),
    )


def read_text_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Text files as one record per line (``value``); only a line feed ends a line, a carriage return stays."""
    return spark.read.text(glob, lineSep="\n")


def list_files(spark: SparkSession, glob: str) -> DataFrame:
    """Files matching ``glob`` with their sizes, without reading their content.

    An empty match raises, as a job pointed at the wrong folder should not succeed quietly.
    """
    df = (spark.read.format("binaryFile").load(glob)
          .select(F.col("path"), F.col("length").alias("size_bytes")))
    if df.isEmpty():
        raise FileNotFoundError(f"no file matches {glob!r}")
    return df
