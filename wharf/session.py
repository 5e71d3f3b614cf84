"""Session helpers shared by every job: the UTC clock and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Rows that a task sorts on average at most, where the number of rows is known.
ROWS_PER_TASK = 1_000_000


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hour, minute and day buckets, ISO renderings and epoch conversions in this package are all
    defined in UTC, so every entry point calls this before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and intermediate tables live there, because every
    executor of a cluster can reach it.  On a cluster the setting must be present.  Only a
    local-mode session without the setting gets a fresh private folder, so tests and
    single-machine runs work unchanged.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        return configured.rstrip("/")
    current = sc.getCheckpointDir() or configured
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="wharf-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table from a folder of tables, spread over at least every core.

    A table stored as one large row group scans as a single partition, which would leave the
    per-row parsing on one core.  Only then is it spread round-robin; a table that already
    scans as many partitions is returned as is, so large inputs get no extra shuffle.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df)


def spread(df):
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def count_rows(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Number of rows of one Parquet table, which Spark takes from the files' footers."""
    return spark.read.parquet(table_path(tables_dir, name)).count()


def enough_partitions(spark: SparkSession, rows: int) -> list[int]:
    """First argument of ``repartition`` and ``repartitionByRange``, so that tasks stay small for up to ``rows`` rows.

    Empty while the session's number of shuffle partitions suffices; Spark then merges small ones.  Beyond
    that the number grows with the rows, and the memory of a task does not.
    """
    count = -(-rows // ROWS_PER_TASK)
    return [count] if count > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
