"""File sinks.

``publish_snapshot`` replaces a table atomically: the new version is written to its own
folder and then a pointer naming it appears by rename, so readers see the old or the new
table, never a mix.  ``write_batch`` gives each streaming micro-batch its own folder written
in overwrite mode, so a batch replayed after a failure rewrites the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wharf.session import enough_partitions

POINTER_DIR = "_current"


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text files, one line per row, to a new folder."""
    lines.write.text(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def publish_snapshot(df: DataFrame, root: str, sort_by: list[str] | None = None, rows: int = 0) -> str:
    """Write ``df`` as a new snapshot of the table at ``root`` and make it current atomically.

    The data goes to a fresh version folder first.  Then a pointer file naming it is written
    under a temporary name and renamed into ``_current/`` with a name that sorts after every
    earlier pointer; a rename to a new name is atomic, and nothing is overwritten or deleted.
    With ``sort_by`` the snapshot is range-partitioned and sorted on those columns, so scans
    with a prefix or range filter on them skip whole files and row groups.  ``rows``, the most rows that
    ``df`` can have, lets a large table be sorted in more parts than the session has shuffle partitions.
    """
    import time

    spark = df.sparkSession
    base = root.rstrip("/")
    version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    out = df
    if sort_by:
        out = df.repartitionByRange(*enough_partitions(spark, rows), *sort_by).sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").parquet(f"{base}/{version}")
    publish_file(spark, f"{base}/{POINTER_DIR}", version, version)
    return f"{base}/{version}"


def publish_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; its name must be new."""
    fs, _, jvm = _fs(spark, folder)
    path = jvm.org.apache.hadoop.fs.Path
    tmp = path(f"{folder}/.{name}-{uuid.uuid4().hex[:8]}.tmp")
    stream = fs.create(tmp, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if fs.exists(path(f"{folder}/{name}")) or not fs.rename(tmp, path(f"{folder}/{name}")):
        raise OSError(f"could not publish {folder}/{name}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for those that the caller wrote itself."""
    fs, folder, _ = _fs(spark, path)
    fs.delete(folder, True)


def newest_file(spark: SparkSession, folder: str) -> str | None:
    """Path of the published file whose name sorts last, or None."""
    fs, path, _ = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
    names = sorted(n for n in names if not n.startswith("."))
    return f"{folder}/{names[-1]}" if names else None


def has_snapshot(spark: SparkSession, root: str) -> bool:
    """Whether a snapshot of the table at ``root`` has been published."""
    fs, folder, _ = _fs(spark, f"{root.rstrip('/')}/{POINTER_DIR}")
    return fs.exists(folder) and any(not st.getPath().getName().startswith(".") for st in fs.listStatus(folder))


def current_snapshot(spark: SparkSession, root: str) -> str:
    """Path of the newest published snapshot of the table at ``root``."""
    base = root.rstrip("/")
    fs, _, jvm = _fs(spark, base)
    names = [st.getPath().getName() for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{base}/{POINTER_DIR}"))]
    names = sorted(n for n in names if not n.startswith("."))
    if not names:
        raise FileNotFoundError(f"no published snapshot under {base}")
    return f"{base}/{names[-1]}"


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the current snapshot of a published table."""
    return spark.read.parquet(current_snapshot(spark, root))


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``root/batch_id=N``; a replay overwrites the same folder."""
    df.write.mode("overwrite").format(fmt).save(f"{root.rstrip('/')}/batch_id={batch_id}")
