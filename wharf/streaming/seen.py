"""Ids that a stream has seen lately, carried from micro-batch to micro-batch in files of a bounded number.

Every micro-batch logs its ids by hour of publishing, and lists the batches whose ids later messages can still
meet.  A batch reads only the listed folders with hours it asks for, so neither its work nor the list grows
with the age of the stream.  A replayed batch starts from the list before it and finds the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sinks.files import remove_folder, write_batch

LIST_SCHEMA = "batch int, hours array<int>, newest int"


def publish_hour() -> Column:
    """Hours since the epoch of the publish time; -1 without one."""
    return F.coalesce(F.floor(F.unix_seconds("publish_time") / 3600), F.lit(-1)).cast("int")


class SeenIds:
    """Rows of ``schema`` under ``root``, kept until the stream's newest publish time is ``keep_seconds`` ahead.

    Folders out of reach that this object wrote are removed.  Those of an earlier run stay, unread, until the
    owner of the storage removes them.
    """

    def __init__(self, root: str, schema: str, keep_seconds: int):
        self.root, self.schema, self.keep_hours = root, schema, -(-keep_seconds // 3600)
        self.written: set[int] = set()

    def _listed(self, spark: SparkSession, batch_id: int) -> list[tuple[int, list[int], int]]:
        """The batches within reach after ``batch_id``, with their hours and the newest hour of the stream by then."""
        if batch_id < 0:
            return []
        return [tuple(r) for r in spark.read.schema(LIST_SCHEMA).json(f"{self.root}/lists/batch_id={batch_id}").collect()]

    def read(self, spark: SparkSession, batch_id: int, hours: list[int]) -> DataFrame:
        """Ids within reach that batches before ``batch_id`` logged for the given hours."""
        schema, wanted = f"{self.schema}, publish_hour int", set(hours)
        folders = [f"{self.root}/ids/batch_id={batch}" for batch, held, _ in self._listed(spark, batch_id - 1) if wanted & set(held)]
        if not folders:
            return spark.createDataFrame([], schema)
        return (spark.read.schema(schema).option("basePath", f"{self.root}/ids").parquet(*folders)
                     .where(F.col("publish_hour").isin(hours)).select(*spark.createDataFrame([], schema).columns))

    def add(self, ids: DataFrame, batch_id: int, hours: list[int]) -> None:
        """Log a micro-batch's ids with their ``publish_hour``, all among ``hours``, and drop what is out of reach."""
        spark, before = ids.sparkSession, self._listed(ids.sparkSession, batch_id - 1)
        # Gathered by hour first: else every task writes a file for each hour, and later batches open them all.
        by_hour = ids.hint("rebalance", "publish_hour")
        by_hour.write.mode("overwrite").partitionBy("publish_hour").parquet(f"{self.root}/ids/batch_id={batch_id}")
        newest = max([*hours, *(n for _, _, n in before)], default=-1)
        listed = [row for row in before if row[2] >= newest - self.keep_hours] + ([(batch_id, hours, newest)] if hours else [])
        write_batch(spark.createDataFrame(listed, LIST_SCHEMA).coalesce(1), f"{self.root}/lists", batch_id, "json")
        # A replay of this batch still needs the folders listed before it.
        needed = {batch for batch, _, _ in before} | {batch_id}
        for batch in self.written - needed:
            remove_folder(spark, f"{self.root}/ids/batch_id={batch}")
            remove_folder(spark, f"{self.root}/lists/batch_id={batch}")
        self.written = (self.written & needed) | {batch_id}
