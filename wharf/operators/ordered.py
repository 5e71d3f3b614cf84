"""Ordered scans per key that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one task, so a
single hot ride or device would serialize the job.  These helpers split each key's rows into
time slices (buckets), run the window per (key, bucket), and stitch the buckets together with
a second window over one summary row per (key, bucket).  The summary is bounded by the time
span divided by the bucket width, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.times import floor_to

DEFAULT_BUCKET_SECONDS = 60


def time_bucket(ts: Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket of an instant; buckets follow time order, so they follow any time-led ordering."""
    return floor_to(ts, seconds)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the row just before in ``order``.

    ``order`` names columns sorted ascending with nulls first.  It must start with the column
    that ``bucket`` is derived from, so buckets never reorder rows.  The first row of a key
    gets nulls.
    """
    order_cols = [F.col(o) for o in order]
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    within = b.select("*", F.row_number().over(w).alias("_rn"),
                      *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
    last = (b.groupBy(*keys, "_bucket")
             .agg(F.max(F.struct(ordering.alias("_k"), *[F.col(c) for c in carry])).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    carry_in = last.select(*keys, "_bucket", F.lag("_last").over(wb).alias("_prev_last"))
    joined = within.join(carry_in, [*keys, "_bucket"], "left")
    prev_cols = {f"prev_{c}": F.when(F.col("_rn") == 1, F.col(f"_prev_last.{c}")).otherwise(F.col(f"prev_{c}"))
                 for c in carry}
    keep = [c for c in joined.columns if c not in ("_bucket", "_rn", "_prev_last", *prev_cols)]
    return joined.select(*keep, *[v.alias(k) for k, v in prev_cols.items()])


def with_latest_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, **values: Column) -> DataFrame:
    """Add for each of ``values`` its latest non-null value on the rows before, in ``order`` within ``keys``; null without one.

    ``order`` and ``bucket`` are those of ``with_previous``: rows are put in order within buckets, and
    each bucket hands its latest values on to the later ones.
    """
    staged = df.select("*", bucket.alias("_bucket"), *[v.alias(f"_{name}") for name, v in values.items()])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = staged.select("*", *[F.last(f"_{name}", ignorenulls=True).over(inside).alias(name) for name in values])
    place = F.struct(*order)
    last = staged.groupBy(*keys, "_bucket").agg(*[F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), place)).alias(f"_{name}") for name in values])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed = last.select(*keys, "_bucket", *[F.last(f"_{name}", ignorenulls=True).over(before).alias(f"_{name}_handed") for name in values])
    joined = within.join(handed, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, *[F.coalesce(name, f"_{name}_handed").alias(name) for name in values])


def sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: float, **sums: Column) -> DataFrame:
    """``keys``, ``session_start``, ``session_end`` and the sum of each measure for every session.

    A session is a maximal run of a key's rows, in time order, where each row is at most
    ``gap_seconds`` after the previous one.  Rows within one slice of that width always share a
    session, so they are summed first, and only the slices are put in order.
    """
    width = int(round(gap_seconds * 1_000_000))
    micros = F.unix_micros(time_col)
    slices = df.groupBy(*keys, (micros - F.pmod(micros, F.lit(max(width, 1)))).alias("_slice")).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), *[F.sum(v).alias(k) for k, v in sums.items()])
    order = Window.partitionBy(*keys).orderBy("_slice")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    starts = (slices.withColumn("_start", F.when(silence <= width, None).otherwise(F.col("_first")))
                    .withColumn("session_start", F.last("_start", ignorenulls=True).over(
                        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return starts.groupBy(*keys, "session_start").agg(F.max("_last").alias("session_end"), *[F.sum(k).alias(k) for k in sums])


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
              chunk_width: int = 1 << 20) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over all rows with a smaller ``order_col``.

    This is the arrival-order watermark of a stream replayed as a table.  Rows are cut into
    chunks of ``chunk_width`` consecutive order values; each chunk runs its own running
    maximum and receives the maximum of all earlier chunks from a window over one row per
    chunk.  Ties in ``order_col`` do not occur for a transport offset.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_width))
    staged = df.withColumn("_chunk", chunk)
    w = (Window.partitionBy("_chunk").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    staged = staged.withColumn("_within", F.max(value_col).over(w))
    per_chunk = staged.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    wc = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_chunk.select("_chunk", F.max("_cmax").over(wc).alias("_carry"))
    return (staged.join(carry_in, "_chunk", "left")
                  .withColumn(out_col, F.greatest("_within", "_carry"))
                  .drop("_chunk", "_within", "_carry"))
