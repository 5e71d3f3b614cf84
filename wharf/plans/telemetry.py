"""Telemetry queries: parsing, cells, device means and per-device reading analytics.

"Readings" are telemetry deliveries with an integer time and a finite temperature, one per
``message_id`` (the smallest ``seq``); device ids match exactly, case, spaces and Unicode
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.functions.times import floor_to
from wharf.operators import cells as cellops
from wharf.operators import telemetry as tele
from wharf.operators.joins import salted_join
from wharf.operators.ordered import sessions, time_bucket, with_previous
from wharf.session import ensure_utc, read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "telemetry_messages")


def readings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Deduplicated readings with time and temperature, with the named columns or all."""
    return tele.readings(_messages(spark, tables_dir), columns or tele.PARSED_TELEMETRY_COLUMNS)


def parse_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with at least one field, as positional typed fields."""
    return tele.parse_telemetry(_messages(spark, tables_dir))


def telemetry_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four cell writes per storable line, before any upsert."""
    return tele.telemetry_cells(_messages(spark, tables_dir)).drop("publish_time")


def telemetry_cells_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell table state after upserting every storable line in arrival order."""
    return cellops.resolve_writes(tele.telemetry_cells(_messages(spark, tables_dir)))


def telemetry_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the cells of the whole telemetry history into the existing cell table."""
    writes = tele.telemetry_cells(_messages(spark, tables_dir))
    return cellops.merge_writes_into_store(read_table(spark, tables_dir, "cell_store"), writes)


def telemetry_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch the deliveries that cannot give cells or cannot count toward a mean."""
    return tele.telemetry_rejects(_messages(spark, tables_dir))


def device_avg_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per device over all its counted lines, redeliveries included."""
    return tele.device_means(tele.counted_readings(_messages(spark, tables_dir)))


def device_avg_temp_windowed(spark: SparkSession, tables_dir: str, window_seconds: int = 30) -> DataFrame:
    """Mean temperature per device per epoch-aligned publish-time window over the whole history."""
    counted = tele.counted_readings(_messages(spark, tables_dir))
    counted = counted.withColumn("window_start", floor_to(F.col("publish_time"), window_seconds))
    return tele.device_means(counted, "window_start").select("window_start", "device_id", "avg_temp", "readings")


def group_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's raw lines (text before the first comma), duplicates kept, in code point order.

    The result holds every line of a device in one row, so the busiest device bounds the
    memory of one task; the means never use this grouping.
    """
    m = _messages(spark, tables_dir)
    g = m.groupBy(F.substring_index("value", ",", 1).alias("device_id")).agg(
        F.sort_array(F.collect_list("value")).alias("lines"))
    return g.select("device_id", "lines", F.size("lines").cast("bigint").alias("n_lines"))


def telemetry_device_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings, temperature extremes and mean, and first and last reading time."""
    r = readings(spark, tables_dir, "device_id", "temp", "reading_time")
    return r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.avg("temp").alias("avg_temp"), F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"))


def telemetry_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's reading with the greatest device time, ties to the larger seq."""
    r = readings(spark, tables_dir, "device_id", "epoch_ms", "seq", "reading_time", "temp", "lat_text", "lon_text")
    b = r.groupBy("device_id").agg(F.max(F.struct("epoch_ms", "seq", "reading_time", "temp", "lat_text", "lon_text")).alias("_b"))
    return b.select("device_id", "_b.reading_time", "_b.temp", "_b.lat_text", "_b.lon_text", "_b.seq")


def telemetry_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC hour: readings, temperature extremes and mean."""
    r = readings(spark, tables_dir, "device_id", "reading_time", "temp")
    return r.groupBy("device_id", F.date_trunc("hour", "reading_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"))


def telemetry_location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reported position of each device, with first and last report time."""
    r = readings(spark, tables_dir, "device_id", "lat_text", "lon_text", "reading_time")
    return r.groupBy("device_id", "lat_text", "lon_text").agg(
        F.count(F.lit(1)).alias("readings"), F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"))


def telemetry_temp_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device the approximate 5th, 50th and 95th percentile temperature."""
    r = readings(spark, tables_dir, "device_id", "temp")
    g = r.groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"),
                                   F.percentile_approx("temp", [0.05, 0.5, 0.95], 10000).alias("_q"))
    return g.select("device_id", "readings", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95"))


def telemetry_sliding_avg(spark: SparkSession, tables_dir: str, window_minutes: int = 5,
                          slide_minutes: int = 1) -> DataFrame:
    """Mean temperature per device over windows of ``window_minutes`` starting every ``slide_minutes``."""
    r = readings(spark, tables_dir, "device_id", "reading_time", "temp")
    w = F.window("reading_time", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    g = r.groupBy(w.alias("w"), "device_id").agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))
    return g.select(F.col("w.start").alias("window_start"), "device_id", "readings", "avg_temp")


def telemetry_silent_gaps(spark: SparkSession, tables_dir: str, limit_minutes: float = 10.0) -> DataFrame:
    """Stretches longer than ``limit_minutes`` between consecutive distinct reading times of a device."""
    r = readings(spark, tables_dir, "device_id", "epoch_ms", "reading_time").select("device_id", "epoch_ms", "reading_time").distinct()
    p = with_previous(r, ["device_id"], ["reading_time", "epoch_ms"], ["epoch_ms", "reading_time"],
                      time_bucket(F.col("reading_time")))
    gaps = p.where(F.col("prev_epoch_ms").isNotNull() &
                   ((F.col("epoch_ms") - F.col("prev_epoch_ms")) > F.lit(int(limit_minutes * 60_000))))
    return gaps.select("device_id", F.col("prev_reading_time").alias("gap_start"),
                       F.col("reading_time").alias("gap_end"),
                       ((F.col("epoch_ms") - F.col("prev_epoch_ms")) / F.lit(1000.0)).alias("gap_seconds"))


def telemetry_device_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 5.0) -> DataFrame:
    """Activity sessions of each device, split by gaps longer than ``gap_minutes``."""
    r = readings(spark, tables_dir, "device_id", "reading_time", "temp")
    s = sessions(r, ["device_id"], "reading_time", gap_minutes * 60, readings=F.lit(1), temps=F.col("temp"))
    return s.select("device_id", "session_start", "session_end", "readings", (F.col("temps") / F.col("readings")).alias("avg_temp"))


def telemetry_temp_spikes(spark: SparkSession, tables_dir: str, min_readings: int = 10,
                          threshold: float = 4.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their device mean.

    The per-device statistics are one row per device; joining them back is salted, so the
    readings of a busy device spread over several tasks.
    """
    r = readings(spark, tables_dir, "seq", "device_id", "reading_time", "temp")
    stats = (r.groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("temp").alias("mean_temp"), F.stddev_pop("temp").alias("std_temp"))
              .where((F.col("n") >= min_readings) & (F.col("std_temp") > 0)))
    j = salted_join(r, stats, ["device_id"], "seq")
    z = (F.col("temp") - F.col("mean_temp")) / F.col("std_temp")
    return (j.where(F.abs(F.col("temp") - F.col("mean_temp")) > F.lit(threshold) * F.col("std_temp"))
             .select("seq", "device_id", "reading_time", "temp", "mean_temp", "std_temp", z.alias("z")))


def telemetry_delivery_delay(spark: SparkSession, tables_dir: str, late_ms: int = 60_000) -> DataFrame:
    """Per device: readings, late readings, largest delay and the lower median delay (ms).

    The median is exact: delays are counted per distinct value, and a running count per device
    finds the smallest delay with at least half of the readings at or below it.  The window
    runs over distinct delay values, which the delay range bounds however many readings a
    device sends.
    """
    r = readings(spark, tables_dir, "device_id", "epoch_ms", "publish_time")
    r = r.withColumn("delay_ms", F.unix_millis("publish_time") - F.col("epoch_ms"))
    base = r.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("delay_ms") > late_ms, 1)).alias("late"),
        F.max("delay_ms").alias("max_delay_ms"))
    hist = r.groupBy("device_id", "delay_ms").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("device_id").orderBy("delay_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("c").over(w)).join(base.select("device_id", "readings"), "device_id")
    med = (hist.where(F.col("cum") * 2 >= F.col("readings"))
               .groupBy("device_id").agg(F.min("delay_ms").alias("p50_delay_ms")))
    return base.join(med, "device_id").select("device_id", "readings", "late", "max_delay_ms", "p50_delay_ms")


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once on either stream; payloads are compared by digest, never parsed."""
    ensure_utc(spark)
    both = (read_table(spark, tables_dir, "ride_messages").select(F.lit("rides").alias("stream"), "message_id", "seq", F.sha2("value", 256).alias("digest"))
            .unionByName(read_table(spark, tables_dir, "telemetry_messages")
                         .select(F.lit("telemetry").alias("stream"), "message_id", "seq", F.sha2("value", 256).alias("digest"))))
    g = both.groupBy("stream", "message_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        (F.min("digest") == F.max("digest")).alias("same_value"))
    return g.where(F.col("deliveries") > 1)


# Reference SQL (DuckDB) for messages delivered more than once on either stream.
REDELIVERY_SQL = """
SELECT stream, message_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT value) = 1 AS same_value
FROM (
  SELECT 'rides' AS stream, message_id, seq, value FROM ride_messages
  UNION ALL
  SELECT 'telemetry' AS stream, message_id, seq, value FROM telemetry_messages
)
GROUP BY stream, message_id
HAVING count(*) > 1
"""

# Shared DuckDB fragment: telemetry lines split into positional fields, trailing empty fields dropped.
_TELEMETRY_FIELDS_SQL = """
  SELECT seq, message_id, publish_time, value,
         CASE WHEN rtrim(value, ',') = '' THEN [] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM telemetry_messages
"""

_TELEMETRY_TYPED_SQL = f"""
  SELECT seq, message_id, publish_time, value, len(f) AS n_fields, f[1] AS device_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS epoch_ms,
         f[3] AS temp_text, f[4] AS lat_text, f[5] AS lon_text,
         CASE WHEN regexp_full_match(regexp_replace(f[3], '^\\s+|\\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS temp
  FROM ({_TELEMETRY_FIELDS_SQL})
"""

# Reference SQL (DuckDB) for the mean temperature per device per 30-second publish-time window.
WINDOWED_DEVICE_MEANS_SQL = f"""
SELECT make_timestamp((epoch_us(publish_time) // 30000000) * 30000000) AS window_start,
       device_id, avg(temp) AS avg_temp, count(*) AS readings
FROM ({_TELEMETRY_TYPED_SQL})
WHERE n_fields >= 3 AND temp IS NOT NULL
GROUP BY 1, 2
"""

_READINGS_SQL = f"""
  SELECT * FROM (
    SELECT *, make_timestamp(epoch_ms * 1000) AS reading_time,
           row_number() OVER (PARTITION BY message_id ORDER BY seq) AS rn
    FROM ({_TELEMETRY_TYPED_SQL})
    WHERE epoch_ms IS NOT NULL AND temp IS NOT NULL AND epoch_ms BETWEEN -62135596800000 AND 253402300799999
  ) WHERE rn = 1
"""

# Reference SQL (DuckDB) for per-device reading summaries.
DEVICE_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM ({_READINGS_SQL})
GROUP BY device_id
"""

# Reference SQL (DuckDB) for per-device, per-UTC-hour rollups.
HOURLY_ROLLUP_SQL = f"""
SELECT device_id, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM ({_READINGS_SQL})
GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the telemetry cell table after upserts (latest publish_time, then seq).
TELEMETRY_CELL_STATE_SQL = f"""
WITH lines AS (
  SELECT * FROM ({_TELEMETRY_TYPED_SQL}) WHERE n_fields >= 5 AND epoch_ms >= 0
), cells AS (
  SELECT seq, publish_time, device_id || '#' || CAST(9223372036854775807 - epoch_ms AS VARCHAR) AS row_key,
         'cf1' AS family, q.qualifier,
         CASE q.qualifier
           WHEN 'ts' THEN strftime(make_timestamp(epoch_ms * 1000), '%Y-%m-%dT%H:%M:%S')
                          || CASE WHEN epoch_ms % 1000 = 0 THEN ''
                                  ELSE '.' || rtrim(lpad(CAST(epoch_ms % 1000 AS VARCHAR), 3, '0'), '0') END || 'Z'
           WHEN 'temp' THEN temp_text WHEN 'lat' THEN lat_text ELSE lon_text END AS value
  FROM lines, (VALUES ('ts'), ('temp'), ('lat'), ('lon')) AS q(qualifier)
)
SELECT row_key, family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY publish_time DESC, seq DESC) AS rn
  FROM cells
) WHERE rn = 1
"""


def key_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line keyed by its text before the first comma, the whole line kept."""
    m = _messages(spark, tables_dir)
    return m.select("seq", F.substring_index("value", ",", 1).alias("device_id"), "value")


def epoch_millis_to_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC ISO text of every non-negative integer reading time, as stored in ``cf1:ts``."""
    from wharf.functions.times import epoch_millis_iso

    r = tele.split_readings(_messages(spark, tables_dir)).where(F.col("epoch_ms") >= 0)
    return r.select("seq", "epoch_ms", epoch_millis_iso(F.col("epoch_ms")).alias("iso"))


def telemetry_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-first row key of every storable telemetry line."""
    from wharf.functions.keys import reverse_time_key

    r = tele.split_readings(_messages(spark, tables_dir)).where((F.col("n_fields") >= 5) & (F.col("epoch_ms") >= 0))
    return r.select("seq", "device_id", "epoch_ms", reverse_time_key(F.col("device_id"), F.col("epoch_ms")).alias("row_key"))


def telemetry_gateway_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gateway attribute (``none`` when absent) and UTC hour of publishing: delivery quality.

    Counts deliveries, extra deliveries of a message id already delivered in the same group,
    and lines that cannot give cells or cannot count toward a mean.
    """
    m = tele.split_readings(_messages(spark, tables_dir))
    gateway = F.coalesce(F.try_element_at("attributes", F.lit("gateway")), F.lit("none"))
    cells_bad = (F.col("n_fields") < 5) | F.col("epoch_ms").isNull() | (F.col("epoch_ms") < 0)
    mean_bad = (F.col("n_fields") < 3) | F.col("temp").isNull()
    return m.groupBy(gateway.alias("gateway"), F.date_trunc("hour", "publish_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.count(F.lit(1)) - F.countDistinct("message_id")).alias("redeliveries"),
        F.count(F.when(cells_bad, 1)).alias("cell_rejects"),
        F.count(F.when(mean_bad, 1)).alias("mean_rejects"))
