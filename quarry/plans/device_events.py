"""Device event jobs: daily counts, de-duplication, epoch formatting and partitioned ingest.

Events arrive in ingest order; a few percent arrive days late and about one
percent are redelivered copies, equal in every column to the first delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_to_utc_date, format_epoch_utc
from quarry.session import load_table
from quarry.sources.files import json_scan_schema
from quarry.streaming.replay import distinct_counts, run_complete_to_table, stream_files

# the declared schema of device events as they land in JSON
DEVICE_EVENT_DDL = "event_id bigint, time bigint, action string, ingest_time timestamp"

DEFAULT_DEVICE_BUCKETS = 100
DEFAULT_WRITE_TASKS = 200


def device_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "device_events")


def daily_counts(events: DataFrame) -> DataFrame:
    """Delivered rows and distinct events per (UTC event date, action)."""
    return events.groupBy(epoch_to_utc_date("time").alias("event_date"), "action").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").cast("bigint").alias("events")
    )


def dedupe(events: DataFrame) -> DataFrame:
    """One row per event id; copies are equal, so any of them is kept.

    The map-side partial aggregate drops copies before the shuffle, so even an
    event delivered very many times costs one row per task.
    """
    return events.dropDuplicates(["event_id"])


def epoch_texts(events: DataFrame, unit: str = "s") -> DataFrame:
    t = F.col("time")
    return events.select(
        "event_id",
        "time",
        format_epoch_utc(t, "yyyy-MM-dd HH:mm:ss", unit).alias("ts_text"),
        format_epoch_utc(t, "MM/dd/yyyy HH:mm:ss", unit).alias("us_text"),
        format_epoch_utc(t, "MM-dd-yyyy", unit).alias("us_short"),
        epoch_to_utc_date(t, unit).alias("event_date"),
    )


def device_bucket(event_id, buckets: int = DEFAULT_DEVICE_BUCKETS):
    """An int in ``[0, buckets)`` that depends only on the event id, stable across runs and layouts."""
    return F.pmod(F.xxhash64(event_id), F.lit(buckets)).cast("int")


def ingest_events(
    spark: SparkSession,
    src: str,
    dest: str,
    buckets: int = DEFAULT_DEVICE_BUCKETS,
    write_tasks: int = DEFAULT_WRITE_TASKS,
) -> DataFrame:
    """Load JSON Lines events, add the UTC event date and a device bucket, store by date.

    Rows are range-partitioned over ``write_tasks`` tasks on (event date, event
    id, a row tag). Each task then holds a contiguous run of dates and writes
    into one or two date folders, instead of every task writing a small file
    into every folder, and a busy day, or one event delivered many times, is
    still split over several tasks. The result is the stored table read back.
    """
    events = json_scan_schema(spark, src, DEVICE_EVENT_DDL)
    enriched = events.withColumns(
        {"event_date": epoch_to_utc_date("time"), "device_id": device_bucket(F.col("event_id"), buckets)}
    )
    spread = enriched.repartitionByRange(
        write_tasks, F.col("event_date").asc_nulls_first(), "event_id", F.monotonically_increasing_id()
    )
    spread.write.mode("overwrite").partitionBy("event_date").parquet(dest)
    stored = spark.read.parquet(dest)
    return stored.select("event_id", "time", "action", "ingest_time", "event_date", "device_id")


def stream_daily_distinct(
    spark: SparkSession, src: str, sink: str, checkpoint: str, max_copy_delay: str | None = None
) -> DataFrame:
    """Stream stored event files (one file per micro-batch) into running distinct counts per UTC date.

    Late events count toward their own date and copies count once. The complete
    counts are kept at ``sink``; a restart from ``checkpoint`` reads only new files.
    ``max_copy_delay`` (such as ``"2 days"``) bounds the de-duplication state by
    the ingest time, for feeds whose copies are known to arrive within it.
    """
    events = stream_files(spark, src, DEVICE_EVENT_DDL, fmt="parquet", files_per_batch=1)
    counts = distinct_counts(
        events, F.col("event_id"), {"event_date": epoch_to_utc_date("time")}, "events",
        arrival=F.col("ingest_time"), max_copy_delay=max_copy_delay,
    )
    run_complete_to_table(counts, sink, checkpoint)
    return spark.read.parquet(sink).select("event_date", F.col("events").cast("bigint"))


# upper bounds, in seconds, of the lateness bands of ``lateness_bands``, in order
LATENESS_BANDS = [(3600, "within an hour"), (86400, "within a day")]


def lateness_bands(events: DataFrame) -> DataFrame:
    """Delivered rows and distinct events per (UTC event date, lateness band).

    Lateness is the whole seconds from the event's time to its arrival. Bands:
    ``early`` (arrived before its own time: a device clock ahead), ``within an
    hour``, ``within a day`` and ``later``; a NULL time has no date and no band.
    ``max_lateness_s`` is the largest lateness in the group. The table shows how
    long a stream must wait before it may treat a day's counts as final.
    """
    lateness = F.unix_seconds(F.col("ingest_time")) - F.col("time")
    band = F.when(F.col("time").isNull(), F.lit(None).cast("string")).when(lateness < 0, F.lit("early"))
    for bound, label in LATENESS_BANDS:
        band = band.when(lateness < bound, F.lit(label))
    band = band.otherwise(F.lit("later"))
    return events.groupBy(epoch_to_utc_date("time").alias("event_date"), band.alias("lateness")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").cast("bigint").alias("events"),
        F.max(lateness).alias("max_lateness_s"),
    )


# --- named queries ---------------------------------------------------------


def device_events_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows and distinct events per event date and action."""
    return daily_counts(device_events(spark, base_dir))


def device_events_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device events with redelivered copies removed."""
    return dedupe(device_events(spark, base_dir))


def device_events_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct events per event date and lateness band, to size stream watermarks."""
    return lateness_bands(device_events(spark, base_dir))


def device_events_epoch_format(spark: SparkSession, base_dir: str, unit: str = "s") -> DataFrame:
    """Event epoch times as text in three patterns and as a date, with an explicit unit."""
    return epoch_texts(device_events(spark, base_dir), unit)


# --- reference SQL (DuckDB) ------------------------------------------------

DAILY_COUNTS_SQL = """
SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS event_date, action, COUNT(*) AS rows,
       COUNT(DISTINCT event_id) AS events
FROM device_events GROUP BY ALL
"""

DEDUPE_SQL = "SELECT DISTINCT event_id, time, action, ingest_time FROM device_events"

STREAM_DAILY_SQL = """
SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS event_date, COUNT(DISTINCT event_id) AS events
FROM device_events GROUP BY 1
"""

EPOCH_FORMAT_SQL = """
SELECT event_id, time, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, strftime(ts, '%m/%d/%Y %H:%M:%S') AS us_text,
       strftime(ts, '%m-%d-%Y') AS us_short, CAST(ts AS DATE) AS event_date
FROM (SELECT *, to_timestamp(time) AT TIME ZONE 'UTC' AS ts FROM device_events)
"""

LATENESS_SQL = """
SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CASE WHEN time IS NULL THEN NULL WHEN lat < 0 THEN 'early' WHEN lat < 3600 THEN 'within an hour'
            WHEN lat < 86400 THEN 'within a day' ELSE 'later' END AS lateness,
       COUNT(*) AS rows, COUNT(DISTINCT event_id) AS events, MAX(lat) AS max_lateness_s
FROM (SELECT *, CAST(floor(epoch_us(ingest_time) / 1000000) AS BIGINT) - time AS lat FROM device_events)
GROUP BY ALL
"""
