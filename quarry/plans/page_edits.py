"""Wiki edit jobs: nested geolocation, timestamps, per-edition summaries and top pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import epoch_seconds, parse_utc_timestamp
from quarry.functions.nested import drop_nested_fields, flatten_struct, rows_to_json
from quarry.session import load_table
from quarry.sources.files import json_scan_multiline, json_scan_schema
from quarry.streaming.replay import run_complete_to_table, stream_files

# fields removed from the geolocation struct; names the struct lacks are ignored
DROPPED_GEO_FIELDS = {"geocoding": ["latitude", "longitude", "no_such_field"]}

GEOCODING = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code2", T.StringType()),
        T.StructField("country_code3", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# the declared schema of edit messages, plus a field no message holds
EDIT_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("edit_id", T.LongType())]
    + [
        T.StructField(n, T.StringType())
        for n in ("channel", "comment", "flag", "namespace", "page", "page_url", "timestamp", "url", "user",
                  "user_url", "wikipedia_url", "wikipedia")
    ]
    + [T.StructField("delta", T.IntegerType())]
    + [T.StructField(n, T.BooleanType()) for n in ("is_anonymous", "is_new_page", "is_robot", "is_unpatrolled")]
    + [T.StructField("geocoding", GEOCODING), T.StructField("server_name", T.StringType())]
)

# one pretty-printed document per edition, holding its edit list
EDITION_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("wikipedia", T.StringType()),
        T.StructField(
            "edits",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("edit_id", T.LongType()),
                        T.StructField("page", T.StringType()),
                        T.StructField("delta", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)


def page_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "page_edits")


def edit_time(col: str = "timestamp"):
    """Edit timestamp text, ``yyyy-MM-ddTHH:mm:ss.SSSZ`` or ``yyyy-MM-dd HH:mm:ss``, as a UTC instant."""
    c = F.col(col)
    iso = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T.*Z$"), parse_utc_timestamp(F.regexp_replace(c, "Z$", ""), "yyyy-MM-dd'T'HH:mm:ss.SSS"))
    plain = parse_utc_timestamp(c, "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(iso, plain)


def language_stats(edits: DataFrame) -> DataFrame:
    delta = F.col("delta").cast("bigint")
    return edits.groupBy("wikipedia").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(F.col("is_robot")).cast("bigint").alias("robot_edits"),
        F.count_if(F.col("is_anonymous")).cast("bigint").alias("anonymous_edits"),
        F.count_if(F.col("is_new_page")).cast("bigint").alias("new_pages"),
        F.coalesce(F.sum(F.when(delta > 0, delta)), F.lit(0)).cast("bigint").alias("bytes_added"),
        F.coalesce(F.sum(F.when(delta < 0, -delta)), F.lit(0)).cast("bigint").alias("bytes_removed"),
        F.count_distinct("page").cast("bigint").alias("distinct_pages"),
    )


def top_pages(edits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most edited pages per edition, ties by page text.

    The row-number filter lets Spark keep only the top ``k`` per edition in each
    task before the shuffle, so a large edition is never sorted whole.
    """
    counts = edits.groupBy("wikipedia", "page").agg(F.count(F.lit(1)).alias("edits"))
    w = Window.partitionBy("wikipedia").orderBy(F.col("edits").desc(), F.col("page").asc_nulls_first())
    ranked = counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("wikipedia", "position", "page", "edits")


def read_edit_messages(spark: SparkSession, path: str) -> DataFrame:
    """Edit messages from JSON Lines with the declared nested schema; fields bind by name."""
    msgs = json_scan_schema(spark, path, EDIT_MESSAGE_SCHEMA)
    return msgs.select(
        "edit_id", "channel", "page", "user", "timestamp", "delta", "is_anonymous", "is_robot", "geocoding",
        "server_name",
    )


def stream_edit_counts(spark: SparkSession, src: str, sink: str, checkpoint: str) -> DataFrame:
    """Running edits per language edition and kind of editor over a replayed stream of edit messages.

    One file per micro-batch; the counts are kept in the checkpoint, so a restart counts no file twice.
    """
    keys = ["wikipedia", "is_anonymous", "is_robot"]
    edits = stream_files(spark, src, "wikipedia string, is_anonymous boolean, is_robot boolean", fmt="json")
    run_complete_to_table(edits.groupBy(*keys).agg(F.count(F.lit(1)).alias("edits")), sink, checkpoint)
    return spark.read.parquet(sink).select(*keys, "edits")


def read_edition_documents(spark: SparkSession, path: str) -> DataFrame:
    """Pretty-printed edition documents, one per file anywhere below ``path``, one row per edit."""
    docs = json_scan_multiline(spark, path, EDITION_DOCUMENT_SCHEMA, recursive=True)
    return docs.select("wikipedia", F.explode("edits").alias("e")).select(
        "wikipedia", "e.edit_id", "e.page", "e.delta"
    )


# --- named queries ---------------------------------------------------------


def page_edits_geo_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel, page and location fields of the edits that carry a geolocated city."""
    edits = page_edits(spark, base_dir)
    return edits.where(F.col("geocoding.city").isNotNull()).select(
        "edit_id", "channel", "page", "geocoding.city", "geocoding.latitude", "geocoding.longitude"
    )


def page_edits_drop_nested_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edits with chosen fields removed from their nested geolocation."""
    edits = page_edits(spark, base_dir).select("edit_id", "page", "geocoding")
    return drop_nested_fields(edits, DROPPED_GEO_FIELDS)


def page_edits_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edits with their nested geolocation flattened into top-level columns."""
    edits = page_edits(spark, base_dir).select("edit_id", "page", "user", "delta", "geocoding")
    return flatten_struct(edits, "geocoding", "geo_")


def page_edits_timestamp_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edit's timestamp text, in either of its two forms, parsed to an instant and an hour."""
    ts = edit_time()
    hour = F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")
    return page_edits(spark, base_dir).select("edit_id", "timestamp", ts.alias("edit_ts"), hour.alias("edit_hour"))


def page_edits_language_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language edition: edits by kind of editor, bytes added and removed, distinct pages."""
    return language_stats(page_edits(spark, base_dir))


def page_edits_top_pages(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k most edited pages of each language edition."""
    return top_pages(page_edits(spark, base_dir), k)


def page_edits_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edit row, nested fields included, as one JSON text."""
    edits = page_edits(spark, base_dir)
    return rows_to_json(edits, "body", keep=["edit_id"])


# --- reference SQL (DuckDB) ------------------------------------------------

GEO_SELECT_SQL = """
SELECT edit_id, channel, page, geocoding.city AS city, geocoding.latitude AS latitude,
       geocoding.longitude AS longitude
FROM page_edits WHERE geocoding.city IS NOT NULL
"""

DROP_NESTED_SQL = """
SELECT edit_id, page,
       CASE WHEN geocoding IS NOT NULL THEN {'city': geocoding.city, 'country': geocoding.country,
            'country_code2': geocoding.country_code2, 'country_code3': geocoding.country_code3,
            'state_province': geocoding.state_province} END AS geocoding
FROM page_edits
"""

FLATTEN_SQL = """
SELECT edit_id, page, "user", delta, geocoding.city AS geo_city, geocoding.country AS geo_country,
       geocoding.country_code2 AS geo_country_code2, geocoding.country_code3 AS geo_country_code3,
       geocoding.state_province AS geo_state_province, geocoding.latitude AS geo_latitude,
       geocoding.longitude AS geo_longitude
FROM page_edits
"""

TIMESTAMP_PARSE_SQL = """
SELECT edit_id, "timestamp", ts AS edit_ts, CAST(hour(ts) AS INTEGER) AS edit_hour
FROM (SELECT edit_id, "timestamp",
             COALESCE(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T.*Z')
                           THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S.%gZ') END,
                      try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS ts
      FROM page_edits)
"""

LANGUAGE_STATS_SQL = """
SELECT wikipedia, COUNT(*) AS edits, COUNT(*) FILTER (WHERE is_robot) AS robot_edits,
       COUNT(*) FILTER (WHERE is_anonymous) AS anonymous_edits, COUNT(*) FILTER (WHERE is_new_page) AS new_pages,
       CAST(COALESCE(SUM(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS bytes_added,
       CAST(COALESCE(SUM(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS bytes_removed,
       COUNT(DISTINCT page) AS distinct_pages
FROM page_edits GROUP BY wikipedia
"""

TOP_PAGES_SQL = """
SELECT wikipedia, CAST(position AS INTEGER) AS position, page, edits FROM (
  SELECT wikipedia, page, edits,
         ROW_NUMBER() OVER (PARTITION BY wikipedia ORDER BY edits DESC, page) AS position
  FROM (SELECT wikipedia, page, COUNT(*) AS edits FROM page_edits GROUP BY wikipedia, page))
WHERE position <= 5
"""
