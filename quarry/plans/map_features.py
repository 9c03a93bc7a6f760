"""Map deliveries, one deeply nested document each, as flat tables of features, names and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequence import sequence_rows
from quarry.operators.windows import lead_lag
from quarry.session import load_table, scratch_dir
from quarry.sources.files import parquet_sink

# column of the flat table: field of a feature
FEATURE_FIELDS = {
    "feature_id": "feature_id",
    "feature_group": "feature_group",
    "change_type": "change_type",
    "form_name": "form.name",
    "form_version": "form.version",
    "form_capture_method": "form.created.capture_method",
    "form_edit_date": "form.created.edit_date",
    "geometry_type": "geometry.type",
}


def features(deliveries: DataFrame) -> DataFrame:
    """One row per feature with its place in the delivery; a NULL struct gives NULL in its columns.

    The fields are taken out of the list before it becomes rows, so the scan reads only them
    and leaves the coordinates alone.
    """
    fields = F.arrays_zip(*[F.col(f"features.{path}").alias(name) for name, path in FEATURE_FIELDS.items()])
    rows = deliveries.select("delivery_id", "job.job_name", F.posexplode(fields).alias("position", "feature"))
    return rows.select("delivery_id", "position", "job_name", *[F.col(f"feature.{name}") for name in FEATURE_FIELDS])


def feature_items(deliveries: DataFrame, items: str) -> DataFrame:
    """One row per element of the list ``items`` of each feature: delivery_id, position, item (its place) and its fields."""
    lists = deliveries.select("delivery_id", F.posexplode(f"features.{items}").alias("position", "items"))
    return lists.select("delivery_id", "position", F.posexplode("items").alias("item", "fields")).select(
        "delivery_id", "position", "item", "fields.*"
    )


def flatten_deliveries(deliveries: DataFrame, dest: str) -> DataFrame:
    """Write the features' names and changes to tables of their own under ``dest``; return the features."""
    for items in ("names", "change_history"):
        parquet_sink(feature_items(deliveries, items), f"{dest}/{items}")
    return features(deliveries)


def feature_changes(deliveries: DataFrame) -> DataFrame:
    """Every change that concerns a feature, with ``deleted``: true for a delete in any letter case.

    Elements without a feature_id change nothing and are left out.
    """
    deleted = F.coalesce(F.lower("change_type") == "delete", F.lit(False))
    return (
        features(deliveries)
        .where(F.col("feature_id").isNotNull())
        .select("feature_id", "feature_group", "form_name", "geometry_type", "delivery_id", "position", deleted.alias("deleted"))
    )


def current_features(deliveries: DataFrame) -> DataFrame:
    """The map after all deliveries: each feature as its last change left it, without the deleted ones.

    Changes count by delivery and place in it, whatever the order of the rows. Each task keeps only
    the last change it saw of a feature, so a feature that changes all the time is no burden.
    """
    state = F.struct("feature_group", "form_name", "geometry_type", "delivery_id", "position", "deleted")
    last = feature_changes(deliveries).groupBy("feature_id").agg(F.max_by(state, F.struct("delivery_id", "position")).alias("last"))
    return last.where(~F.col("last.deleted")).select("feature_id", "last.*").drop("deleted")


def feature_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of each feature with the deliveries from which and up to which it held.

    ``valid_to`` is the feature's next changing delivery, a deleting one included, and NULL for the
    version that still holds. Versions are numbered from 1, across deletions. The map as of delivery
    ``d`` is the versions with ``valid_from <= d`` and ``valid_to`` NULL or above ``d``.
    """
    state = F.struct("feature_group", "form_name", "geometry_type", "deleted")
    changes = feature_changes(deliveries).groupBy("feature_id", "delivery_id").agg(F.max_by(state, "position").alias("state"))
    stored = F.when(~F.col("state.deleted"), 1)
    numbered = sequence_rows(changes, ["feature_id"], [F.col("delivery_id").asc()], {"version": ("count", stored)})
    neighbours = lead_lag(numbered, ["feature_id"], "position", F.col("delivery_id"))
    return neighbours.where(~F.col("state.deleted")).select(
        "feature_id", F.col("version").cast("int").alias("version"), F.col("delivery_id").alias("valid_from"),
        F.col("next_amt").alias("valid_to"), "state.feature_group", "state.form_name", "state.geometry_type",
    )


def feature_points(deliveries: DataFrame) -> DataFrame:
    """One row per point of every feature's geometry, with its place at each level, counted from 0.

    NULL or empty lists give no row but count in the numbering. Numbers after the third are left out.
    """
    shapes = F.arrays_zip(F.col("features.feature_id").alias("feature_id"), F.col("features.geometry.rings").alias("rings"))
    rings = deliveries.select("delivery_id", F.posexplode(shapes).alias("position", "shape")).select(
        "delivery_id", "position", "shape.feature_id", F.posexplode("shape.rings").alias("ring", "points")
    )
    points = rings.select("delivery_id", "position", "ring", "feature_id", F.posexplode("points").alias("point", "at"))
    return points.where(F.size("at") > 0).select(
        "delivery_id", "position", "ring", "point", "feature_id", *[F.get("at", i).alias(axis) for i, axis in enumerate("xyz")]
    )


def map_features_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """All map deliveries as one flat table of features."""
    return flatten_deliveries(load_table(spark, base_dir, "map_deliveries"), scratch_dir(spark, "map-features"))


def map_features_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The map as all deliveries together leave it."""
    return current_features(load_table(spark, base_dir, "map_deliveries"))


def map_features_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of all map features, to show the map as of any delivery."""
    return feature_versions(load_table(spark, base_dir, "map_deliveries"))


def map_feature_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delivered geometries as single points."""
    return feature_points(load_table(spark, base_dir, "map_deliveries"))


# --- reference SQL (DuckDB) ------------------------------------------------

FEATURES_SQL = """
WITH f AS (
  SELECT delivery_id, job.job_name AS job_name, UNNEST(features) AS x,
         CAST(UNNEST(range(len(features))) AS INTEGER) AS position
  FROM map_deliveries
)
SELECT delivery_id, position, job_name, x.feature_id AS feature_id, x.feature_group AS feature_group,
       x.change_type AS change_type, x.form.name AS form_name, x.form.version AS form_version,
       x.form.created.capture_method AS form_capture_method, x.form.created.edit_date AS form_edit_date,
       x.geometry.type AS geometry_type
FROM f
"""

CURRENT_SQL = """
WITH f AS (
  SELECT delivery_id, UNNEST(features) AS x, CAST(UNNEST(range(len(features))) AS INTEGER) AS position
  FROM map_deliveries
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY x.feature_id ORDER BY delivery_id DESC, position DESC) AS back
  FROM f WHERE x.feature_id IS NOT NULL
)
SELECT x.feature_id AS feature_id, x.feature_group AS feature_group, x.form.name AS form_name,
       x.geometry.type AS geometry_type, delivery_id, position
FROM numbered WHERE back = 1 AND lower(coalesce(x.change_type, '')) <> 'delete'
"""

HISTORY_SQL = """
WITH f AS (
  SELECT delivery_id, UNNEST(features) AS x, UNNEST(range(len(features))) AS position FROM map_deliveries
), settled AS (
  SELECT *, lower(coalesce(x.change_type, '')) = 'delete' AS deleted FROM f WHERE x.feature_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY x.feature_id, delivery_id ORDER BY position DESC) = 1
), versions AS (
  SELECT *, lead(delivery_id) OVER w AS valid_to, count(*) FILTER (NOT deleted) OVER w AS version
  FROM settled WINDOW w AS (PARTITION BY x.feature_id ORDER BY delivery_id)
)
SELECT x.feature_id AS feature_id, CAST(version AS INTEGER) AS version, delivery_id AS valid_from, valid_to,
       x.feature_group AS feature_group, x.form.name AS form_name, x.geometry.type AS geometry_type
FROM versions WHERE NOT deleted
"""

POINTS_SQL = """
WITH f AS (
  SELECT delivery_id, UNNEST(features) AS x, CAST(UNNEST(range(len(features))) AS INTEGER) AS position FROM map_deliveries
), r AS (
  SELECT delivery_id, position, x.feature_id AS feature_id, UNNEST(x.geometry.rings) AS points,
         CAST(UNNEST(range(len(x.geometry.rings))) AS INTEGER) AS ring FROM f
), p AS (
  SELECT delivery_id, position, ring, CAST(UNNEST(range(len(points))) AS INTEGER) AS point, feature_id, UNNEST(points) AS numbers FROM r
)
SELECT delivery_id, position, ring, point, feature_id, numbers[1] AS x, numbers[2] AS y, numbers[3] AS z
FROM p WHERE len(numbers) > 0
"""
