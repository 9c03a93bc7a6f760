"""Flattened map deliveries, customers with their nations, and stored counts with empty countries."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from quarry.plans import customers, map_features, retail_store
from quarry.session import scratch_dir
from tests.conftest import  data_dir

DELIVERY = (
    "delivery_id long, job struct<job_name: string>, features array<struct<feature_id: bigint, feature_group: string, "
    "change_type: string, form: struct<name: string, version: int, created: struct<capture_method: string, "
    "edit_date: string>>, names: array<struct<name: string, language: string>>, "
    "change_history: array<struct<change_date: string, reason: string>>, geometry: struct<type: string>>>"
)


def test_inner_lists_get_tables_of_their_own(spark):
    pond = (7, "Water", "insert", ("Pond", 2, None), [("Mill Pond", "English"), None], [], None)
    deliveries = spark.createDataFrame(
        [(1, ("survey",), [pond, None, pond]), (2, None, []), (3, None, None)], DELIVERY
    )
    dest = scratch_dir(spark, "map-test")
    flat = map_features.flatten_deliveries(deliveries, dest)
    known = ("survey", 7, "Water", "insert", "Pond", 2, None, None, None)
    assert sorted(tuple(r) for r in flat.collect()) == [
        (1, 0, *known), (1, 1, "survey", *[None] * 8), (1, 2, *known)
    ]
    names = spark.read.parquet(f"{dest}/names").orderBy("position", "item").collect()
    assert [tuple(r) for r in names] == [
        (1, p, *item) for p in (0, 2) for item in ((0, "Mill Pond", "English"), (1, None, None))
    ]
    assert spark.read.parquet(f"{dest}/change_history").count() == 0


def test_features_leave_coordinates_unread(spark):
    flat = map_features.map_features_flatten(spark, data_dir("sf0.001"))
    assert "rings" not in flat._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1]


def test_stored_counts_tell_empty_country_from_null(spark):
    counts = spark.createDataFrame([(1, "", 2), (1, None, 3), (1, "007", 4)], "customer_id long, country string, total_orders long")
    stored = retail_store.store_counts(spark, counts, f"{scratch_dir(spark, 'counts-test')}/v0", "counts_with_gaps")
    assert {tuple(r) for r in stored.collect()} == {(1, "", 2), (1, None, 3), (1, "007", 4)}


def change(feature_id, kind: str | None, group: str | None = None) -> tuple:
    return (feature_id, group, kind, None, None, None, (f"{group} shape",) if group else None)


def test_last_change_of_a_feature_wins(spark):
    deliveries = spark.createDataFrame(
        [
            (5, None, [change(1, "update", "e"), change(2, "DELETE"), None, change(4, None)]),
            (2, None, [None, change(1, "insert", "a"), change(1, "delete"), change(2, "insert", "b"), change(None, "insert", "x")]),
            (9, None, [change(3, "delete"), change(3, "insert", "back"), change(4, "Delete"), change(4, "update", "again")]),
            (3, None, [change(3, "insert", "c"), change(1, "delete")]),
            (4, None, None),
            (6, None, []),
        ],
        DELIVERY,
    ).repartition(3)
    current = {tuple(r) for r in map_features.current_features(deliveries).collect()}
    assert current == {(1, "e", None, "e shape", 5, 0), (3, "back", None, "back shape", 9, 1), (4, "again", None, "again shape", 9, 3)}

    versions = map_features.feature_versions(deliveries).collect()
    assert sorted((r.feature_id, r.version, r.valid_from, r.valid_to, r.feature_group) for r in versions if r.feature_id != 4) == [
        (1, 1, 5, None, "e"), (2, 1, 2, 5, "b"), (3, 1, 3, 9, "c"), (3, 2, 9, None, "back")
    ]
    assert sorted((r.version, r.valid_from, r.valid_to, r.feature_group) for r in versions if r.feature_id == 4) == [
        (1, 5, 9, None), (2, 9, None, "again")
    ]
    for delivery in (2, 3, 5, 9):
        held = {(r.feature_id, r.feature_group) for r in versions if r.valid_from <= delivery and (r.valid_to or 99) > delivery}
        upto = map_features.current_features(deliveries.where(F.col("delivery_id") <= delivery))
        assert held == {(r.feature_id, r.feature_group) for r in upto.collect()}


def test_points_keep_their_places(spark):
    rings = [[[1.0, 2.0], None, [], [3.0, None, 5.0, 6.0]], None, [], [[7.0]]]
    rows = [(1, [(8, (rings,)), None, (None, ([[[0.0, 0.0]]],)), (9, None), (9, (None,))]), (2, []), (3, None)]
    deliveries = spark.createDataFrame(
        rows, "delivery_id long, features array<struct<feature_id: bigint, geometry: struct<rings: array<array<array<double>>>>>>"
    )
    assert sorted(tuple(r) for r in map_features.feature_points(deliveries).collect()) == [
        (1, 0, 0, 0, 8, 1.0, 2.0, None), (1, 0, 0, 3, 8, 3.0, None, 5.0), (1, 0, 3, 0, 8, 7.0, None, None), (1, 2, 0, 0, None, 0.0, 0.0, None)
    ]
