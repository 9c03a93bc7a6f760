"""Values that must come back exactly as they were: partition text, JSON fields, quotes, epochs."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.dates import epoch_to_seconds
from quarry.operators.maintenance import cluster_files, compact_files, read_partitioned
from quarry.session import scratch_dir
from quarry.sources.files import csv_scan_header, parse_json_array_rows


def test_number_like_partition_text_is_kept(spark):
    root = scratch_dir(spark, "partition-text")
    rows = [(1, "7"), (2, "007"), (3, "7.0")]
    spark.createDataFrame(rows, "id int, country string").write.partitionBy("country").parquet(f"{root}/v0")
    for df in (
        read_partitioned(spark, f"{root}/v0", ["country"]),
        compact_files(spark, f"{root}/v0", f"{root}/v1", ["country"]),
        cluster_files(spark, f"{root}/v0", f"{root}/v2", ["country"], "id"),
    ):
        assert sorted((r.id, r.country) for r in df.collect()) == rows


def test_inferred_json_type_has_every_field(spark):
    df = spark.createDataFrame([('[{"a": 1}]',), ('[{"a": 2, "b": "x"}]',), ("[]",), (None,)], "j string")
    assert sorted(tuple(r) for r in parse_json_array_rows(df, "j").select("a", "b").collect()) == [(1, None), (2, "x")]


def test_quoted_text_is_read_back(spark):
    path = f"{scratch_dir(spark, 'quotes')}/csv"
    spark.createDataFrame([('say "hi" now',)], "title string").write.option("header", True).option("escape", '"').csv(path)
    assert csv_scan_header(spark, path).first().title == 'say "hi" now'


def test_nanoseconds_floor_exactly(spark):
    df = spark.createDataFrame([(1699999999999999999,), (-1,)], "n bigint")
    assert [r[0] for r in df.select(epoch_to_seconds(F.col("n"), "ns")).collect()] == [1699999999, -1]
