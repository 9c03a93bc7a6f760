"""One large export file without line breaks in its fields can be shared by many tasks."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.plans import clickstream, retail_store
from quarry.plans.retail import RETAIL_DDL
from quarry.session import scratch_dir

SPLIT = "spark.sql.files.maxPartitionBytes"
ROWS = 2000


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get(SPLIT)
    spark.conf.set(SPLIT, "16k")
    yield
    spark.conf.set(SPLIT, before)


def one_file(df, label: str, sep: str) -> str:
    path = f"{scratch_dir(df.sparkSession, label)}/export"
    df.coalesce(1).write.option("header", True).option("sep", sep).option("escape", '"').csv(path)
    return path


def test_retail_export_in_one_file(spark, small_splits):
    rows = [(i, f"s{i}", 'a "large", red mug', i % 7, "2011-01-05", 0.5, i % 11, f"land {i % 3}") for i in range(ROWS)]
    path = one_file(spark.createDataFrame(rows, RETAIL_DDL), "large-retail", ",")
    assert retail_store.read_export(spark, path).rdd.getNumPartitions() == 1
    assert retail_store.read_export(spark, path, multi_line=False).rdd.getNumPartitions() > 4
    stored = retail_store.load_partitioned(spark, path, f"{path}-stored", "large_export", multi_line=False)
    assert Counter(tuple(r) for r in stored.collect()) == Counter(rows)


def test_click_dump_in_one_file(spark, small_splits):
    rows = [(i, i + 1, i % 9, f"from {i}", 'the "other" page', "link") for i in range(ROWS)]
    path = one_file(spark.createDataFrame(rows, clickstream.CLICKSTREAM_DDL), "large-clicks", "\t")
    assert clickstream.read_dump_validated(spark, path).rdd.getNumPartitions() == 1
    shared = clickstream.read_dump_validated(spark, path, multi_line=False)
    assert shared.rdd.getNumPartitions() > 4
    assert Counter(tuple(r) for r in shared.collect()) == Counter(rows)


def test_schema_cost_of_one_file(spark, small_splits):
    rows = [(i, i + 1, i % 9, f"from {i}", "to", "link") for i in range(ROWS)]
    path = one_file(spark.createDataFrame(rows, clickstream.CLICKSTREAM_DDL), "large-cost", "\t")
    for multi_line in (True, False):
        found = {r["read"]: r for r in clickstream.schema_cost(spark, path, multi_line).collect()}
        assert found["declared"]["jobs"] == 0 and found["inferred"]["jobs"] >= 1
        assert found["declared"]["rows"] == found["inferred"]["rows"] == ROWS
