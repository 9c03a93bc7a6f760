"""Clustering by several columns at once: files with narrow value ranges and unchanged rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.maintenance import cluster_by_columns, rank_bounds, value_file_spread
from quarry.plans import retail_store
from quarry.session import load_table, scratch_dir
from tests.conftest import data_dir


def test_range_bounds_hold_equal_shares(spark):
    values = [None] * 30 + ["a"] * 5 + ["b"] * 45 + list("cdefghijklmnopqrstuv")
    rows = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    ordered = sorted(values, key=lambda v: (v is not None, v or ""))
    for ranks in (1, 2, 4, 7):
        assert rank_bounds(rows, "v", ranks) == [ordered[i * len(values) // ranks] for i in range(1, ranks)]
    assert rank_bounds(rows.limit(0), "v", 4) == []


@pytest.mark.parametrize("which", ["sf0.001", "odd", "sf0.01"])
def test_both_lookups_skip_files(spark, which):
    lines = load_table(spark, data_dir(which), "retail_lines")
    table = f"two_columns_{which.replace('.', '_')}"
    found = {r.lookup: r for r in retail_store.retail_cluster_two_columns(spark, data_dir(which), table=table).collect()}
    for column, value in (("stock_code", "47566"), ("customer_id", 12000)):
        assert found[column]["rows"] == lines.where(F.col(column) == value).count()
        assert found[column].files >= 16 and found[column].files_in_range <= found[column].files / 2
    stored = spark.table(table)
    assert stored.exceptAll(lines).isEmpty() and lines.exceptAll(stored).isEmpty()
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 3 * sum(sizes) / len(sizes)


def test_odd_rows_are_stored_unchanged(spark):
    rows = [(None, None, "x")] * 7 + [(1, "a", None)] * 9 + [(i, "b", "") for i in range(5)]
    dest = f"{scratch_dir(spark, 'cluster-test')}/rows"
    cluster_by_columns(spark.createDataFrame(rows, "k long, `a b` string, note string"), dest, ["k", "a b"], 4)
    assert Counter(map(tuple, spark.read.parquet(dest).collect())) == Counter(rows)


def test_file_spread_sorts_values_and_not_rows(spark):
    rows = spark.createDataFrame([(i, "abc"[i % 3]) for i in range(30)] + [(99, None)], "k long, `a b` string")
    path = f"{scratch_dir(spark, 'spread-test')}/rows"
    rows.repartition(4).write.parquet(path)
    found = value_file_spread(spark.read.parquet(path), "a b", "b")
    assert found.first().rows == 10 and found.first().files == found.first().files_admitting == 4
    # the step nearest to the scan counts by hash
    steps = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line]
    assert "HashAggregate" in steps[-1]
