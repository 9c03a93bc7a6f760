"""The nightly run keeps lines, customer counts and daily revenue in step."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators.maintenance import live_files, merge_upsert
from quarry.plans import retail_nightly, retail_store
from quarry.plans.retail import RETAIL_DDL
from quarry.session import scratch_dir

# made-up lines: two share a key, one country is empty, one is missing, and France is left alone
LINES = [
    (1, "a", None, 2, "1/1/2024 9:00", 1.5, 7, "Spain"), (1, "a", None, 1, "1/1/2024 9:00", 1.5, 7, "Spain"),
    (2, "b", None, 1, "1/2/2024 9:00", None, 7, ""), (3, "c", None, 1, "soon", 1.0, None, None), (4, "d", None, 3, "1/3/2024 9:00", 2.0, 8, "France"),
]
CHANGES = [(1, "a", None, 5, "1/5/2024 9:00", 1.0, 9, ""), (None, "a", None, 1, "1/2/2024 9:00", 4.0, 7, None), (5, "e", None, 1, "1/2/2024 8:00", 4.0, 7, "")]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def stored(spark):
    return (
        retail_store.from_store(spark.table("night_lines")), retail_store.read_counts(spark, "night_counts"),
        retail_store.from_store(spark.table("night_revenue"), retail_nightly.REVENUE_COLUMNS),
    )


def test_nightly_run(spark):
    root = scratch_dir(spark, "nightly-test")
    retail_nightly.start_nightly(spark, spark.createDataFrame(LINES, RETAIL_DDL), "night", f"{root}/v0")
    untouched = {r.path for r in live_files(spark.table("night_lines").where("country = 'France'")).collect()}
    before = [bag(t) for t in stored(spark)]
    with pytest.raises(ValueError):
        retail_nightly.nightly_refresh(spark, spark.createDataFrame([CHANGES[0], CHANGES[0]], RETAIL_DDL), "night", f"{root}/failed")
    assert [bag(t) for t in stored(spark)] == before

    found = retail_nightly.nightly_refresh(spark, spark.createDataFrame(CHANGES, RETAIL_DDL), "night", f"{root}/v1")
    lines, counts, revenue = stored(spark)
    assert bag(lines) == Counter([CHANGES[0], CHANGES[0], *LINES[2:], *CHANGES[1:]])
    assert bag(counts) == bag(retail_store.customer_counts(lines))
    assert bag(found) == bag(revenue) == bag(retail_nightly.country_day_revenue(lines))
    assert {r.path for r in live_files(spark.table("night_lines").where("country = 'France'")).collect()} == untouched


def test_counts_change_by_the_lines_gained_and_lost(spark):
    replaced, batch = (spark.createDataFrame(rows, RETAIL_DDL) for rows in (LINES[:2], CHANGES))
    found = bag(retail_nightly.count_changes(replaced, batch))
    # the first change takes the place of two lines, the others are new
    assert found == Counter([(7, "Spain", -2), (9, "", 2), (7, None, 1), (7, "", 1)])


def test_merge_with_replaced_lines_already_known(spark):
    target, source = (spark.createDataFrame(rows, RETAIL_DDL) for rows in (LINES, CHANGES))
    known = spark.createDataFrame(LINES[:2], RETAIL_DDL)
    merged = merge_upsert(target, source, retail_store.MERGE_KEYS, matched=known)
    assert bag(merged) == bag(merge_upsert(target, source, retail_store.MERGE_KEYS))
