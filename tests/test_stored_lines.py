"""Stored retail lines keep their values, and the difference between two versions of them."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators.maintenance import live_files
from quarry.plans import retail_store
from quarry.plans.retail import RETAIL_DDL
from quarry.session import load_table, scratch_dir
from tests.conftest import assert_same_bag, data_dir

# made-up lines with an empty, a blank and a missing country, and a repeated row
LINES = [
    (1, "a", "one", 1, None, 0.5, 7, ""),
    (1, "a", "one", 1, None, 0.5, 7, ""),
    (2, "b", "", 2, "", 0.0, None, None),
    (3, "c", None, 3, None, -0.0, 8, " "),
    (None, "a", None, 4, None, None, 8, "007"),
]
CHANGES = [(1, "a", "new", 5, None, 0.5, 7, ""), (3, "c", None, 3, None, 0.0, 8, " "), (9, "z", None, 1, None, 1.0, 1, ""), (None, "a", None, 4, None, None, 8, "007")]
MERGED = [CHANGES[0], CHANGES[0], LINES[2], CHANGES[1], LINES[4], *CHANGES[2:]]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, RETAIL_DDL)


@pytest.fixture
def changes(spark):
    return spark.createDataFrame(CHANGES, RETAIL_DDL)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_stored_countries_stay_as_they_were(spark, lines, changes):
    root = scratch_dir(spark, "store-test")
    assert bag(retail_store.store_lines(spark, lines, f"{root}/v0", "gaps_stored")) == Counter(LINES)
    assert bag(retail_store.upsert(spark, lines, changes, f"{root}/v1", "gaps_merged")) == Counter(MERGED)
    assert bag(retail_store.upsert_touched(spark, "gaps_stored", changes, f"{root}/v2", "gaps_touched")) == Counter(MERGED)
    for source in (f"{root}/v0", "gaps_touched"):
        name = source.rsplit("/", 1)[-1]
        expected = Counter(LINES if name == "v0" else MERGED)
        assert bag(retail_store.compact_table(spark, source, f"{root}/c_{name}", "gaps_compact", 1 << 20)) == expected
    found = retail_store.cluster_and_lookup(spark, f"{root}/v0", f"{root}/z", "gaps_clustered", "a")
    assert bag(found) == Counter(r for r in LINES if r[1] == "a")
    assert bag(retail_store.append_batch(spark, changes, "gaps_stored", f"{root}/v0")) == Counter(LINES + CHANGES)


def test_version_diff_refuses_ambiguous_changes(spark, lines, changes):
    with pytest.raises(ValueError, match="matches 2 source rows"):
        retail_store.merge_changes(lines, changes.unionByName(changes))


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01"])
def test_version_diff_matches_sql(spark, which):
    base = data_dir(which)
    assert_same_bag(retail_store.retail_version_diff(spark, base), retail_store.VERSION_DIFF_SQL, base)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_resent_batches_match_sql(spark, which):
    base = data_dir(which)
    assert_same_bag(retail_store.customer_counts_resent_batches(spark, base), retail_store.RESENT_BATCHES_SQL, base)
    expected = load_table(spark, base, "retail_lines").count() + 2 * load_table(spark, base, "retail_changes").count()
    assert spark.table("retail_lines_batched").count() == expected


@pytest.mark.parametrize("stop", ["switch_counts", "add_batch_lines", "attach_partitions", "in the middle"])
def test_a_stopped_batch_is_finished_once(spark, lines, changes, monkeypatch, stop):
    names = [f"{kind}_{stop.replace(' ', '_')}" for kind in ("counts", "lines")]
    retail_store.start_batches(spark, lines, *names, scratch_dir(spark, "batches"))

    def fold(batch_id):
        return retail_store.fold_batch_once(spark, changes, batch_id, *names, scratch_dir(spark, "batch"))

    def stopped(*args):
        if stop == "in the middle":
            attach(*args[:-1], args[-1][:1])  # one of the partitions gets there
        raise RuntimeError("stopped")

    attach = retail_store.attach_partitions
    with monkeypatch.context() as patch:
        patch.setattr(retail_store, "attach_partitions" if stop == "in the middle" else stop, stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            fold("it's 'a'")
    for batch_id in ("it's 'a'", "it's 'a'", "b"):
        counts = fold(batch_id)
    assert bag(retail_store.from_store(spark.table(names[1]))) == Counter(LINES + CHANGES + CHANGES)
    assert bag(counts) == Counter({(7, "", 4): 1, (None, None, 1): 1, (8, " ", 3): 1, (8, "007", 3): 1, (1, "", 2): 1})
    assert retail_store.folded_batches(spark, names[0]) == ["(first)", "it's 'a'", "b"]


def test_only_crowded_countries_are_rewritten(spark, lines):
    root = scratch_dir(spark, "crowded-test")
    names = ["New York: 5%", "a+b", None, "", "x=y", "plain"]
    rows = [(i, "c", None, i, None, 1.0, i, name) for i, name in enumerate(names * 3)]
    spread = retail_store.to_store(spark.createDataFrame(rows, RETAIL_DDL)).coalesce(1)
    spread.write.partitionBy("country").parquet(f"{root}/v0")
    more = [(i, "d", None, i, None, 1.0, i, name) for i, name in enumerate(["a+b", None, "New York: 5%"])]
    retail_store.to_store(spark.createDataFrame(more, RETAIL_DDL)).coalesce(1).write.mode("append").partitionBy("country").parquet(f"{root}/v0")
    found = retail_store.compact_crowded(spark, f"{root}/v0", f"{root}/v1", "crowded_test", 1 << 20)
    assert bag(found) == Counter(rows + more)
    files = live_files(spark.table("crowded_test")).collect()
    assert Counter("/v1/" in f.path for f in files) == {True: 3, False: 2}
