"""Merges checked against a brute-force version on small rows with NULL and repeated keys."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators.maintenance import check_unique_source_matches, merge_accumulate, merge_upsert

SCHEMA = "k1 bigint, k2 string, v int"

TARGET = [
    (1, "a", 10),
    (1, "a", 11),  # repeated target key: each copy is replaced
    (1, "a", 12),
    (1, "a", 13),
    (1, "a", 14),
    (2, "b", 20),
    (3, "c", 30),
    (None, "a", 40),  # NULL keys never match
    (None, None, 41),
    (4, None, 42),
]
SOURCE = [
    (1, "a", 100),
    (3, "c", 300),
    (5, "e", 500),  # new key: inserted
    (5, "e", 501),  # repeated new key: both inserted
    (None, "a", 400),  # NULL key: inserted, matches nothing
    (4, None, 420),
]


def brute_upsert(target, source, null_safe=False):
    """SQL MERGE by hand: replace every matched target row, insert unmatched source rows."""

    def key(r):
        return (r[0], r[1]) if null_safe or (r[0] is not None and r[1] is not None) else None

    src_by_key = {key(s): s for s in source if key(s) is not None}
    out = []
    for t in target:
        k = key(t)
        out.append((*src_by_key[k], True) if k is not None and k in src_by_key else (*t, False))
    target_keys = {key(t) for t in target if key(t) is not None}
    for s in source:
        if key(s) is None or key(s) not in target_keys:
            out.append((*s, True))
    return Counter(out)


@pytest.mark.parametrize("chunk", [1, 2, 100_000])
def test_upsert_matches_brute_force(spark, chunk):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = spark.createDataFrame(SOURCE, SCHEMA)
    got = merge_upsert(target, source, ["k1", "k2"], copy_chunk=chunk)
    assert got.columns == ["k1", "k2", "v", "__from_source"]
    assert Counter(tuple(r) for r in got.collect()) == brute_upsert(TARGET, SOURCE)


def test_null_safe_upsert_matches_null_keys(spark):
    source = [s for s in SOURCE if s[:2] != (5, "e")] + [(None, None, 410)]
    target = spark.createDataFrame(TARGET, SCHEMA)
    got = merge_upsert(target, spark.createDataFrame(source, SCHEMA), ["k1", "k2"], copy_chunk=2, null_safe=True)
    expected = brute_upsert(TARGET, source, null_safe=True)
    assert Counter(tuple(r) for r in got.collect()) == expected
    # the NULL-keyed target rows were replaced by the NULL-keyed source rows
    assert expected[(None, "a", 400, True)] == 1 and expected[(None, None, 410, True)] == 1
    with pytest.raises(ValueError):
        check_unique_source_matches(target, spark.createDataFrame(source + [(None, None, 411)], SCHEMA),
                                    ["k1", "k2"], null_safe=True)


def test_upsert_empty_sides(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert Counter(tuple(r) for r in merge_upsert(target, empty, ["k1", "k2"]).collect()) == Counter(
        (*t, False) for t in TARGET
    )
    assert Counter(tuple(r) for r in merge_upsert(empty, target, ["k1", "k2"]).collect()) == Counter(
        (*t, True) for t in TARGET
    )


def test_upsert_refuses_two_sources_for_one_target(spark):
    target = spark.createDataFrame(TARGET, SCHEMA)
    source = spark.createDataFrame([(2, "b", 1), (2, "b", 2)], SCHEMA)
    with pytest.raises(ValueError):
        check_unique_source_matches(target, source, ["k1", "k2"])
    # repeated source keys that match no target row are allowed
    check_unique_source_matches(target, spark.createDataFrame(SOURCE, SCHEMA), ["k1", "k2"])


def test_accumulate_matches_brute_force(spark):
    schema = "c bigint, country string, n bigint"
    base = [(1, "UK", 3), (2, "UK", 1), (None, "UK", 5), (3, None, 2)]
    batch = [(1, "UK", 2), (4, "FR", 1), (None, "UK", 7), (3, None, 1)]
    got = merge_accumulate(
        spark.createDataFrame(base, schema), spark.createDataFrame(batch, schema), ["c", "country"], ["n"]
    )
    expected = Counter([(1, "UK", 5), (2, "UK", 1), (None, "UK", 5), (3, None, 2), (4, "FR", 1), (None, "UK", 7),
                        (3, None, 1)])
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_null_safe_accumulate_folds_null_keys(spark):
    schema = "c bigint, country string, n bigint"
    base = [(1, "UK", 3), (None, "UK", 5)]
    batch = [(None, "UK", 7), (2, None, 1)]
    got = merge_accumulate(spark.createDataFrame(base, schema), spark.createDataFrame(batch, schema),
                           ["c", "country"], ["n"], null_safe=True)
    assert Counter(tuple(r) for r in got.collect()) == Counter([(1, "UK", 3), (None, "UK", 12), (2, None, 1)])


def test_touched_partitions_and_filter(spark):
    from quarry.operators.maintenance import in_partitions, touched_partition_values

    schema = "k1 int, k2 string, v int, part string"
    target = spark.createDataFrame(
        [(1, "a", 1, "p1"), (2, "b", 2, "p2"), (3, "c", 3, None), (4, "d", 4, "p4"), (None, "a", 5, "p5")], schema
    )
    # (3, "c") matches a row of the NULL partition and moves to p3; (9, "z") is new in p1; NULL keys match nothing
    source = spark.createDataFrame([(3, "c", 30, "p3"), (9, "z", 90, "p1"), (None, "a", 50, "p6")], schema)
    touched = set(touched_partition_values(target, source, ["k1", "k2"], ["part"]))
    assert touched == {("p3",), ("p1",), ("p6",), (None,)}
    inside = in_partitions(["part"], sorted(touched, key=repr))
    assert sorted(r.v for r in target.where(inside).collect()) == [1, 3]
    assert sorted(r.v for r in target.where(~inside).collect()) == [2, 4, 5]
    two = in_partitions(["k2", "part"], [("a", "p1"), ("c", None)])
    assert sorted(r.v for r in target.where(two).collect()) == [1, 3]


def test_destination_overlap_is_found_whatever_the_scheme():
    from quarry.operators.maintenance import refuse_nested_destination

    for src, dest in [("file:/data/t/v1", "/data/t/v1/x"), ("/data/t/v1/", "file:///data/t"), ("/data/t", "/data/t")]:
        with pytest.raises(ValueError):
            refuse_nested_destination(src, dest)
    for src, dest in [("file:/data/t/v1", "/data/t/v10"), ("s3a://b/t/v1", "s3a://b/t/v2"), ("/data/a", "/data/b")]:
        refuse_nested_destination(src, dest)


def test_attached_partitions_keep_awkward_values(spark, tmp_path):
    from quarry.operators.maintenance import attach_partitions, partition_folders, register_partitioned_table
    from pyspark.sql import types as T

    # made-up partition values with a quote, a backslash, a blank and NULL
    rows = [(1, "Côte d'Ivoire"), (2, "back\\slash"), (3, "trailing "), (4, None)]
    df = spark.createDataFrame(rows, "id int, country string")
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    df.write.partitionBy("country").parquet(old)
    df.where("id = 1").write.partitionBy("country").parquet(new)
    schema = T.StructType.fromDDL("id int, country string")
    register_partitioned_table(spark, "awkward_old", old, schema, ["country"])
    register_partitioned_table(spark, "awkward_new", new, schema, ["country"])
    kept = partition_folders(spark.table("awkward_old").where("id <> 1"), ["country"])
    attach_partitions(spark, "awkward_new", ["country"], kept)
    assert sorted(tuple(r) for r in spark.table("awkward_new").collect()) == sorted(rows, key=lambda r: r[0])


def test_compaction_of_large_tables_takes_more_tasks(spark, tmp_path, monkeypatch):
    from quarry.operators import maintenance

    monkeypatch.setattr(maintenance, "REWRITE_ROWS", 100)
    src, dest = str(tmp_path / "v0"), str(tmp_path / "v1")
    rows = int(spark.conf.get("spark.sql.shuffle.partitions")) * 400
    spark.range(rows).selectExpr("id", "sha2(string(id), 256) AS text", "'UK' AS country").write.partitionBy("country").parquet(src)
    compacted = maintenance.compact_files(spark, src, dest, ["country"], target_bytes=256)
    per_file = [r["count"] for r in compacted.groupBy("_metadata.file_path").count().collect()]
    assert sum(per_file) == rows and max(per_file) < 300
    assert compacted.select("id").distinct().count() == rows
