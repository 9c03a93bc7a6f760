"""Single-key joins on small rows with NULL and repeated keys."""

from __future__ import annotations

from collections import Counter

from quarry.operators.joins import anti_join, broadcast_join, join_drop_right_key, join_using, semi_join

LEFT = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")]
RIGHT = [(1, "x"), (1, "y"), (2, "z"), (None, "w"), (3, "v")]


def test_drop_right_key_keeps_one_key_and_multiplies_matches(spark):
    left = spark.createDataFrame(LEFT, "id int, l string")
    right = spark.createDataFrame(RIGHT, "rid int, r string")
    out = join_drop_right_key(left, right, "id", "rid")
    assert out.columns == ["id", "l", "r"]
    expected = Counter((a, lv, rv) for a, lv in LEFT for b, rv in RIGHT if a is not None and a == b)
    assert Counter(tuple(r) for r in out.collect()) == expected


def test_semi_plus_anti_is_the_left_side(spark):
    left = spark.createDataFrame(LEFT, "id int, l string")
    right = spark.createDataFrame(RIGHT, "id int, r string")
    semi = Counter(tuple(r) for r in semi_join(left, right, "id").collect())
    anti = Counter(tuple(r) for r in anti_join(left, right, "id").collect())
    assert semi == Counter([(1, "a"), (1, "b"), (2, "c")])
    assert semi + anti == Counter(LEFT)


def test_using_and_broadcast_agree(spark):
    left = spark.createDataFrame(LEFT, "id int, l string")
    right = spark.createDataFrame(RIGHT, "id int, r string")
    using = Counter(tuple(r) for r in join_using(left, right, "id").collect())
    small = spark.createDataFrame(RIGHT, "rid int, r string")
    for limit in (1, 100):
        out = broadcast_join(left, small, "id", "rid", max_rows=limit)
        assert Counter((r.id, r.l, r.r) for r in out.collect()) == using
    plan = broadcast_join(left, small, "id", "rid", max_rows=100)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_wide_rows_are_not_broadcast(spark):
    left = spark.createDataFrame(LEFT, "id int, l string")
    small = spark.createDataFrame([(1, "x" * 5000), (2, None)], "rid int, r string")
    hinted = {
        limit: "broadcast" in broadcast_join(left, small, "id", "rid", max_bytes=limit)._jdf.queryExecution().logical().toString().lower()
        for limit in (1000, 10_000)
    }
    assert hinted == {1000: False, 10_000: True}
    assert broadcast_join(left, small.limit(0), "id", "rid").count() == 0
