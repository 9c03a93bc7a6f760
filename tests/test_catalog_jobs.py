"""Product, order, rating, film and people jobs against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import people, ratings
from tests.conftest import ORACLE_DIRS, assert_same_bag, data_dir


@pytest.mark.parametrize("which", ORACLE_DIRS)
def test_people_sorted_in_order(spark, which):
    base = data_dir(which)
    assert_same_bag(people.people_sorted(spark, base), people.SORTED_SQL, base, ordered=True)


@pytest.mark.parametrize("which", ORACLE_DIRS)
def test_people_clean_in_order(spark, which):
    base = data_dir(which)
    assert_same_bag(people.people_clean(spark, base), people.CLEAN_SQL, base, ordered=True)


def test_people_clean_converts_and_renames(spark):
    rows = [("nm1", "b", None, 183, "long text", None, "1990", None, None, None, 0),
            ("nm2", None, None, None, None, None, "not a date", None, None, None, None)]
    schema = ("imdb_name_id string, name string, birth_name string, height int, bio string, birth_details string, "
              "date_of_birth string, place_of_birth string, death_details string, date_of_death string, children int")
    out = people.clean_people(spark.createDataFrame(rows, schema), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert "Bio" not in out.columns and out.columns[0] == "Imdb Name Id"
    got = out.collect()
    assert [r["Imdb Name Id"] for r in got] == ["nm2", "nm1"]
    assert got[1]["Height Ft"] == pytest.approx(183 / 30.48) and got[1]["Age Years"] == 35
    assert got[0]["Height Ft"] is None and got[0]["Age Years"] is None


def test_value_hash_is_non_negative_murmur(spark):
    df = spark.createDataFrame([("PN-1",), (None,)], "product_number string")
    got = df.select(F.abs(F.hash("product_number").cast("bigint")).alias("h")).collect()
    assert got[1].h == 42
    assert all(r.h >= 0 for r in got)


def test_ratings_summary_truncates_mean(spark):
    rows = ratings.ratings_summary(spark, data_dir("odd"), dt.datetime(2024, 1, 1)).collect()
    for r in rows:
        if r.votes_row_mean is None:
            assert r.votes_row_mean_long is None
        else:
            assert r.votes_row_mean_long == int(r.votes_row_mean)


def test_fill_nulls_map_form(spark):
    from quarry.operators.columns import fill_nulls

    df = spark.createDataFrame([(1, None, None), (2, "a", 1.5)], "id int, color string, weight double")
    got = fill_nulls(fill_nulls(df, "999"), {"weight": 0.0}).orderBy("id").collect()
    assert [(r.color, r.weight) for r in got] == [("999", 0.0), ("a", 1.5)]


def test_drop_nested_all_fields_refused(spark):
    from quarry.functions.nested import drop_nested_fields

    df = spark.createDataFrame([(1, (1, 2))], "id int, s struct<a:int,b:int>")
    with pytest.raises(ValueError):
        drop_nested_fields(df, {"s": ["a", "b", "zz"]})


def test_drop_nested_fields_inside_arrays(spark):
    from quarry.functions.nested import drop_nested_fields

    schema = "id int, s struct<a:int,b:int>, items array<struct<x:int,y:string>>"
    df = spark.createDataFrame([(1, (1, 2), [(1, "p"), (2, None)]), (2, None, None), (3, (3, None), [])], schema)
    out = drop_nested_fields(df, {"s": ["b", "zz"], "items": ["y"]})
    assert out.schema["s"].dataType.simpleString() == "struct<a:int>"
    assert out.schema["items"].dataType.simpleString() == "array<struct<x:int>>"
    got = {r.id: (r.s, r["items"]) for r in out.collect()}
    assert got[1][0].a == 1 and [i.x for i in got[1][1]] == [1, 2]
    assert got[2] == (None, None)
    assert got[3][1] == []


def test_flatten_nested_expands_and_explodes(spark):
    from quarry.functions.nested import flatten_nested

    schema = "id int, doc struct<lang:string, geo:struct<city:string>, edits:array<struct<page:string, n:int>>>, tags array<string>"
    rows = [
        (1, ("en", ("Oslo",), [("A", 1), ("B", 2)]), ["x"]),
        (2, ("de", None, []), None),
        (3, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    flat = flatten_nested(df, explode="doc.edits", position="edit_pos")
    assert flat.columns == ["id", "doc_lang", "doc_geo_city", "tags", "edit_pos", "doc_edits_page", "doc_edits_n"]
    got = sorted((tuple(r) for r in flat.collect()), key=repr)
    assert got == sorted([
        (1, "en", "Oslo", ["x"], 0, "A", 1),
        (1, "en", "Oslo", ["x"], 1, "B", 2),
        (2, "de", None, None, None, None, None),
        (3, None, None, None, None, None, None),
    ], key=repr)
    with pytest.raises(ValueError):
        flatten_nested(df, explode="doc.lang")
