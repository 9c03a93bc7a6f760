"""Column operators on names that hold dots, spaces and brackets, and on NULL-only columns."""

from __future__ import annotations

from quarry.operators.aggregates import group_agg_map, group_count, null_counts
from quarry.operators.columns import cast_columns, drop_null_rows, fill_nulls, replace_values, title_case_columns

SCHEMA = "`a.b` int, `c d` double, `e[1]` string, `all_null` string"
ROWS = [(1, None, "x", None), (None, 2.0, None, None), (1, 3.0, "x", None)]


def _df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_aggregates_keep_awkward_names(spark):
    df = _df(spark)
    assert sorted(tuple(r) for r in group_count(df, ["a.b"]).collect() if r[0] is not None) == [(1, 2)]
    assert null_counts(df).first().asDict() == {"a.b": 1, "c d": 1, "e[1]": 1, "all_null": 3}
    maxes = {r["a.b"]: r["max_c d"] for r in group_agg_map(df, ["a.b"], {"c d": "max"}).collect()}
    assert maxes == {1: 3.0, None: 2.0}


def test_null_handling_keeps_awkward_names(spark):
    df = _df(spark)
    assert drop_null_rows(df, ["a.b", "c d"]).count() == 1
    assert [r["a.b"] for r in fill_nulls(df, {"a.b": 7}).collect()] == [1, 7, 1]
    assert [r["e[1]"] for r in fill_nulls(df, "z", ["e[1]"]).collect()] == ["x", "z", "x"]
    assert [r["e[1]"] for r in replace_values(df, {"x": "y"}, ["e[1]"]).collect()] == ["y", None, "y"]
    assert cast_columns(df, {"a.b": "string"}).schema["a.b"].dataType.simpleString() == "string"
    assert title_case_columns(df).columns == ["A.b", "C D", "E[1]", "All Null"]
