"""Projection, renaming, type conversion and NULL handling over whole frames."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted_name(name: str) -> str:
    """A column name in back quotes, so dots, spaces and brackets are part of the name, not a path."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """A column by its exact name, even one holding dots, spaces or brackets."""
    return F.col(quoted_name(name))


def title_case_name(name: str) -> str:
    """``date_of_birth`` -> ``Date Of Birth``: underscores to spaces, each word capitalised."""
    return " ".join(word.capitalize() for word in name.replace("_", " ").lower().split(" "))


def title_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its title-case form; refuse names that would collide."""
    names = [title_case_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"title-cased column names collide: {names}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert chosen columns; a value that cannot convert gives NULL, never an error.

    Fractions are dropped toward zero when a number becomes a whole number.
    """
    return df.withColumns({name: quoted(name).try_cast(t) for name, t in types.items()})


def fill_nulls(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs with a constant, or per column with a ``{column: value}`` map.

    A text constant fills only text columns and a number only numeric ones.
    """
    if isinstance(value, Mapping):
        return df.na.fill({quoted_name(c): v for c, v in value.items()})
    return df.na.fill(value, subset=[quoted_name(c) for c in subset] if subset else None)


def replace_values(df: DataFrame, mapping: Mapping, subset: Sequence[str]) -> DataFrame:
    """Substitute whole values in the chosen columns; others and NULLs stay."""
    return df.na.replace(dict(mapping), subset=[quoted_name(c) for c in subset])


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose chosen columns (default: all) are all set and not NaN."""
    return df.na.drop(how="any", subset=[quoted_name(c) for c in subset] if subset else None)


def read_formulas(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(name, sql)`` pairs from a JSON list of ``{"name", "sql"}`` objects, in file order.

    The file is small trusted configuration, read once on the driver.
    """
    text = "".join(r.value for r in spark.read.option("wholetext", True).text(path).collect())
    items = json.loads(text)
    return [(item["name"], item["sql"]) for item in items]


def formula_columns(df: DataFrame, formulas: Sequence[tuple[str, str]]) -> DataFrame:
    """Add columns computed by SQL expressions, in order.

    Each expression is parsed and resolved when the plan is built, so a bad
    formula fails before any row is read.
    """
    out = df
    for name, sql in formulas:
        out = out.withColumn(name, F.expr(sql))
    return out
