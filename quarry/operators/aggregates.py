"""Grouped and whole-table aggregates.

All of them are ordinary Spark aggregates, planned with a partial (map-side)
phase, so a hot group is shrunk before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.columns import quoted, quoted_name


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key combination; NULL is a group of its own."""
    return df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def null_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the number of rows where it is NULL (NaN is not NULL)."""
    return df.agg(*[F.count_if(quoted(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def rows_by_nulls(df: DataFrame) -> DataFrame:
    """How many rows have how many NULL columns: null_columns (0 for complete rows) and rows."""
    missing = reduce(add, [quoted(c).isNull().cast("int") for c in df.columns])
    return df.groupBy(missing.alias("null_columns")).agg(F.count(F.lit(1)).alias("rows"))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are set.

    NULL with fewer than two such rows or when either side is constant there;
    never a division error.
    """
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def group_agg_map(
    df: DataFrame, keys: Sequence[str], spec: Mapping[str, str], names: Mapping[str, str] | None = None
) -> DataFrame:
    """Grouped aggregates from a ``{column: function}`` map.

    Output columns are named ``names[column]`` when given, else ``function_column``.
    """
    names = dict(names or {})
    aggs = []
    for col, fn in spec.items():
        expr = F.expr(f"{fn}({quoted_name(col)})")
        aggs.append(expr.alias(names.get(col, f"{fn}_{col}")))
    return df.groupBy(*[quoted(k) for k in keys]).agg(*aggs)
