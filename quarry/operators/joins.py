"""Equi-joins on one key; NULL keys never match.

Semi and anti joins never multiply the left side. The broadcast join sends
the small side to every task only after checking its size, and falls back to
a shuffled join beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# rows and bytes that a side may have to be broadcast
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def semi_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left rows with at least one match, each listed once."""
    return left.join(right.select(on), on=on, how="left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Left rows with no match; rows with a NULL key are kept."""
    return left.join(right.select(on), on=on, how="left_anti")


def join_using(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join by column name; the key appears once, as the first column."""
    return left.join(right, on=key, how="inner")


def join_drop_right_key(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner join on an expression, keeping only the left copy of the key."""
    return left.join(right, left[left_key] == right[right_key], "inner").drop(right[right_key])


def broadcast_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    known_rows: int | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join that broadcasts ``small`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes as text.

    ``known_rows`` skips both checks when the size is already known (a literal
    table). Otherwise the count stops after ``max_rows + 1`` rows, so proving
    that a large side is too large costs little, and only a side that passes is
    measured in bytes. Beyond the limits the planner's own join is used. Both keys are kept.
    """
    rows = known_rows if known_rows is not None else small.limit(max_rows + 1).count()
    fits = rows <= max_rows
    if fits and known_rows is None:
        size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        fits = (size or 0) <= max_bytes
    right = F.broadcast(small) if fits else small
    return big.join(right, big[big_key] == right[small_key], "inner")
