"""Window analytics per key, written to survive a key that holds most rows.

Frames follow SQL: with an ordering and no frame, rows that tie on the order
are peers and share one result (RANGE frame). Peer frames are computed on one
row per (key, order value) — a partial aggregate that shrinks repeats before
any shuffle — and joined back. Row frames use dense positions from
:mod:`quarry.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.columns import quoted
from quarry.operators.sequence import frame_rows, framed_blocks, sequence_rows
from quarry.session import checkpoint_root

_PARTIAL = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
# how the running value combines the per-peer partials
_RUNNING_OF_PARTIAL = {"sum": "sum", "count": "sum", "min": "min", "max": "max"}


def _order_spec(col: str, ascending: bool, nulls_first: bool) -> Column:
    c = F.col(col)
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def _join_back(df: DataFrame, table: DataFrame, on: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Join ``table`` (one row per ``on`` values) to ``df``, matching NULLs, adding ``keep``."""
    renamed = table.select(*[quoted(c).alias(f"__jb_{i}") for i, c in enumerate(on)], *[quoted(c) for c in keep])
    cond = [quoted(c).eqNullSafe(F.col(f"__jb_{i}")) for i, c in enumerate(on)]
    # every output name is unique, so columns are picked by name on both sides
    return df.join(renamed, on=cond, how="inner").select(*[quoted(c) for c in df.columns], *[quoted(c) for c in keep])


def running_by_peers(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    aggregates: Mapping[str, str],
    ascending: bool = True,
    nulls_first: bool = True,
    num_buckets: int | None = None,
) -> DataFrame:
    """Running aggregates per key over a RANGE frame on one order column.

    ``aggregates`` maps output names to ``sum``, ``count``, ``min``, ``max`` or
    ``avg``. Each row gets the aggregate of ``value`` over all rows of its key
    whose order value comes before or equals its own; peers share the result.
    NULL values are skipped; ``count`` is 0 and the others NULL until one counts.
    """
    partial_names: dict[str, str] = {}
    needed = set()
    for fn in aggregates.values():
        if fn == "avg":
            needed.update(("sum", "count"))
        elif fn in _PARTIAL:
            needed.add(fn)
        else:
            raise ValueError(f"unknown running aggregate {fn!r}")
    for fn in sorted(needed):
        partial_names[fn] = f"__peer_{fn}"
    peers = df.groupBy(*keys, order_col).agg(*[_PARTIAL[fn](value).alias(name) for fn, name in partial_names.items()])
    running = {f"__run_{fn}": (_RUNNING_OF_PARTIAL[fn], F.col(name)) for fn, name in partial_names.items()}
    seq = sequence_rows(
        peers, keys, [_order_spec(order_col, ascending, nulls_first)], running=running, num_buckets=num_buckets
    )
    outputs = []
    for out, fn in aggregates.items():
        if fn == "avg":
            expr = F.try_divide(F.col("__run_sum"), F.col("__run_count").cast("double"))
        else:
            expr = F.col(f"__run_{fn}")
        outputs.append(expr.alias(out))
    table = seq.select(*keys, order_col, *outputs)
    return _join_back(df, table, [*keys, order_col], list(aggregates))


def positions(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "row_num", num_buckets: int | None = None
) -> DataFrame:
    """``row_number()`` per key in ``order``, as an int, without sorting a key in one task."""
    seq = sequence_rows(df, keys, order, position="__pos", num_buckets=num_buckets)
    return seq.withColumn(name, F.col("__pos").cast("int")).drop("__pos")


def sliding_stats(
    df: DataFrame, keys: Sequence[str], position: str, value: Column, rows: int, prefix: str = "sliding"
) -> DataFrame:
    """Mean, count, min, max and sum of ``value`` over this row and the ``rows - 1`` before it.

    NULL values are skipped; count is 0 and the others NULL when none is set.
    """
    framed = frame_rows(df, keys, position, value, preceding=rows - 1)
    vals = F.transform(F.col("__frame"), lambda item: item["value"])
    nonnull = F.filter(vals, lambda v: v.isNotNull())
    n = F.size(nonnull).cast("bigint")
    total = F.aggregate(nonnull, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double"))
    return framed.select(
        *[quoted(c) for c in df.columns],
        F.when(n > 0, total / n).alias(f"{prefix}_avg"),
        n.alias(f"{prefix}_count"),
        F.array_min(nonnull).alias(f"{prefix}_min"),
        F.array_max(nonnull).alias(f"{prefix}_max"),
        F.when(n > 0, total).alias(f"{prefix}_sum"),
    )


def first_last_rows(df: DataFrame, keys: Sequence[str], position: str, value: Column, rows: int) -> DataFrame:
    """First and last ``value`` of the frame of this row and the ``rows - 1`` before it; NULLs kept."""
    framed = frame_rows(df, keys, position, value, preceding=rows - 1)
    # the frame array is sorted by offset, earliest row first
    return framed.select(
        *[quoted(c) for c in df.columns],
        F.get(F.col("__frame"), 0)["value"].alias("first_amt"),
        F.element_at(F.col("__frame"), -1)["value"].alias("last_amt"),
    )


def lead_lag(df: DataFrame, keys: Sequence[str], position: str, value: Column, offset: int = 1) -> DataFrame:
    """Value ``offset`` rows before (``prev_amt``) and after (``next_amt``) within the key; NULL at the edges.

    Each row is shuffled once, and no key is gathered in one task.
    """
    if offset < 1:
        raise ValueError("offset must be at least 1")
    blocks, window = framed_blocks(df, keys, position, offset, offset)
    neighbours = [F.lag(value, offset).over(window).alias("prev_amt"), F.lead(value, offset).over(window).alias("next_amt")]
    columns = [quoted(c) for c in df.columns]
    return blocks.select(*columns, "__own", *neighbours).where("__own").drop("__own")


def dense_rank_by(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    ascending: bool = False,
    nulls_first: bool = False,
    name: str = "dense_rank",
    num_buckets: int | None = None,
) -> DataFrame:
    """Dense rank of ``order_col`` within each key: equal values share a rank, no gaps.

    Ranks the distinct (key, value) pairs, a partial aggregate that removes
    repeats before the shuffle, and joins the rank back.
    """
    distinct_vals = df.select(*keys, order_col).distinct()
    ranked = sequence_rows(
        distinct_vals, keys, [_order_spec(order_col, ascending, nulls_first)], position="__rank", num_buckets=num_buckets
    ).select(*keys, order_col, F.col("__rank").cast("int").alias(name))
    return _join_back(df, ranked, [*keys, order_col], [name])


def first_last_by_peers(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """First value of each key and last value among the current row's peers.

    Rows are ordered by (order_col, value_col) ascending with NULLs first. The
    first value is the group's first row's; the last value among rows sharing
    this row's order value is the largest value there, or NULL if all are NULL.
    Both come from partial aggregates, so no group is sorted in one task.
    """
    order, value = quoted(order_col), quoted(value_col)
    # one row per (key, order value): the peers' last value and their first, NULL first
    per_peer = df.groupBy(*keys, order_col).agg(
        F.max(value).alias("last_amt"),
        F.min(F.struct(value.isNotNull().alias("v_set"), value.alias("v"))).alias("__peer_first"),
    )
    # both results come from this table; checkpointing it once means the input is read
    # twice (here and in the join back), not once more for each result
    checkpoint_root(df.sparkSession)
    per_peer = per_peer.checkpoint(eager=True)
    # the key's first row lies in its earliest peer group, NULL order values first
    first_key = F.struct(order.isNotNull().alias("o_set"), order.alias("o"), F.col("__peer_first").alias("p"))
    renamed = [quoted(k).alias(f"__fk_{i}") for i, k in enumerate(keys)] or [F.lit(0).alias("__fk_0")]
    firsts = per_peer.groupBy(*renamed).agg(F.min(first_key)["p"]["v"].alias("first_amt"))
    if keys:
        cond = [quoted(k).eqNullSafe(F.col(f"__fk_{i}")) for i, k in enumerate(keys)]
    else:
        # one first value for the whole table: a one-row table, joined on a constant
        per_peer = per_peer.withColumn("__one", F.lit(0))
        cond = [F.col("__one") == F.col("__fk_0")]
    both = per_peer.join(firsts, on=cond, how="inner").select(
        *[quoted(k) for k in keys], order, "first_amt", "last_amt"
    )
    return _join_back(df, both, [*keys, order_col], ["first_amt", "last_amt"])
