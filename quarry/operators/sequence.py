"""Ordered positions and running aggregates that never gather a group into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in a
single task, and a window with no partition key moves the whole table into one
partition. Both break when one key holds a large share of the rows. The
operators here spread the work instead:

1. rows are range-partitioned on (keys, order, a unique row tag) into buckets,
   so even a run of identical rows is split across buckets, and the bucketed
   rows are checkpointed once so that every later step sees the same buckets;
2. positions and running aggregates are computed inside each (bucket, key)
   slice with an ordinary window;
3. per (bucket, key) totals, a table with at most one row per key and bucket,
   are prefix-combined over the earlier buckets and joined back as offsets.

Row frames of a few rows (sliding statistics, lag and lead) are computed from
the positions: a key's rows are cut into blocks of equally many, each block is
framed by one task, and only the few rows at its edges go to the blocks beside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quarry.operators.columns import quoted
from quarry.session import checkpoint_root

_TAG = "__seq_tag"
_BUCKET = "__seq_bucket"
_N_IN = "__seq_n_in"
_OFF = "__seq_off"
_KEY = "__seq_key"

#: Rows of a key that are framed together.
FRAME_BLOCK = 65_536

_RUNNING_FUNCS = ("sum", "count", "min", "max")


def _bucket_count(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return int(num_buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _agg(fn: str, col: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}[fn](col)


def _combine_prev(fn: str, col: Column) -> Column:
    # counts of earlier buckets add up like sums
    return {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}[fn](col)


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    running: Mapping[str, tuple[str, Column]] | None = None,
    position: str = "position",
    num_buckets: int | None = None,
) -> DataFrame:
    """Number the rows of each key group in ``order`` and add running aggregates.

    ``keys`` are column names (an empty list numbers the whole table as one
    sequence); ``order`` are sort expressions such as ``F.col("d").asc_nulls_first()``.
    Rows that tie on the whole order get distinct positions in an unspecified order.
    ``running`` maps an output name to ``(fn, value)`` with ``fn`` one of ``sum``,
    ``count``, ``min``, ``max``; each is taken over the rows of the group up to and
    including the current one and skips NULL values (``sum``, ``min`` and ``max``
    stay NULL until a value is counted). ``position`` counts from 1 as a bigint.
    """
    running = dict(running or {})
    for name, (fn, _) in running.items():
        if fn not in _RUNNING_FUNCS:
            raise ValueError(f"running aggregate {name!r}: unknown function {fn!r}")
    n = _bucket_count(df, num_buckets)
    value_cols = {name: f"__seq_v_{i}" for i, name in enumerate(running)}

    tagged = df.withColumn(_TAG, F.monotonically_increasing_id())
    for name, (_, expr) in running.items():
        tagged = tagged.withColumn(value_cols[name], expr)

    key_sort = [quoted(k).asc_nulls_first() for k in keys]
    bucketed = tagged.repartitionByRange(n, *key_sort, *order, F.col(_TAG)).withColumn(
        _BUCKET, F.spark_partition_id()
    )
    # The in-bucket window and the bucket totals must see the very same buckets.
    # Row tags and range bounds depend on row order, which a shuffle does not
    # fix, so the bucketed rows are checkpointed once to the shared checkpoint
    # folder and both branches read that copy. It also survives lost executors.
    checkpoint_root(df.sparkSession)
    bucketed = bucketed.checkpoint(eager=True)
    # The keys as one struct: struct equality matches NULL fields, so the window,
    # the bucket totals and the join to the offsets all use plain equality on
    # the same (bucket, key) columns, and the large side keeps the partitioning
    # its window gave it instead of being shuffled again for the join.
    if keys:
        bucketed = bucketed.withColumn(_KEY, F.struct(*[quoted(k) for k in keys]))
    slice_cols = [_BUCKET, _KEY] if keys else [_BUCKET]

    w_in = (
        Window.partitionBy(*slice_cols)
        .orderBy(*order, F.col(_TAG))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = bucketed.withColumn(_N_IN, F.count(F.lit(1)).over(w_in))
    for name, (fn, _) in running.items():
        inner = inner.withColumn(f"{value_cols[name]}_in", _agg(fn, F.col(value_cols[name])).over(w_in))

    totals = bucketed.groupBy(*slice_cols).agg(
        F.count(F.lit(1)).alias("__seq_cnt"),
        *[_agg(fn, F.col(value_cols[name])).alias(f"{value_cols[name]}_tot") for name, (fn, _) in running.items()],
    )
    w_prev = Window.partitionBy(*slice_cols[1:]).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *slice_cols,
        F.coalesce(F.sum("__seq_cnt").over(w_prev), F.lit(0)).alias(_OFF),
        *[
            _combine_prev(fn, F.col(f"{value_cols[name]}_tot")).over(w_prev).alias(f"{value_cols[name]}_prev")
            for name, (fn, _) in running.items()
        ],
    )
    joined = inner.join(offsets, on=slice_cols, how="inner")

    out = joined.withColumn(position, (F.col(_OFF) + F.col(_N_IN)).cast("bigint"))
    for name, (fn, _) in running.items():
        cur, prev = F.col(f"{value_cols[name]}_in"), F.col(f"{value_cols[name]}_prev")
        if fn == "count":
            val = cur + F.coalesce(prev, F.lit(0))
        elif fn == "sum":
            val = F.when(cur.isNull() & prev.isNull(), F.lit(None)).otherwise(
                F.coalesce(cur, F.lit(0)) + F.coalesce(prev, F.lit(0))
            )
        elif fn == "min":
            val = F.least(cur, prev)
        else:
            val = F.greatest(cur, prev)
        out = out.withColumn(name, val)
    return out.select(*[quoted(c) for c in df.columns], position, *running.keys())


def framed_blocks(
    df: DataFrame, keys: Sequence[str], position: str, preceding: int, following: int
) -> tuple[DataFrame, WindowSpec]:
    """Cut each key group into blocks whose rows find all their neighbours within the block.

    ``df`` must carry a dense 1-based ``position`` per key group (as made by :func:`sequence_rows`).
    Returns its rows, marked ``__own``, with copies of the last ``preceding`` and first ``following``
    rows of the neighbouring blocks, and a window over each block by position. Every row is
    shuffled once and a common key spans many tasks. Keep only the ``__own`` rows afterwards.
    """
    if preceding < 0 or following < 0:
        raise ValueError("frame bounds must be non-negative")
    size = max(FRAME_BLOCK, preceding, following)
    place = quoted(position).cast("bigint") - 1
    within = place % size
    block = ((place - within) / size).cast("bigint")
    blocks = [F.struct(block.alias("__block"), F.lit(True).alias("__own"))]
    for edge, beside in ((within >= size - preceding, 1), (within < following, -1)):
        blocks.append(F.when(edge, F.struct((block + beside).alias("__block"), F.lit(False).alias("__own"))))
    dealt = df.select(*[quoted(c) for c in df.columns], F.inline(F.array_compact(F.array(*blocks))))
    return dealt, Window.partitionBy(*[quoted(k) for k in keys], "__block").orderBy(quoted(position))


def frame_rows(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: Column,
    preceding: int,
    following: int = 0,
) -> DataFrame:
    """Gather the values of a small row frame around each row.

    ``df`` must carry a dense 1-based ``position`` per key group (as made by
    :func:`sequence_rows`). For each row, the frame is the rows at positions
    ``position - preceding`` to ``position + following`` of the same group.
    Returns the input columns plus ``__frame``: an array of
    ``struct(offset, value)`` for the frame rows that exist, in order, where ``offset``
    is the frame row's position minus the current row's.
    """
    blocks, window = framed_blocks(df, keys, position, preceding, following)
    items = F.collect_list(F.struct(quoted(position).alias("p"), value.alias("v"))).over(window.rowsBetween(-preceding, following))
    frame = F.transform(
        "__items", lambda item: F.struct((item["p"] - quoted(position)).cast("int").alias("offset"), item["v"].alias("value"))
    )
    columns = [quoted(c) for c in df.columns]
    return blocks.select(*columns, "__own", items.alias("__items")).where("__own").select(*columns, frame.alias("__frame"))
