"""Ordered positions and running aggregates checked against a brute-force version.

The input comes out of a shuffle, holds one key with most rows, NULL keys and
many identical copies, and is cut into more buckets than keys, so groups and
runs of copies are split across buckets.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators.sequence import frame_rows, sequence_rows


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 1 if i % 3 else rnd.choice([2, 3, None])
        day = rnd.randint(1, 5)
        amount = rnd.choice([None, 1.0, 2.5, -3.0]) if i % 7 else 4.0
        rows.append((key, day, amount))
    rows += [(1, 3, 4.0)] * 150  # a run of identical copies
    rows += [(None, None, None)] * 20
    return rows


def _brute(rows):
    """Per key, sorted by (day NULLs first, amount NULLs first): positions and running sum/count/min/max."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    out = []
    for key, items in groups.items():
        items.sort(key=lambda r: ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or 0.0)))
        total, n, lo, hi = None, 0, None, None
        for pos, (k, d, a) in enumerate(items, start=1):
            if a is not None:
                total = a if total is None else total + a
                n += 1
                lo = a if lo is None else min(lo, a)
                hi = a if hi is None else max(hi, a)
            out.append((k, d, a, pos, total, n, lo, hi))
    return sorted(out, key=repr)


@pytest.mark.parametrize("buckets", [1, 5, 23])
def test_running_aggregates_match_brute_force(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, d int, a double").repartition(6)
    v = F.col("a")
    got = sequence_rows(
        df,
        ["k"],
        [F.col("d").asc_nulls_first(), F.col("a").asc_nulls_first()],
        running={"s": ("sum", v), "n": ("count", v), "lo": ("min", v), "hi": ("max", v)},
        num_buckets=buckets,
    )
    got_rows = sorted((tuple(r) for r in got.select("k", "d", "a", "position", "s", "n", "lo", "hi").collect()),
                      key=repr)
    exp = _brute(rows)
    assert len(got_rows) == len(exp)
    for g, e in zip(got_rows, exp):
        assert g[:4] == e[:4] and g[5:] == e[5:]
        assert (g[4] is None and e[4] is None) or g[4] == pytest.approx(e[4])


def test_positions_are_dense_per_key(spark):
    df = spark.createDataFrame(_rows(), "k int, d int, a double").repartition(4)
    got = sequence_rows(df, ["k"], [F.col("d").asc_nulls_first()], num_buckets=17)
    per_key = got.groupBy("k").agg(F.count("*").alias("n"), F.min("position").alias("lo"),
                                   F.max("position").alias("hi"), F.count_distinct("position").alias("d"))
    assert per_key.where("lo <> 1 OR hi <> n OR d <> n").count() == 0


def test_frame_rows_gather_the_rows_before(spark):
    df = spark.createDataFrame([(1, p, float(p)) for p in range(1, 8)] + [(None, 1, 9.0)], "k int, pos bigint, v double")
    framed = frame_rows(df, ["k"], "pos", F.col("v"), preceding=2)
    got = {(r.k, r.pos): [(i.offset, i.value) for i in r["__frame"]] for r in framed.collect()}
    assert got[(1, 1)] == [(0, 1.0)]
    assert got[(1, 5)] == [(-2, 3.0), (-1, 4.0), (0, 5.0)]
    assert got[(None, 1)] == [(0, 9.0)]


@pytest.mark.parametrize("keys", [["k"], []])
def test_first_last_by_peers_matches_brute_force(spark, keys):
    from quarry.operators.windows import first_last_by_peers

    rows = _rows()
    df = spark.createDataFrame(rows, "k int, d int, a double").repartition(5)
    got = sorted((tuple(r) for r in first_last_by_peers(df, keys, "d", "a").collect()), key=repr)

    def group(r):
        return r[0] if keys else None

    def order(r):
        return ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or 0.0))

    first = {}
    for r in sorted(rows, key=order):
        first.setdefault(group(r), r[2])
    last = {}
    for r in rows:
        g = (group(r), r[1])
        if r[2] is not None and (last.get(g) is None or r[2] > last[g]):
            last[g] = r[2]
    exp = sorted(((*r, first[group(r)], last.get((group(r), r[1]))) for r in rows), key=repr)
    assert got == exp


def test_neighbours_and_frames_keep_awkward_column_names(spark):
    from quarry.operators.windows import lead_lag, sliding_stats

    df = spark.createDataFrame([(1, 1, 10.0, "x"), (1, 2, None, "y"), (1, 3, 30.0, "z")],
                               "`acct.id` int, pos bigint, `amount usd` double, `note [1]` string")
    keys = ["acct.id"]
    nb = lead_lag(df, keys, "pos", F.col("`amount usd`"))
    assert nb.columns == [*df.columns, "prev_amt", "next_amt"]
    got = {r["pos"]: (r["prev_amt"], r["next_amt"], r["note [1]"]) for r in nb.collect()}
    assert got == {1: (None, None, "x"), 2: (10.0, 30.0, "y"), 3: (None, None, "z")}
    sl = sliding_stats(df, keys, "pos", F.col("`amount usd`"), rows=3)
    assert {r["pos"]: r["sliding_sum"] for r in sl.collect()} == {1: 10.0, 2: 10.0, 3: 40.0}


def test_window_operators_accept_empty_input(spark):
    from quarry.operators.windows import dense_rank_by, first_last_by_peers, lead_lag, positions, running_by_peers

    empty = spark.createDataFrame([], "k int, d int, a double")
    numbered = positions(empty, ["k"], [F.col("d").asc()], name="p")
    outs = [
        numbered,
        positions(empty, [], [F.col("d").asc()], name="p"),
        running_by_peers(empty, ["k"], "d", F.col("a"), {"s": "sum"}),
        dense_rank_by(empty, ["k"], "a"),
        first_last_by_peers(empty, ["k"], "d", "a"),
        lead_lag(numbered, ["k"], "p", F.col("a")),
        frame_rows(numbered, ["k"], "p", F.col("a"), preceding=2),
    ]
    assert [o.count() for o in outs] == [0] * len(outs)


def test_frames_reach_over_block_edges(spark, monkeypatch):
    from quarry.operators import sequence
    from quarry.operators.windows import lead_lag

    monkeypatch.setattr(sequence, "FRAME_BLOCK", 4)
    rows = [(k, p, p * 10) for k, n in (("a", 23), (None, 9), ("b", 1)) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "k string, pos long, v int").repartition(5)
    last = {k: p for k, p, _ in rows}
    for r in frame_rows(df, ["k"], "pos", F.col("v"), preceding=3, following=1).collect():
        places = range(max(1, r.pos - 3), min(last[r.k], r.pos + 1) + 1)
        assert [tuple(x) for x in r["__frame"]] == [(p - r.pos, p * 10) for p in places]
    found = lead_lag(df, ["k"], "pos", F.col("v"), offset=6).collect()
    assert sorted((str(r.k), r.pos, r.prev_amt, r.next_amt) for r in found) == sorted(
        (str(k), p, v - 60 if p > 6 else None, v + 60 if p + 6 <= last[k] else None) for k, p, v in rows
    )
