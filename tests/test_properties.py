"""Randomised checks of the skew-safe operators against brute-force versions.

Inputs are small generated rows with NULL keys, ties, repeated rows and
skewed keys; each example runs real Spark jobs, so the example count is kept low.
"""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.maintenance import merge_upsert
from quarry.operators.sequence import sequence_rows
from tests.test_maintenance import brute_upsert
from tests.test_sequence import _brute

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3]))
days = st.one_of(st.none(), st.integers(1, 4))
amounts = st.one_of(st.none(), st.sampled_from([-2.0, 0.0, 1.5, 3.0]))
ledger_rows = st.lists(st.tuples(keys, days, amounts), min_size=1, max_size=60)


@SETTINGS
@given(rows=ledger_rows, buckets=st.integers(1, 9), parts=st.integers(1, 4))
def test_sequence_matches_brute_force(spark, rows, buckets, parts):
    df = spark.createDataFrame(rows, "k int, d int, a double").repartition(parts)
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
    assert [g[:4] + g[5:] for g in got_rows] == [e[:4] + e[5:] for e in exp]
    for g, e in zip(got_rows, exp):
        assert (g[4] is None and e[4] is None) or abs(g[4] - e[4]) < 1e-9


merge_keys = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.one_of(st.none(), st.sampled_from(["a", "b"])))
target_rows = st.lists(st.tuples(merge_keys, st.integers(0, 9)), max_size=25)
source_rows = st.lists(st.tuples(merge_keys, st.integers(100, 109)), max_size=10)


@SETTINGS
@given(target=target_rows, source=source_rows, chunk=st.integers(1, 3))
def test_upsert_matches_brute_force(spark, target, source, chunk):
    # keep one source row per set key, as the merge requires for keys that match the target
    seen, unique_source = set(), []
    for (k1, k2), v in source:
        if k1 is not None and k2 is not None and (k1, k2) in seen:
            continue
        seen.add((k1, k2))
        unique_source.append((k1, k2, v))
    t_rows = [(k1, k2, v) for (k1, k2), v in target]
    schema = "k1 int, k2 string, v int"
    got = merge_upsert(
        spark.createDataFrame(t_rows, schema), spark.createDataFrame(unique_source, schema), ["k1", "k2"], copy_chunk=chunk
    )
    assert Counter(tuple(r) for r in got.collect()) == brute_upsert(t_rows, unique_source)


def _neighbours_brute(rows, offset):
    """Per key, rows numbered by (day NULLs first, amount NULLs first): the amounts ``offset`` before and after."""
    by_key = {}
    for r in _brute(rows):
        by_key.setdefault(r[0], []).append(r)
    out = []
    for items in by_key.values():
        items.sort(key=lambda r: r[3])
        for i, r in enumerate(items):
            prev = items[i - offset][2] if i - offset >= 0 else None
            nxt = items[i + offset][2] if i + offset < len(items) else None
            window = [x[2] for x in items[max(0, i - 2): i + 1] if x[2] is not None]
            out.append((r[0], r[3], r[2], prev, nxt, sum(window) if window else None, len(window)))
    return sorted(out, key=repr)


@SETTINGS
@given(rows=ledger_rows, offset=st.integers(1, 3), buckets=st.integers(1, 6))
def test_neighbours_and_sliding_match_brute_force(spark, rows, offset, buckets):
    from quarry.operators.windows import lead_lag, positions, sliding_stats

    df = spark.createDataFrame(rows, "k int, d int, a double").repartition(3)
    numbered = positions(df, ["k"], [F.col("d").asc_nulls_first(), F.col("a").asc_nulls_first()],
                         name="pos", num_buckets=buckets)
    nb = lead_lag(numbered, ["k"], "pos", F.col("a"), offset=offset)
    sl = sliding_stats(numbered, ["k"], "pos", F.col("a"), rows=3)
    got_nb = {(r.k, r.pos): (r.a, r.prev_amt, r.next_amt) for r in nb.collect()}
    got_sl = {(r.k, r.pos): (r.sliding_sum, r.sliding_count) for r in sl.collect()}
    exp = _neighbours_brute(rows, offset)
    assert len(got_nb) == len(got_sl) == len(exp) == len(rows)
    for k, pos, a, prev, nxt, total, count in exp:
        assert got_nb[(k, pos)] == (a, prev, nxt)
        s, c = got_sl[(k, pos)]
        assert c == count and ((s is None and total is None) or abs(s - total) < 1e-9)


count_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["UK", "FR", None])),
                      max_size=30)


@SETTINGS
@given(base=count_rows, batch=count_rows, null_safe=st.booleans())
def test_accumulate_equals_a_recount(spark, base, batch, null_safe):
    from quarry.operators.maintenance import merge_accumulate

    schema = "c int, country string"

    def counts(rows):
        return spark.createDataFrame(rows, schema).groupBy("c", "country").agg(F.count(F.lit(1)).alias("n"))

    folded = merge_accumulate(counts(base), counts(batch), ["c", "country"], ["n"], null_safe=null_safe)
    got = Counter(tuple(r) for r in folded.collect())
    recount = Counter(base + batch)
    if null_safe:
        # NULL matches NULL: every key appears once, with the count over both inputs
        assert got == Counter({(*k, n): 1 for k, n in recount.items()})
    else:
        # keys with a NULL never match, so they come once from each side that has them
        full = {k: n for k, n in recount.items() if None not in k}
        assert {k[:2]: k[2] for k in got if None not in k[:2]} == full
        partial = Counter(base) + Counter(batch)
        expected_null = Counter()
        for side in (Counter(base), Counter(batch)):
            for k, n in side.items():
                if None in k:
                    expected_null[(*k, n)] += 1
        assert Counter({k: v for k, v in got.items() if None in k[:2]}) == expected_null
        assert sum(n for *_, n in got.elements()) == sum(partial.values())


@SETTINGS
@given(rows=ledger_rows, keyed=st.booleans())
def test_first_last_by_peers_matches_brute_force(spark, rows, keyed):
    from quarry.operators.windows import first_last_by_peers

    keys = ["k"] if keyed else []
    df = spark.createDataFrame(rows, "k int, d int, a double").repartition(3)
    got = Counter(tuple(r) for r in first_last_by_peers(df, keys, "d", "a").collect())

    def group(r):
        return r[0] if keyed else None

    def order(r):
        return ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or 0.0))

    first = {}
    for r in sorted(rows, key=order):
        first.setdefault(group(r), r[2])
    last = {}
    for r in rows:
        g = (group(r), r[1])
        last.setdefault(g, None)
        if r[2] is not None and (last[g] is None or r[2] > last[g]):
            last[g] = r[2]
    assert got == Counter((*r, first[group(r)], last[(group(r), r[1])]) for r in rows)
