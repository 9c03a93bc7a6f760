"""Mixtures of sources against shares found step by step."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.source_mixing import mix_sources, mixed_spans, permuted, sized_documents, source_targets

SCHEMA = "doc_id long, text string, source string, target string"


def texts(sizes: dict) -> list[tuple]:
    return [(i, " ".join(["w"] * n), source, "x") for i, (source, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]


def shares(sizes: dict, weights=(5, 2, 1), repeats=3) -> dict:
    """Share by weight, cut what is above a source's limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: repeats * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > repeats * sizes[s]}
        if not above:
            return target
        full |= above


CASES = {
    "one": {"a": [5, 7]},
    "two full": {"b": [1000], "a": [3], "c": [2, 2], None: [700], "é": [1], "Z": [400]},
    "even": {str(i): [100] * 5 for i in range(9)},
    "empty source": {"a": [0, 0], "b": [40], "": [9]},
}


@pytest.mark.parametrize("name", CASES)
def test_sources_meet_their_targets(spark, name):
    rows = texts(CASES[name])
    expected = shares({s: sum(own) for s, own in CASES[name].items()})
    found = mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=16).collect()
    assert Counter((r.doc_id, r.size, r.source) for r in found) == Counter((i, len(t.split()), s) for i, t, s, _ in rows)
    taken = defaultdict(int)
    for r in found:
        assert r.target == pytest.approx(expected[r.source]) and 0 <= r.taken <= 3 * r.size
        assert r.source_size == sum(CASES[name][r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-9 for s in expected)


def test_mixture_is_repeatable_and_whole(spark):
    sizes = {"a": [random.Random(1).randint(0, 90) for _ in range(60)], "b": [3000], "c": [1] * 50}
    rows = [*texts(sizes), (None, None, None, None), (3, "again here", "a", None), (3, "again here", "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    once, again = (Counter(map(tuple, mix_sources(d, block_words=32).collect())) for d in (docs, docs.repartition(5)))
    assert once == again
    assert mix_sources(docs.limit(0)).count() == 0


def test_spans_fill_blocks_without_gaps(spark):
    sized = sized_documents(spark.createDataFrame(texts({"a": [40, 1, 7, 300], "b": [900]}), SCHEMA))
    size = {r.row: r["size"] for r in sized.collect()}
    blocks = defaultdict(list)
    for r in mixed_spans(sized, source_targets(sized), block_words=16).collect():
        assert r.first_word + r.n_words <= size[r.row]
        blocks[r.shard, r.slot].append((r["at"], r.n_words))
    for spans in blocks.values():
        ends = [at + n for at, n in sorted(spans)]
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 16


@pytest.mark.parametrize("count", [1, 2, 7, 1000])
def test_permutations(spark, count):
    found = spark.range(count).select(
        *[permuted(F.col("id"), F.lit(count).cast("long"), F.lit(key)).alias(str(key)) for key in (1, 2)]
    ).collect()
    for column in (0, 1):
        assert sorted(r[column] for r in found) == list(range(count))
    assert count < 1000 or sum(r[0] == r[1] for r in found) < 20
