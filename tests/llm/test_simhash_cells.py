"""Links between fingerprints, in whole cells and in cells split into shards, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.simhash import fingerprint_links


def all_pairs(points, reach):
    group = {p: p for p in points}
    for p in points:
        for q in points:
            if p < q and (p ^ q).bit_count() <= reach and group[p] != group[q]:
                old, new = group[q], group[p]
                group = {k: new if g == old else g for k, g in group.items()}
    members = {}
    for p, g in group.items():
        members.setdefault(g, set()).add(p)
    return {frozenset(m) for m in members.values() if len(m) > 1}


@pytest.mark.parametrize("shard_size", [1 << 17, 3])
def test_links_reach_what_all_pairs_do(spark, shard_size):
    random = np.random.default_rng(3)
    points = set()
    for centre in random.integers(0, 1 << 64, 40, np.uint64).tolist() + [0]:
        for _ in range(12):  # chains and rings of fingerprints around a centre, some just out of reach
            flipped = random.choice(64, random.integers(0, 8), replace=False)
            points.add(centre ^ sum(1 << int(bit) for bit in flipped))
    signed = [(int(np.uint64(p).view(np.int64)),) for p in points]
    distinct = spark.createDataFrame(signed, "fingerprint long").repartition(5)
    groups = connected_components(fingerprint_links(distinct, 4, shard_size)).groupBy("component").agg(F.collect_set("node").alias("nodes"))
    found = {frozenset(n % (1 << 64) for n in row.nodes) for row in groups.collect()}
    assert found == all_pairs(sorted(points), 4)
