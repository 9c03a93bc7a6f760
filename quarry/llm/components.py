"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to the smallest node among it and them."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    centre = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("centre"))
    if larger:
        linked = both.where("near > node").join(centre, "node").select(F.col("near").alias("a"), F.col("centre").alias("b"))
    else:
        linked = both.join(centre, "node").select(F.col("near").alias("a"), F.col("centre").alias("b")).unionByName(
            centre.select(F.col("node").alias("a"), F.col("centre").alias("b"))
        )
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node of its component: (node, component).

    Alternates large-star and small-star steps until each component is one star. A step reads
    and writes at most as many edges as there are, and every step's edges are written out, so
    the lineage stays short. Edges from a node to itself say nothing and are dropped.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, state = materialize(ordered, "edges"), None
    while True:
        row = now.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if (row.n, row.x) == state or not row.n:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = (row.n, row.x)
        now = materialize(_stars(_stars(now, larger=True), larger=False), "edges")
