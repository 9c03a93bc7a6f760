"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.storage import materialize
from quarry.llm.vantage_tree import NeighbourGroups, VantageTree
from quarry.session import load_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints of a cell that are linked in one piece, and how many for each further shard its tree is grown from.
SHARD_FINGERPRINTS = 131_072
SAMPLE_PER_SHARD = 64
#: Fingerprints that are looked up, and edges that are handed on, at a time.
EDGE_ROWS = 65_536
HASH_SEED = 42


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the hashes of all word shingles.

    Letters A-Z count as lower case. A text of fewer words than a shingle is one shingle; one
    without words, or a null text, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), (ends[min(shingle, len(words)) - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > last, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``simhash`` (as a signed 64-bit number) of each row of ``docs``."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(x.as_py(), shingle) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, fingerprint long")


def bit_groups(count: int) -> list[Column]:
    """The ``fingerprint`` cut into ``count`` groups of bits, each as a number of its own among all groups' values."""
    cuts = [64 * i // count for i in range(count + 1)]
    values = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
    return [value * count + i for i, value in enumerate(values)]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Rows (cell, shard, is_query, fingerprint) in order, by cell and shard: whether it is a shard, its members, its queries."""
    held, last = [], None

    def whole() -> tuple[bool, np.ndarray, np.ndarray]:
        is_query, own = (np.concatenate(x) for x in zip(*held))
        return last[1] >= 0, own[~is_query], own[is_query]

    for batch in batches:
        cell, shard = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        is_query, own = batch.column(2).to_numpy(zero_copy_only=False), batch.column(3).to_numpy().view(np.uint64)
        cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(shard) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(cell)]):
            if a == b:
                continue
            if held and last != (cell[a], shard[a]):
                yield whole()
                held = []
            last = cell[a], shard[a]
            held.append((is_query[a:b], own[a:b]))
    if held:
        yield whole()


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE, shard_size: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_distance`` bits, directly or through others.

    Two such fingerprints agree in one of ``max_distance + 1`` groups of bits, so each is dealt to
    one cell per group, the same few copies at any size, and a vantage-point tree links each cell.
    A cell of over ``shard_size`` is split by a tree grown from a sample of such cells: each
    fingerprint lies in one shard and also queries those whose boundary is within ``max_distance``
    of it. A cell or shard returns a spanning forest and not all of its pairs.
    """
    dealt = distinct.select(F.explode(F.array(*bit_groups(max_distance + 1))).alias("cell"), "fingerprint")
    # no more rows than values of the bit groups, whatever the table's size
    large = {row.cell: row.size for row in dealt.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > shard_size).collect()}
    is_large = F.col("cell").isin(list(large))
    placed = dealt.where(~is_large).select("cell", F.lit(-1).alias("shard"), F.lit(False).alias("is_query"), "fingerprint")
    if large:
        shards = math.ceil(max(large.values()) / shard_size)
        share = min(1.0, SAMPLE_PER_SHARD * shards / sum(large.values()))
        sample = dealt.where(is_large & (F.pmod(F.xxhash64("cell", "fingerprint"), F.lit(1 << 40)) < math.ceil(share * (1 << 40)))).toPandas()
        points = np.unique(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        tree = VantageTree(points, max(1, math.ceil(len(points) / shards)))

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                for is_query, reach in ((False, 0), (True, max_distance)):
                    for shard, at in tree.visit(own.view(np.uint64), reach):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(cell[at]), pa.array(np.full(len(at), shard, np.int32)), pa.array(np.full(len(at), is_query)), pa.array(own[at])],
                            ["cell", "shard", "is_query", "fingerprint"],
                        )

        placed = placed.unionByName(dealt.where(is_large).mapInArrow(routed, "cell long, shard int, is_query boolean, fingerprint long"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for is_shard, members, queries in _runs(batches):
            if not len(members) or len(members) == 1 and not is_shard:
                continue
            groups = NeighbourGroups(members, max_distance)
            for block in np.split(queries if is_shard else members, range(EDGE_ROWS, len(queries if is_shard else members), EDGE_ROWS)):
                at, member = groups.link(block)
                if is_shard:
                    found.append((block[at], members[member]))
            found.append(groups.edges())
            size += sum(len(a) for a, _ in found[-2:])
            if size >= EDGE_ROWS:
                yield _edges(found)
                found, size = [], 0
        if found:
            yield _edges(found)

    in_order = placed.repartition("cell", "shard").sortWithinPartitions("cell", "shard")
    return in_order.mapInArrow(linked, "a long, b long").where("a <> b")


def _edges(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its fingerprint and its group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id that links reach, its own included. Rows without a
    doc_id are grouped like others but never name a group, so a group of only such rows has a
    null component_id. Documents without words are copies of each other.
    """
    found = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance))
    placed = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = placed.select("fingerprint", "component").join(named, "component").select("fingerprint", "component_id")
    return found.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(load_table(spark, base_dir, "documents"))
