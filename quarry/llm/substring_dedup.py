"""Removal of word passages that an earlier document holds too.

Repeats are found by fixed-block anchors. Every document is cut into non-overlapping blocks of
half the window length, so each full window of a document holds one of its blocks whole. All
rolling stretches of that length in all documents are then looked up among the blocks. Where one
matches a block of another document, the match is extended: the full windows around it are
compared by hash, and the repeated ones together are the maximal exact repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.llm.word_windows import word_streams
from quarry.session import load_table

WINDOW_WORDS = 50
#: The largest look-up table of block hashes, in bits (128 MB). Beyond about as many blocks, more
#: stretches pass it by chance and are shuffled, with the same result.
MAX_FILTER_BITS = 1 << 30


#: A hash sets one bit for each of these shifts.
SHIFTS = (0, 17, 34)


class HashFilter:
    """A bit table of hashes: has all it was built from, and a few others by chance."""

    def __init__(self, table: np.ndarray):
        self.table = table
        self.mask = np.uint64(8 * len(table) - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), np.bool_)
        for shift in SHIFTS:
            at = np.flatnonzero(found)  # most hashes are ruled out by their first bit
            bit = (hashes[at] >> np.uint64(shift)) & self.mask
            found[at] = (self.table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
        return found


def hash_filter(hashes: DataFrame, count: int, bits_per_hash: int = 16) -> HashFilter:
    """A ``HashFilter`` of column ``h``; its size follows ``count`` up to ``MAX_FILTER_BITS``."""
    bits = min(MAX_FILTER_BITS, 1 << max(20, (bits_per_hash * count).bit_length()))
    chunk_bits = min(bits, 1 << 23)

    def chunk(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(chunk_bits, np.bool_)
        for batch in batches:
            own[batch.column(1).to_numpy()] = True
        packed = np.packbits(own, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([packed], pa.binary())], ["chunk", "bits"])

    places = F.explode(F.array(*(F.shiftrightunsigned("h", shift).bitwiseAND(F.lit(bits - 1)) for shift in SHIFTS)))
    placed = hashes.select(places.alias("bit")).select(F.floor(F.col("bit") / chunk_bits).cast("long").alias("chunk"), (F.col("bit") % chunk_bits).alias("bit"))
    table = np.zeros(bits // 8, np.uint8)
    for row in placed.distinct().groupBy("chunk").applyInArrow(chunk, "chunk long, bits binary").toLocalIterator():
        at = row.chunk * chunk_bits // 8
        table[at : at + chunk_bits // 8] = np.frombuffer(row.bits, np.uint8)
    return HashFilter(table)


def _batch(schema: pa.Schema, *columns: np.ndarray | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def shared_blocks(keyed: DataFrame, block: int) -> DataFrame:
    """Hashes ``h`` of blocks of ``block`` words that some other document holds, at any place."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, stream in word_streams(batch.column(2).to_pylist()):
                at, hashes = stream.windows(block)
                aligned = (at - stream.starts[stream.text_of(at)]) % block == 0
                yield _batch(pa.schema([("h", pa.int64())]), hashes[aligned].view(np.int64))

    index = materialize(keyed.mapInArrow(blocks, "h long"), "blocks")
    known = keyed.sparkSession.sparkContext.broadcast(hash_filter(index, index.count()))
    found = pa.schema([("h", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("is_block", pa.bool_())])

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for first, _, stream in word_streams(batch.column(2).to_pylist()):
                at, hashes = stream.windows(block)
                text = stream.text_of(at)
                aligned = (at - stream.starts[text]) % block == 0
                hit = np.flatnonzero(aligned | known.value.has(hashes))
                if not len(hit):
                    continue
                # one row per stretch: the smallest and largest document that holds it here
                h, doc, is_block = hashes[hit].view(np.int64), doc_ids[first + text[hit]], aligned[hit]
                order = np.lexsort((doc, h))
                h, doc, is_block = h[order], doc[order], is_block[order]
                start = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
                yield _batch(found, h[start], doc[start], doc[np.append(start[1:], len(h)) - 1], np.logical_or.reduceat(is_block, start))

    held = keyed.mapInArrow(probes, "h long, low long, high long, is_block boolean")
    return (
        held.groupBy("h")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("is_block").alias("is_block"))
        .where(F.col("is_block") & (F.col("low") < F.col("high")))
        .select("h")
    )


def repeated_windows(keyed: DataFrame, window: int) -> DataFrame:
    """Windows that also start in a document with a smaller id.

    ``keyed`` has doc_id, text_key and text; returns doc_id, text_key and ``starts``, the word
    numbers (packed 32-bit) of a share of the document's repeated windows.
    """
    block = (window + 1) // 2
    shared = materialize(shared_blocks(keyed, block), "shared-blocks")
    anchors = keyed.sparkSession.sparkContext.broadcast(hash_filter(shared, shared.count(), 64))
    parts = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = pa.schema(
        [("part", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("hashes", pa.binary())]
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, _, stream in word_streams(batch.column(2).to_pylist()):
                at, hashes = stream.windows(block)
                anchor = at[anchors.value.has(hashes)]
                # a window holds an anchor if the anchor starts among its first (window - block + 1) words
                held = np.zeros(len(stream.hashes) + 1, np.int64)
                held[anchor + 1] = 1
                held = np.cumsum(held)
                at, hashes = stream.windows(window)
                near = held[np.minimum(at + window - block + 1, len(held) - 1)] > held[at]
                at, hashes = at[near], hashes[near]
                if not len(at):
                    continue
                # one row per run of neighbouring windows with the same route
                text, part = stream.text_of(at), (stream.routes(window)[at] % np.uint64(parts)).astype(np.int64)
                cut = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(text) > 0) | (np.diff(part) != 0)))
                ends = np.append(cut[1:], len(at))
                yield _batch(
                    sent, part[cut], doc_ids[first + text[cut]], keys[first + text[cut]], at[cut] - stream.starts[text[cut]],
                    [hashes[a:b].tobytes() for a, b in zip(cut.tolist(), ends.tolist())],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # rows come by rising doc_id, so a window's first document is known when it is met
        seen, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            doc_ids, keys = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            hashes = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64)
            sizes = pc.binary_length(batch.column(4)).to_numpy() // 8
            row = np.repeat(np.arange(len(sizes)), sizes)
            starts = (np.arange(len(hashes)) + np.repeat(batch.column(3).to_numpy() - np.cumsum(sizes) + sizes, sizes)).astype("<u4")
            new, at = np.unique(hashes, return_index=True)
            place = np.searchsorted(seen, new)
            fresh = np.append(seen, np.uint64(0))[place] != new
            fresh |= place == len(seen)
            seen, owner = np.insert(seen, place[fresh], new[fresh]), np.insert(owner, place[fresh], doc_ids[row[at[fresh]]])
            again = np.flatnonzero(owner[np.searchsorted(seen, hashes)] < doc_ids[row])
            if len(again):
                cut = np.flatnonzero(np.append(True, np.diff(row[again]) > 0))
                yield _batch(
                    replies, doc_ids[row[again[cut]]], keys[row[again[cut]]],
                    [starts[x].tobytes() for x in np.split(again, cut[1:])],
                )

    replies = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("starts", pa.binary())])
    windows = keyed.mapInArrow(extend, "part int, doc_id long, text_key long, start long, hashes binary")
    return (
        windows.repartitionById(parts, "part").sortWithinPartitions("doc_id")
        .mapInArrow(compare, "doc_id long, text_key long, starts binary")
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word inside a run of ``window`` words that starts in a document with a smaller doc_id too.

    ``docs`` has doc_id and text. Returns doc_id, n_words, n_removed, kept_text (the words left,
    joined by one blank) and kept_sha256. Null texts have no words. Documents without an id are
    neither changed nor the reason for a change; rows that share an id are not compared with each
    other, so repeated rows give repeated results.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    keyed = plain.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    known = keyed.where("doc_id is not null and text is not null")
    marks = repeated_windows(known, window).groupBy("doc_id", "text_key").agg(F.collect_list("starts").alias("starts"))
    marked = keyed.join(marks, ["doc_id", "text_key"], "left").select("doc_id", "text", "starts")
    result = pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("kept_sha256", pa.string())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                kept = words
                if starts:
                    steps = np.zeros(len(words) + 1, np.int64)
                    first = np.unique(np.frombuffer(b"".join(starts), "<u4"))
                    steps[first] += 1
                    steps[first + window] -= 1
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                left = b" ".join(kept)
                rows.append((doc_id, len(words), len(words) - len(kept), left.decode(), hashlib.sha256(left).hexdigest()))
            if rows:
                yield _batch(result, *zip(*rows))

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat 50-word passages of earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(load_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
