"""Packing tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.llm.tokens import text_encoder
from quarry.session import load_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def token_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
    tokenizer: str | None = None, with_ids: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut only documents longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32, and with ``with_ids`` the ids themselves. ``slice`` and ``slice_rank`` number
    the pieces of one length within their input slice. A null text is an empty document: its only id is ``end_id``.
    """
    fields = [
        pa.field("doc_id", pa.int64()), pa.field("piece", pa.int32()), pa.field("start", pa.int64()),
        pa.field("length", pa.int64()), pa.field("ids_crc32", pa.int64()), pa.field("slice", pa.int32()),
        pa.field("slice_rank", pa.int64()),
    ]
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, slice int, slice_rank long"
    if with_ids:
        fields.append(pa.field("ids", pa.list_(pa.int32())))
        columns += ", ids array<int>"
    schema = pa.schema(fields)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        own_slice = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(part), own_slice, int(seen[length]))
                    rows.append((*row, np.frombuffer(part, "<u4").astype(np.int32)) if with_ids else row)
                    seen[length] += 1
            arrays = [pa.array(values, f.type) for values, f in zip(zip(*rows), schema)] if rows else []
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, columns)


def best_fit_plan(
    lengths: np.ndarray, counts: np.ndarray, capacity: int = SEQUENCE_TOKENS,
    max_documents: int | None = None, max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm",
) -> pd.DataFrame:
    """Where the pieces of each length go, from how many there are of each.

    A piece needs (length, 1, length squared) of a sequence's residual (tokens, documents,
    attention cost), and every residual must suffice. Pieces go in by falling length, each to
    the open sequence that is left fullest: by the weighted norm of what would remain
    (``rule="norm"``), or by the weighted dot product of residual and need (``"dot"``). Equal
    sequences are handled as one run, so the work depends on the number of lengths and not on
    the number of pieces.

    Returns runs: the pieces of ``length`` numbered from ``first`` on (``pieces`` of them) go,
    ``per_sequence`` at a time, to the sequences from ``sequence_id`` on, the first at ``offset``.
    """
    if rule not in ("norm", "dot"):
        raise ValueError("rule must be 'norm' or 'dot'")
    full = np.array([capacity, max_documents or capacity, max_attention or capacity**2], np.float64)
    scale = np.asarray(weights, np.float64) / full**2
    order = np.argsort(-lengths)
    shortest = lengths.min() if len(lengths) else 0
    residual = np.zeros((0, 3))
    first = np.zeros(0, np.int64)  # the first sequence of each run of equal sequences
    size = np.zeros(0, np.int64)
    made, runs = 0, []
    for length, left in zip(lengths[order].tolist(), counts[order].tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds what one sequence may hold")
        numbered = 0
        while left:
            fits = np.flatnonzero((residual >= need).all(axis=1))
            if len(fits):
                room = residual[fits]
                cost = ((room - need) ** 2 @ scale) if rule == "norm" else (room * need) @ scale
                at = fits[np.argmin(cost)]
            else:
                per = int((full // need).min())
                residual = np.vstack([residual, full])
                first, size = np.append(first, made), np.append(size, -(-left // per))
                at = len(size) - 1
                made += int(size[at])
            per = int((residual[at] // need).min())
            whole = min(left // per, int(size[at]))
            takes = [(whole, per)] if whole else []
            if whole < size[at] and left - whole * per:
                takes.append((1, left - whole * per))
            for sequences, each in takes:
                runs.append((length, numbered, sequences * each, each, int(first[at]), int(capacity - residual[at, 0])))
                numbered += sequences * each
                left -= sequences * each
                if sequences < size[at]:  # the rest of the run stays as it was
                    residual = np.vstack([residual, residual[at]])
                    first, size = np.append(first, first[at] + sequences), np.append(size, size[at] - sequences)
                    size[at] = sequences
                residual[at] -= each * need
                at = len(size) - 1
        open_runs = (residual[:, 0] >= shortest) & (residual[:, 1] >= 1)
        residual, first, size = residual[open_runs], first[open_runs], size[open_runs]
    return pd.DataFrame(runs, columns=["length", "first", "pieces", "per_sequence", "sequence_id", "offset"], dtype="int64")


def pack(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, tokenizer: str | None = None,
    max_documents: int | None = None, max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm", with_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns the columns of ``token_pieces`` with the sequence of each piece and its offset there,
    gapless from 0. The driver sees only how many pieces there are of each length, at most
    ``capacity`` numbers; each piece finds its place from its number among those of its length.
    Repeated rows and null ids are packed like any others; an empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, capacity, end_id, tokenizer, with_ids), "pieces")
    by_slice = pieces.groupBy("slice", "length").agg(F.count("*").alias("n"))
    totals = by_slice.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    plan = best_fit_plan(
        totals["length"].to_numpy(np.int64), totals["n"].to_numpy(np.int64), capacity, max_documents, max_attention, weights, rule
    )
    runs = docs.sparkSession.createDataFrame(
        plan.rename(columns={"length": "run_length"}),
        "run_length long, first long, pieces long, per_sequence long, sequence_id long, offset long",
    )
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = by_slice.select("slice", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("slice_rank")
    nth = rank - F.col("first")
    placed = pieces.join(before, ["slice", "length"]).join(
        F.broadcast(runs),  # bounded by the number of lengths
        (F.col("length") == F.col("run_length")) & (rank >= F.col("first")) & (rank < F.col("first") + F.col("pieces")),
    )
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence_id") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + (nth % F.col("per_sequence")) * F.col("length")).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document packed into sequences of 4096 tokens."""
    return pack(load_table(spark, base_dir, "documents"))
