"""Binary token files: ids packed in as few bits as the vocabulary needs, with random access.

A file holds, one after another:

- blocks of ``BLOCK_IDS`` ids (the last one shorter), each id in ``bits`` bits, lowest bit first;
- an index: document ids, their null flags, where each document starts, and each block's offset;
- a trailer of fixed length (``TRAILER``) with the counts and the index's offset.

Each file is one record of Spark's text writer, which adds a line feed: so files reach any
storage that Spark reaches, are committed once per task and hold a bounded number of ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.llm.tokens import text_encoder
from quarry.session import load_table, scratch_dir

BLOCK_IDS = 65_536
#: A file is closed once it holds this many ids; only a longer document makes a larger one.
FILE_IDS = 1 << 24
#: Encoded documents leave a worker in batches of about this many bytes.
BATCH_BYTES = 8_000_000
#: Words that an encoder remembers, and characters it takes at a time: shuffles need memory beside it.
KNOWN_WORDS, GROUP_CHARS = 250_000, 1_000_000
#: magic, bits per id, shard number, ids, documents, blocks, offset of the index
TRAILER = struct.Struct("<8sIQQQQQ")
MAGIC = b"TOKBITS2"
END_OF_DOCUMENT = 2


def _parts(bits: int) -> Iterator[tuple[int, int, int]]:
    """Eight ids fill ``bits`` bytes: which id lies in which byte, and shifted by how much."""
    for i in range(8):
        for byte in range(i * bits // 8, (i * bits + bits - 1) // 8 + 1):
            yield i, byte, i * bits - 8 * byte


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, padded with zeros to a multiple of eight ids."""
    groups = -(-len(ids) // 8)
    wide = np.zeros((groups, 8), np.uint64)
    wide.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((groups, bits), np.uint8)
    for i, byte, shift in _parts(bits):
        moved = wide[:, i] << np.uint64(shift) if shift >= 0 else wide[:, i] >> np.uint64(-shift)
        packed[:, byte] |= moved.astype(np.uint8)
    return packed.tobytes()


def unpack_bits(packed: bytes | memoryview, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of what ``pack_bits`` made."""
    raw = np.frombuffer(packed, np.uint8).reshape(-1, bits).astype(np.uint64)
    ids = np.zeros((len(raw), 8), np.uint64)
    for i, byte, shift in _parts(bits):
        ids[:, i] |= raw[:, byte] >> np.uint64(shift) if shift >= 0 else raw[:, byte] << np.uint64(-shift)
    ids &= np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[:count].astype("<u4")


class ShardWriter:
    """Collects documents' ids and makes the content of one file of them."""

    def __init__(self, shard: int, bits: int):
        self.shard, self.bits = shard, bits
        self.waiting: list[np.ndarray] = []
        self.waiting_ids = self.ids = self.at = 0
        self.documents: list[int | None] = []
        self.starts: list[int] = []
        self.blocks: list[int] = []
        self.packed: list[bytes] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append(doc_id)
        self.starts.append(self.ids)
        self.waiting.append(ids)
        self.ids += len(ids)
        self.waiting_ids += len(ids)
        if self.waiting_ids >= BLOCK_IDS:
            self._pack_whole_blocks()

    def content(self) -> bytes:
        """Everything added, in the file's format."""
        self._pack_whole_blocks()
        if self.waiting_ids:
            self._pack(self.waiting[0])
        doc_ids = np.array([d or 0 for d in self.documents], "<i8")
        nulls = np.array([d is None for d in self.documents], np.uint8)
        trailer = TRAILER.pack(MAGIC, self.bits, self.shard, self.ids, len(doc_ids), len(self.blocks), self.at)
        starts, blocks = np.array(self.starts, "<u8"), np.array(self.blocks, "<u8")
        return b"".join((*self.packed, doc_ids.tobytes(), nulls.tobytes(), starts.tobytes(), blocks.tobytes(), trailer))

    def _pack_whole_blocks(self) -> None:
        ids = np.concatenate(self.waiting)
        whole = len(ids) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._pack(ids[at : at + BLOCK_IDS])
        self.waiting, self.waiting_ids = [ids[whole:]], len(ids) - whole

    def _pack(self, ids: np.ndarray) -> None:
        self.packed.append(pack_bits(ids, self.bits))
        self.blocks.append(self.at)
        self.at += len(self.packed[-1])


class ShardReader:
    """Random access to the ids of one file's content."""

    def __init__(self, content: bytes):
        self.content = memoryview(content)
        tail = self.content[len(content) - TRAILER.size - 1 : -1]
        magic, self.bits, self.shard, self.ids, documents, blocks, at = TRAILER.unpack(tail)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at_nulls, at_starts = at + 8 * documents, at + 9 * documents
        self.doc_ids = np.frombuffer(self.content, "<i8", documents, at)
        self.nulls = np.frombuffer(self.content, np.uint8, documents, at_nulls)
        self.starts = np.frombuffer(self.content, "<u8", documents, at_starts).astype(np.int64)
        self.blocks = np.frombuffer(self.content, "<u8", blocks, at_starts + 8 * documents).astype(np.int64)
        self.kept: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _block(self, k: int) -> np.ndarray:
        if self.kept[0] != k:
            count = min(BLOCK_IDS, self.ids - k * BLOCK_IDS)
            size = -(-count // 8) * self.bits
            self.kept = (k, unpack_bits(self.content[self.blocks[k] : self.blocks[k] + size], count, self.bits))
        return self.kept[1]

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file; only their blocks are unpacked."""
        end = start + count
        parts = [
            self._block(k)[max(0, start - k * BLOCK_IDS) : end - k * BLOCK_IDS]
            for k in range(start // BLOCK_IDS, -(-end // BLOCK_IDS))
        ]
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, "<u4"), *parts])


def id_type(bits: int) -> str:
    return "<u2" if bits <= 16 else "<u4"


def range_bounds(docs: DataFrame) -> np.ndarray:
    """Document ids that cut ``docs`` into ranges of about equally many rows, one for each shuffle partition.

    An id that many rows share is the bound of several ranges.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)]).cast("array<double>")
    smallest = F.lit(np.iinfo(np.int64).min)  # null ids come first
    found = docs.agg(F.percentile_approx(F.coalesce(F.col("doc_id").cast("long"), smallest), shares).alias("bounds"))
    return np.array(found.first().bounds or [], np.int64)


def encoded_documents(docs: DataFrame, bounds: np.ndarray, end_id: int = END_OF_DOCUMENT, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) as they are read: range, doc_id, ids and bits.

    ``ids`` are bytes, ``end_id`` last: two for each id if ``bits``, those that an id needs, allow it, and four
    otherwise. Ranges rise with doc_id; rows whose id bounds several ranges are dealt among these.
    """
    schema = pa.schema([("range", pa.int32()), ("doc_id", pa.int64()), ("ids", pa.binary()), ("bits", pa.int32())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, KNOWN_WORDS, GROUP_CHARS)
        bits = max(int(encoder.vocabulary_size - 1).bit_length(), end_id.bit_length())
        width = id_type(bits)
        last = np.array([end_id], width).tobytes()
        size, rows = 0, []
        for batch in batches:
            order = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            low, high = (np.searchsorted(bounds, order, side).tolist() for side in ("left", "right"))
            encoded = encoder.encode(batch.column(1).to_pylist())
            for doc_id, first, end, ids in zip(batch.column(0).to_pylist(), low, high, encoded):
                part = first + zlib.crc32(ids) % (end - first + 1)
                rows.append((part, doc_id, np.frombuffer(ids, "<u4").astype(width).tobytes() + last, bits))
                size += len(rows[-1][2])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)
                    size, rows = 0, []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "range int, doc_id long, ids binary, bits int"
    )


def write_token_files(
    docs: DataFrame, folder: str, end_id: int = END_OF_DOCUMENT, tokenizer: str | None = None, file_ids: int = FILE_IDS
) -> None:
    """Tokenize ``docs`` (doc_id, text) and write their ids, ``end_id`` after each, to new files in ``folder``.

    Documents are in ascending doc_id order within a file and from file to file (shard numbers
    rise); null ids come first, a null text is an empty document. Repeated rows stay. A file ends
    with the document that brings it to ``file_ids`` ids, also where many rows share a doc_id.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = -1, None
        for batch in batches:
            for own, doc_id, ids, bits in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                if writer and (own != part or writer.ids >= file_ids):
                    yield pa.RecordBatch.from_arrays([pa.array([writer.content()], pa.binary())], ["content"])
                    writer = None
                if own != part:
                    part, shard = own, own << 32
                if not writer:
                    writer, shard = ShardWriter(shard, bits), shard + 1
                writer.add(doc_id, np.frombuffer(ids.as_buffer(), id_type(bits)))
        if writer:
            yield pa.RecordBatch.from_arrays([pa.array([writer.content()], pa.binary())], ["content"])

    encoded = encoded_documents(docs, range_bounds(docs), end_id, tokenizer)
    ordered = encoded.repartition("range").sortWithinPartitions("range", "doc_id")
    files = ordered.mapInArrow(shards, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document in the files of ``folder``: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32, and with ``with_ids`` the ids."""
    columns = "shard long, doc_id long, shard_start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    schema = pa.schema(
        [("shard", pa.int64()), ("doc_id", pa.int64()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
        + [("ids", pa.list_(pa.int32()))] * with_ids
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                reader = ShardReader(content.as_py())
                ends = np.append(reader.starts[1:], reader.ids)
                rows = []
                for doc_id, null, start, end in zip(reader.doc_ids.tolist(), reader.nulls.tolist(), reader.starts.tolist(), ends.tolist()):
                    ids = reader.read(start, end - start)
                    row = (reader.shard, None if null else doc_id, start, end - start, zlib.crc32(ids.tobytes()))
                    rows.append((*row, ids.astype(np.int32)) if with_ids else row)
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    found = materialize(files.mapInArrow(documents, columns), "token-documents")
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    before = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return found.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])
    )


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as binary token files and list the documents found in them."""
    folder = f"{scratch_dir(spark, 'token-files')}/files"
    write_token_files(load_table(spark, base_dir, "documents"), folder)
    return read_token_files(spark, folder)
