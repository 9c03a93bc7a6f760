"""Stored tables replayed as streams, with checkpointed state and exactly-once sinks.

A folder of files is read as a stream, at most ``files_per_batch`` files per
micro-batch. Progress (which files were read) and operator state live in the
checkpoint folder, so a stopped job restarts where it left off and never reads
a file twice.

Running distinct counts keep every key ever seen in the de-duplication state
by default, because a copy may arrive at any time. On a cluster, give such
jobs the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
so the state lives on local disk rather than in executor memory; where copies
are known to arrive within a bounded delay, a watermark on the arrival time
bounds the state instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.quarantine import decode_permissive, flatten_decoded


def stream_files(
    spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet", files_per_batch: int = 1
) -> DataFrame:
    """A folder of files as a stream, oldest files first, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).format(fmt).load(path)


def distinct_counts(
    stream: DataFrame,
    key: Column,
    groups: dict[str, Column],
    name: str,
    arrival: Column | None = None,
    max_copy_delay: str | None = None,
) -> DataFrame:
    """Running count of distinct ``key`` values per group; a repeated key counts once.

    The groups must be functions of the key (copies of a key fall in one group).
    By default every key ever seen stays in the de-duplication state, so a copy
    counts once however late it comes. When copies are known to arrive within
    ``max_copy_delay`` (such as ``"2 days"``) of the first delivery, pass it with
    the ``arrival`` time column: the state then keeps each key only that long.
    ``arrival`` must be the time the store received the row, growing with the
    stream: rows more than the delay behind the newest arrival are dropped.
    """
    cols = [key.alias("__key"), *[c.alias(n) for n, c in groups.items()]]
    if max_copy_delay is None:
        unique = stream.select(*cols).dropDuplicates(["__key"])
    else:
        if arrival is None:
            raise ValueError("max_copy_delay needs the arrival time column")
        keyed = stream.select(*cols, arrival.alias("__arrival")).withWatermark("__arrival", max_copy_delay)
        unique = keyed.dropDuplicatesWithinWatermark(["__key"])
    return unique.groupBy(*groups).agg(F.count(F.lit(1)).alias(name))


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # each batch carries the complete result, so rewriting it is idempotent on replay
        batch.write.mode("overwrite").parquet(path)

    return write


def run_complete_to_table(aggregated: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> None:
    """Run a streaming aggregate over everything available now; keep its complete result at ``sink``."""
    writer = aggregated.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query: StreamingQuery = writer.foreachBatch(_overwrite_table(sink)).trigger(availableNow=True).start()
    query.awaitTermination()


def run_append_to_files(
    stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Append a stream to a file sink, exactly once, over everything available now.

    The sink's own log makes each micro-batch's files visible at once or not at
    all; ``partition_by`` writes a folder per value, so one query can fill
    several outputs from a single read of its input.
    """
    writer = stream.writeStream.format(fmt).option("path", sink).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()


def decode_stream(
    messages: DataFrame, body: str, schema: T.StructType, columns: dict[str, str], keep: Sequence[str]
) -> DataFrame:
    """Decoded columns plus ``is_bad`` and the raw ``body`` text for every streamed message."""
    decoded, is_bad = decode_permissive(F.col(body), schema)
    staged = messages.select(*keep, F.col(body).alias("body"), decoded.alias("__d"), is_bad.alias("is_bad"))
    return staged.select(*keep, "body", "is_bad", *flatten_decoded("__d", columns))
