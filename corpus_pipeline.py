"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept and is written out before the next
one reads it. ``run`` applies them to the table ``documents`` of a folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import decontaminate
from quarry.llm.line_dedup import without_repeated_lines
from quarry.llm.packing import pack
from quarry.llm.quality_classifier import keep_good_documents
from quarry.llm.simhash import near_duplicate_groups
from quarry.llm.storage import materialize
from quarry.session import load_table

#: Documents, or pieces of long ones, that share a training sequence at most.
SEQUENCE_DOCUMENTS = 64


def numbered_columns(docs: DataFrame) -> dict[str, str]:
    """New names for all columns but doc_id and text, which no stage uses for its own."""
    return {name: f"column {i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs)


def without_line_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one holds; those of which nothing is left go.

    A document without text or lines stays. ``n_chars``, if there is one, follows the text.
    """
    names = numbered_columns(docs)
    cut = without_repeated_lines(docs.withColumnsRenamed(names)).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    if "n_chars" in names:
        n_chars = names["n_chars"]
        length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col(n_chars))
        cut = cut.withColumn(n_chars, length.cast(docs.schema["n_chars"].dataType))
    return cut.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, or any one if none has an id.

    Documents without words are a group of their own.
    Rows are told apart by a key of their own, so of rows that share an id or have none only one stays too.
    """
    names = numbered_columns(docs)
    keyed = docs.withColumnsRenamed(names).withColumn("row_key", F.monotonically_increasing_id())
    keyed = materialize(keyed, "keyed-documents")
    groups = near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = members.groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    own = keyed.join(kept, "row_key", "left_semi")
    return own.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens placed in training sequences of at most ``SEQUENCE_DOCUMENTS`` pieces.

    Attention cost has a weight but no limit of its own: a piece that fills a sequence costs as much as any sequence can.
    """
    return pack(docs, max_documents=SEQUENCE_DOCUMENTS, weights=(1.0, 1.0, 1.0))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", good_documents),
    ("line_dedup", without_line_runs),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
