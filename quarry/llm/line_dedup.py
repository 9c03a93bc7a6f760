"""Removal of runs of lines that occur earlier in the corpus.

Each document is a sequence of line ids, and all their suffixes are ranked by distributed prefix
doubling: from the ranks of suffixes by their first k lines follow those by their first 2k. Once
the ranks tell prefixes of ``min_lines`` lines apart, suffixes of equal rank are an interval of
the suffix array whose longest common prefix has at least that many lines. The first suffix of
an interval stays and the others are later copies. A maximal repeated run is what overlapping
copies cover together, so the order beyond that prefix would change nothing and isn't computed.
A long line is a passage of its own and counts as a run, whatever stands next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.operators.sequence import sequence_rows
from quarry.session import load_table

MIN_LINES = 2
#: Words from which a single line is a run.
LONG_LINE_WORDS = 50
PLACE = ["doc_id", "text_key", "at"]


def text_lines(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (doc_id, text) that aren't blank: doc_id, text_key, at (0, 1, ...), line (its number
    in the text), line_id, a hash of the line without blanks around it, and is_long (``LONG_LINE_WORDS`` or more)."""
    trimmed = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("words")))
    known = docs.where("doc_id is not null and text is not null")
    lines = known.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.filter(trimmed, lambda x: x["words"] != "")))
    is_long = F.col("col.words").rlike(rf"^\s*+(?:\S++\s++){{{LONG_LINE_WORDS - 1}}}\S")  # reads no further than the last word it needs
    return lines.select(
        "doc_id", "text_key", F.col("pos").alias("at"), "col.line", F.xxhash64("col.words").alias("line_id"), is_long.alias("is_long")
    )


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Rank ``suffixes`` by ``keys`` and keep those that share their rank with another one.

    The rank is the number of suffixes before the first of its equals, as in a suffix array.
    """
    equal = suffixes.groupBy(*keys).agg(F.count("*").alias("equals")).where("equals > 1")
    ordered = sequence_rows(equal, [], [F.col(k) for k in keys], {"up_to": ("sum", F.col("equals"))})
    ranks = ordered.select(*keys, (F.col("up_to") - F.col("equals")).alias("new_rank"))
    return materialize(suffixes.join(ranks, keys).select(*PLACE, F.col("new_rank").alias("rank")), "suffix-ranks")


def repeated_prefixes(lines: DataFrame, min_lines: int) -> DataFrame:
    """Suffixes whose first ``min_lines`` lines occur more than once: doc_id, text_key, at, rank (equal for equal prefixes)."""
    ranks, length = _ranked(lines, ["line_id"]), 1
    while length < min_lines:
        step = min(length, min_lines - length)
        following = ranks.select("doc_id", "text_key", (F.col("at") - step).alias("at"), F.col("rank").alias("next_rank"))
        ranks = _ranked(ranks.join(following, PLACE), ["rank", "next_rank"])
        length += step
    return ranks


def without_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with two more: n_lines and n_removed.

    A run of at least ``min_lines`` lines, or a line of at least ``LONG_LINE_WORDS`` words, that
    equals an earlier one (by doc_id, then place in the text) is taken out of ``text``. Blank lines don't count and stay. Rows without an id or a text are
    left alone; rows that repeat an id and a text stay alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    lines = materialize(text_lines(texts).distinct(), "lines")
    runs = repeated_prefixes(lines, min_lines).select(*PLACE, "rank", F.lit(min_lines).alias("length"))
    runs = runs.unionByName(lines.where("is_long").select(*PLACE, F.col("line_id").alias("rank"), F.lit(1).alias("length")))
    place = F.struct(*PLACE)
    first = runs.groupBy("length", "rank").agg(F.min(place).alias("first"))
    copies = runs.join(first, ["length", "rank"]).where(place > F.col("first"))
    covered = copies.select("doc_id", "text_key", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("at")).distinct()
    removed = (
        lines.join(covered, PLACE).groupBy("doc_id", "text_key")
        .agg(F.collect_list("line").alias("removed"))
        .select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "removed")
    )
    whole = docs.select(F.struct("*").alias("doc"))  # keeps columns of any name apart from the names used here
    joined = whole.join(removed, (F.col("doc.doc_id") == F.col("in_doc")) & (F.xxhash64("doc.text") == F.col("in_text")), "left")
    own = F.split("doc.text", "\n")

    def without_removed(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # as an argument of the function the text is split once, and not again for each line
    cut = F.transform(F.array(own), without_removed)[0]
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(cut)
    return joined.select(
        F.col("doc").withField("text", text).alias("doc"),
        F.coalesce(F.size(F.filter(own, lambda x: F.trim(x) != "")), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    ).select("doc.*", "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every document without the line runs that an earlier one holds."""
    return without_repeated_lines(load_table(spark, base_dir, "documents").select("doc_id", "text"))
