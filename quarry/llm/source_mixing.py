"""Mixing documents of several sources into training data with a wanted share for each.

A source is one long run of words, cut into blocks of a fixed length. Each output shard gets a
random number of blocks of every source, and pseudorandom permutations of the sources' block
numbers say which ones. Everything here is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.operators.sequence import sequence_rows
from quarry.session import load_table

#: Weights of the sources in code point order, over and over.
WEIGHTS = (5, 2, 1)
#: No source, and no document, is taken more often than this.
MAX_REPEATS = 3
BLOCK_WORDS = 1024
#: Blocks of an output shard on average.
SHARD_BLOCKS = 4096
#: Draws made from one row at a time, so that a large source is drawn by many tasks.
DRAWS_PER_ROW = 65_536
#: Rounds of the permutation; in each one, half of the numbers change places.
ROUNDS = 24
WORD = r"[^\x20\x09-\x0D]+"


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words; a null text has none) of each row, with a number ``row`` of its own."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"))
    return materialize(numbered, "sized-documents")


def source_targets(sized: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives: source, source_size, target.

    All targets together are the words there are, shared by weight. A source whose share exceeds
    ``max_repeats`` times its size gives that much, and the others share the rest by weight. Equal
    to filling the sources in the order in which they become full, which takes one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)

    most = F.col("source_size") * max_repeats
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everywhere = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words_left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    full = most * weight_left <= words_left * F.col("weight")
    marked = sources.withColumn("full", full)
    for_others = F.sum(F.col("source_size") - F.when(F.col("full"), most).otherwise(0)).over(everywhere)
    others = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everywhere)
    share = F.try_divide(for_others.cast("double") * F.col("weight"), others.cast("double"))
    return marked.select("source", "source_size", F.when(F.col("full"), most.cast("double")).otherwise(share).alias("target"))


def permuted(number: Column, count: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to ``count - 1``, chosen by ``key``, puts ``number``.

    Each round pairs the numbers by a random reflection, and one random bit per pair decides
    whether its two numbers change places.
    """

    def swap_or_not(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), count) - at, count)
        swapped = F.xxhash64(*key, turn, F.greatest(at, partner)) < 0
        return F.when(swapped, partner).otherwise(at)

    return F.reduce(F.sequence(F.lit(1), F.lit(ROUNDS)), number, swap_or_not)


def drawn_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """One row per block of the mixture: source, block, words (taken from its start), shard and slot.

    A source's draws go through all its blocks, in a new order each time, until its target is
    reached to the word; the last one is cut short for that, and the short block at a source's end
    comes last each time. Every draw falls on a random shard. A shard's numbers of blocks by source
    are thus a multinomial draw, while over all shards they add up to the targets. ``slot`` sorts a
    shard's blocks at random.
    """
    length = F.lit(block_words)
    drawn = targets.select("source", "source_size", F.round("target").cast("long").alias("wanted")).where("wanted > 0")
    drawn = drawn.withColumn("blocks", F.ceil(F.col("source_size") / length))
    rest = F.col("wanted") % F.col("source_size")
    rounds = ((F.col("wanted") - rest) / F.col("source_size")).cast("long")
    drawn = drawn.withColumn("draws", rounds * F.col("blocks") + F.ceil(rest / length))
    shards = F.ceil(F.sum("draws").over(Window.partitionBy()) / F.lit(SHARD_BLOCKS))
    portion = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("draws") - 1) / DRAWS_PER_ROW)))
    portions = drawn.withColumn("shards", shards).withColumn("portion", portion).repartition("source", "portion")

    first = F.col("portion") * DRAWS_PER_ROW
    draws = portions.withColumn("draw", F.explode(F.sequence(first, F.least(first + DRAWS_PER_ROW, F.col("draws")) - 1)))
    draws = draws.withColumn("place", F.col("draw") % F.col("blocks"))
    draws = draws.withColumn("turn", ((F.col("draw") - F.col("place")) / F.col("blocks")).cast("long"))
    before = F.col("turn") * F.col("source_size") + F.col("place") * length
    words = F.least(length, F.col("source_size") - F.col("place") * length, F.col("wanted") - before)
    whole = F.floor(F.col("source_size") / length)
    block = F.when(F.col("place") < whole, permuted(F.col("place"), whole, F.lit(seed), F.col("source"), F.col("turn")))
    slot = F.xxhash64(F.lit(seed), F.col("source"), F.col("draw"))
    return draws.select(
        "source", F.coalesce(block, F.col("place")).alias("block"), words.alias("words"),
        F.pmod(slot, F.col("shards")).alias("shard"), F.xxhash64(slot).alias("slot"),
    )


def document_blocks(sized: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Which words of which document lie in each block of its source.

    One row per document and block: source, block, row, doc_id, first_word (in the document), at
    (in the block) and n_words. Within a source, documents follow each other by doc_id and size.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("size").asc()]
    placed = sequence_rows(sized.where("size > 0"), ["source"], order, {"end": ("sum", F.col("size"))})
    start = F.col("end") - F.col("size")
    blocks = F.sequence(F.floor(start / block_words), F.floor((F.col("end") - 1) / block_words))
    cut = placed.withColumn("start", start).withColumn("block", F.explode(blocks))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    return cut.select(
        "source", "block", "row", "doc_id", (first - F.col("start")).alias("first_word"),
        (first - F.col("block") * block_words).alias("at"), (last - first).alias("n_words"),
    )


def mixed_spans(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mixture as spans of documents: shard, slot, at, source, row, doc_id, first_word and n_words.

    Sorted by shard, slot and at, the spans are the training data: ``n_words`` words of the document from ``first_word`` on.
    """
    draws, spans = drawn_blocks(targets, block_words, seed).alias("draw"), document_blocks(sized, block_words).alias("span")
    same = F.col("draw.source").eqNullSafe(F.col("span.source")) & (F.col("draw.block") == F.col("span.block"))
    # a block that is cut short ends within a document
    taken = F.least(F.col("span.n_words"), F.col("draw.words") - F.col("span.at"))
    return draws.join(spans, same).where(taken > 0).select(
        "shard", "slot", "at", "span.source", "row", "doc_id", "first_word", taken.alias("n_words")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS, seed: int = 0,
) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source) and say how much of each document is taken.

    One row per document: doc_id, source, size (words), source_size and target (of its source), and
    taken: the words that the mixture takes from it, repeats counted, at most ``max_repeats`` times
    its size. A source gives its target, rounded to a whole word. The same rows, seed and lengths
    give the same result. A null text is empty; a null source is a source of its own, after all
    others; rows that share an id or have none are documents of their own. An empty table gives no
    rows, and other columns are ignored.
    """
    sized = sized_documents(docs)
    targets = source_targets(sized, weights, max_repeats)
    taken = mixed_spans(sized, targets, block_words, seed).groupBy("row").agg(F.sum("n_words").alias("taken"))
    known = sized.join(taken, "row", "left").alias("doc").join(
        targets.alias("goal"), F.col("doc.source").eqNullSafe(F.col("goal.source"))
    )
    return known.select(
        "doc_id", "doc.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mixture of all sources takes."""
    return mix_sources(load_table(spark, base_dir, "documents"))
