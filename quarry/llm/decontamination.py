"""Finding and removing benchmark passages in training documents.

Everything here is a built-in expression: each document's word windows are hashed as arrays,
probed against a broadcast hash table of the benchmark's windows, and verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import load_table

WINDOW_WORDS = 10
#: More distinct benchmark windows than this are joined by shuffling hashes instead of broadcasting;
#: the words of a document are then fetched only where a hash matches.
MAX_BROADCAST_WINDOWS = 500_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word of a text as it stands, with what separates it from the word before.
WORD_IN_PLACE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, A-Z as a-z; null has none."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    small = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.coalesce(F.array_remove(F.split(small, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _hash_steps(size: int) -> list[tuple[int, int, int]]:
    """How windows of ``size`` words are joined from shorter ones: (length, left length, right length)."""
    steps, length = [], 1
    while 2 * length <= size:
        steps.append((2 * length, length, length))
        length *= 2
    for bit in reversed(range(length.bit_length() - 1)):
        if (size - length) >> bit:
            steps.append((length + (1 << bit), length, 1 << bit))
            length += 1 << bit
    return steps


def with_window_hashes(df: DataFrame, sizes: list[int]) -> DataFrame:
    """Add ``hashes_<size>`` for each size: the hash of every window of column ``words``, in order."""
    df = df.withColumn("hashes_1", F.transform("words", lambda word: F.xxhash64(word)))
    made = {1}
    for length, left, right in (step for size in sizes for step in _hash_steps(size)):
        if length not in made:
            # a window starts at each word that has length - 1 words after it
            count = F.greatest(F.size("words") - F.lit(length - 1), F.lit(0))
            pairs = F.zip_with(
                F.slice(f"hashes_{left}", F.lit(1), count), F.slice(f"hashes_{right}", F.lit(left + 1), count),
                lambda a, b: F.xxhash64(a, b),
            )
            df = df.withColumn(f"hashes_{length}", pairs)
            made.add(length)
    return df


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of ``benchmark`` (item_id, text): hash, size, window_words and the items that hold it.

    An item of fewer words than ``window`` is one window; one without words has none. Items
    without an id mark words too, but are not named.
    """
    items = benchmark.select(F.col("item_id").cast("string"), normal_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    windows = items.select("item_id", "words", size.alias("size"), starts.alias("start")).select(
        "item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("window_words")
    )
    return windows.groupBy("size", "window_words").agg(F.collect_set("item_id").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents that hold a benchmark window: doc_id, text_key, ``hit_words`` (numbers from 0) and ``items``."""
    windows = benchmark_windows(benchmark, window)
    counts = {row["size"]: row["count"] for row in windows.groupBy("size").count().collect()}  # at most `window` rows
    sizes = sorted(counts, reverse=True) or [window]
    hashed = with_window_hashes(windows.withColumnRenamed("window_words", "words"), sizes)
    hash_of_size = F.coalesce(*(F.when(F.col("size") == s, F.element_at(f"hashes_{s}", 1)) for s in sizes))
    table = hashed.select(hash_of_size.alias("hash"), "size", F.col("words").alias("window_words"), "items")
    is_small = sum(counts.values()) <= MAX_BROADCAST_WINDOWS

    words = docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), normal_words(F.col("text")).alias("words")
    )
    own = with_window_hashes(words, sizes)
    carried = ["words"] if is_small else []  # a shuffled probe doesn't take its document along
    probes = own.select(
        "doc_id", "text_key", *carried, *(F.size(f"hashes_{s}").alias(f"n_{s}") for s in sizes),
        F.posexplode(F.concat(*(f"hashes_{s}" for s in sizes))).alias("place", "hash"),
    )
    # windows of all sizes are in one array: those of a size follow those of the sizes before it
    before, places = F.lit(0), {}
    for s in sizes:
        places[s] = before
        before = before + F.col(f"n_{s}")
    first = F.coalesce(*(F.when(F.col("size") == s, F.col("place") - places[s]) for s in sizes))
    if is_small:
        hits = probes.join(F.broadcast(table), "hash").withColumn("first", first)
    else:
        found = probes.join(table, "hash").select("doc_id", "text_key", first.alias("first"), "size", "window_words", "items")
        text = words.select(F.col("doc_id").alias("in_doc"), F.col("text_key").alias("in_text"), "words")
        hits = found.join(text, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("in_text")))
    hits = hits.where(F.slice("words", F.col("first") + 1, F.col("size")) == F.col("window_words"))
    return (
        hits.groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.sequence(F.col("first"), F.col("first") + F.col("size") - 1)).alias("runs"), F.collect_set("items").alias("items"))
        .select(
            "doc_id", "text_key", F.array_distinct(F.flatten("runs")).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside a benchmark window), n_items, items_sha256, contaminated.

    ``items_sha256`` digests the ids of the items found, sorted as strings and joined by commas
    (of nothing, if none). Null and wordless texts have no words; repeated rows give repeated results.
    """
    hits = benchmark_hits(docs, benchmark, window).select(
        F.col("doc_id").alias("hit_doc"), F.col("text_key").alias("hit_key"), F.size("hit_words").cast("long").alias("n_hit"), "items"
    )
    own = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.size(normal_words(F.col("text"))).cast("long").alias("n_words")
    )
    joined = own.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_key") == F.col("hit_key")), "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, remove: str = "documents") -> DataFrame:
    """``docs``, all columns kept, without the documents that hold a benchmark window.

    With ``remove="spans"`` those documents stay and lose only the words inside such windows,
    each with what separates it from the word before.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    whole = docs.select(F.struct("*").alias("doc"))  # keeps columns of any name apart from the names used here
    hits = benchmark_hits(docs, benchmark, window)
    same = F.col("doc.doc_id").cast("long").eqNullSafe(hits["doc_id"]) & (F.xxhash64("doc.text") == hits["text_key"])
    if remove == "documents":
        return whole.join(hits, same, "left_anti").select("doc.*")
    pieces = F.regexp_extract_all("doc.text", F.lit(WORD_IN_PLACE), F.lit(0))
    left = F.filter(F.transform(pieces, lambda x, i: F.when(~F.array_contains("hit_words", i), x)), lambda x: x.isNotNull())
    tail = F.regexp_replace("doc.text", f"^({WORD_IN_PLACE})*", "")
    text = F.when(F.col("hit_words").isNull(), F.col("doc.text")).otherwise(F.concat(F.array_join(left, ""), tail))
    return whole.join(hits, same, "left").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document, by windows of ten words."""
    return contamination_report(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))
