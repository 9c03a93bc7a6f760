"""Phrases whose words occur together far more often than apart, by Toivonen's sampling method.

Phrases that are frequent in a sample of the documents are proposed as frequent everywhere. One pass
over all documents counts them exactly, and with them their negative border: the phrases that the
sample left out although all their parts are proposed. Where a phrase of the border turns out to be
frequent, longer ones that contain it may be too; one more pass counts all of those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.llm.substring_dedup import HashFilter, hash_filter
from quarry.session import load_table

MIN_COUNT = 30
MAX_WORDS = 4
#: Phrases listed per language.
LISTED = 2000
#: A phrase goes if a longer one that contains it has at least this percentage of its count.
CONTAINED_PERCENT = 80
SCORE_SCALE = 2_000_000
#: One of so many documents is in the sample; a phrase found there twice is proposed.
SAMPLE_STEP, SAMPLE_COUNT = 8, 2
NO_LANGUAGE = "und"
#: Texts are counted in groups of this many bytes, to bound memory.
GROUP_BYTES = 1_000_000
#: Shares of a language's phrases that are ranked on their own first.
RANK_PARTS = 64

BREAK, BLANK = 10, 32
#: A-Z become a-z, marks and line ends become breaks between pieces, and tabs become blanks.
NORMAL = bytearray(range(256))
NORMAL[65:91] = range(97, 123)
for _mark in b".,;:!?\x0b\x0c\r":
    NORMAL[_mark] = BREAK
NORMAL[9] = BLANK


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def longer(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word at their end."""
    return mixed(hashes * np.uint64(0x9E3779B97F4A7C15) + word)


def string_hashes(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, values), np.uint64, len(values))


class WordRow:
    """The words of a group of texts in one row, each with its piece, language and exact number."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        codes = np.frombuffer(b"\n".join([*texts, b""]).translate(bytes(NORMAL)), np.uint8)
        breaks = codes == BREAK
        between = breaks | (codes == BLANK)
        after = np.append(True, between[:-1])
        starts = np.flatnonzero(~between & after)
        self.pieces = np.cumsum(breaks, dtype=np.int32)[starts]
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
        self.texts = np.searchsorted(ends_of_texts, starts, side="right")
        # every word keeps one blank after it, so that a phrase is one stretch of bytes
        kept = ~between | ~after
        self.letters = codes[kept]
        ends = np.flatnonzero(between[kept])
        self.letters[ends] = BLANK
        self.offsets = np.append(0, ends + 1)

        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(self.offsets), pa.py_buffer(self.letters)])
        coded = words.dictionary_encode()
        numbers = coded.indices.to_numpy()
        names, language_of_text = np.unique(np.array(languages, object), return_inverse=True)
        self.languages, self.language = names.tolist(), language_of_text[self.texts]
        word_hashes, language_hashes = string_hashes(coded.dictionary.to_pylist()), string_hashes([n.encode() for n in names])
        self.numbers = self.language * len(word_hashes) + numbers
        self.hashes = longer(language_hashes[self.language], word_hashes[numbers])

    def __len__(self) -> int:
        return len(self.numbers)

    def phrases(self, at: np.ndarray, words: int) -> pa.Array:
        """The phrases of ``words`` words that start at the given words."""
        begin, length = self.offsets[at], self.offsets[at + words] - 1 - self.offsets[at]
        offsets = np.append(0, np.cumsum(length))
        letters = self.letters[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


@dataclass(frozen=True)
class Pass:
    """Which phrases a pass over the documents counts: all, or those whose parts are in ``proposed``.

    With ``counted``, the proposals of the pass before, phrases which that one counted are left
    out, and those counted now are taken for frequent until the pass ends: so it closes the border.
    """

    proposed: HashFilter | None = None
    counted: HashFilter | None = None

    def count(self, row: WordRow, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length the different phrases: words, where one starts, their hashes and counts."""
        numbers, hashes = row.numbers, row.hashes
        at = np.arange(len(row))
        frequent = before = np.zeros(0, np.bool_)
        for words in range(1, max_words + 1):
            if words > 1:
                possible = frequent[:-1] & frequent[1:]
                if words == 2:
                    possible &= row.pieces[:-1] == row.pieces[1:]
                at = np.flatnonzero(possible)
                keys = numbers[at] * (row.numbers.max(initial=0) + 1) + row.numbers[at + words - 1]
            else:
                keys = numbers
            _, first, own, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            start = at[first]
            found = row.hashes[start] if words == 1 else longer(hashes[start], row.hashes[start + words - 1])
            new = np.ones(len(start), np.bool_)
            if self.counted:
                new = ~(before[start] & before[start + 1]) if words > 1 else ~new
            if new.any():
                yield words, start[new], found[new], counts[new]

            numbers, hashes = np.zeros(len(row), np.int64), np.zeros(len(row), np.uint64)
            numbers[at], hashes[at] = own, found[own]
            frequent, before = np.zeros((2, len(row)), np.bool_)
            frequent[at] = (self.proposed.has(found) | (new if self.counted else False))[own] if self.proposed else True
            if self.counted:
                # the filter has a few others by chance: a phrase that is new was not extended before
                before[at] = (self.counted.has(found) & ~new)[own]


def word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[WordRow]:
    """The texts of (lang, text) rows in groups."""
    for batch in batches:
        texts, languages, size = [], [], 0
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist()):
            texts.append(text)
            languages.append(language)
            size += len(text)
            if size >= GROUP_BYTES:
                yield WordRow(texts, languages)
                texts, languages, size = [], [], 0
        if texts:
            yield WordRow(texts, languages)


def proposed_hashes(texts: DataFrame, max_words: int, sample_step: int, sample_count: int) -> DataFrame:
    """Hashes ``h`` of the phrases that occur ``sample_count`` times or more in a sample of (lang, text) rows."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in word_rows(batches):
            for _, _, hashes, counts in Pass().count(row, max_words):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["h", "n"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(sample_step)) == 0).select("lang", "text")
    return sample.mapInArrow(sampled, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= sample_count).select("h")


def counted_phrases(texts: DataFrame, max_words: int, min_count: int, rule: Callable[[], Pass], totals: bool) -> DataFrame:
    """Phrases that ``rule`` counts and that occur ``min_count`` times or more: lang, phrase, n.

    With ``totals`` the empty phrase of each language has the number of all its words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n"]
        for row in word_rows(batches):
            languages = pa.array(row.languages, pa.string())
            if totals:
                n = np.bincount(row.language, minlength=len(languages))
                yield pa.RecordBatch.from_arrays([languages, pa.array([""] * len(n)), pa.array(n)], names)
            for words, start, _, counts in rule().count(row, max_words):
                phrases = row.phrases(start, words).cast(pa.string())
                yield pa.RecordBatch.from_arrays([languages.take(pa.array(row.language[start])), phrases, pa.array(counts)], names)

    found = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def phrase_hashes(phrases: DataFrame) -> DataFrame:
    """The hash ``h`` by which a pass knows each (lang, phrase), and its number of words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in word_rows(batches):
            start = np.flatnonzero(np.append(True, row.texts[1:] != row.texts[:-1]))
            words = np.diff(np.append(start, len(row)))
            h = row.hashes[start]
            for k in range(1, int(words.max(initial=0))):
                has = words > k
                h[has] = longer(h[has], row.hashes[start[has] + k])
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(words)], ["h", "words"])

    return phrases.where(F.col("phrase") != "").select("lang", "phrase").mapInArrow(hashed, "h long, words long")


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
    sample_step: int = SAMPLE_STEP, sample_count: int = SAMPLE_COUNT,
) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times or more in its language.

    Returns lang, phrase and n, exact whatever the sample was; the empty phrase stands for all words.
    The look-up tables of proposed phrases have at most 128 MB. Once they are full, more phrases than
    needed are counted, with the same result.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select("doc_id", language.alias("lang"), "text").where(F.col("text").isNotNull())

    sampled = materialize(proposed_hashes(texts, max_words, sample_step, sample_count), "proposed-phrases")
    proposed = spark.sparkContext.broadcast(hash_filter(sampled, sampled.count()))
    counted = materialize(counted_phrases(texts, max_words, min_count, lambda: Pass(proposed.value), True), "counted-phrases")

    def missed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = proposed.value.has(batch.column(0).to_numpy().view(np.uint64))
            yield batch.filter(pa.array(~known))

    hashes = materialize(phrase_hashes(counted), "frequent-phrases")
    failures = hashes.where(F.col("words") < max_words).mapInArrow(missed, hashes.schema)
    if failures.isEmpty():
        return counted
    frequent = spark.sparkContext.broadcast(hash_filter(hashes, hashes.count()))
    closed = counted_phrases(texts, max_words, min_count, lambda: Pass(frequent.value, proposed.value), False)
    return counted.unionByName(materialize(closed, "border-phrases"))


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, listed: int = LISTED,
    contained_percent: int = CONTAINED_PERCENT, **sampling: int,
) -> DataFrame:
    """The phrases of ``docs`` (doc_id, text, lang) whose words belong together most, per language.

    Texts are split at line ends and ``.,;:!?`` into pieces, and these at blanks and tabs into words,
    with A-Z as a-z. A phrase is 2 to ``max_words`` words in a row within a piece. Wherever it is cut
    in two, ``a`` (its count) is compared with ``l`` and ``r`` (those of its parts); the cut with the
    lowest ``score`` counts. Phrases that occur mostly within a longer one are left out.

    Returns the first ``listed`` phrases of each language: lang, rank, phrase, a, l, r, n (all its
    words) and score. A null text has no words, a null language is ``und``, repeated rows count
    again, other columns are ignored, and an empty table gives no rows.
    """
    frequent = frequent_phrases(docs, min_count, max_words, **sampling)
    known = frequent.where(F.col("phrase") != "")
    words = F.split("phrase", " ")
    phrases = known.withColumnRenamed("n", "a").withColumn("words", words).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCORE_SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.withColumn("length", F.explode(F.expr("IF(size(words) > 2, sequence(2, size(words) - 1), array())")))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    around = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    contained = F.coalesce(F.col("around") * 100 >= F.col("a") * contained_percent, F.lit(False))
    own = scored.join(around, ["lang", "phrase"], "left").where(~contained).select("lang", "phrase", "a", "cut.*")

    # the best of each part first, so that no task sorts all phrases of a language
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    parts = own.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= listed)
    totals = frequent.where(F.col("phrase") == "").select("lang", "n")
    return parts.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return collocations(load_table(spark, base_dir, "documents"))
