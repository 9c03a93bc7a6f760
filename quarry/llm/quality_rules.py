"""Quality rules: plain counts, and how far a text's make-up diverges from its language's.

Two histograms describe a text, one of character classes and one of common words. Their
Jensen-Shannon distances from the same histograms over all documents of the language tell
tables, code, symbol noise and word lists from prose.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import materialize
from quarry.session import load_table

MIN_WORDS = 50
#: A word is common in a language if it makes up this share of its words.
COMMON_SHARE = 0.005
#: Words whose counts a task keeps at most while it looks for common ones.
TRACKED_WORDS = 100_000
#: Distances (0 to 1) beyond which a text is rejected; words are compared from MIN_COMPARED_WORDS on.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE, MIN_COMPARED_WORDS = 0.25, 0.37, 100
SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?\"'()-"


def _class_table() -> np.ndarray:
    """Bytes to classes: 0 lower case, 1 capitals, 2 digits, 3 white space, 4 marks, 5 other ASCII, 6 non-ASCII, 7 continuation."""
    table = np.full(256, 5)
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1], table[ord("0") : ord("9") + 1] = 0, 1, 2
    table[list(b" \t\n\r\x0b\f")], table[list(MARKS)] = 3, 4
    table[0xC0:], table[0x80:0xC0] = 6, 7
    return table


BYTE_CLASSES = _class_table()
CLASSES = 7  # continuation bytes belong to the character before them


def character_classes(raw: bytes) -> np.ndarray:
    """How many characters of UTF-8 text are in each class."""
    return np.bincount(BYTE_CLASSES, np.bincount(np.frombuffer(raw, np.uint8), minlength=256), 8)[:CLASSES].astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.fromiter((counts[w] > 1 for w in windows), np.bool_, len(windows))
    covered = np.zeros(len(words), np.bool_)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def duplicate_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def base_counts(raw: bytes, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    joined = b"".join(words)
    chars = len(joined) if joined.isascii() else len(joined.decode())
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(words), chars, symbols, duplicate_lines(raw), repeated_words(words)


def plain_words(words: list[bytes]) -> list[bytes]:
    """Words for comparison: A-Z as a-z, without marks around them."""
    return [w.strip(MARKS) for w in b" ".join(words).lower().split()]


def common_words(docs: DataFrame, share: float = COMMON_SHARE) -> list[bytes]:
    """Candidates for the common words of the languages of ``docs`` (text, lang), sorted.

    Every word with at least ``share`` of all words of a language is among them, however the rows
    are split into tasks, and few others are. Tasks count a bounded number of words: when there
    are too many, all counts fall by that of the first one beyond the bound, which costs a word
    at most one part in ``TRACKED_WORDS`` of the task's words. They report the words with a tenth
    of ``share`` or more of their own, so a word's sum over all tasks lacks little more than that tenth.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        totals: Counter = Counter()
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                words = plain_words(text.as_py().encode().split())
                own = counts.setdefault(lang, Counter())
                own.update(words)
                totals[lang] += len(words)
                if len(own) > 4 * TRACKED_WORDS:
                    cut = sorted(own.values(), reverse=True)[TRACKED_WORDS]
                    counts[lang] = Counter({w: n - cut for w, n in own.items() if n > cut})
        found = [(lang, None, n) for lang, n in totals.items()]
        found += [(lang, w, n) for lang, own in counts.items() for w, n in own.items() if w and n >= totals[lang] * share / 10]
        if found:
            langs, words, n = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["lang", "word", "n"])

    known = docs.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = materialize(known.mapInArrow(counted, "lang string, word binary, n long"), "word-counts")
    totals = counts.where("word is null").groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    frequent = words.join(F.broadcast(totals), "lang").where(F.col("n") >= F.col("total") * (0.9 * share - 2 / TRACKED_WORDS))
    return sorted(bytes(r.word) for r in frequent.select("word").distinct().collect())  # little more than 1 / share per language


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``counts`` from the ``reference`` counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2

    def relative_entropy(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)

    return np.sqrt(np.clip((relative_entropy(p) + relative_entropy(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def apply_quality_rules(
    docs: DataFrame, max_class_distance: float = MAX_CLASS_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE,
    min_compared_words: int = MIN_COMPARED_WORDS,
) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows.
    ``kept``: not so, and both distances from the language's histograms are within their limits.
    A row without a known language is held against the nearest one; with no language in the
    whole table there is nothing to compare with, and only the base rules count. Null texts have no words.
    """
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    place = {w: i for i, w in enumerate(common_words(plain))}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = pa.schema(
        [("doc_id", pa.int64()), ("lang", pa.string())] + [(n, pa.int64()) for n in names]
        + [("classes", pa.list_(pa.int64())), ("common", pa.list_(pa.int64()))]
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                raw = (text.as_py() or "").encode()
                words = raw.split()
                at = [place[w] for w in plain_words(words) if w in place]
                shares = np.bincount(at, minlength=len(place) + 1) if at else np.zeros(len(place) + 1, np.int64)
                shares[-1] = len(words) - len(at)
                rows.append((doc_id, lang, *base_counts(raw, words), character_classes(raw), shares))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    columns = "doc_id long, lang string, " + ", ".join(f"{n} long" for n in names) + ", classes array<long>, common array<long>"
    measured = materialize(plain.mapInArrow(measure, columns), "text-measures")

    def summed(name: str, size: int) -> list:
        return [F.sum(F.get(name, F.lit(i))).alias(f"{name}_{i}") for i in range(size)]

    references: dict[str, dict[str, np.ndarray]] = {}
    totals = measured.where("lang is not null").groupBy("lang").agg(*summed("classes", CLASSES), *summed("common", len(place) + 1))
    for row in totals.collect():  # one row per language
        values = np.array(row[1:], np.float64)
        references[row.lang] = {"classes": values[:CLASSES], "common": values[CLASSES:]}
    # these sums cover all documents, so they settle which candidates are common
    is_common = np.zeros(len(place), np.bool_)
    for reference in references.values():
        is_common |= reference["common"][:-1] >= max(1, COMMON_SHARE * reference["common"].sum())

    def common_only(counts: np.ndarray) -> np.ndarray:
        """Word counts with those of the other candidates added to the last one, that of all other words."""
        rest = counts.sum(axis=-1, keepdims=True) - counts[..., :-1][..., is_common].sum(axis=-1, keepdims=True)
        return np.concatenate([counts[..., :-1][..., is_common], rest], axis=-1)

    for reference in references.values():
        reference["common"] = common_only(reference["common"])

    verdicts = pa.schema(
        [("doc_id", pa.int64())] + [(n, pa.int64()) for n in names]
        + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("class_distance", pa.float64()), ("word_distance", pa.float64())]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            langs = np.array([x or "" for x in batch.column("lang").to_pylist()], object)
            n_words, n_repeat = batch.column("n_words").to_numpy(), batch.column("n_repeat_words").to_numpy()
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > 50 * n_words)
            best = {"classes": np.full(len(langs), np.inf), "common": np.full(len(langs), np.inf)}
            for name in best:
                counts = np.stack(batch.column(name).to_numpy(zero_copy_only=False)).astype(np.float64)
                counts = common_only(counts) if name == "common" else counts
                for lang, reference in references.items():
                    near = divergence(counts, reference[name])
                    best[name] = np.where(langs == lang, near, np.where(np.isin(langs, list(references)), best[name], np.minimum(best[name], near)))
                best[name][np.isinf(best[name])] = 0
            kept = ~failed & (best["classes"] <= max_class_distance)
            kept &= (n_words < min_compared_words) | (best["common"] <= max_word_distance)
            columns = [batch.column(n) for n in ["doc_id", *names]]
            columns += [pa.array(failed), pa.array(kept), pa.array(best["classes"]), pa.array(best["common"])]
            yield pa.RecordBatch.from_arrays(columns, schema=verdicts)

    result = "doc_id long, " + ", ".join(f"{n} long" for n in names)
    return measured.mapInArrow(judge, result + ", base_failed boolean, kept boolean, class_distance double, word_distance double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return apply_quality_rules(load_table(spark, base_dir, "documents"))
