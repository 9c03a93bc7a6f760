"""A text quality classifier learned without labels.

Simple heuristics vote on each document: good, bad or no opinion. Expectation-maximisation
estimates from how they agree how reliable each one is, and so how likely each pattern of votes
means a good text. A linear scorer over hashed features is trained on these likelihoods and
judges every document, also where the heuristics have no opinion.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality_rules import base_counts, character_classes, plain_words
from quarry.session import load_table

BAD, GOOD, SILENT = 0, 1, 2
#: Documents that the linear scorer is trained on at most, and how many hashed features it has.
TRAINING_DOCUMENTS = 4_000
FEATURES = 1 << 16
#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    word.encode() for word in (
        "the of and to in is that for it with as on by "
        "le la les de des et un une en que qui dans pour "
        "der die das und den von mit ist ein eine zu auf für "
        "el los las y una del por con para se es lo"
    ).split()
)


class TextSigns:
    """What heuristics and features see of a text."""

    def __init__(self, text: str | None):
        raw = (text or "").encode()
        self.words = raw.split()
        self.n_words, chars, symbols, _, repeated = base_counts(raw, self.words)
        n = max(1, self.n_words)
        lower, capitals, digits, _, marks, other, beyond = character_classes(raw).tolist()
        letters = max(1, lower + capitals + beyond)
        self.symbols, self.repeated, self.word_length = symbols / n, repeated / n, chars / n
        self.capitals, self.digits, self.marks = capitals / letters, digits / max(1, chars), marks / n
        counts = Counter(plain_words(self.words))
        self.function_words = sum(counts[w] for w in FUNCTION_WORDS if w in counts) / n
        self.variety, self.top_word = len(counts) / n, max(counts.values(), default=0) / n


def _vote(bad: bool, good: bool) -> int:
    return BAD if bad else GOOD if good else SILENT


def votes(signs: TextSigns) -> list[int]:
    """One vote per heuristic. Texts too short to judge by a sign get no opinion on it."""
    long = signs.n_words >= 30
    return [
        _vote(signs.symbols > 0.3, signs.symbols < 0.1 and signs.n_words > 0),
        _vote(long and signs.repeated > 0.5, long and signs.repeated < 0.2),
        _vote(long and signs.capitals > 0.5, signs.n_words > 0 and signs.capitals < 0.3),
        _vote(long and not 3 < signs.word_length < 7.5, long and 3.5 < signs.word_length < 6.5),
        _vote(long and signs.function_words < 0.02, signs.function_words > 0.06),
        _vote(long and signs.variety < 0.2, long and signs.variety > 0.4),
        _vote(long and signs.top_word > 0.2, long and signs.top_word < 0.12),
        _vote(long and (signs.marks > 1 or signs.marks < 0.01), long and 0.02 < signs.marks < 0.5),
    ]


def hashed_features(signs: TextSigns) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: shares of word endings, and steps of the text's overall signs."""
    endings = Counter([w[-3:] for w in signs.words])
    n = max(1, signs.n_words)
    found = [(zlib.crc32(ending) % FEATURES, (count / n) ** 0.5) for ending, count in endings.items()]
    for name in ("symbols", "repeated", "capitals", "digits", "marks", "word_length", "function_words", "variety", "top_word"):
        step = min(20, int(getattr(signs, name) * (2 if name == "word_length" else 10)))
        found.append((zlib.crc32(f"{name} {step}".encode()) % FEATURES, 1.0))
    numbers, values = zip(*found)
    return np.array(numbers, np.int64), np.array(values)


def vote_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that each pattern of votes belongs to a good text, by expectation-maximisation.

    Heuristics count as independent given the text's quality. Each has a rate of good votes among
    its opinions on good and on bad texts; no opinion says nothing. The start is the share of good votes.
    """
    opinions = np.maximum((patterns != SILENT).sum(axis=1), 1)
    good = ((patterns == GOOD).sum(axis=1) + 0.5) / (opinions + 1)
    opinion = np.stack([patterns == v for v in (BAD, GOOD)], axis=2).astype(np.float64)
    for _ in range(rounds):
        scores = []
        for share in (good, 1 - good):
            weight = share * counts
            rates = np.einsum("p,pjv->jv", weight, opinion) + 0.5
            rates /= rates.sum(axis=1, keepdims=True)
            scores.append(np.log(weight.sum() + 1) + np.einsum("pjv,jv->p", opinion, np.log(rates)))
        good = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -500, 500)))
    return good


def train_scorer(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic model (the last one is the offset) for soft targets, by scaled gradient steps."""
    at = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    numbers, values = (np.concatenate(x) for x in zip(*rows))
    weights, squares = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    for _ in range(rounds):
        margin = np.bincount(at, values * weights[numbers], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - target) / len(rows)
        slope = np.append(np.bincount(numbers, values * error[at], FEATURES), error.sum()) + 1e-5 * weights
        squares += slope**2
        weights -= 0.1 * slope / np.sqrt(squares)
    return weights


class QualityClassifier:
    """Scores texts from 0 (bad) to 1 (good)."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def score(self, text: str | None) -> float:
        numbers, values = hashed_features(TextSigns(text))
        return float(1 / (1 + np.exp(-(values @ self.weights[numbers] + self.weights[-1]))))


def training_sample(texts: DataFrame, size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``size`` different texts of ``texts`` (text) by their hash, each once however many copies it has."""
    different = texts.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    share = min(1_000_000, int(1_000_000 * size / max(1, different)) + 1)
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).distinct()


def fit_quality_classifier(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityClassifier:
    """Learn from all texts of ``docs`` how far to trust each heuristic, and a scorer from a sample of them.

    The sample has about ``training_documents`` different texts. Without any text the classifier
    calls everything good.
    """
    texts = docs.where("text is not null").select(F.col("text").cast("string"))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update("".join(map(str, votes(TextSigns(x.as_py())))) for x in batch.column(0))
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array(list(counts.values()), pa.int64())], ["votes", "n"])

    found = texts.mapInArrow(voted, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()  # 3 ** 8 rows at most
    if not len(found):
        return QualityClassifier(np.append(np.zeros(FEATURES), 10.0))
    patterns = np.array([list(map(int, v)) for v in found["votes"]])
    good = dict(zip(found["votes"], vote_reliability(patterns, found["n"].to_numpy(np.float64))))
    sample = training_sample(texts, training_documents)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = [TextSigns(x.as_py()) for x in batch.column(0)]
            numbers, values = zip(*map(hashed_features, signs)) if signs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([good["".join(map(str, votes(s)))] for s in signs], pa.float64()),
                    pa.array([x.astype("<i4").tobytes() for x in numbers], pa.binary()),
                    pa.array([x.astype("<f4").tobytes() for x in values], pa.binary()),
                ],
                ["good", "numbers", "feature_values"],
            )

    rows = sample.mapInArrow(examples, "good double, numbers binary, feature_values binary").collect()
    if not rows:
        return QualityClassifier(np.append(np.zeros(FEATURES), 10.0))
    features = [(np.frombuffer(r.numbers, "<i4").astype(np.int64), np.frombuffer(r.feature_values, "<f4").astype(np.float64)) for r in rows]
    return QualityClassifier(train_scorer(features, np.array([r.good for r in rows])))


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, quality_score and ``kept`` (a score of ``threshold`` or more) for each row of ``docs`` (doc_id, text).

    A null text counts as an empty one.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_classifier(docs))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.value.score(x.as_py()) for x in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array(scores >= threshold)], ["doc_id", "quality_score", "kept"]
            )

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(scored, "doc_id long, quality_score double, kept boolean")


def keep_good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with all columns, without the rows whose text scores below ``threshold``."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_classifier(docs))
    at = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.value.score(x.as_py()) >= threshold for x in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned quality of every document."""
    return score_quality(load_table(spark, base_dir, "documents"))
