"""Language identification by a bidirectional recurrent network over bytes.

The network labels every byte of a text, and the text's language is the one with the highest
mean probability. Texts are read in stretches of ``STRETCH`` bytes, none left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_gru import Adam, ByteGru
from quarry.session import load_table

UNDETERMINED = "und"
STRETCH = 64
#: Stretches that the network reads side by side.
SIDE_BY_SIDE = 1024
#: Training texts per language at most (about), and characters taken from each.
TRAINING_TEXTS, TRAINING_CHARS = 800, 400
BLANK = ord(" ")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, per_language: int = TRAINING_TEXTS) -> list[tuple[str, str]]:
    """(lang, part of a text) for about ``per_language`` different texts of each language, chosen by their hash."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    different = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    counts = {r.lang: max(1, r.n) for r in different.collect()}  # one row per language
    if not counts:
        return []
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(int(1e6 * per_language / n) + 1)) for lang, n in counts.items()))
    start = F.lit(1) + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - TRAINING_CHARS, F.lit(1)))
    part = F.substring("text", start.cast("int"), F.lit(TRAINING_CHARS)).alias("part")
    rows = labelled.where(chance < share).select("lang", part).distinct().collect()  # copies of a text count once
    return sorted((r.lang, r.part) for r in rows)


class LanguageModel:
    """Tells the languages of its training texts apart."""

    def __init__(self, texts: list[tuple[str, str]], rounds: int = 300, batch: int = 256, seed: int = 5):
        self.languages = sorted({lang for lang, _ in texts})
        self.network = ByteGru(len(self.languages))
        if len(self.languages) < 2:
            return
        random = np.random.default_rng(seed)
        by_language = [[part.encode() for lang, part in texts if lang == own] for own in self.languages]
        adam = Adam(self.network.weights)
        for done in range(rounds):
            adam.rate = 0.02 * (1 - done / rounds) + 0.001
            labels = random.integers(len(self.languages), size=batch)
            data = np.full((STRETCH // 2, batch), BLANK, np.uint8)
            for column, label in enumerate(labels):
                part = by_language[label][random.integers(len(by_language[label]))]
                length = random.integers(6, STRETCH // 2 + 1)
                at = random.integers(max(1, len(part) - length))
                own = np.frombuffer(part[at : at + length], np.uint8)
                data[: len(own), column] = own
            adam.step(self.network.gradients(data, labels)[1])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its mean probability for each text; ``und`` and 0 for texts without a letter."""
        if not self.languages or not texts:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total = np.zeros((len(texts), len(self.languages)))
        raws = [t.encode() if t and any(map(str.isalpha, t)) else b"" for t in texts]
        waiting: list[np.ndarray] = []
        owners: list[np.ndarray] = []
        stretches = 0
        for i, raw in enumerate(raws):
            if not raw:
                continue
            rows = -(-len(raw) // STRETCH)
            padded = np.zeros(rows * STRETCH, np.uint8)
            padded[: len(raw)] = np.frombuffer(raw, np.uint8)
            waiting.append(padded.reshape(rows, STRETCH))
            owners.append(np.full(rows, i))
            stretches += rows
            if stretches >= SIDE_BY_SIDE:
                self._label(np.concatenate(waiting), np.concatenate(owners), total)
                waiting, owners, stretches = [], [], 0
        if waiting:
            self._label(np.concatenate(waiting), np.concatenate(owners), total)
        best = total.argmax(axis=1)
        names = [self.languages[b] if raw else UNDETERMINED for b, raw in zip(best, raws)]
        lengths = np.array([max(1, len(raw)) for raw in raws])
        return names, np.clip(total[np.arange(len(texts)), best] / lengths, 0, 1)

    def _label(self, stretches: np.ndarray, owner: np.ndarray, total: np.ndarray) -> None:
        """Add each byte's probabilities to its text's."""
        for at in range(0, len(stretches), SIDE_BY_SIDE):
            data = np.ascontiguousarray(stretches[at : at + SIDE_BY_SIDE].T)
            padding = data == 0
            p = self.network.probabilities(np.where(padding, np.uint8(BLANK), data))
            summed = np.einsum("tlb,tb->bl", p, (~padding).astype(np.float32))
            np.add.at(total, owner[at : at + SIDE_BY_SIDE], summed)


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of ``docs`` (doc_id, text), learned from ``training`` (text, lang).

    Texts that are null or have no letter get ``und`` with score 0, as do all if ``training`` is empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(training_texts(training)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = load_table(spark, base_dir, "documents")
    found = identify_languages(docs, docs.where(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
