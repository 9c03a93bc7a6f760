"""Collocations against counting everything in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.collocations import Pass, WordRow, collocations, frequent_phrases, longer

SCHEMA = "doc_id long, text string, lang string, n long"


def corpus() -> list[tuple]:
    """Made-up texts: few words, fixed phrases, odd separators and letters, copies and empty rows."""
    pick = random.Random(3)
    words = ["Ab", "ba", "cé", "It's", "d-d", "\x1cx", "Éa", "eF", "12", "zz"]
    fixed = ["new york", "New York City hall", "à la carte", "one two\tthree four five"]
    rows = []
    for i in range(120):
        text = "".join(
            pick.choice([*words, *fixed, *words]) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"])
            for _ in range(pick.randint(0, 60))
        )
        rows.append((i, text, pick.choice(["en", "en", "fr", None, "und"]), 7))
    rows += [(None, None, None, None), (200, "", "xx", 1), (201, " . ,", "yy", 1), (202, "solo", "zz", 1), *rows[:20], *[rows[5]] * 40]
    return rows


def counted(rows: list[tuple], longest: int = 4) -> dict:
    found = defaultdict(Counter)
    for _, text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return found


def expected_rows(rows: list[tuple], min_count: int, listed: int) -> list[tuple]:
    result = []
    for lang, f in counted(rows).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = [p for p, c in f.items() if len(p) > 1 and c >= min_count]
        around = Counter()
        for p in phrases:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], f[p])
        own = []
        for p in phrases:
            a = f[p]
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * around[p] < 80 * a:
                own.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:listed], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.mark.parametrize("sample_step,sample_count", [(1, 1), (8, 2), (3, 40), (1000, 1)])
def test_collocations_whatever_the_sample(spark, sample_step, sample_count):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = collocations(docs, min_count=12, listed=25, sample_step=sample_step, sample_count=sample_count)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = expected_rows(rows, 12, 25)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 30


def test_every_frequent_phrase_is_found_once(spark):
    rows = corpus()
    found = frequent_phrases(spark.createDataFrame(rows, SCHEMA), min_count=20, sample_step=4, sample_count=6).collect()
    expected = {(lang, " ".join(p)): c for lang, f in counted(rows).items() for p, c in f.items() if c >= 20}
    assert sorted((r.lang, r.phrase, r.n) for r in found if r.phrase) == sorted((*k, c) for k, c in expected.items())


def test_phrases_taken_for_proposed_by_chance():
    row = WordRow([b"a b c"], ["en"])
    a, b, c = row.hashes
    ab, bc = longer(row.hashes[:2], row.hashes[1:])

    class Known:
        """A filter that has just these hashes."""

        def __init__(self, *hashes):
            self.hashes = hashes

        def has(self, hashes):
            return np.isin(hashes, self.hashes)

    def phrases(rule):
        return [p for words, start, _, _ in rule.count(row, 4) for p in row.phrases(start, words).to_pylist()]

    # the first pass leaves "a b" out with its part "a", whatever the filter has, and so it has not counted "a b c"
    proposed = Known(b, c, bc, ab)
    assert sorted(phrases(Pass(proposed))) == ["a", "b", "b c", "c"]
    assert sorted(phrases(Pass(Known(a, b, c, bc), proposed))) == ["a b", "a b c"]


def test_no_phrases(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    assert collocations(docs.limit(0)).count() == 0 and collocations(docs, min_count=10_000).count() == 0
