"""The pipeline's stages on small made-up tables with clashing columns, odd rows and no rows."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, one_of_each_group, run, without_benchmarks, without_line_runs

SCHEMA = "doc_id long, n_removed string, text string, n_lines string, row_key string, rank string, n_chars int, h long"


def text(seed: int, lines: int = 6) -> str:
    pick = random.Random(seed)
    return "\n".join(" ".join("".join(pick.choices("aeinorst", k=5)) for _ in range(9)) for _ in range(lines))


def row(doc_id: int | None, content: str | None) -> tuple:
    return (doc_id, "a", content, "b", "c", "d", len(content or ""), 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    benchmark = spark.createDataFrame([("q1", text(50, 2)), (None, None)], "item_id string, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_line_runs_go_and_other_columns_stay(spark, folder):
    rows = [row(1, text(1)), row(2, f"{text(2)}\n{text(1)}"), row(3, text(1)), row(4, None), row(None, "")]
    found = without_line_runs(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([rows[0], row(2, text(2)), rows[3], rows[4]], key=str)
    short = spark.createDataFrame([r[:3] for r in rows], "doc_id long, n_removed string, text string")
    assert without_line_runs(spark, short, folder).count() == 4


def test_one_copy_stays_with_its_columns(spark, folder):
    rows = [row(9, text(3)), row(4, text(3)), row(None, text(3)), row(5, text(4))]
    found = one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert sorted(map(tuple, found.collect())) == [rows[1], rows[3]]


def test_benchmark_passages_go(spark, folder):
    rows = [row(1, f"{text(5)}\n{text(50, 2)}"), row(2, text(6)), row(3, None)]
    assert sorted(map(tuple, without_benchmarks(spark, spark.createDataFrame(rows, SCHEMA), folder).collect())) == rows[1:]


def test_no_documents(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    for name, stage in STAGES:
        assert stage(spark, empty, folder).count() == 0, name
    empty.write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).count() == 0
