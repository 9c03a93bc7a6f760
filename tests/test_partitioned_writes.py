"""Partitioned writes pass rows on to one open file per folder."""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameWriter

from quarry.session import scratch_dir
from quarry.sources import files

LIMIT = "spark.sql.maxConcurrentOutputFileWriters"


def test_rows_are_not_sorted_by_folder(spark, monkeypatch):
    seen, write = [], DataFrameWriter.parquet

    def parquet(self, *args, **options):
        seen.append(int(spark.conf.get(LIMIT)))
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before, path = spark.conf.get(LIMIT), f"{scratch_dir(spark, 'folders')}/rows"
    folders = files.OPEN_FOLDERS + 20  # more than are open at a time
    files.partitioned_sink(spark.range(3 * folders).selectExpr("id", f"id % {folders} AS folder"), path, ["folder"])
    assert seen == [files.OPEN_FOLDERS] and spark.conf.get(LIMIT) == before
    rows = spark.read.parquet(path).collect()
    assert sorted((r["id"], r["folder"]) for r in rows) == [(i, i % folders) for i in range(3 * folders)]
