"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import scratch_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps then see one fixed copy of the rows, however often they read it and whichever
    executors are lost meanwhile.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
