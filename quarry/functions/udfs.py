"""User functions callable from SQL and from the DataFrame API."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_udf(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType):
    """Register a vectorised (pandas Series in, Series out) function under ``name``.

    Arrow moves whole batches to the Python worker, so the cost per row stays
    small; prefer built-in expressions where one exists. Returns the function
    for use in the DataFrame API.
    """
    vectorised = F.pandas_udf(fn, return_type)
    return spark.udf.register(name, vectorised)
