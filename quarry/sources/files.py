"""File readers and writers: CSV, TSV, JSON, Parquet, ORC and plain text.

Declared schemas are preferred: a declared read starts no job before the
query runs, while an inferred one makes a pass over the data first. Writers
overwrite only when asked and say which codec and layout they use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parquet codecs this library writes; others are refused before writing
PARQUET_CODECS = ("snappy", "gzip", "zstd", "lz4", "none", "uncompressed")


def csv_scan_raw(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Delimited text with no header handling: string columns ``_c0``.., a header line is data."""
    return spark.read.option("sep", sep).option("escape", '"').csv(path)


def csv_scan_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Names from the first line, every column a string."""
    return spark.read.option("sep", sep).option("header", True).option("escape", '"').csv(path)


def csv_scan_infer(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """Header names and types inferred by a pass over the data.

    ``multi_line`` allows line breaks inside quoted fields; each file is then
    read whole by one task, so parallelism comes from the number of files. Pass
    ``False`` for one very large file whose fields hold no line breaks.
    """
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("inferSchema", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .csv(path)
    )


def csv_scan_schema(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Declared types bound by position; the header line, if any, is skipped. Starts no job.

    Blanks around values are kept as they are. ``multi_line`` is as in
    :func:`csv_scan_infer`.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def assert_schema(df: DataFrame, expected: T.StructType | str) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names and types, in order."""
    want = T.StructType.fromDDL(expected) if isinstance(expected, str) else expected
    got = [(f.name, f.dataType) for f in df.schema.fields]
    exp = [(f.name, f.dataType) for f in want.fields]
    if got != exp:
        raise ValueError(f"schema mismatch: expected {exp}, found {got}")
    return df


def read_validated(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t", multi_line: bool = True
) -> DataFrame:
    """Read headed delimited text with a declared schema, then assert names and types in order.

    ``multi_line`` is as in :func:`csv_scan_infer`.
    """
    return assert_schema(csv_scan_schema(spark, path, schema, sep=sep, header=True, multi_line=multi_line), schema)


def json_scan_infer(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines with a nested schema inferred from the data; bad lines land in ``_corrupt_record``."""
    return spark.read.json(path)


def json_scan_schema(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON Lines with a declared schema bound by field name; absent fields are NULL. Starts no job."""
    return spark.read.schema(schema).json(path)


def json_scan_multiline(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, recursive: bool = False
) -> DataFrame:
    """One pretty-printed JSON document per file; files are read in parallel, each whole.

    ``recursive`` reads every file below ``path`` without treating folders as partitions.
    """
    reader = spark.read.option("multiLine", True).option("recursiveFileLookup", recursive)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_json_array_rows(
    df: DataFrame, col: str, element: T.StructType | str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """JSON text holding one array of objects per row to one row per element.

    Absent fields are NULL and an empty array gives no rows. Without a declared
    ``element`` type, the type is merged from all values of ``col``, which
    costs a pass over them.
    """
    if element is None:
        inferred = df.where(F.col(col).isNotNull()).agg(F.schema_of_variant_agg(F.parse_json(col))).first()[0]
        if inferred in (None, "VOID"):
            raise ValueError(f"column {col!r} has no value to infer the JSON type from")
        array_type = T.DataType.fromDDL(inferred.replace("OBJECT<", "STRUCT<"))
        if not isinstance(array_type, T.ArrayType) or not isinstance(array_type.elementType, T.StructType):
            raise ValueError(f"column {col!r} does not hold arrays of objects: {inferred}")
        elem = array_type.elementType
    else:
        elem = T.StructType.fromDDL(element) if isinstance(element, str) else element
    parsed = F.from_json(F.col(col), T.ArrayType(elem))
    return df.select(*keep, F.inline(parsed))


def parquet_scan_schema(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet read through a declared schema; only the declared columns are read.

    A declared type that does not match the files fails when rows are read.
    """
    return spark.read.schema(schema).parquet(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, ``value`` without its line ending."""
    return spark.read.text(path)


def json_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines; NULL fields are left out of each object."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)


def json_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines over ``path`` and read it back with the same declared schema."""
    json_sink(df, path)
    return json_scan_schema(df.sparkSession, path, df.schema)


def parquet_sink(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Overwrite ``path`` with Parquet compressed by ``codec``; an unknown codec fails before writing."""
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unsupported Parquet codec {codec!r}; use one of {PARQUET_CODECS}")
    df.write.mode("overwrite").option("compression", codec).parquet(path)


def parquet_roundtrip(df: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    parquet_sink(df, path, codec)
    return df.sparkSession.read.parquet(path)


def rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``df`` shuffled so that each task holds rows of few values of ``by``.

    With adaptive execution on, Spark also splits the task of a value that
    holds many rows and merges tasks of small ones, so a partitioned write gets
    a few files of sensible size per folder instead of one file per input task
    and folder, and a very large folder is still written by many tasks.
    """
    return df.hint("rebalance", *by) if by else df


#: Folders that one task writes to at a time. Only a task with rows for more sorts the rest by folder.
OPEN_FOLDERS = 100


def partitioned_sink(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """Parquet with a folder per value of ``by``; by default fails if ``path`` exists."""
    folder_sink(rebalanced(df, by), path, by, mode)


def folder_sink(df: DataFrame, path: str, by: Sequence[str], mode: str = "errorifexists") -> None:
    """As :func:`partitioned_sink`, for rows that are dealt to tasks already: each task writes those it has.

    A task keeps a file open per folder and passes its rows on, so that it need not hold and sort them
    however many a folder gets.
    """
    writer = df.write.mode(mode)
    if by:
        writer = writer.partitionBy(*by)
    conf, limit = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(limit)
    conf.set(limit, OPEN_FOLDERS)
    try:
        writer.parquet(path)
    finally:
        conf.set(limit, before)


def orc_sink_with_bloom(df: DataFrame, path: str, bloom_columns: Sequence[str], fpp: float = 0.05) -> None:
    """Overwrite ``path`` with ORC files carrying a bloom (membership) filter on ``bloom_columns``."""
    (
        df.write.mode("overwrite")
        .option("orc.bloom.filter.columns", ",".join(bloom_columns))
        .option("orc.bloom.filter.fpp", fpp)
        .orc(path)
    )


def orc_lookup(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Rows of an ORC folder whose ``column`` equals ``value``; the filter is pushed to the ORC reader."""
    return spark.read.orc(path).where(F.col(column) == F.lit(value))
