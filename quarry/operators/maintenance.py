"""Table maintenance on partitioned Parquet: merges, appends, compaction, clustering, listings, history.

These are plain Spark jobs, not a table format. Every rewrite goes to a new
folder that is then registered as the table, because overwriting a path the
plan is still reading destroys the input. There is one writer per table and
no atomic switch or time travel: the catalog entry moves to the new folder
only after the write has finished. The partition-aware merge writes only the
partitions it changes to the new folder and registers the others where they are.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.columns import quoted
from quarry.operators.sequence import sequence_rows
from quarry.sources.catalog import qualified, quote_ident
from quarry.sources.files import folder_sink, partitioned_sink

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


# --- registration and schema checks ----------------------------------------


def register_partitioned_table(
    spark: SparkSession, name: str, path: str, schema: T.StructType, partition_cols: Sequence[str]
) -> DataFrame:
    """Register Parquet files under ``path`` as table ``name`` with exact column types.

    Replaces any table of that name and makes the existing partitions visible.
    """
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(quote_ident(c) for c in partition_cols)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(None, name)}")
    location = path.replace("'", "\\'")
    partitioned = f" PARTITIONED BY ({parts})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {qualified(None, name)} ({cols}) USING parquet{partitioned} LOCATION '{location}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)
    return spark.table(name).select(*[f.name for f in schema.fields])


def check_same_schema(expected: T.StructType, batch: DataFrame) -> None:
    """Refuse a batch whose column names or types differ from ``expected``."""
    want = [(f.name, f.dataType) for f in expected.fields]
    got = [(f.name, f.dataType) for f in batch.schema.fields]
    if got != want:
        raise ValueError(f"batch schema {got} does not match the table schema {want}")


def _comparable_path(path: str) -> str:
    """A folder path without a local-file scheme and with one trailing slash, for prefix tests."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
            break
    return "/" + path.strip("/") + "/" if not re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", path) else path.rstrip("/") + "/"


def refuse_nested_destination(src: str, dest: str) -> None:
    """A rewrite may not write into (or over) its own source folder."""
    s, d = _comparable_path(src), _comparable_path(dest)
    if d.startswith(s) or s.startswith(d):
        raise ValueError(f"destination {dest!r} overlaps the source {src!r}")


# --- merges ----------------------------------------------------------------


def _merge_key(keys: Sequence[str]) -> Column:
    """The merge keys as one struct. Struct equality counts NULL fields as equal, so joins on
    it are NULL-safe; rows with a NULL key are filtered out first where NULLs must not match."""
    return F.struct(*[F.col(f"`{k}`") for k in keys])


def check_unique_source_matches(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> None:
    """Fail when one target key matches two or more source rows.

    NULL keys never match unless ``null_safe``. The repeated source keys are
    found first; when there are none, adaptive execution skips reading the target.
    """
    src = source if null_safe else source.where(_keys_set(keys))
    repeated = src.groupBy(_merge_key(keys).alias("__mk")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = target if null_safe else target.where(_keys_set(keys))
    clash = repeated.join(candidates.select(_merge_key(keys).alias("__mk")), on="__mk", how="left_semi")
    found = clash.limit(1).collect()
    if found:
        raise ValueError(f"a target key matches {found[0]['n']} source rows: {list(found[0]['__mk'])}")


def _keys_set(keys: Sequence[str]) -> Column:
    """True when every key column is set; a row with a NULL key never matches in a merge."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


# a replacement row is emitted in chunks of at most this many copies per task
MERGE_COPY_CHUNK = 100_000


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    copy_chunk: int = MERGE_COPY_CHUNK,
    null_safe: bool = False,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` with SQL MERGE semantics.

    A target row whose key equals a source row's key is replaced by that whole
    source row (so repeated target keys each get a copy); a source row that
    matches nothing is inserted; other target rows stay. NULL keys never match,
    unless ``null_safe``, where NULL equals NULL. Adds a boolean
    ``__from_source`` column that marks replaced and inserted rows. ``matched``
    are the target rows that the source replaces, for callers that have found
    them already; only their keys are read.

    Built so that no key gathers its rows in one task:

    * rows with a NULL key bypass the joins (kept, or inserted);
    * target rows are marked by one left join to the distinct source keys,
      which adaptive execution splits when one target key is very common; the
      unmarked rows are kept and the marked ones only counted per key, by a
      partial aggregate;
    * each source row is then emitted once per target row it replaces, in
      chunks of ``copy_chunk`` copies spread over tasks.
    """
    if copy_chunk < 1:
        raise ValueError("copy_chunk must be at least 1")
    cols = target.columns
    key = _merge_key(keys)
    if null_safe:
        t_keyed, s_keyed, bypass = target, source, []
    else:
        t_keyed, s_keyed = target.where(_keys_set(keys)), source.where(_keys_set(keys))
        bypass = [
            target.where(~_keys_set(keys)).select(*cols, F.lit(False).alias("__from_source")),
            source.where(~_keys_set(keys)).select(*cols, F.lit(True).alias("__from_source")),
        ]

    source_keys = s_keyed.select(key.alias("__mk")).distinct().withColumn("__hit", F.lit(True))
    marked = t_keyed.withColumn("__mk", key).join(source_keys, on="__mk", how="left")
    kept = marked.where(F.col("__hit").isNull()).select(*cols, F.lit(False).alias("__from_source"))
    hits = marked.where(F.col("__hit")) if matched is None else matched.select(key.alias("__mk"))
    per_key = hits.groupBy("__mk").agg(F.count(F.lit(1)).alias("__matches"))

    copies = F.greatest(F.coalesce(F.col("__matches"), F.lit(0)), F.lit(1))
    counted = s_keyed.withColumn("__mk", key).join(per_key, on="__mk", how="left").withColumn("__copies", copies)
    chunk = F.lit(copy_chunk)
    chunked = counted.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__copies") - 1) / chunk)))
    )
    spread = chunked.repartition(F.col("__mk"), F.col("__chunk"))
    in_chunk = F.least(chunk, F.col("__copies") - F.col("__chunk") * chunk)
    replaced = spread.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), in_chunk))).select(
        *cols, F.lit(True).alias("__from_source")
    )
    out = kept.unionByName(replaced)
    for part in bypass:
        out = out.unionByName(part)
    return out


def touched_partition_values(
    target: DataFrame, source: DataFrame, keys: Sequence[str], partition_cols: Sequence[str]
) -> list[tuple]:
    """Partition values a merge of ``source`` into ``target`` changes.

    Those of the source rows, and those of target rows whose key a source row
    matches (a replaced row may move to another partition). Found with a
    narrow join on the keys; one row per partition reaches the driver.
    """
    key = _merge_key(keys)
    source_keys = source.where(_keys_set(keys)).select(key.alias("__mk")).distinct()
    matched = (
        target.where(_keys_set(keys))
        .select(key.alias("__mk"), *[quoted(c) for c in partition_cols])
        .join(source_keys, on="__mk", how="left_semi")
        .select(*[quoted(c) for c in partition_cols])
    )
    values = source.select(*[quoted(c) for c in partition_cols]).unionByName(matched).distinct()
    return [tuple(r) for r in values.collect()]


def in_partitions(partition_cols: Sequence[str], values: Sequence[tuple]) -> Column:
    """True for rows whose partition values are one of ``values``, NULL matching NULL; never NULL.

    It refers only to partition columns, so a scan reads just those folders.
    """
    if len(partition_cols) == 1:
        col = quoted(partition_cols[0])
        present = [v[0] for v in values if v[0] is not None]
        cond = F.coalesce(col.isin(present), F.lit(False)) if present else F.lit(False)
        return cond | col.isNull() if any(v[0] is None for v in values) else cond
    cond = F.lit(False)
    for vals in values:
        row = F.lit(True)
        for c, v in zip(partition_cols, vals):
            row = row & quoted(c).eqNullSafe(F.lit(v))
        cond = cond | row
    return cond


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise ValueError(f"no SQL literal for partition value {value!r}")


def partition_folders(table: DataFrame, partition_cols: Sequence[str]) -> list[tuple]:
    """``(partition values..., folder)`` for every partition a table reads; one row per partition.

    Only partition values and file metadata are selected, so no data page is
    decoded. The first row of each file stands for it, so that paths are not
    taken apart and compared for every row.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    files = table.where(F.col("_metadata.row_index") == 0)
    return [tuple(r) for r in files.select(*[quoted(c) for c in partition_cols], folder).distinct().collect()]


def attach_partitions(spark: SparkSession, name: str, partition_cols: Sequence[str], folders: Sequence[tuple]) -> None:
    """Point partitions of the registered table ``name`` at existing folders, given as ``(values..., folder)``."""
    specs = []
    for entry in folders:
        *vals, folder = entry
        spec = ", ".join(f"{quote_ident(c)}={_sql_literal(v)}" for c, v in zip(partition_cols, vals))
        specs.append(f"PARTITION ({spec}) LOCATION {_sql_literal(folder)}")
    if specs:
        spark.sql(f"ALTER TABLE {qualified(None, name)} ADD IF NOT EXISTS " + " ".join(specs))
    spark.catalog.refreshTable(name)


def merge_touched_partitions(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    dest: str,
    new_table: str,
    schema: T.StructType,
    matched: DataFrame | None = None,
) -> DataFrame:
    """MERGE ``source`` into the partitioned table ``table``, rewriting only the partitions it touches.

    The result equals :func:`merge_upsert` over the whole table. Rows of the
    touched partitions are read (the other folders are pruned from the scan),
    merged and written to the new folder ``dest``. ``new_table`` is registered
    there, and its other partitions point at their existing folders, so a small
    change batch rewrites a small part of a large table. Fails before writing
    when a target key matches several source rows, or when ``dest`` lies in
    one of the table's folders. ``matched`` is as in :func:`merge_upsert`, with
    the partition columns; without it, the table is searched for these rows.
    """
    target = read_rewrite_source(spark, table, dest, partition_cols).select(*schema.names)
    hits = target if matched is None else matched
    check_unique_source_matches(hits, source, keys)
    touched = touched_partition_values(hits, source, keys, partition_cols)
    inside = in_partitions(partition_cols, touched)
    merged = merge_upsert(target.where(inside), source.select(*schema.names), keys, matched=matched).select(*schema.names)
    partitioned_sink(merged, dest, partition_cols)
    kept = partition_folders(target.where(~inside), partition_cols)
    register_partitioned_table(spark, new_table, dest, schema, partition_cols)
    attach_partitions(spark, new_table, partition_cols, kept)
    return spark.table(new_table).select(*schema.names)


def merge_accumulate(
    target: DataFrame, source: DataFrame, keys: Sequence[str], measures: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Fold ``source`` into ``target``: a matched key adds the measures, a new key is inserted.

    NULL keys never match unless ``null_safe``, so a key with a NULL can appear
    from both sides. Both inputs are meant to be aggregates with one row per
    key, so the full outer join meets no repeated key. Not idempotent: folding
    the same batch twice counts it twice.
    """
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in target.columns], F.lit(True).alias("__t"))
    s = source.select(*[F.col(c).alias(f"__s_{c}") for c in source.columns], F.lit(True).alias("__s"))
    cond = None
    for k in keys:
        c = t[f"__t_{k}"].eqNullSafe(s[f"__s_{k}"]) if null_safe else t[f"__t_{k}"] == s[f"__s_{k}"]
        cond = c if cond is None else cond & c
    joined = t.join(s, on=cond, how="full_outer")
    has_target = F.col("__t").isNotNull()
    # a matched pair has equal keys; an unmatched row keeps its own, possibly NULL, key
    out = [F.when(has_target, F.col(f"__t_{k}")).otherwise(F.col(f"__s_{k}")).alias(k) for k in keys]
    for m in measures:
        out.append(
            (F.coalesce(F.col(f"__t_{m}"), F.lit(0)) + F.coalesce(F.col(f"__s_{m}"), F.lit(0)))
            .cast(target.schema[m].dataType)
            .alias(m)
        )
    others = [c for c in target.columns if c not in keys and c not in measures]
    out += [F.when(has_target, F.col(f"__t_{c}")).otherwise(F.col(f"__s_{c}")).alias(c) for c in others]
    return joined.select(*out).select(*target.columns)


# --- file listings ----------------------------------------------------------


def file_listing(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Every data file below ``root`` (path, bytes, modification time), listed by the cluster.

    The file contents are never read. Marker and checksum files do not match the glob.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path", F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"))
    )


def partition_files(spark: SparkSession, root: str, partition_cols: Sequence[str]) -> DataFrame:
    """Files and bytes of each partition of the Parquet folder ``root``, from its file listing alone.

    Partition values are text, taken from the folder names; ``folder`` is where a partition lies.
    """
    files = file_listing(spark, root).withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    per_folder = files.groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    values = []
    for name in partition_cols:
        text = F.regexp_extract("folder", f"/{re.escape(name)}=([^/]*)", 1)
        known = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        values.append(F.when(text != "__HIVE_DEFAULT_PARTITION__", known).alias(name))
    return per_folder.select(*values, "folder", "files", "bytes")


def file_stats(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Files and bytes per folder below ``root``, counted recursively."""
    files = file_listing(spark, root, glob)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    return files.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def live_files(table: DataFrame) -> DataFrame:
    """The data files a table reads now, as a distributed list of paths.

    File metadata carries URI-encoded paths while listings carry plain ones, so
    the paths are decoded (a literal ``+`` stays a plus sign).
    """
    encoded = F.col("_metadata.file_path")
    files = table.where(F.col("_metadata.row_index") == 0)  # the first row of each file stands for it
    return files.select(F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("path")).distinct()


def vacuum_candidates(
    spark: SparkSession, root: str, live: DataFrame, retain: dt.timedelta = dt.timedelta(days=7),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Files below ``root`` that the table no longer reads and that are older than ``retain``.

    Refuses an empty live set, which would mark every file. Only reports; the
    caller decides what to remove.
    """
    if live.limit(1).count() == 0:
        raise ValueError("the table reads no files; refusing to mark everything under its folder")
    cutoff = (now or dt.datetime.now(dt.timezone.utc)) - retain
    listed = file_listing(spark, root)
    unused = listed.join(live, on="path", how="left_anti")
    return unused.where(F.col("modified") < F.lit(cutoff))


def value_file_spread(table: DataFrame, column: str, value) -> DataFrame:
    """How far one value of ``column`` is spread over a table's files, in one row.

    ``files``: data files of the table. ``files_admitting``: files whose
    minimum-to-maximum range of the column contains the value; these are the
    files a lookup cannot skip by their statistics. ``files_holding``: files
    with at least one matching row. ``rows``: the matching rows. One pass,
    counted per file and value first: the smallest text of a group is found by
    sorting, and so only different values are sorted, not all rows.
    """
    v = F.lit(value)
    counts = table.groupBy(F.col("_metadata.file_path").alias("file"), quoted(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    per_file = counts.groupBy("file").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.coalesce(F.sum(F.when(F.col("value") == v, F.col("n"))), F.lit(0)).alias("hits")
    )
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if((F.col("lo") <= v) & (F.col("hi") >= v)).alias("files_admitting"),
        F.count_if(F.col("hits") > 0).alias("files_holding"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("rows"),
    )


# --- rewrites ---------------------------------------------------------------

#: How many times the target size of source bytes each compacted file takes in
SLOT_TARGETS = 4

#: Rows that one task of a compaction writes, about; a file slot of more is still written by one task
REWRITE_ROWS = 1_000_000


def read_partitioned(spark: SparkSession, path: str, partition_cols: Sequence[str]) -> DataFrame:
    """A partitioned Parquet folder with its partition values as the text in the folder names.

    Left to guess, Spark would read ``007`` and ``7`` as the same number.
    """
    fields = spark.read.parquet(path).schema.fields
    as_text = [T.StructField(f.name, T.StringType()) if f.name in partition_cols else f for f in fields]
    return spark.read.schema(T.StructType(as_text)).parquet(path)


def read_rewrite_source(spark: SparkSession, src: str, dest: str, partition_cols: Sequence[str]) -> DataFrame:
    """The rows a rewrite reads: ``src`` is a Parquet folder or the name of a registered table.

    A registered table may keep partitions in several folders (after a
    partition-aware merge); it is read through the catalog, and ``dest`` may
    overlap none of its folders.
    """
    if "/" not in src and spark.catalog.tableExists(src):
        data = spark.table(src)
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(None, src)}").where("col_name = 'Location'").first()
        folders = [folder for *_, folder in partition_folders(data, partition_cols)]
        for folder in folders + ([location["data_type"]] if location else []):
            refuse_nested_destination(folder, dest)
        return data
    refuse_nested_destination(src, dest)
    return read_partitioned(spark, src, partition_cols)


def compact_files(
    spark: SparkSession,
    src: str,
    dest: str,
    partition_cols: Sequence[str],
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a partitioned Parquet folder or table into few files of about ``target_bytes`` per partition.

    ``src`` is a folder or a registered table name. Each partition gets one file slot per ``SLOT_TARGETS`` times the target, so that
    slots stay above it although rewritten files shrink, and rows are
    hashed over them: a large partition is written by many tasks in
    parallel while a small one becomes a single file. Rows are unchanged.
    """
    data = read_rewrite_source(spark, src, dest, partition_cols)
    if "/" in src:
        sizes = partition_files(spark, src, partition_cols)
    else:  # a table's partitions may lie anywhere, so its own scan has to name the files
        sizes = data.select(*partition_cols, F.col("_metadata.file_path"), F.col("_metadata.file_size").alias("bytes")).distinct()
    write_compacted(data, sizes, dest, partition_cols, target_bytes)
    return read_partitioned(spark, dest, partition_cols)


def write_compacted(data: DataFrame, sizes: DataFrame, dest: str, partition_cols: Sequence[str], target_bytes: int) -> None:
    """Write ``data`` to ``dest`` with one file slot per ``SLOT_TARGETS`` times ``target_bytes`` of each partition's ``sizes``.

    Large data is dealt to more tasks than the session's number of shuffle partitions, so that tasks don't grow with it.
    """
    slots = F.greatest(F.lit(1), F.floor(F.sum("bytes") / F.lit(SLOT_TARGETS * target_bytes))).cast("int")
    sized = sizes.groupBy(*[quoted(c).alias(f"__p_{c}") for c in partition_cols]).agg(slots.alias("__slots"))
    same = reduce(and_, [quoted(c).cast("string").eqNullSafe(quoted(f"__p_{c}").cast("string")) for c in partition_cols])
    # numbered before the join: a task that is run again gives each row the same slot
    numbered = data.withColumn("__row", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    # one row per partition folder: sent to every task, so that the data is not shuffled for the join
    slotted = numbered.join(F.broadcast(sized), on=same, how="inner").withColumn("__slot", F.pmod("__row", F.col("__slots")))
    tasks = -(-data.count() // REWRITE_ROWS)
    more = [tasks] if tasks > int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    spread = slotted.repartition(*more, *[quoted(c) for c in partition_cols], F.col("__slot"))
    folder_sink(spread.select(*[quoted(c) for c in data.columns]), dest, partition_cols)


def compact_crowded_partitions(
    spark: SparkSession, src: str, dest: str, new_table: str, schema: T.StructType, partition_cols: Sequence[str],
    target_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact only those partitions of the folder ``src`` that have more files than their bytes call for.

    The file listing alone tells which: no row is read to find out. Crowded partitions are rewritten
    to the new folder ``dest``; ``new_table`` is registered there, and its other partitions keep
    their files where they are. Partition columns are text.
    """
    refuse_nested_destination(src, dest)
    listed = partition_files(spark, src, partition_cols)
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes)))
    # one row per partition
    found = listed.select(*[quoted(c) for c in partition_cols], "folder", (F.col("files") > needed).alias("crowded")).collect()
    crowded = [tuple(r)[:-2] for r in found if r["crowded"]]
    data = read_partitioned(spark, src, partition_cols).select(*[quoted(c) for c in schema.names])
    write_compacted(data.where(in_partitions(partition_cols, crowded)), listed, dest, partition_cols, target_bytes)
    register_partitioned_table(spark, new_table, dest, schema, partition_cols)
    attach_partitions(spark, new_table, partition_cols, [tuple(r)[:-1] for r in found if not r["crowded"]])
    return spark.table(new_table).select(*[quoted(c) for c in schema.names])


def cluster_files(
    spark: SparkSession,
    src: str,
    dest: str,
    partition_cols: Sequence[str],
    cluster_col: str,
    tasks: int | None = None,
) -> DataFrame:
    """Rewrite a partitioned folder or table with rows of equal ``cluster_col`` stored together.

    ``src`` is a folder or a registered table name.

    Rows are range-partitioned on (partitions, cluster value, a row tag) and
    sorted inside each task, so every file covers a narrow, ordered range of
    the cluster column and its Parquet statistics let a lookup skip the rest.
    The row tag splits a very common value over several files instead of one task.
    """
    data = read_rewrite_source(spark, src, dest, partition_cols)
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = F.xxhash64(*[F.col(c) for c in data.columns], F.monotonically_increasing_id())
    ordered = (
        data.withColumn("__tag", tag)
        .repartitionByRange(n, *[F.col(c) for c in partition_cols], F.col(cluster_col), F.col("__tag"))
        .sortWithinPartitions(*partition_cols, cluster_col)
        .drop("__tag")
    )
    ordered.write.mode("errorifexists").partitionBy(*partition_cols).parquet(dest)
    return read_partitioned(spark, dest, partition_cols)


#: Ranks per column in a clustering by several columns: each holds about 1/32 of the rows.
RANK_BITS = 5


def rank_bounds(rows: DataFrame, column: str, ranks: int) -> list:
    """The values of ``column`` at which ``ranks`` ranges of about equally many rows begin, the first aside.

    NULL comes first. A value that fills several ranges is the bound of each of them. Only one row
    per distinct value is put in order, and only the bounds reach the driver.
    """
    counts = rows.groupBy(quoted(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = max(1, rows.count())
    upto = sequence_rows(counts, [], [F.col("value").asc_nulls_first()], {"upto": ("sum", F.col("n"))})
    # the bound of range i is the value of row i * total / ranks
    held = upto.selectExpr(
        "value", f"((upto - n) * {ranks} + {total - 1}) div {total} AS first", f"(upto * {ranks} - 1) div {total} AS last"
    )
    ranges = F.explode(F.sequence("first", "last")).alias("i")
    bounds = held.where("first <= last").select("value", ranges).where("i > 0").orderBy("i")
    return [r["value"] for r in bounds.collect()]


def column_rank(column: str, bounds: Sequence, kind: T.DataType, row_hash: Column) -> Column:
    """The number of the range that holds a value; rows of a value that fills several are dealt among them."""
    value = quoted(column)
    known = F.array(*[F.lit(b).cast(kind) for b in bounds]).cast(T.ArrayType(kind))
    below = F.size(F.filter(known, lambda b: value.isNotNull() & (b.isNull() | (b < value))))
    same = F.size(F.filter(known, lambda b: b.eqNullSafe(value)))
    return below + F.pmod(row_hash, same + 1).cast("int")


def interleaved(ranks: Sequence[Column], bits: int) -> Column:
    """One number from the bits of several, highest first and in turn, so that near numbers are near in each."""
    z = F.lit(0).cast("bigint")
    for bit in reversed(range(bits)):
        for rank in ranks:
            z = F.shiftleft(z, 1).bitwiseOR(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("bigint"))
    return z


def cluster_by_columns(rows: DataFrame, dest: str, columns: Sequence[str], files: int) -> None:
    """Write ``rows`` to ``files`` Parquet files of about equal size in which each of ``columns`` covers a narrow range.

    Every column is cut into ranges of equally many rows, and rows are stored in the order of a
    space-filling curve over the range numbers. A file is a stretch of that curve, so its value
    ranges let lookups on any of the columns skip it. Very common values spread over several
    files. Equal rows may trade places between runs; none is lost.
    """
    row_hash = F.xxhash64(*[quoted(c) for c in rows.columns])
    ranks = [
        column_rank(c, rank_bounds(rows, c, 1 << RANK_BITS), rows.schema[c].dataType, F.xxhash64(F.lit(i), row_hash))
        for i, c in enumerate(columns)
    ]
    placed = rows.withColumns({"__curve": interleaved(ranks, RANK_BITS), "__tag": row_hash})
    spread = placed.repartitionByRange(files, "__curve", "__tag").sortWithinPartitions("__curve")
    spread.drop("__curve", "__tag").write.mode("errorifexists").parquet(dest)


# --- audit history ----------------------------------------------------------

AUDIT_SCHEMA = "version bigint, written_at timestamp, operation string, num_rows bigint"


def _next_version(spark: SparkSession, audit_path: str) -> int:
    try:
        existing = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
        row = existing.agg(F.max("version").alias("v")).collect()[0]
    except AnalysisException as exc:
        # an audit folder that does not exist yet starts the history at version 0
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return 0 if row.v is None else int(row.v) + 1


def record_write(spark: SparkSession, audit_path: str, operation: str, num_rows: int) -> None:
    """Append one audit row for a finished write."""
    version = _next_version(spark, audit_path)
    now = dt.datetime.now(dt.timezone.utc)
    row = spark.createDataFrame([(version, now, operation, int(num_rows))], AUDIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(audit_path)


def audited_write(
    df: DataFrame,
    path: str,
    audit_path: str,
    operation: str,
    partition_cols: Sequence[str] = (),
    mode: str = "errorifexists",
    counted: Column | None = None,
    columns: Sequence[str] | None = None,
) -> int:
    """Write ``df`` (only ``columns`` if given) and record the write in the audit table.

    The count is observed while the rows are written, so it costs no extra
    pass. ``counted`` is a boolean column of ``df`` choosing which rows count
    (default: all). Returns the rows counted.
    """
    obs = Observation(f"audit_{operation.lower()}")
    flag = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    observed = df.observe(obs, F.sum(flag).alias("rows"))
    if columns is not None:
        observed = observed.select(*columns)
    partitioned_sink(observed, path, partition_cols, mode)
    rows = obs.get.get("rows") or 0
    record_write(df.sparkSession, audit_path, operation, rows)
    return int(rows)


def history(spark: SparkSession, audit_path: str) -> DataFrame:
    """One row per recorded write, newest first."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path).orderBy(F.col("version").desc())
