"""The stored retail table: load, append, upsert, incremental counts, compaction, clustering, history.

The table is Parquet partitioned by ``country`` and registered in the
catalog. Each rewrite writes a new folder and then moves the registration,
so a reader never sees a half-written table and no job overwrites the
files it is reading. A partition folder can't tell an empty country from a
NULL one, so stored rows carry a flag, ``country_is_empty``, and the jobs
return countries as they were.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.maintenance import (
    attach_partitions,
    audited_write,
    check_same_schema,
    check_unique_source_matches,
    cluster_by_columns,
    cluster_files,
    compact_crowded_partitions,
    compact_files,
    file_listing,
    history,
    live_files,
    merge_accumulate,
    merge_touched_partitions,
    merge_upsert,
    partition_folders,
    read_partitioned,
    register_partitioned_table,
    vacuum_candidates,
    value_file_spread,
)
from quarry.operators.quality import version_diff
from quarry.plans.retail import DEFAULT_STOCK_CODE, RETAIL_COLUMNS, RETAIL_DDL, stock_lookup
from quarry.session import load_table, scratch_dir
from quarry.sources.catalog import qualified
from quarry.sources.files import csv_scan_schema, partitioned_sink

log = logging.getLogger(__name__)

PARTITION_COLS = ["country"]
MERGE_KEYS = ["invoice_no", "stock_code"]
COUNT_KEYS = ["customer_id", "country"]
BATCH_PARTITIONS = ["batch_id", "country"]
#: The id under which the lines stored first are kept.
FIRST_BATCH = "(first)"


def retail_schema() -> T.StructType:
    return T.StructType.fromDDL(RETAIL_DDL)


def to_store(rows: DataFrame) -> DataFrame:
    """``rows`` as they are stored: an empty country becomes NULL and a flag; the country comes last."""
    others = [c for c in rows.columns if c != "country"]
    empty = F.col("country") == ""
    return rows.select(*others, empty.alias("country_is_empty"), F.nullif("country", F.lit("")).alias("country"))


def from_store(rows: DataFrame, columns: Sequence[str] = RETAIL_COLUMNS) -> DataFrame:
    """Stored rows with their countries as they were before ``to_store``."""
    country = F.when(F.col("country_is_empty"), F.lit("")).otherwise(F.col("country"))
    return rows.select(*[country.alias(c) if c == "country" else c for c in columns])


def stored_schema() -> T.StructType:
    others = [f for f in retail_schema().fields if f.name != "country"]
    return T.StructType([*others, T.StructField("country_is_empty", T.BooleanType()), T.StructField("country", T.StringType())])


def register_lines(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register stored lines at ``path`` as ``table`` and return them."""
    return from_store(register_partitioned_table(spark, table, path, stored_schema(), PARTITION_COLS))


def read_export(spark: SparkSession, csv_path: str, multi_line: bool = True) -> DataFrame:
    """The retail CSV export with its declared schema, bound by position; no inference pass.

    One task reads each file whole, as fields may hold line breaks. Pass ``multi_line=False`` for very
    large files whose fields hold none: many tasks then share a file.
    """
    return csv_scan_schema(spark, csv_path, RETAIL_DDL, header=True, multi_line=multi_line)


def store_lines(
    spark: SparkSession, lines: DataFrame, dest: str, table: str, audit_path: str | None = None
) -> DataFrame:
    """Write lines partitioned by country to a new folder and register it as ``table``."""
    if audit_path:
        audited_write(to_store(lines), dest, audit_path, "WRITE", PARTITION_COLS)
    else:
        partitioned_sink(to_store(lines), dest, PARTITION_COLS)
    return register_lines(spark, table, dest)


def load_partitioned(spark: SparkSession, csv_path: str, dest: str, table: str, multi_line: bool = True) -> DataFrame:
    """Load the export with its declared schema, store it by country and register it.

    ``multi_line`` is as in :func:`read_export`.
    """
    return store_lines(spark, read_export(spark, csv_path, multi_line), dest, table)


def append_batch(
    spark: SparkSession, batch: DataFrame, table: str, path: str, audit_path: str | None = None
) -> DataFrame:
    """Append a batch to the stored table's folder, keeping the country partitioning.

    The batch must have the table's column names and types, in order; a
    different batch is refused before anything is written. Rows are added as
    they are: nothing is merged or de-duplicated.
    """
    check_same_schema(spark.table(table).select(*RETAIL_COLUMNS).schema, batch)
    if audit_path:
        audited_write(to_store(batch), path, audit_path, "APPEND", PARTITION_COLS, mode="append")
    else:
        partitioned_sink(to_store(batch), path, PARTITION_COLS, mode="append")
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    return from_store(spark.table(table))


def upsert(
    spark: SparkSession,
    target: DataFrame,
    source: DataFrame,
    dest: str,
    table: str,
    audit_path: str | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on (invoice_no, stock_code), store by country, register.

    Fails before writing when one target key matches several source rows.
    """
    check_unique_source_matches(target, source, MERGE_KEYS)
    merged = to_store(merge_upsert(target, source, MERGE_KEYS))
    columns = stored_schema().names
    if audit_path:
        audited_write(merged, dest, audit_path, "MERGE", PARTITION_COLS, counted=F.col("__from_source"), columns=columns)
    else:
        partitioned_sink(merged.select(*columns), dest, PARTITION_COLS)
    return register_lines(spark, table, dest)


def upsert_touched(
    spark: SparkSession, table: str, source: DataFrame, dest: str, new_table: str, matched: DataFrame | None = None
) -> DataFrame:
    """Merge ``source`` into the stored table ``table`` on (invoice_no, stock_code), rewriting only touched countries.

    Same rows as :func:`upsert`; the countries the batch does not touch keep
    their folders, and only the touched ones are written to ``dest``. ``matched``
    are the stored lines that the batch replaces, if they are known.
    """
    batch = to_store(source.select(*RETAIL_COLUMNS))
    return from_store(
        merge_touched_partitions(spark, table, batch, MERGE_KEYS, PARTITION_COLS, dest, new_table, stored_schema(), matched)
    )


def merge_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Rows that vanish, appear or change their number of copies when ``source`` is merged into ``target``.

    The merge is that of :func:`upsert` and fails where that one does; nothing is stored.
    """
    before, changes = target.select(*RETAIL_COLUMNS), source.select(*RETAIL_COLUMNS)
    check_unique_source_matches(before, changes, MERGE_KEYS)
    return version_diff(before, merge_upsert(before, changes, MERGE_KEYS))


def customer_counts(lines: DataFrame) -> DataFrame:
    """Lines (not distinct invoices) per (customer, country); NULLs form groups."""
    return lines.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("total_orders"))


def store_counts(spark: SparkSession, counts: DataFrame, dest: str, table: str) -> DataFrame:
    """Write counts partitioned by country to a new folder and register it as ``table``."""
    flagged = to_store(counts.select("customer_id", "total_orders", "country"))
    partitioned_sink(flagged, dest, ["country"])
    register_partitioned_table(spark, table, dest, flagged.schema, ["country"])
    return read_counts(spark, table)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts that ``store_counts`` registered, with empty countries as they were."""
    return from_store(spark.table(table), ["customer_id", "country", "total_orders"])


def refresh_counts(
    spark: SparkSession,
    counts_table: str,
    counts_dest: str,
    lines_table: str,
    lines_path: str,
    batch: DataFrame,
) -> DataFrame:
    """Fold a batch into the stored counts, re-register them, then append the batch lines.

    A (customer, country) pair in both gets the sum; a new pair is inserted;
    NULLs never match. The new counts go to ``counts_dest`` and the counts table
    is moved there once they are written.
    """
    base = read_counts(spark, counts_table)
    folded = merge_accumulate(base, customer_counts(batch), COUNT_KEYS, ["total_orders"])
    refreshed = store_counts(spark, folded, counts_dest, counts_table)
    append_batch(spark, batch, lines_table, lines_path)
    return refreshed


def folded_batches(spark: SparkSession, counts: str) -> list[str]:
    """Ids of the batches that the stored counts hold, in the order in which they were folded."""
    found = spark.sql(f"SHOW TBLPROPERTIES {qualified(None, counts)}").where("key = 'folded_batches'").first()
    return json.loads(found["value"]) if found else []


def switch_counts(spark: SparkSession, counts: str, rows: DataFrame, batches: Sequence[str], dest: str) -> None:
    """Store ``rows`` as the next version of the counts and make the view ``counts`` show it.

    One statement switches the view and the ids of the batches folded so far, so that they always
    belong together.
    """
    version = f"{counts}_v{len(batches)}"
    store_counts(spark, rows, dest, version)
    ids = json.dumps(list(batches)).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(None, counts)} TBLPROPERTIES ('folded_batches' = '{ids}') AS "
        f"SELECT customer_id, IF(country_is_empty, '', country) AS country, total_orders FROM {qualified(None, version)}"
    )


def add_batch_lines(spark: SparkSession, lines: str, batch: DataFrame, batch_id: str, dest: str) -> None:
    """Add a batch to the stored lines, as partitions of its own.

    Its rows are written to the new folder ``dest`` first. Partitions that the batch has already are
    left as they are, so a batch that was added in part is completed and never doubled.
    """
    partitioned_sink(to_store(batch.select(*RETAIL_COLUMNS)), dest, PARTITION_COLS)
    folders = partition_folders(read_partitioned(spark, dest, PARTITION_COLS), PARTITION_COLS) if not batch.isEmpty() else []
    attach_partitions(spark, lines, BATCH_PARTITIONS, [(batch_id, *folder) for folder in folders])


def start_batches(spark: SparkSession, lines: DataFrame, counts_name: str, lines_name: str, root: str) -> None:
    """Store lines and their counts under ``root`` for batches to be folded into."""
    named = to_store(lines.select(*RETAIL_COLUMNS)).withColumn("batch_id", F.lit(FIRST_BATCH))
    columns = [*[c for c in named.columns if c not in BATCH_PARTITIONS], *BATCH_PARTITIONS]
    partitioned_sink(named.select(*columns), f"{root}/lines", BATCH_PARTITIONS)
    schema = T.StructType([named.schema[c] for c in columns])
    stored = register_partitioned_table(spark, lines_name, f"{root}/lines", schema, BATCH_PARTITIONS)
    switch_counts(spark, counts_name, customer_counts(from_store(stored)), [FIRST_BATCH], f"{root}/counts")


def fold_batch_once(spark: SparkSession, batch: DataFrame, batch_id: str, counts_name: str, lines_name: str, root: str) -> DataFrame:
    """Fold a numbered batch of lines into the stored counts and add it to the stored lines, once.

    A batch whose id was folded before changes nothing, whatever it holds. A run that stopped at any
    point can be started again with the same batch: counts that hold it are left alone, and its
    lines are added or completed. ``root`` is a new folder for each run. Returns the counts.
    """
    if not batch_id:
        raise ValueError("a batch needs an id")
    folded = folded_batches(spark, counts_name)
    if batch_id not in folded:
        counts = merge_accumulate(spark.table(counts_name), customer_counts(batch), COUNT_KEYS, ["total_orders"])
        switch_counts(spark, counts_name, counts, [*folded, batch_id], f"{root}/counts")
    finished = f"lines_of_{hashlib.sha256(batch_id.encode()).hexdigest()}"
    if not spark.sql(f"SHOW TBLPROPERTIES {qualified(None, lines_name)}").where(F.col("key") == finished).count():
        add_batch_lines(spark, lines_name, batch, batch_id, f"{root}/lines")
        spark.sql(f"ALTER TABLE {qualified(None, lines_name)} SET TBLPROPERTIES ('{finished}' = 'stored')")
    return spark.table(counts_name)


def compact_table(
    spark: SparkSession, src: str, dest: str, table: str, target_bytes: int
) -> DataFrame:
    """Rewrite the table at ``src`` into few large files per partition at ``dest`` and register it.

    File counts before and after are logged and kept with the table, as its properties
    ``files_before`` and ``files_after``.
    """
    compact_files(spark, src, dest, PARTITION_COLS, target_bytes)
    source = spark.table(src) if "/" not in src else spark.read.parquet(src)
    before, after = (live_files(rows).count() for rows in (source, spark.read.parquet(dest)))
    log.info("compacted %s: %s files before, %s after", table, before, after)
    compacted = register_lines(spark, table, dest)
    spark.sql(f"ALTER TABLE {qualified(None, table)} SET TBLPROPERTIES ('files_before' = '{before}', 'files_after' = '{after}')")
    return compacted


def compact_crowded(spark: SparkSession, src: str, dest: str, table: str, target_bytes: int) -> DataFrame:
    """Compact the countries of the stored lines at ``src`` that have too many files; the others stay where they are."""
    return from_store(compact_crowded_partitions(spark, src, dest, table, stored_schema(), PARTITION_COLS, target_bytes))


def cluster_and_lookup(
    spark: SparkSession, src: str, dest: str, table: str, code: str = DEFAULT_STOCK_CODE
) -> DataFrame:
    """Cluster each country partition by stock code into ``dest``, register it, look ``code`` up."""
    cluster_files(spark, src, dest, PARTITION_COLS, "stock_code")
    clustered = register_lines(spark, table, dest)
    return stock_lookup(clustered, code)


def lookup_file_spread(
    spark: SparkSession, src: str, dest: str, table: str, code: str = DEFAULT_STOCK_CODE
) -> DataFrame:
    """Files a stock-code lookup must read, before and after clustering by stock code.

    Measures the table at ``src``, clusters it into ``dest`` (registered as
    ``table``) and measures again: one row per layout, as in
    :func:`quarry.operators.maintenance.value_file_spread`.
    """
    before = value_file_spread(spark.read.parquet(src), "stock_code", code)
    cluster_files(spark, src, dest, PARTITION_COLS, "stock_code")
    clustered = register_lines(spark, table, dest)
    after = value_file_spread(clustered, "stock_code", code)
    return before.select(F.lit("before clustering").alias("layout"), "*").unionByName(
        after.select(F.lit("after clustering").alias("layout"), "*")
    )


def cluster_for_lookups(spark: SparkSession, lines: DataFrame, dest: str, table: str, lookups: Mapping[str, object], files: int = 64) -> DataFrame:
    """Store ``lines`` clustered by all columns of ``lookups`` (column: value), register them and look each value up.

    One row per lookup: its column, the rows found, the table's files, and those whose lowest to
    highest value includes the one looked up. The other files need not be read.
    """
    cluster_by_columns(lines.select(*RETAIL_COLUMNS), dest, list(lookups), files)
    stored = register_partitioned_table(spark, table, dest, retail_schema(), [])
    found = [
        value_file_spread(stored, column, value).select(
            F.lit(column).alias("lookup"), "rows", "files", F.col("files_admitting").alias("files_in_range")
        )
        for column, value in lookups.items()
    ]
    return reduce(DataFrame.unionByName, found)


def vacuum_report(
    spark: SparkSession, root: str, table: str, retain: dt.timedelta = dt.timedelta(days=7),
    now: dt.datetime | None = None,
) -> DataFrame:
    """Files below ``root`` the registered table no longer reads and that are older than ``retain``."""
    return vacuum_candidates(spark, root, live_files(spark.table(table)), retain, now)


def clean_up_file_counts(
    spark: SparkSession, root: str, old: str, new: str, table: str,
    retain: dt.timedelta = dt.timedelta(days=7), now: dt.datetime | None = None,
) -> DataFrame:
    """Files and bytes at each step of compaction and clean-up under the table folder ``root``.

    One row per step: the superseded version at ``old``, the compacted version
    at ``new``, the files the registered ``table`` reads now, and the files a
    clean-up would remove (unused and older than ``retain``). Every count is a
    distributed listing aggregated on the cluster.
    """
    def totals(step: str, files: DataFrame) -> DataFrame:
        return files.agg(
            F.lit(step).alias("step"),
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )

    live = live_files(spark.table(table))
    listed = file_listing(spark, root)
    steps = [
        totals("before compaction", file_listing(spark, old)),
        totals("after compaction", file_listing(spark, new)),
        totals("read by the table", listed.join(live, on="path", how="left_semi")),
        totals("clean-up candidates", vacuum_candidates(spark, root, live, retain, now)),
    ]
    out = steps[0]
    for step in steps[1:]:
        out = out.unionByName(step)
    return out


# --- named queries over a folder of tables ---------------------------------


def retail_upsert(spark: SparkSession, base_dir: str, table: str = "retail_lines_merged") -> DataFrame:
    """Retail lines merged with the change batch on (invoice, stock code), stored by country and registered."""
    target = load_table(spark, base_dir, "retail_lines")
    source = load_table(spark, base_dir, "retail_changes")
    dest = f"{scratch_dir(spark, 'retail-merged')}/lines"
    return upsert(spark, target, source, dest, table)


def retail_version_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """What merging the change batch does to the retail lines, row by distinct row."""
    return merge_changes(load_table(spark, base_dir, "retail_lines"), load_table(spark, base_dir, "retail_changes"))


def retail_cluster_two_columns(
    spark: SparkSession, base_dir: str, code: str = DEFAULT_STOCK_CODE, customer: int = 12000, table: str = "retail_lines_two_columns"
) -> DataFrame:
    """Retail lines stored so that lookups by stock code and by customer both skip most files."""
    dest = f"{scratch_dir(spark, 'retail-two-columns')}/lines"
    lookups = {"stock_code": code, "customer_id": customer}
    return cluster_for_lookups(spark, load_table(spark, base_dir, "retail_lines"), dest, table, lookups)


def customer_counts_build(spark: SparkSession, base_dir: str, table: str = "customer_counts") -> DataFrame:
    """Lines per (customer, country), stored by country and registered."""
    counts = customer_counts(load_table(spark, base_dir, "retail_lines"))
    return store_counts(spark, counts, f"{scratch_dir(spark, 'customer-counts')}/v0", table)


def customer_counts_refresh(
    spark: SparkSession, base_dir: str, counts_table: str = "customer_counts", lines_table: str = "retail_lines_store"
) -> DataFrame:
    """Store the lines and their counts, then fold in the change batch and append it to the lines."""
    root = scratch_dir(spark, "customer-refresh")
    lines_path = f"{root}/lines"
    lines = load_table(spark, base_dir, "retail_lines")
    store_lines(spark, lines, lines_path, lines_table)
    store_counts(spark, customer_counts(lines), f"{root}/counts_v0", counts_table)
    batch = load_table(spark, base_dir, "retail_changes").select(*RETAIL_COLUMNS)
    return refresh_counts(spark, counts_table, f"{root}/counts_v1", lines_table, lines_path, batch)


def customer_counts_resent_batches(
    spark: SparkSession, base_dir: str, counts_table: str = "customer_counts_batched", lines_table: str = "retail_lines_batched"
) -> DataFrame:
    """Lines and counts stored, then the change batch folded in as 'a', sent again as 'a', and sent as 'b'."""
    start_batches(spark, load_table(spark, base_dir, "retail_lines"), counts_table, lines_table, scratch_dir(spark, "batches"))
    batch = load_table(spark, base_dir, "retail_changes")
    for batch_id in ("a", "a", "b"):
        counts = fold_batch_once(spark, batch, batch_id, counts_table, lines_table, scratch_dir(spark, "batch"))
    return counts


def retail_table_history(spark: SparkSession, base_dir: str, table: str = "retail_lines_audited") -> DataFrame:
    """Write, append and merge on a fresh table, one audit row each; the history newest first."""
    root = scratch_dir(spark, "retail-history")
    audit = f"{root}/_audit"
    lines = load_table(spark, base_dir, "retail_lines").select(*RETAIL_COLUMNS)
    changes = load_table(spark, base_dir, "retail_changes").select(*RETAIL_COLUMNS)
    store_lines(spark, lines, f"{root}/v0", table, audit_path=audit)
    current = append_batch(spark, changes, table, f"{root}/v0", audit_path=audit)
    upsert(spark, current, changes, f"{root}/v2", table, audit_path=audit)
    return history(spark, audit)


# --- reference SQL (DuckDB) ------------------------------------------------

UPSERT_SQL = """
SELECT COALESCE(s.invoice_no, t.invoice_no) AS invoice_no,
       CASE WHEN s.src THEN s.stock_code ELSE t.stock_code END AS stock_code,
       CASE WHEN s.src THEN s.description ELSE t.description END AS description,
       CASE WHEN s.src THEN s.quantity ELSE t.quantity END AS quantity,
       CASE WHEN s.src THEN s.invoice_date ELSE t.invoice_date END AS invoice_date,
       CASE WHEN s.src THEN s.unit_price ELSE t.unit_price END AS unit_price,
       CASE WHEN s.src THEN s.customer_id ELSE t.customer_id END AS customer_id,
       CASE WHEN s.src THEN s.country ELSE t.country END AS country
FROM retail_lines t FULL OUTER JOIN (SELECT *, true AS src FROM retail_changes) s
  ON t.invoice_no = s.invoice_no AND t.stock_code = s.stock_code
"""

VERSION_DIFF_SQL = f"""
WITH merged AS ({UPSERT_SQL}), versions AS (
  SELECT *, 1 AS b, 0 AS a FROM retail_lines UNION ALL SELECT *, 0, 1 FROM merged
)
SELECT * EXCLUDE (b, a), SUM(b) AS copies_before, SUM(a) AS copies_after
FROM versions GROUP BY ALL HAVING SUM(b) <> SUM(a)
"""

COUNTS_BUILD_SQL = """
SELECT customer_id, country, COUNT(*) AS total_orders FROM retail_lines GROUP BY customer_id, country
"""

RESENT_BATCHES_SQL = """
WITH b AS (SELECT customer_id, country, COUNT(*) AS n FROM retail_lines GROUP BY ALL),
     c AS (SELECT customer_id, country, COUNT(*) AS n FROM retail_changes GROUP BY ALL),
     parts AS (SELECT *, 'base' AS batch FROM b UNION ALL SELECT *, 'a' FROM c UNION ALL SELECT *, 'b' FROM c)
SELECT customer_id, country, SUM(n) AS total_orders
FROM parts GROUP BY customer_id, country, CASE WHEN customer_id IS NULL OR country IS NULL THEN batch END
"""

COUNTS_REFRESH_SQL = """
WITH b AS (SELECT customer_id, country, COUNT(*) AS n FROM retail_lines GROUP BY ALL),
     c AS (SELECT customer_id, country, COUNT(*) AS n FROM retail_changes GROUP BY ALL)
SELECT CASE WHEN b.n IS NOT NULL THEN b.customer_id ELSE c.customer_id END AS customer_id,
       CASE WHEN b.n IS NOT NULL THEN b.country ELSE c.country END AS country,
       COALESCE(b.n, 0) + COALESCE(c.n, 0) AS total_orders
FROM b FULL OUTER JOIN c ON b.customer_id = c.customer_id AND b.country = c.country
"""
