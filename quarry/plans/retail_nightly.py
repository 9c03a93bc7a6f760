"""The nightly run on the stored retail lines: merge the day's changes and bring what is counted from the lines up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.operators.maintenance import (
    attach_partitions,
    in_partitions,
    merge_accumulate,
    partition_folders,
    register_partitioned_table,
)
from quarry.plans.retail import _TS, RETAIL_COLUMNS, invoice_time
from quarry.plans.retail_store import (
    COUNT_KEYS,
    MERGE_KEYS,
    PARTITION_COLS,
    UPSERT_SQL,
    customer_counts,
    from_store,
    read_counts,
    store_counts,
    store_lines,
    to_store,
    upsert_touched,
)
from quarry.session import checkpoint_root
from quarry.sources.catalog import qualified
from quarry.sources.files import partitioned_sink

REVENUE_COLUMNS = ["country", "invoice_day", "lines", "revenue"]


def invoice_day():
    """UTC date of a line's invoice time."""
    return utc_date(invoice_time())


def country_day_revenue(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (country, day).

    Lines are summed per date text first, so that a text is parsed once and not for every line.
    """
    amount = F.col("quantity") * F.col("unit_price")
    timed = lines.groupBy("country", "invoice_date").agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("revenue"))
    dated = timed.withColumn("invoice_day", invoice_day()).where(F.col("invoice_day").isNotNull())
    return dated.groupBy("country", "invoice_day").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))


def store_revenue(spark: SparkSession, revenue: DataFrame, dest: str, table: str) -> DataFrame:
    """Write daily revenue partitioned by country to a new folder and register it as ``table``."""
    flagged = to_store(revenue.select(*REVENUE_COLUMNS))
    partitioned_sink(flagged, dest, PARTITION_COLS)
    return from_store(register_partitioned_table(spark, table, dest, flagged.schema, PARTITION_COLS), REVENUE_COLUMNS)


def start_nightly(spark: SparkSession, lines: DataFrame, name: str, dest: str) -> None:
    """Store lines, their customer counts and their daily revenue as ``<name>_lines``, ``<name>_counts`` and ``<name>_revenue``."""
    stored = store_lines(spark, lines.select(*RETAIL_COLUMNS), f"{dest}/lines", f"{name}_lines")
    store_counts(spark, customer_counts(stored), f"{dest}/counts", f"{name}_counts")
    store_revenue(spark, country_day_revenue(stored), f"{dest}/revenue", f"{name}_revenue")


def recounted(stored: DataFrame, lines: DataFrame, touched: DataFrame) -> DataFrame:
    """``stored`` revenue with the countries' days of ``touched`` counted anew from ``lines``; days without lines are gone."""
    key = F.struct("country", "invoice_day").alias("touched")  # equal structs may hold NULLs
    days = F.broadcast(touched.select(key).distinct())  # no more than the calendar has, for each country
    kept = stored.select("*", key).join(days, "touched", "left_anti").select(*stored.columns)
    dated = lines.withColumn("invoice_day", invoice_day()).select("*", key)
    return kept.unionByName(country_day_revenue(dated.join(days, "touched", "left_semi")))


def count_changes(replaced: DataFrame, batch: DataFrame) -> DataFrame:
    """By how much each (customer, country) gains or loses lines when ``batch`` takes the place of the lines ``replaced``.

    A change takes the place of every line with its key, and is one new line if there is none.
    """
    copies = batch.join(replaced.groupBy(*MERGE_KEYS).agg(F.count(F.lit(1)).alias("copies")), MERGE_KEYS, "left")
    gained = copies.select(*COUNT_KEYS, F.coalesce("copies", F.lit(1)).alias("n"))
    lost = replaced.select(*COUNT_KEYS, F.lit(-1).cast("bigint").alias("n"))
    return gained.unionByName(lost).groupBy(*COUNT_KEYS).agg(F.sum("n").alias("total_orders"))


def nightly_refresh(spark: SparkSession, changes: DataFrame, name: str, dest: str) -> DataFrame:
    """Merge ``changes`` into the stored lines on (invoice_no, stock_code) and refresh counts and revenue.

    Only countries that the changes touch are rewritten, only days that gained or lost a line are
    counted again, and customers' counts change by the lines they gained or lost. The lines that the
    changes replace are looked for once. Everything is written below the new folder ``dest`` before the
    first of the three tables moves there, so a run that fails leaves them as they were; so does a
    merge in which a stored line matches several changes. Returns the daily revenue.
    """
    checkpoint_root(spark)
    batch = changes.select(*RETAIL_COLUMNS)
    columns = [*MERGE_KEYS, "customer_id", "invoice_date", "country_is_empty", *PARTITION_COLS]
    matched = spark.table(f"{name}_lines").select(*columns).join(batch.select(*MERGE_KEYS), MERGE_KEYS, "left_semi").checkpoint()
    upsert_touched(spark, f"{name}_lines", batch, f"{dest}/lines", f"{name}_lines_next", matched)

    replaced = from_store(matched, [*MERGE_KEYS, *COUNT_KEYS, "invoice_date"])
    counts = merge_accumulate(read_counts(spark, f"{name}_counts"), count_changes(replaced, batch), COUNT_KEYS, ["total_orders"], null_safe=True)
    store_counts(spark, counts.where("total_orders > 0"), f"{dest}/counts", f"{name}_counts_next")

    times = replaced.select("country", "invoice_date").unionByName(batch.select("country", "invoice_date"))
    days = times.select("country", invoice_day().alias("invoice_day")).distinct().checkpoint()
    countries = [tuple(r) for r in days.select(F.nullif("country", F.lit(""))).distinct().collect()]
    lines = from_store(spark.table(f"{name}_lines_next").where(in_partitions(PARTITION_COLS, countries)))
    old = from_store(spark.table(f"{name}_revenue"), REVENUE_COLUMNS)
    store_revenue(spark, recounted(old, lines, days), f"{dest}/revenue", f"{name}_revenue_next")

    for part in ("lines", "counts", "revenue"):
        written = spark.table(f"{name}_{part}_next")
        folders = partition_folders(written, PARTITION_COLS)
        register_partitioned_table(spark, f"{name}_{part}", f"{dest}/{part}", written.schema, PARTITION_COLS)
        attach_partitions(spark, f"{name}_{part}", PARTITION_COLS, folders)
        spark.sql(f"DROP TABLE {qualified(None, f'{name}_{part}_next')}")  # the files stay
    return from_store(spark.table(f"{name}_revenue"), REVENUE_COLUMNS)


# --- reference SQL (DuckDB) ------------------------------------------------

NIGHTLY_REVENUE_SQL = f"""
SELECT country, CAST({_TS} AS DATE) AS invoice_day, COUNT(*) AS lines, SUM(quantity * unit_price) AS revenue
FROM ({UPSERT_SQL}) WHERE {_TS} IS NOT NULL GROUP BY ALL
"""
