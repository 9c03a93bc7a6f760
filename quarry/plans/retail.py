"""Retail sales-line jobs: projections, casts, dates and zones, joins, folds and layouts.

``retail_lines`` is raw export data: dirty text, NULL keys, exact copies and a
stock code that holds a large share of all lines. Jobs here keep every row
(repeats included) unless the job is a lookup or a limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_seconds, epoch_to_utc_date, local_to_utc, parse_utc_timestamp, utc_to_local
from quarry.functions.nested import array_fold
from quarry.operators.columns import cast_columns, formula_columns, read_formulas
from quarry.operators.joins import broadcast_join
from quarry.operators.maintenance import read_partitioned
from quarry.session import checkpoint_root, load_table, scratch_dir
from quarry.sources.catalog import temp_view_sql
from quarry.sources.files import orc_lookup, orc_sink_with_bloom, parquet_roundtrip, parse_json_array_rows

RETAIL_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country",
]

# the declared schema of the retail export, bound by position
RETAIL_DDL = (
    "invoice_no bigint, stock_code string, description string, quantity int, invoice_date string, "
    "unit_price double, customer_id bigint, country string"
)

INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"

DEFAULT_STOCK_CODE = "47566"

# sales regions of three home and export countries
COUNTRY_REGIONS = [("United Kingdom", "home"), ("Germany", "export"), ("France", "export")]

# each quantity list folded per invoice holds at most this many lines
FOLD_CHUNK_ROWS = 10_000


def retail_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "retail_lines")


def invoice_time(col: str = "invoice_date"):
    """Invoice date text (``M/d/yyyy H:mm``) as a UTC instant; NULL if it does not fit."""
    return parse_utc_timestamp(col, INVOICE_DATE_PATTERN)


def invoice_dates(lines: DataFrame) -> DataFrame:
    ts = invoice_time()
    day = epoch_to_utc_date(epoch_seconds(ts))
    return lines.select(
        "invoice_no",
        "stock_code",
        "invoice_date",
        ts.alias("invoice_ts"),
        epoch_seconds(ts).alias("epoch_s"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofyear(day).alias("day_of_year"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
    )


def time_zones(lines: DataFrame, zone: str = "America/Los_Angeles") -> DataFrame:
    ts = invoice_time()
    return lines.select(
        "invoice_no",
        "stock_code",
        ts.alias("invoice_ts"),
        local_to_utc(ts, zone).alias("utc_ts"),
        utc_to_local(ts, zone).alias("local_ts"),
    )


def line_totals(lines: DataFrame) -> DataFrame:
    out = lines.withColumnsRenamed({"invoice_no": "invoice"}).drop("description")
    out = out.withColumns({"line_total": F.col("quantity").cast("double") * F.col("unit_price")})
    return out.select("invoice", "stock_code", "quantity", "unit_price", "line_total")


def cast_prices(lines: DataFrame) -> DataFrame:
    out = cast_columns(lines, {"unit_price": "bigint", "quantity": "string", "customer_id": "string"})
    return out.select(
        "invoice_no",
        "stock_code",
        F.col("unit_price").alias("price_whole"),
        F.col("quantity").alias("quantity_text"),
        F.col("customer_id").alias("customer_text"),
    )


def country_regions(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    regions = spark.createDataFrame(COUNTRY_REGIONS, "region_country string, sales_region string")
    joined = broadcast_join(lines, regions, "country", "region_country", known_rows=len(COUNTRY_REGIONS))
    return joined.select("invoice_no", "stock_code", "quantity", "country", "region_country", "sales_region")


def invoice_quantity_fold(lines: DataFrame, chunk_rows: int = FOLD_CHUNK_ROWS) -> DataFrame:
    """Per invoice, the line count and the left fold of addition over its quantities.

    Addition is associative, so each invoice's lines are cut into slices of at
    most ``chunk_rows`` consecutive rows of one input task, each slice's quantity
    list is folded, and the slice results are added up. A slice never spans two
    tasks, so its list is complete after the map-side partial aggregate, and a
    hot invoice (or the NULL-invoice group) never becomes one unbounded list.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be at least 1")
    sliced = lines.select(
        "invoice_no", "quantity", F.floor(F.monotonically_increasing_id() / F.lit(chunk_rows)).alias("slice")
    )
    partial = sliced.groupBy("invoice_no", "slice").agg(
        F.count(F.lit(1)).alias("n"),
        array_fold(
            F.collect_list(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint"), lambda acc, q: acc + q
        ).alias("folded"),
    )
    return partial.groupBy("invoice_no").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.sum("folded").cast("bigint").alias("total_quantity")
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines and revenue per (country, day), with each country's running revenue over its days.

    The running sum is a window over the daily totals, at most one row per
    country and day, never over the raw lines.
    """
    day = epoch_to_utc_date(epoch_seconds(invoice_time()))
    daily = (
        lines.select("country", day.alias("invoice_day"), (F.col("quantity") * F.col("unit_price")).alias("amount"))
        .where(F.col("invoice_day").isNotNull())
        .groupBy("country", "invoice_day")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
    )
    w = Window.partitionBy("country").orderBy("invoice_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


def stock_lookup(lines: DataFrame, code: str = DEFAULT_STOCK_CODE) -> DataFrame:
    """Every line whose stock code equals ``code`` exactly; the filter reaches the file scan."""
    return lines.where(F.col("stock_code") == F.lit(code))


# --- named queries ---------------------------------------------------------


def read_partition(spark: SparkSession, path: str, column: str, value: str) -> DataFrame:
    """Rows of a partitioned folder whose partition ``column`` equals ``value`` exactly.

    The filter is on the partition column, so only that partition's files are listed and read.
    """
    table = read_partitioned(spark, path, [column]).where(F.col(column) == F.lit(value))
    return table.select(*RETAIL_COLUMNS)


def parse_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Per-invoice JSON arrays of lines back to one row per line, with a declared element type."""
    element = "stock_code string, quantity int, unit_price double"
    return parse_json_array_rows(invoices, "lines_json", element, keep=["invoice_no"])


def retail_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of retail lines."""
    return retail_lines(spark, base_dir).agg(F.count(F.lit(1)).alias("rows"))


def retail_limit_rows(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """Any n retail lines, with no order promised."""
    return retail_lines(spark, base_dir).limit(n)


def retail_repartition(spark: SparkSession, base_dir: str, n: int = 16) -> DataFrame:
    """Round-robin redistribution of whole lines into ``n`` partitions, balanced whatever the key skew.

    The redistributed lines are written to the checkpoint folder; the partitions are counted there.
    """
    checkpoint_root(spark)
    spread = retail_lines(spark, base_dir).repartition(n).checkpoint()
    partitions = spread.rdd.getNumPartitions()
    return spread.agg(F.lit(partitions).cast("int").alias("partitions"), F.count(F.lit(1)).alias("rows"))


def partition_row_counts(df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition id of ``df``, which has ``partitions`` partitions; empty ones give 0."""
    spark = df.sparkSession
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    # at most ``partitions`` rows: one per partition id
    return ids.join(F.broadcast(counts), on="partition_id", how="left").select(
        "partition_id", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def retail_partition_row_counts(spark: SparkSession, base_dir: str, partitions: int = 16) -> DataFrame:
    """Rows per partition after hashing lines on stock code, empty partitions included, to show skew."""
    by_code = retail_lines(spark, base_dir).repartition(partitions, "stock_code")
    return partition_row_counts(by_code, partitions)


def retail_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines with a line total and a renamed invoice column, the description dropped."""
    return line_totals(retail_lines(spark, base_dir))


def retail_cast_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines with prices truncated to whole numbers and quantity and customer as text."""
    return cast_prices(retail_lines(spark, base_dir))


def retail_invoice_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's invoice time parsed, with epoch seconds and calendar parts."""
    return invoice_dates(retail_lines(spark, base_dir))


def retail_time_zones(spark: SparkSession, base_dir: str, zone: str = "America/Los_Angeles") -> DataFrame:
    """Invoice times converted between a named zone and UTC in both directions."""
    return time_zones(retail_lines(spark, base_dir), zone)


def retail_country_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines joined to a small literal table of sales regions, broadcast after a size check."""
    return country_regions(retail_lines(spark, base_dir))


def retail_invoice_quantity_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per invoice, its line count and the fold of its quantities into a total."""
    return invoice_quantity_fold(retail_lines(spark, base_dir))


def retail_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and revenue per country and day, with each country's running revenue."""
    return daily_revenue(retail_lines(spark, base_dir))


def retail_stock_lookup(spark: SparkSession, base_dir: str, code: str = DEFAULT_STOCK_CODE) -> DataFrame:
    """Every line of one stock code; the filter reaches the Parquet scan."""
    return stock_lookup(retail_lines(spark, base_dir), code)


def retail_sql_view(spark: SparkSession, base_dir: str, view: str = "retail_lines_view") -> DataFrame:
    """Retail lines named as a session view and queried in SQL per country."""
    sql = f"""
        SELECT country, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
               SUM(quantity * unit_price) AS revenue
        FROM {view} WHERE quantity > 0 GROUP BY country
    """
    return temp_view_sql(spark, {view: retail_lines(spark, base_dir)}, sql)


def retail_formula_columns(spark: SparkSession, lines: DataFrame, formula_file: str) -> DataFrame:
    """Adds the columns configured in ``formula_file`` after the shown retail columns."""
    base = lines.select("invoice_no", "stock_code", "quantity", "unit_price")
    return formula_columns(base, read_formulas(spark, formula_file))


def retail_parquet_roundtrip(
    spark: SparkSession, base_dir: str, dest: str | None = None, codec: str = "snappy"
) -> DataFrame:
    """Retail lines written as compressed Parquet and read back unchanged."""
    return parquet_roundtrip(retail_lines(spark, base_dir), dest or scratch_dir(spark, "retail-parquet"), codec)


def retail_orc_lookup(
    spark: SparkSession, base_dir: str, code: str = DEFAULT_STOCK_CODE, dest: str | None = None
) -> DataFrame:
    """Retail lines stored as ORC with a bloom filter on stock code, then one code looked up."""
    path = dest or scratch_dir(spark, "retail-orc")
    orc_sink_with_bloom(retail_lines(spark, base_dir), path, ["stock_code"])
    return orc_lookup(spark, path, "stock_code", code)


# --- reference SQL (DuckDB) ------------------------------------------------

_TS = "try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M')"

INVOICE_DATES_SQL = f"""
SELECT invoice_no, stock_code, invoice_date, ts AS invoice_ts, CAST(epoch(ts) AS BIGINT) AS epoch_s,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(dayofyear(ts) AS INTEGER) AS day_of_year, strftime(ts, '%Y-%m') AS year_month
FROM (SELECT *, {_TS} AS ts FROM retail_lines)
"""

LINE_TOTALS_SQL = """
SELECT invoice_no AS invoice, stock_code, quantity, unit_price, quantity * unit_price AS line_total FROM retail_lines
"""

CAST_PRICES_SQL = """
SELECT invoice_no, stock_code, CAST(trunc(unit_price) AS BIGINT) AS price_whole,
       CAST(quantity AS VARCHAR) AS quantity_text, CAST(customer_id AS VARCHAR) AS customer_text
FROM retail_lines
"""

COUNTRY_REGIONS_SQL = """
SELECT l.invoice_no, l.stock_code, l.quantity, l.country, r.region_country, r.sales_region
FROM retail_lines l JOIN (VALUES ('United Kingdom', 'home'), ('Germany', 'export'), ('France', 'export'))
     AS r(region_country, sales_region) ON l.country = r.region_country
"""

QUANTITY_FOLD_SQL = """
SELECT invoice_no, COUNT(*) AS n_lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity
FROM retail_lines GROUP BY invoice_no
"""

DAILY_REVENUE_SQL = f"""
SELECT country, invoice_day, lines, revenue,
       SUM(revenue) OVER (PARTITION BY country ORDER BY invoice_day) AS running_revenue
FROM (SELECT country, CAST({_TS} AS DATE) AS invoice_day, COUNT(*) AS lines, SUM(quantity * unit_price) AS revenue
      FROM retail_lines WHERE {_TS} IS NOT NULL GROUP BY ALL)
"""

STOCK_LOOKUP_SQL = "SELECT * FROM retail_lines WHERE stock_code = '47566'"

ROW_COUNT_SQL = "SELECT COUNT(*) AS rows FROM retail_lines"

SQL_VIEW_SQL = """
SELECT country, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       SUM(quantity * unit_price) AS revenue
FROM retail_lines WHERE quantity > 0 GROUP BY country
"""

PARQUET_ROUNDTRIP_SQL = "SELECT * FROM retail_lines"

ORC_LOOKUP_SQL = STOCK_LOOKUP_SQL

REPARTITION_SQL = "SELECT CAST(16 AS INTEGER) AS partitions, COUNT(*) AS rows FROM retail_lines"

TIME_ZONES_SQL = f"""
SELECT invoice_no, stock_code, invoice_ts,
       CASE WHEN CAST(timezone('America/Los_Angeles', timezone('UTC', later - INTERVAL 1 HOUR)) AS TIMESTAMP)
                 = invoice_ts
            THEN later - INTERVAL 1 HOUR ELSE later END AS utc_ts,
       local_ts
FROM (SELECT invoice_no, stock_code, ts AS invoice_ts,
             -- an ambiguous autumn wall-clock time resolves to the later instant here; the CASE takes the earlier
             CAST(timezone('UTC', timezone('America/Los_Angeles', ts)) AS TIMESTAMP) AS later,
             CAST(timezone('America/Los_Angeles', timezone('UTC', ts)) AS TIMESTAMP) AS local_ts
      FROM (SELECT *, {_TS} AS ts FROM retail_lines))
"""
