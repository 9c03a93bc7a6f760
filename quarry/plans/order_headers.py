"""Order header jobs: helper columns, UDFs from SQL, statistics, NULL profiles, top-k, fingerprints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numeric import int_divide, pair_mean
from quarry.functions.text import strip_dashes
from quarry.functions.udfs import register_udf
from quarry.operators.aggregates import null_counts, pearson, rows_by_nulls
from quarry.operators.quality import table_fingerprint
from quarry.session import load_table, table_path
from quarry.sources.files import parquet_scan_schema

# the three columns read through a declared schema
ORDER_SUBSET_DDL = "sales_order_id bigint, customer_id bigint, sub_total double"

FINGERPRINT_COLUMNS = [
    "sales_order_id", "revision_number", "status", "sales_order_number", "account_number", "customer_id",
]


def order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "order_headers")


def helper_columns(orders: DataFrame) -> DataFrame:
    """Pair mean of tax and freight, the account number without dashes, an integer quotient."""
    return orders.select(
        "sales_order_id",
        pair_mean("tax_amt", "freight").alias("tax_freight_mean"),
        strip_dashes("account_number").alias("account_plain"),
        int_divide("sales_order_id", "revision_number").alias("id_div_revision"),
    )


def tax_freight_stats(orders: DataFrame) -> DataFrame:
    return orders.agg(
        F.stddev_samp("tax_amt").alias("std_tax"),
        F.avg("tax_amt").alias("mean_tax"),
        F.sum_distinct("tax_amt").alias("sum_distinct_tax"),
        F.min("freight").alias("min_freight"),
        F.max("freight").alias("max_freight"),
        pearson(F.col("tax_amt"), F.col("freight")).alias("corr_tax_freight"),
    )


def top_k_subtotal(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest subtotals, ties by order id; the planner keeps only k rows per task."""
    order = [F.col("sub_total").desc_nulls_last(), F.col("sales_order_id").asc()]
    top = orders.orderBy(*order).limit(k)
    # k rows at most, so numbering them in one partition is cheap
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "sales_order_id", "customer_id", "sub_total"
    )


# --- named queries ---------------------------------------------------------


def order_udfs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order helper values as built-in expressions: a pair mean, a plain account number and an integer quotient."""
    return helper_columns(order_headers(spark, base_dir))


def order_udf_sql(spark: SparkSession, base_dir: str, view: str = "order_headers_v") -> DataFrame:
    """Registers ``pair_mean`` for SQL and calls it over the order headers."""

    # defined here, not at module level, so that it travels to the Python
    # workers by value and they need not have this package installed
    def pair_mean_batch(a: pd.Series, b: pd.Series) -> pd.Series:
        return (a + b) / 2.0

    register_udf(spark, "pair_mean", pair_mean_batch, T.DoubleType())
    spark.read.parquet(table_path(base_dir, "order_headers")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT sales_order_id, pair_mean(tax_amt, freight) AS sql_mean FROM {view}")


def order_tax_freight_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of tax and freight over all orders, in one row."""
    return tax_freight_stats(order_headers(spark, base_dir))


def order_tables_incomplete_rows(spark: SparkSession, base_dir: str, tables: Sequence[str] = ("order_headers", "products")) -> DataFrame:
    """For each table of the order database, its rows by the number of their columns that are NULL."""
    profiles = [rows_by_nulls(load_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "null_columns", "rows") for t in tables]
    return reduce(DataFrame.unionByName, profiles)


def order_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count of every order-header column, in one row."""
    return null_counts(order_headers(spark, base_dir))


def order_top_k(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k orders with the largest subtotal, ties by order id."""
    return top_k_subtotal(order_headers(spark, base_dir), k)


def orders_parquet_declared(spark: SparkSession, base_dir: str, ddl: str = ORDER_SUBSET_DDL) -> DataFrame:
    """Chosen order columns through a declared schema; a wrong declared type fails when rows are read."""
    return parquet_scan_schema(spark, table_path(base_dir, "order_headers"), ddl)


def order_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and an order-independent fingerprint of chosen order columns."""
    return table_fingerprint(order_headers(spark, base_dir), FINGERPRINT_COLUMNS)


# --- reference SQL (DuckDB) ------------------------------------------------

UDFS_SQL = """
SELECT sales_order_id, (tax_amt + freight) / 2.0 AS tax_freight_mean,
       replace(account_number, '-', '') AS account_plain,
       CASE WHEN revision_number <> 0 THEN CAST(trunc(sales_order_id / revision_number) AS BIGINT) END AS id_div_revision
FROM order_headers
"""

PARQUET_DECLARED_SQL = "SELECT sales_order_id, customer_id, sub_total FROM order_headers"

UDF_SQL_SQL = "SELECT sales_order_id, (tax_amt + freight) / 2.0 AS sql_mean FROM order_headers"

TAX_FREIGHT_STATS_SQL = """
SELECT stddev_samp(tax_amt) AS std_tax, AVG(tax_amt) AS mean_tax, SUM(DISTINCT tax_amt) AS sum_distinct_tax,
       MIN(freight) AS min_freight, MAX(freight) AS max_freight,
       CASE WHEN stddev_samp(tax_amt) FILTER (WHERE freight IS NOT NULL) > 0
             AND stddev_samp(freight) FILTER (WHERE tax_amt IS NOT NULL) > 0
            THEN corr(tax_amt, freight) END AS corr_tax_freight
FROM order_headers
"""

TABLE_COLUMNS = {
    "order_headers": (
        "sales_order_id revision_number order_date due_date ship_date status online_order_flag sales_order_number "
        "purchase_order_number account_number customer_id ship_method sub_total tax_amt freight comment"
    ),
    "products": (
        "product_id name product_number color standard_cost list_price size weight product_category_id "
        "product_model_id sell_start_date sell_end_date discontinued_date"
    ),
}
NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in columns.split())} AS null_columns FROM {table}"
    for table, columns in TABLE_COLUMNS.items()
)
INCOMPLETE_ROWS_SQL = f"SELECT table_name, null_columns, COUNT(*) AS rows FROM ({NULLS_SQL}) GROUP BY table_name, null_columns"

NULL_PROFILE_SQL = """
SELECT COUNT(*) - COUNT(sales_order_id) AS sales_order_id, COUNT(*) - COUNT(revision_number) AS revision_number,
       COUNT(*) - COUNT(order_date) AS order_date, COUNT(*) - COUNT(due_date) AS due_date,
       COUNT(*) - COUNT(ship_date) AS ship_date, COUNT(*) - COUNT(status) AS status,
       COUNT(*) - COUNT(online_order_flag) AS online_order_flag,
       COUNT(*) - COUNT(sales_order_number) AS sales_order_number,
       COUNT(*) - COUNT(purchase_order_number) AS purchase_order_number,
       COUNT(*) - COUNT(account_number) AS account_number, COUNT(*) - COUNT(customer_id) AS customer_id,
       COUNT(*) - COUNT(ship_method) AS ship_method, COUNT(*) - COUNT(sub_total) AS sub_total,
       COUNT(*) - COUNT(tax_amt) AS tax_amt, COUNT(*) - COUNT(freight) AS freight,
       COUNT(*) - COUNT(comment) AS comment
FROM order_headers
"""

TOP_K_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sub_total DESC NULLS LAST, sales_order_id) AS INTEGER) AS position,
       sales_order_id, customer_id, sub_total
FROM order_headers ORDER BY sub_total DESC NULLS LAST, sales_order_id LIMIT 5
"""

FINGERPRINT_SQL = """
SELECT COUNT(*) AS rows,
       CAST(COALESCE(SUM(CAST(CAST('0x' || substr(md5(concat_ws('|',
            COALESCE(CAST(sales_order_id AS VARCHAR), 'null'), COALESCE(CAST(revision_number AS VARCHAR), 'null'),
            COALESCE(CAST(status AS VARCHAR), 'null'), COALESCE(sales_order_number, 'null'),
            COALESCE(account_number, 'null'), COALESCE(CAST(customer_id AS VARCHAR), 'null'))), 1, 15)
            AS UBIGINT) AS HUGEINT)), 0) AS DECIMAL(38,0)) AS fingerprint
FROM order_headers
"""
