"""What customers buy together and what they bring back."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sequence import sequence_rows
from quarry.plans.retail import _TS, invoice_time, retail_lines

PURCHASE_COLUMNS = ["invoice_no", "stock_code", "customer_id", "quantity"]


def return_purchases(lines: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier purchase of the same product.

    Returns and purchases of a customer and product are put in one order by time, a return before
    purchases of the same minute, and the latest purchase is carried along that order. So no return
    is joined to all purchases that fit, and a customer with very many lines spans many tasks.
    Returns without a customer, product or time keep NULLs in place of a purchase.
    """
    timed = lines.select(*PURCHASE_COLUMNS, invoice_time().alias("ts"))
    fits = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("ts").isNotNull()
    returns = timed.where("quantity < 0").withColumn("bought", F.lit(None).cast("struct<ts:timestamp,invoice_no:bigint>"))
    purchases = (
        timed.where((F.col("quantity") > 0) & fits)
        .groupBy("stock_code", "customer_id", "ts")
        .agg(F.max("invoice_no").alias("invoice_no"))
        .withColumn("bought", F.struct("ts", "invoice_no"))
    )
    both = returns.where(fits).unionByName(purchases, allowMissingColumns=True)
    order = [F.col("ts"), F.col("bought").isNotNull()]
    matched = sequence_rows(both, ["customer_id", "stock_code"], order, {"latest": ("max", F.col("bought"))}).where("bought is null")
    unmatched = returns.where(~fits).withColumn("latest", F.col("bought"))
    return matched.drop("position").unionByName(unmatched).select(
        *PURCHASE_COLUMNS, F.col("ts").alias("return_ts"),
        F.col("latest.invoice_no").alias("purchase_invoice_no"), F.col("latest.ts").alias("purchase_ts"),
    )


def products_together(lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every set of products that stands complete on at least ``min_share`` of all invoices with a purchase.

    Products that are too rare by themselves are in no such set, so they are left out before an
    invoice's products are gathered: few are left, however long the invoice.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    bought = lines.where("quantity > 0 and invoice_no is not null and stock_code is not null").select("invoice_no", "stock_code").distinct()
    total = bought.select("invoice_no").distinct().count()
    # a share such as 0.07 is meant as written, not as the nearest binary fraction
    needed = max(1, math.ceil(Fraction(str(min_share)) * total))
    common = bought.groupBy("stock_code").agg(F.count("*").alias("invoices")).where(F.col("invoices") >= needed).select("stock_code")
    baskets = bought.join(common, "stock_code").groupBy("invoice_no").agg(F.collect_list("stock_code").alias("items")).select("items")
    n_baskets = baskets.count()
    if not n_baskets:
        return lines.sparkSession.createDataFrame([], "items array<string>, invoices bigint, share double")
    # half an invoice below the least count, so that rounding can't move it
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n_baskets).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("invoices"), (F.col("freq") / F.lit(total)).alias("share")
    )


# --- named queries ---------------------------------------------------------


def retail_return_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each returned retail line with the purchase it most likely takes back."""
    return return_purchases(retail_lines(spark, base_dir))


def retail_products_together(spark: SparkSession, base_dir: str, min_share: float = 0.05) -> DataFrame:
    """Sets of products that are often bought together on one invoice."""
    return products_together(retail_lines(spark, base_dir), min_share)


# --- reference SQL (DuckDB) ------------------------------------------------

RETURN_PURCHASES_SQL = f"""
WITH timed AS (SELECT *, {_TS} AS ts FROM retail_lines),
     bought AS (SELECT customer_id, stock_code, ts, MAX(invoice_no) AS invoice_no FROM timed
                WHERE quantity > 0 AND ts IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL GROUP BY ALL)
SELECT r.invoice_no, r.stock_code, r.customer_id, r.quantity, r.ts AS return_ts,
       b.invoice_no AS purchase_invoice_no, b.ts AS purchase_ts
FROM (SELECT * FROM timed WHERE quantity < 0) r
ASOF LEFT JOIN bought b ON r.customer_id = b.customer_id AND r.stock_code = b.stock_code AND r.ts > b.ts
"""
