"""Customers with what other tables know about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.joins import join_drop_right_key
from quarry.session import load_table


def customer_nations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer with the name of their nation; the nation's key appears once."""
    customers = load_table(spark, base_dir, "customer").select("c_custkey", "c_name", "c_nationkey")
    nations = load_table(spark, base_dir, "nation").select("n_nationkey", "n_name")
    return join_drop_right_key(customers, nations, "c_nationkey", "n_nationkey")


# --- reference SQL (DuckDB) ------------------------------------------------

NATIONS_SQL = """
SELECT c_custkey, c_name, c_nationkey, n_name FROM customer JOIN nation ON c_nationkey = n_nationkey
"""
