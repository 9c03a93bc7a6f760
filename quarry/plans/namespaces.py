"""Namespaces: create one from a free-form name, save tables there, drop some by list, list the rest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.session import load_table
from quarry.sources.catalog import drop_tables, ensure_namespace, list_tables, quote_ident, save_tables

DEFAULT_NAMESPACE = "lab data-2024"


def save_then_drop(
    spark: SparkSession, free_form: str, tables: Mapping[str, DataFrame], drop: Sequence[str]
) -> DataFrame:
    """Save ``tables`` into the namespace named from ``free_form``, drop ``drop``, list what remains.

    The namespace is selected while the tables are saved and the previous
    current namespace is restored afterwards, also on failure.
    """
    previous = spark.catalog.currentDatabase()
    namespace = ensure_namespace(spark, free_form)
    try:
        spark.sql(f"USE {quote_ident(namespace)}")
        save_tables(spark, namespace, tables)
        drop_tables(spark, namespace, drop)
    finally:
        spark.sql(f"USE {quote_ident(previous)}")
    return list_tables(spark, namespace)


def namespace_tables(spark: SparkSession, base_dir: str, free_form: str = DEFAULT_NAMESPACE) -> DataFrame:
    """A namespace from a free-form name, three tables saved there, two dropped by list, the rest listed."""
    tables = {name: load_table(spark, base_dir, name) for name in ("products", "order_headers", "ratings")}
    return save_then_drop(spark, free_form, tables, ["order_headers", "ratings"])


NAMESPACE_TABLES_SQL = "SELECT 'lab_data_2024' AS namespace, 'products' AS table_name"
