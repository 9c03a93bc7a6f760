"""Catalog work: session and application views, cached tables, namespaces, registered folders."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def quote_ident(name: str) -> str:
    """A back-quoted identifier, with embedded back quotes doubled."""
    return "`" + name.replace("`", "``") + "`"


def qualified(namespace: str | None, table: str) -> str:
    return f"{quote_ident(namespace)}.{quote_ident(table)}" if namespace else quote_ident(table)


def temp_view_sql(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Name each frame as a session view, then run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def share_application_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a view every session of this application can read; returns its qualified name."""
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def cache_as(df: DataFrame, name: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Drop any cache held under ``name``, register ``df`` as that view and cache it at ``level``."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        spark.catalog.uncacheTable(name)
    df.createOrReplaceTempView(name)
    spark.catalog.cacheTable(name, level)
    return spark.table(name)


def namespace_name(free_form: str) -> str:
    """Every character that is not an ASCII letter or digit becomes ``_``."""
    if not free_form:
        raise ValueError("namespace name is empty")
    return re.sub(r"[^0-9A-Za-z]", "_", free_form)


def ensure_namespace(spark: SparkSession, free_form: str) -> str:
    """Create the namespace named from ``free_form`` if absent; returns its name."""
    name = namespace_name(free_form)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}")
    return name


def save_tables(spark: SparkSession, namespace: str, tables: Mapping[str, DataFrame]) -> None:
    """Save each frame as a managed table of that name in ``namespace``, replacing it."""
    for table, df in tables.items():
        df.write.mode("overwrite").saveAsTable(qualified(namespace, table))


def drop_tables(spark: SparkSession, namespace: str, tables: Sequence[str]) -> None:
    """Drop the listed tables of ``namespace``; empty arguments are refused."""
    if not namespace:
        raise ValueError("namespace is empty")
    if not tables:
        raise ValueError("table list is empty")
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(namespace, table)}")


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Catalog tables of ``namespace`` (session views left out) as (namespace, table_name)."""
    shown = spark.sql(f"SHOW TABLES IN {quote_ident(namespace)}")
    return shown.where("NOT isTemporary").selectExpr("namespace", "tableName AS table_name")


def register_folder(
    spark: SparkSession, name: str, path: str, fmt: str = "parquet", namespace: str | None = None
) -> DataFrame:
    """Register existing files as an external table (replacing any of that name) and make partitions visible."""
    full = qualified(namespace, name)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(f"{namespace}.{name}" if namespace else name, path=path, source=fmt)
    table = f"{namespace}.{name}" if namespace else name
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    return spark.table(table)
