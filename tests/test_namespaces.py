"""Namespaces and catalog tables."""

from __future__ import annotations

import pytest

from quarry.plans import namespaces
from quarry.sources.catalog import drop_tables, namespace_name
from tests.conftest import assert_same_bag, data_dir


def test_namespace_tables(spark):
    base = data_dir("sf0.001")
    before = spark.catalog.currentDatabase()
    out = namespaces.namespace_tables(spark, base)
    assert spark.catalog.currentDatabase() == before
    assert_same_bag(out, namespaces.NAMESPACE_TABLES_SQL, base)
    # a second run in the same session gives the same rows
    assert_same_bag(namespaces.namespace_tables(spark, base), namespaces.NAMESPACE_TABLES_SQL, base)


def test_namespace_name_and_empty_arguments(spark):
    assert namespace_name("lab data-2024") == "lab_data_2024"
    with pytest.raises(ValueError):
        namespace_name("")
    with pytest.raises(ValueError):
        drop_tables(spark, "lab_data_2024", [])
