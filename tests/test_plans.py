"""The physical plans the jobs are meant to get: pushed filters, pruned columns, bounded broadcasts,
no Python where built-in expressions do, and no whole table in one partition."""

from __future__ import annotations

import re

from quarry.plans import ledger, order_headers, retail
from tests.conftest import data_dir


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> str:
    return re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)


def test_lookup_filter_reaches_the_scan(spark):
    plan = _plan(retail.retail_stock_lookup(spark, data_dir("sf0.001")))
    assert "EqualTo(stock_code,47566)" in plan


def test_projection_reads_only_needed_columns(spark):
    schema = _read_schema(_plan(retail.retail_line_totals(spark, data_dir("sf0.001"))))
    assert schema == "struct<invoice_no:bigint,stock_code:string,quantity:int,unit_price:double>"


def test_literal_regions_are_broadcast(spark):
    plan = _plan(retail.retail_country_regions(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_helper_columns_need_no_python(spark):
    plan = _plan(order_headers.order_udfs(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan


def test_sql_function_is_vectorised(spark):
    plan = _plan(order_headers.order_udf_sql(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_global_running_range_keeps_rows_spread(spark):
    plan = _plan(ledger.ledger_global_running_range(spark, data_dir("sf0.001"))).lower()
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("exchange singlepartition"):
            # only per-bucket totals, one row per bucket, meet in one partition
            assert lines[i + 1].startswith("hashaggregate(keys=[__seq_bucket#"), lines[i + 1]
