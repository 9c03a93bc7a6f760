"""Ledger windows: the skew-safe operators against DuckDB's window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.sequence import sequence_rows
from quarry.plans import ledger
from tests.conftest import ORACLE_DIRS, assert_same_bag, data_dir

CASES = [
    (ledger.ledger_running_total, ledger.RUNNING_TOTAL_SQL),
    (ledger.ledger_running_stats, ledger.RUNNING_STATS_SQL),
    (ledger.ledger_sliding_stats, ledger.SLIDING_STATS_SQL),
    (ledger.ledger_row_number, ledger.ROW_NUMBER_SQL),
    (ledger.ledger_lead_lag, ledger.LEAD_LAG_SQL),
    (ledger.ledger_first_last_rows, ledger.FIRST_LAST_ROWS_SQL),
    (ledger.ledger_first_last_range, ledger.FIRST_LAST_RANGE_SQL),
    (ledger.ledger_dense_rank, ledger.DENSE_RANK_SQL),
    (ledger.ledger_global_running_rows, ledger.GLOBAL_RUNNING_ROWS_SQL),
    (ledger.ledger_global_running_range, ledger.GLOBAL_RUNNING_RANGE_SQL),
    (ledger.ledger_parse_dates, ledger.PARSE_DATES_SQL),
]


@pytest.mark.parametrize("which", ORACLE_DIRS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_ledger_matches_sql(spark, which, query, sql):
    base = data_dir(which)
    assert_same_bag(query(spark, base), sql, base)


def test_hand_worked_account(spark):
    # one account of six entries with hand-computed running and three-entry totals
    rows = [(1, "2024-03-02", 12.5), (1, "2024-03-09", -4.0), (1, "2024-03-11", 31.0),
            (1, "2024-04-01", 0.5), (1, "2024-04-20", -18.0), (1, "2024-05-07", 9.25)]
    txns = spark.createDataFrame(rows, "account_id bigint, tran_date string, tran_amt double").select(
        "account_id", F.to_date("tran_date").alias("tran_date"), "tran_amt"
    )
    got = ledger.running_total(txns).orderBy("tran_date").collect()
    assert [r.running_total for r in got] == [12.5, 8.5, 39.5, 40.0, 22.0, 31.25]
    slid = ledger.sliding(txns).orderBy("row_num").collect()
    assert [r.sliding_sum for r in slid] == [12.5, 8.5, 39.5, 27.5, 13.5, -8.25]


def test_hot_key_split_over_buckets(spark):
    # one key holding most rows, including a long run of identical rows
    rows = [(1, 7.0)] * 300 + [(1, float(i)) for i in range(200)] + [(2, 1.0)] * 5 + [(None, 2.0)] * 3
    df = spark.createDataFrame(rows, "k bigint, v double")
    out = sequence_rows(df, ["k"], [F.col("v").asc_nulls_first()], running={"s": ("sum", F.col("v"))}, num_buckets=7)
    got = {(r.k, r.position): r.s for r in out.collect()}
    assert sorted(p for (k, p) in got if k == 1) == list(range(1, 501))
    ordered = sorted(v for k, v in rows if k == 1)
    running, acc = [], 0.0
    for v in ordered:
        acc += v
        running.append(acc)
    assert [got[(1, p)] for p in range(1, 501)] == running
    assert sorted(p for (k, p) in got if k is None) == [1, 2, 3]


def test_global_sequence_has_no_single_partition_exchange(spark):
    base = data_dir("sf0.001")
    plan = ledger.ledger_global_running_rows(spark, base)._jdf.queryExecution().executedPlan().toString().lower()
    # the rows were range-partitioned into buckets before the checkpoint; the windows run per bucket
    assert "hashpartitioning(__seq_bucket" in plan
    # only the per-bucket totals, one row per bucket, ever meet in one partition
    lines = [line.strip(" +-:") for line in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("exchange singlepartition"):
            assert lines[i + 1].startswith("hashaggregate(keys=[__seq_bucket#"), lines[i + 1]
