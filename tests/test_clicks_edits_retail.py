"""Clickstream, wiki edit, retail and device event jobs against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import clickstream, device_events, page_edits, retail
from tests.conftest import ORACLE_DIRS, assert_same_bag, data_dir

CASES = [
    (clickstream.clickstream_type_counts, clickstream.TYPE_COUNTS_SQL),
    (clickstream.clickstream_top_targets, clickstream.TOP_TARGETS_SQL),
    (clickstream.clickstream_contract_check, clickstream.CONTRACT_CHECK_SQL),
    (page_edits.page_edits_geo_select, page_edits.GEO_SELECT_SQL),
    (page_edits.page_edits_drop_nested_fields, page_edits.DROP_NESTED_SQL),
    (page_edits.page_edits_flatten, page_edits.FLATTEN_SQL),
    (page_edits.page_edits_timestamp_parse, page_edits.TIMESTAMP_PARSE_SQL),
    (page_edits.page_edits_language_stats, page_edits.LANGUAGE_STATS_SQL),
    (page_edits.page_edits_top_pages, page_edits.TOP_PAGES_SQL),
    (retail.retail_invoice_dates, retail.INVOICE_DATES_SQL),
    (retail.retail_line_totals, retail.LINE_TOTALS_SQL),
    (retail.retail_cast_prices, retail.CAST_PRICES_SQL),
    (retail.retail_country_regions, retail.COUNTRY_REGIONS_SQL),
    (retail.retail_invoice_quantity_fold, retail.QUANTITY_FOLD_SQL),
    (retail.retail_daily_revenue, retail.DAILY_REVENUE_SQL),
    (retail.retail_stock_lookup, retail.STOCK_LOOKUP_SQL),
    (retail.retail_row_count, retail.ROW_COUNT_SQL),
    (retail.retail_sql_view, retail.SQL_VIEW_SQL),
    (retail.retail_parquet_roundtrip, retail.PARQUET_ROUNDTRIP_SQL),
    (retail.retail_orc_lookup, retail.ORC_LOOKUP_SQL),
    (retail.retail_repartition, retail.REPARTITION_SQL),
    (retail.retail_time_zones, retail.TIME_ZONES_SQL),
    (device_events.device_events_daily_counts, device_events.DAILY_COUNTS_SQL),
    (device_events.device_events_dedupe, device_events.DEDUPE_SQL),
    (device_events.device_events_epoch_format, device_events.EPOCH_FORMAT_SQL),
    (device_events.device_events_lateness, device_events.LATENESS_SQL),
]


@pytest.mark.parametrize("which", ORACLE_DIRS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, which, query, sql):
    base = data_dir(which)
    assert_same_bag(query(spark, base), sql, base)


def test_edit_json_round_trip(spark):
    base = data_dir("odd")
    edits = page_edits.page_edits(spark, base)
    bodies = page_edits.page_edits_to_json(spark, base)
    back = bodies.select("edit_id", F.from_json("body", edits.schema).alias("r")).select("r.*")
    assert back.exceptAll(edits).count() == 0 and edits.exceptAll(back).count() == 0


def test_epoch_units_agree(spark):
    base = data_dir("odd")
    secs = device_events.epoch_texts(device_events.device_events(spark, base))
    millis = device_events.epoch_texts(
        device_events.device_events(spark, base).withColumn("time", F.col("time") * 1000), unit="ms"
    )
    cols = ["event_id", "ts_text", "us_text", "us_short", "event_date"]
    assert secs.select(cols).exceptAll(millis.select(cols)).count() == 0


def test_dedupe_is_idempotent(spark):
    once = device_events.device_events_dedupe(spark, data_dir("odd"))
    twice = device_events.dedupe(once)
    assert once.count() == twice.count() == once.select("event_id").distinct().count()


def test_repartition_is_balanced(spark):
    base = data_dir("sf0.001")
    spread = retail.retail_lines(spark, base).repartition(16)
    assert spread.rdd.getNumPartitions() == 16
    sizes = [r["rows"] for r in retail.partition_row_counts(spread, 16).collect()]
    assert max(sizes) - min(sizes) <= 1
    row = retail.retail_repartition(spark, base).collect()[0]
    assert row.partitions == 16 and row.rows == retail.retail_lines(spark, base).count()


def test_partition_counts_keep_empty_partitions(spark):
    df = spark.createDataFrame([(1,)] * 10, "a int").repartition(3, "a")
    got = retail.partition_row_counts(df, 3).collect()
    assert sorted(r.partition_id for r in got) == [0, 1, 2]
    assert sum(r.rows for r in got) == 10 and sorted(r.rows for r in got) == [0, 0, 10]


def test_time_zone_gap_and_law(spark):
    rows = [("3/10/2024 2:30",), ("11/3/2024 1:30",), ("1/15/2024 12:00",), ("7/15/2024 12:00",)]
    lines = spark.createDataFrame(rows, "invoice_date string").select(
        F.lit(1).cast("bigint").alias("invoice_no"), F.lit("x").alias("stock_code"), "invoice_date"
    )
    got = {r.invoice_ts: r for r in retail.time_zones(lines).collect()}
    assert got[dt.datetime(2024, 1, 15, 12, 0)].utc_ts == dt.datetime(2024, 1, 15, 20, 0)
    assert got[dt.datetime(2024, 7, 15, 12, 0)].utc_ts == dt.datetime(2024, 7, 15, 19, 0)
    # 02:30 does not exist on the spring-forward day: moved forward by the hour
    assert got[dt.datetime(2024, 3, 10, 2, 30)].utc_ts == dt.datetime(2024, 3, 10, 10, 30)
    # 01:30 happens twice on the fall-back day: the earlier instant (daylight time)
    assert got[dt.datetime(2024, 11, 3, 1, 30)].utc_ts == dt.datetime(2024, 11, 3, 8, 30)
    law = retail.time_zones(lines).select(
        (F.to_utc_timestamp("local_ts", "America/Los_Angeles") == F.col("invoice_ts")).alias("ok")
    )
    assert all(r.ok for r in law.collect())


def test_top_pages_plan_limits_before_shuffle(spark):
    plan = page_edits.page_edits_top_pages(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("which", ORACLE_DIRS)
def test_limit_rows_are_table_rows(spark, which):
    base = data_dir(which)
    lines = retail.retail_lines(spark, base)
    got = retail.retail_limit_rows(spark, base, n=50)
    assert got.columns == lines.columns
    assert got.count() == min(50, lines.count())
    # no row more often than it occurs in the table
    assert got.exceptAll(lines).count() == 0


def test_device_bucket_repeats_across_layouts(spark):
    events = device_events.device_events(spark, data_dir("odd"))
    one = events.select("event_id", device_events.device_bucket(F.col("event_id")).alias("b"))
    other = events.repartition(7, "time").select(
        "event_id", device_events.device_bucket(F.col("event_id")).alias("b")
    )
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
    assert one.where("b < 0 OR b >= 100").count() == 0


def test_quantity_fold_in_small_chunks_matches_brute_force(spark):
    rows = [(7, q) for q in range(1, 40)] + [(None, 2), (None, None), (8, None), (9, -3), (9, 5)]
    lines = spark.createDataFrame(rows, "invoice_no bigint, quantity int").repartition(3)
    got = {r.invoice_no: (r.n_lines, r.total_quantity)
           for r in retail.invoice_quantity_fold(lines, chunk_rows=4).collect()}
    # NULL quantities are skipped; a group with none set folds to zero
    assert got == {7: (39, sum(range(1, 40))), None: (2, 2), 8: (1, 0), 9: (2, 2)}


def test_json_array_rows_with_inferred_type(spark):
    from quarry.sources.files import parse_json_array_rows

    df = spark.createDataFrame([(1, '[{"a": 1, "b": "x"}, {"a": 2}]'), (2, None), (3, "[]")], "id int, j string")
    out = parse_json_array_rows(df, "j", keep=["id"])
    assert out.schema.simpleString() == "struct<id:int,a:bigint,b:string>"
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, "x"), (1, 2, None)]
    with pytest.raises(ValueError):
        parse_json_array_rows(spark.createDataFrame([(1, '{"a": 1}')], "id int, j string"), "j")


@pytest.mark.parametrize(
    "job",
    [retail.retail_time_zones, retail.retail_invoice_dates, retail.retail_daily_revenue,
     device_events.device_events_epoch_format, page_edits.page_edits_timestamp_parse],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_the_session_time_zone(spark, job):
    base = data_dir("sf0.001")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [tuple(r) for r in job(spark, base).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    plain = [tuple(r) for r in job(spark, base).collect()]
    assert sorted(shifted, key=repr) == sorted(plain, key=repr)
