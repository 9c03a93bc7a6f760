"""Clickstream jobs over monthly (referrer, target) click counts."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.quality import ExpectedColumn, check_contract
from quarry.session import checkpoint_root, load_table, started_jobs
from quarry.sources.files import csv_scan_header, csv_scan_infer, csv_scan_raw, csv_scan_schema, read_validated

# the schema the tab-separated dump is asserted to have, in column order
CLICKSTREAM_DDL = "prev_id int, curr_id int, n int, prev_title string, curr_title string, type string"

# the column contract a clickstream table is checked against
CLICKSTREAM_CONTRACT = [
    ExpectedColumn("prev_id", "int", nullable=True),
    ExpectedColumn("curr_id", "int", nullable=False),
    ExpectedColumn("n", "bigint", nullable=False),
    ExpectedColumn("prev_title", "string", nullable=False),
    ExpectedColumn("curr_title", "string", nullable=False),
    ExpectedColumn("type", "string", nullable=False),
    ExpectedColumn("page_rank", "double", nullable=True),
]

#: Clicks that readers follow between two written states of the page ranks.
CLICKS_AT_A_TIME = 6


def clickstream(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "clickstream")


def type_counts(clicks: DataFrame) -> DataFrame:
    """Rows and clicks per link type; NULL is a group."""
    return clicks.groupBy("type").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("n").cast("bigint")).alias("clicks")
    )


def top_targets(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked targets with each one's strongest referrer.

    Totals per target are a partial aggregate; only the k winners (a bounded,
    broadcast set) are joined back to find their referrers. Rows without a title
    are one target.
    """
    totals = clicks.groupBy("curr_title").agg(F.sum(F.col("n").cast("bigint")).alias("clicks"))
    order = [F.col("clicks").desc(), F.col("curr_title").asc()]
    winners = totals.orderBy(*order).limit(k)
    winners = winners.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "curr_title", "clicks")
    into = (
        clicks.join(
            F.broadcast(winners.select(F.col("curr_title").alias("winner"))), F.col("curr_title").eqNullSafe(F.col("winner")), "left_semi"
        )
        .groupBy("curr_title", "prev_title")
        .agg(F.sum(F.col("n").cast("bigint")).alias("ref_clicks"))
    )
    # the largest sum wins, ties go to the smaller referrer title
    best = into.groupBy(F.col("curr_title").alias("target")).agg(
        F.min_by(F.struct("prev_title", "ref_clicks"), F.struct((-F.col("ref_clicks")).alias("neg"), "prev_title")).alias(
            "best"
        )
    )
    return winners.join(F.broadcast(best), F.col("curr_title").eqNullSafe(F.col("target")), "left").select(
        "rank",
        "curr_title",
        "clicks",
        F.col("best.prev_title").alias("top_referrer"),
        F.col("best.ref_clicks").alias("top_referrer_clicks"),
    )


def page_flow(clicks: DataFrame) -> DataFrame:
    """Clicks arriving at and going on from each page that has both, with the rate between them.

    Every row counts for the page it leads to and for the one it comes from. Both sides meet in one
    aggregate, so no page's rows are joined.
    """
    n = F.col("n").cast("bigint")
    sides = F.inline(F.array(
        F.struct(F.col("curr_id").alias("page_id"), F.col("curr_title").alias("title"), n.alias("n_in"), F.lit(None).cast("bigint").alias("n_out")),
        F.struct(F.col("prev_id").alias("page_id"), F.lit(None).cast("string").alias("title"), F.lit(None).cast("bigint").alias("n_in"), n.alias("n_out")),
    ))
    flow = clicks.select(sides).where(F.col("page_id").isNotNull()).groupBy("page_id").agg(
        F.min("title").alias("page_title"), F.sum("n_in").alias("clicks_in"), F.sum("n_out").alias("clicks_out")
    )
    both = flow.where(F.col("clicks_in").isNotNull() & F.col("clicks_out").isNotNull())
    rate = F.try_divide(F.col("clicks_out").cast("double"), F.col("clicks_in").cast("double"))
    return both.select("page_id", "page_title", "clicks_in", "clicks_out", rate.alias("onward_rate"))


def page_ranks(clicks: DataFrame, follow: float = 0.85, tolerance: float = 4e-4) -> DataFrame:
    """How often a reader would be on each page who follows a recorded click with probability ``follow``.

    Else, and from pages that no click leaves, the reader goes on at any page. Such jumps reach all
    pages alike, so only clicks are followed here: ``visits`` adds up the readers that start once on
    every page, step by step, until those still to come can't change any page's share by more than
    about ``tolerance``. Rows without both ids or without clicks don't count; a table without others has no pages.
    """
    checkpoint_root(clicks.sparkSession)
    used = clicks.where("prev_id is not null and curr_id is not null and n >= 1")
    pairs = used.groupBy("prev_id", "curr_id").agg(F.sum(F.col("n").cast("double")).alias("n")).checkpoint()
    leaving = pairs.groupBy("prev_id").agg(F.sum("n").alias("all"))
    links = pairs.join(leaving, "prev_id").select("prev_id", "curr_id", (F.lit(follow) * F.col("n") / F.col("all")).alias("share")).checkpoint()
    pages = links.select(F.explode(F.array("prev_id", "curr_id")).alias("page_id")).distinct()
    now, left = pages.select("page_id", F.lit(1.0).alias("visits"), F.lit(1.0).alias("gain")), math.inf
    while left > tolerance:
        readers, steps = now.where("gain > 0").select("page_id", "gain"), []
        for number in range(CLICKS_AT_A_TIME):
            going = readers.select(F.col("page_id").alias("prev_id"), "gain")
            readers = links.join(going, "prev_id").groupBy(F.col("curr_id").alias("page_id")).agg(F.sum(F.col("share") * F.col("gain")).alias("gain"))
            steps.append(readers.select("page_id", F.lit(number).alias("number"), "gain"))

        def arrived(number: int) -> Column:
            return F.coalesce(F.sum(F.when(F.col("number") == number, F.col("gain"))), F.lit(0.0))

        last, before = arrived(CLICKS_AT_A_TIME - 1), arrived(CLICKS_AT_A_TIME - 2)
        growth = F.when(last == 0, 0.0).when(before == 0, math.inf).otherwise(F.try_divide(last, before))
        came = reduce(DataFrame.unionByName, steps).groupBy("page_id").agg(F.sum("gain").alias("came"), last.alias("last"), growth.alias("growth"))
        now = now.select("page_id", "visits").join(came, "page_id", "left").select(
            "page_id", (F.col("visits") + F.coalesce("came", F.lit(0.0))).alias("visits"),
            F.coalesce("last", F.lit(0.0)).alias("gain"), F.coalesce("growth", F.lit(0.0)).alias("growth"),
        ).checkpoint()
        step = now.agg(F.sum("gain").alias("total"), F.max("growth").alias("growth"), F.max(F.col("gain") / F.col("visits")).alias("part")).first()
        if step.total is None:
            break
        # all gains to come: at most this many readers in all, and if every gain shrinks, a geometric series on each page
        left = step.total * follow / (1 - follow)
        if step.growth < 1:
            left = min(left, step.part * step.growth / (1 - step.growth))
    everywhere = now.agg(F.sum("visits").alias("everywhere"))
    return now.join(F.broadcast(everywhere)).select("page_id", (F.col("visits") / F.col("everywhere")).alias("page_rank"))


def schema_cost(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """What it costs to learn the columns of the tab-separated dump: declared against inferred types.

    One row per read: ``jobs`` it started until its names and types were known, and the rows it returns.
    ``multi_line`` is as in :func:`read_dump_validated`.
    """
    reads = {
        "declared": lambda: csv_scan_schema(spark, path, CLICKSTREAM_DDL, sep="\t", multi_line=multi_line),
        "inferred": lambda: csv_scan_infer(spark, path, sep="\t", multi_line=multi_line),
    }
    parts = []
    for name, open_read in reads.items():
        (rows, _), jobs = started_jobs(spark, lambda: ((opened := open_read()), opened.schema))
        parts.append(rows.agg(F.lit(name).alias("read"), F.lit(jobs).cast("bigint").alias("jobs"), F.count(F.lit(1)).alias("rows")))
    return parts[0].unionByName(parts[1])


# --- named queries ---------------------------------------------------------


def clickstream_page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks into and out of each page."""
    return page_flow(clickstream(spark, base_dir))


def clickstream_page_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages ranked by how often a reader who follows the recorded clicks would be on them."""
    return page_ranks(clickstream(spark, base_dir))


def clickstream_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and clicks per link type."""
    return type_counts(clickstream(spark, base_dir))


def clickstream_top_targets(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most clicked target pages, each with its strongest referrer."""
    return top_targets(clickstream(spark, base_dir), k)


def clickstream_contract_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clickstream checked against its column contract: presence, position, type, NOT NULL breaks."""
    return check_contract(clickstream(spark, base_dir), CLICKSTREAM_CONTRACT)


def read_dump_raw(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated dump as positional string columns, header line included as data."""
    return csv_scan_raw(spark, path, sep="\t")


def read_dump_header(spark: SparkSession, path: str) -> DataFrame:
    """The tab-separated dump with names from its first line, all strings."""
    return csv_scan_header(spark, path, sep="\t")


def read_dump_validated(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The tab-separated dump with its declared schema, asserted before use; builds no job.

    One task reads each file whole, as titles may hold line breaks. Pass ``multi_line=False`` for very
    large files whose titles hold none: many tasks then share a file.
    """
    return read_validated(spark, path, CLICKSTREAM_DDL, sep="\t", multi_line=multi_line)


# --- reference SQL (DuckDB) ------------------------------------------------

PAGE_FLOW_SQL = """
WITH i AS (SELECT curr_id AS page_id, MIN(curr_title) AS page_title, SUM(n) AS clicks_in FROM clickstream GROUP BY ALL),
     o AS (SELECT prev_id AS page_id, SUM(n) AS clicks_out FROM clickstream GROUP BY ALL)
SELECT page_id, page_title, clicks_in, clicks_out, clicks_out / NULLIF(clicks_in, 0) AS onward_rate FROM i JOIN o USING (page_id)
"""

TYPE_COUNTS_SQL = """
SELECT type, COUNT(*) AS pairs, CAST(SUM(n) AS BIGINT) AS clicks FROM clickstream GROUP BY type
"""

TOP_TARGETS_SQL = """
WITH totals AS (SELECT curr_title, CAST(SUM(n) AS BIGINT) AS clicks FROM clickstream GROUP BY curr_title),
     top AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY clicks DESC, curr_title) AS INTEGER) AS rank, curr_title, clicks
             FROM totals ORDER BY clicks DESC, curr_title LIMIT 10),
     refs AS (SELECT curr_title, prev_title, CAST(SUM(n) AS BIGINT) AS ref_clicks
              FROM clickstream GROUP BY curr_title, prev_title),
     best AS (SELECT curr_title, prev_title, ref_clicks,
                     ROW_NUMBER() OVER (PARTITION BY curr_title ORDER BY ref_clicks DESC, prev_title) AS rn FROM refs)
SELECT t.rank, t.curr_title, t.clicks, b.prev_title AS top_referrer, b.ref_clicks AS top_referrer_clicks
FROM top t LEFT JOIN best b ON b.curr_title = t.curr_title AND b.rn = 1
"""

CONTRACT_CHECK_SQL = """
SELECT * FROM (VALUES
  ('prev_id', true, true, true, 'int', CAST(0 AS BIGINT)),
  ('curr_id', true, true, true, 'int', (SELECT COUNT(*) - COUNT(curr_id) FROM clickstream)),
  ('n', true, true, false, 'int', (SELECT COUNT(*) - COUNT(n) FROM clickstream)),
  ('prev_title', true, true, true, 'string', (SELECT COUNT(*) - COUNT(prev_title) FROM clickstream)),
  ('curr_title', true, true, true, 'string', (SELECT COUNT(*) - COUNT(curr_title) FROM clickstream)),
  ('type', true, true, true, 'string', (SELECT COUNT(*) - COUNT(type) FROM clickstream)),
  ('page_rank', false, false, false, NULL, CAST(0 AS BIGINT))
) AS t(column_name, present, position_ok, type_ok, actual_type, null_violations)
"""
