"""Rating jobs over per-title vote histograms (``votes_10`` .. ``votes_1``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import run_stamp
from quarry.functions.numeric import histogram_mean, histogram_median, histogram_total, row_mean, row_median
from quarry.operators.joins import anti_join
from quarry.session import load_table

# vote-count columns in table order, score 10 down to 1
VOTE_COLUMNS = [f"votes_{s}" for s in range(10, 0, -1)]
SCORE_COLUMNS = {s: f"votes_{s}" for s in range(10, 0, -1)}


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "ratings")


def histogram_scores(r: DataFrame) -> DataFrame:
    return r.select(
        "imdb_title_id",
        histogram_total(SCORE_COLUMNS).alias("votes"),
        histogram_mean(SCORE_COLUMNS).alias("mean_score"),
        histogram_median(SCORE_COLUMNS).alias("median_score"),
    )


def ratings_summary(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rating rows stamped with the run time, with the mean of the ten vote-count columns and its whole part."""
    mean = row_mean(VOTE_COLUMNS)
    return ratings(spark, base_dir).select(
        "imdb_title_id",
        run_stamp(as_of)["run_epoch"].alias("run_epoch"),
        mean.alias("votes_row_mean"),
        mean.try_cast("bigint").alias("votes_row_mean_long"),
    )


def ratings_row_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median of the ten vote-count columns of each rating row, NULLs skipped."""
    return ratings(spark, base_dir).select("imdb_title_id", row_median(VOTE_COLUMNS).alias("votes_row_median"))


def ratings_histogram_mean_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and median score of each title from its per-score vote counts."""
    return histogram_scores(ratings(spark, base_dir))


def ratings_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each title's histogram mean and median lie from its published weighted average."""
    r = ratings(spark, base_dir)
    return r.select(
        "imdb_title_id",
        "weighted_average_vote",
        (histogram_mean(SCORE_COLUMNS) - F.col("weighted_average_vote")).alias("mean_deviation"),
        (histogram_median(SCORE_COLUMNS) - F.col("weighted_average_vote")).alias("median_deviation"),
    )


def ratings_gender_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average rating by women against that by men over all titles, and which is higher."""
    r = ratings(spark, base_dir)
    avgs = r.agg(
        F.avg("females_allages_avg_vote").alias("female_avg"), F.avg("males_allages_avg_vote").alias("male_avg")
    )
    diff = F.col("female_avg") - F.col("male_avg")
    return avgs.select(
        "female_avg",
        "male_avg",
        diff.alias("difference"),
        F.when(diff > 0, "female").when(diff < 0, "male").when(diff == 0, "equal").alias("higher"),
    )


def ratings_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows whose title is missing from the films table."""
    films = load_table(spark, base_dir, "films")
    return anti_join(ratings(spark, base_dir), films, "imdb_title_id").select(
        "imdb_title_id", "weighted_average_vote", "total_votes"
    )


# --- reference SQL (DuckDB) ------------------------------------------------

_VOTES = "+".join(f"COALESCE(votes_{s}, 0)" for s in range(10, 0, -1))

ROW_MEAN_SQL = """
SELECT imdb_title_id, (votes_10 + votes_9 + votes_8 + votes_7 + votes_6 + votes_5 + votes_4 + votes_3
                       + votes_2 + votes_1) / 10.0 AS votes_row_mean
FROM ratings
"""

ROW_MEDIAN_SQL = """
SELECT imdb_title_id,
       CAST((SELECT median(v) FROM unnest([votes_10, votes_9, votes_8, votes_7, votes_6, votes_5, votes_4,
                                           votes_3, votes_2, votes_1]) AS t(v)) AS DOUBLE) AS votes_row_median
FROM ratings
"""

# the median over the individual scores, expanded from the counts
HISTOGRAM_SQL = f"""
WITH scores AS (
  SELECT imdb_title_id, s FROM ratings,
    unnest([10, 9, 8, 7, 6, 5, 4, 3, 2, 1]) AS u(s),
    unnest(range(CAST(COALESCE(CASE s WHEN 10 THEN votes_10 WHEN 9 THEN votes_9 WHEN 8 THEN votes_8
        WHEN 7 THEN votes_7 WHEN 6 THEN votes_6 WHEN 5 THEN votes_5 WHEN 4 THEN votes_4 WHEN 3 THEN votes_3
        WHEN 2 THEN votes_2 ELSE votes_1 END, 0) AS BIGINT))) AS r(i)
)
SELECT r.imdb_title_id, CAST({_VOTES} AS BIGINT) AS votes,
       (SELECT AVG(s) FROM scores WHERE scores.imdb_title_id = r.imdb_title_id) AS mean_score,
       (SELECT CAST(median(s) AS DOUBLE) FROM scores WHERE scores.imdb_title_id = r.imdb_title_id) AS median_score
FROM ratings r
"""

GENDER_COMPARE_SQL = """
SELECT AVG(females_allages_avg_vote) AS female_avg, AVG(males_allages_avg_vote) AS male_avg,
       AVG(females_allages_avg_vote) - AVG(males_allages_avg_vote) AS difference,
       CASE WHEN AVG(females_allages_avg_vote) > AVG(males_allages_avg_vote) THEN 'female'
            WHEN AVG(females_allages_avg_vote) < AVG(males_allages_avg_vote) THEN 'male'
            WHEN AVG(females_allages_avg_vote) = AVG(males_allages_avg_vote) THEN 'equal' END AS higher
FROM ratings
"""

ORPHANS_SQL = """
SELECT imdb_title_id, weighted_average_vote, total_votes FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM films f WHERE f.imdb_title_id = r.imdb_title_id)
"""

DEVIATION_SQL = f"""
SELECT h.imdb_title_id, r.weighted_average_vote, h.mean_score - r.weighted_average_vote AS mean_deviation,
       h.median_score - r.weighted_average_vote AS median_deviation
FROM ({HISTOGRAM_SQL}) h JOIN ratings r ON r.imdb_title_id = h.imdb_title_id
"""
