"""People jobs: first names, ages, a global sort, a cleaning pipeline and a JSON round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import age_years, parse_date_any, run_stamp
from quarry.functions.numeric import convert_unit
from quarry.functions.text import first_token
from quarry.operators.columns import title_case_columns
from quarry.operators.sequence import sequence_rows
from quarry.session import load_table, scratch_dir
from quarry.sources.files import json_roundtrip

DEFAULT_AS_OF_DATE = dt.date(2025, 1, 1)
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "people")


def top_first_names(p: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most common first names, ties by name in code point order."""
    counts = p.groupBy(first_token("name").alias("first_name")).agg(F.count(F.lit(1)).alias("people"))
    order = [F.col("people").desc(), F.col("first_name").asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    # k rows at most, so numbering them in one partition is cheap
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "first_name", "people")


def sorted_people(p: DataFrame) -> DataFrame:
    """People by name (NULLs first), then id, numbered; a distributed range sort, never one task."""
    order = [F.col("name").asc_nulls_first(), F.col("imdb_name_id").asc_nulls_first()]
    numbered = sequence_rows(p.select("imdb_name_id", "name"), [], order, position="position")
    return numbered.select("position", "imdb_name_id", "name").orderBy("position")


def birth_date() -> Column:
    """``date_of_birth`` as ``yyyy-MM-dd``, or a bare year read as 1 January; other text gives NULL."""
    return parse_date_any("date_of_birth", ("yyyy-MM-dd",), bare_year=True)


def clean_people(p: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stamp the run, add height in feet and age in whole years, drop the biography,
    title-case every column name and sort by full name (NULLs first, then by id).

    Age is elapsed days to the run's UTC date over 365, floored. The sort is a
    distributed range sort: rows stay spread over tasks and come back in order.
    """
    stamp = run_stamp(as_of)
    enriched = p.drop("bio").withColumns(
        {
            "height_ft": convert_unit("height"),
            "age_years": age_years(birth_date(), as_of.astimezone(dt.timezone.utc).date()),
            "run_epoch": stamp["run_epoch"],
            "run_text": stamp["run_text"],
        }
    )
    ordered = enriched.orderBy(F.col("name").asc_nulls_first(), F.col("imdb_name_id").asc_nulls_first())
    return title_case_columns(ordered)


def people_top_first_name(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """The k most common first names among people, with their counts."""
    return top_first_names(people(spark, base_dir), k)


def people_age(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Each person's birth date and age in whole years at ``as_of``."""
    birth = birth_date()
    return people(spark, base_dir).select(
        "imdb_name_id", birth.alias("birth_date"), age_years(birth, as_of).alias("age_years")
    )


def people_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """All people sorted by name, then id, numbered from 1, in that order."""
    return sorted_people(people(spark, base_dir))


def people_clean(spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """People cleaned for reporting: run stamp, height in feet, age, no biography, title-cased names, sorted."""
    return clean_people(people(spark, base_dir), as_of)


def people_json_roundtrip(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Writes people as JSON Lines (NULL fields left out) over ``dest`` and reads them back."""
    p = people(spark, base_dir)
    return json_roundtrip(p, dest or scratch_dir(spark, "people-json"))


# --- reference SQL (DuckDB) ------------------------------------------------

TOP_FIRST_NAME_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY people DESC, first_name) AS INTEGER) AS position, first_name, people
FROM (SELECT split_part(name, ' ', 1) AS first_name, COUNT(*) AS people FROM people GROUP BY 1)
ORDER BY people DESC, first_name LIMIT 1
"""

AGE_SQL = """
SELECT imdb_name_id, birth_date,
       CAST(floor(date_diff('day', birth_date, DATE '2025-01-01') / 365) AS BIGINT) AS age_years
FROM (SELECT imdb_name_id,
             COALESCE(CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE),
                      CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}')
                           THEN make_date(CAST(date_of_birth AS INTEGER), 1, 1) END) AS birth_date
      FROM people)
"""

SORTED_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name ASC NULLS FIRST, imdb_name_id) AS position, imdb_name_id, name
FROM people ORDER BY position
"""

JSON_ROUNDTRIP_SQL = "SELECT * FROM people"

CLEAN_SQL = """
SELECT imdb_name_id AS "Imdb Name Id", name AS "Name", birth_name AS "Birth Name", height AS "Height",
       birth_details AS "Birth Details", date_of_birth AS "Date Of Birth", place_of_birth AS "Place Of Birth",
       death_details AS "Death Details", date_of_death AS "Date Of Death", children AS "Children",
       height / 30.48 AS "Height Ft",
       CAST(floor(date_diff('day', birth_date, DATE '2025-01-01') / 365) AS BIGINT) AS "Age Years",
       CAST(1735689600 AS BIGINT) AS "Run Epoch", '2025-01-01 00:00:00' AS "Run Text"
FROM (SELECT *,
             COALESCE(CAST(try_strptime(date_of_birth, '%Y-%m-%d') AS DATE),
                      CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}')
                           THEN make_date(CAST(date_of_birth AS INTEGER), 1, 1) END) AS birth_date
      FROM people)
ORDER BY name ASC NULLS FIRST, imdb_name_id
"""
