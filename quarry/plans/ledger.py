"""Account ledger analytics over ``account_txns`` (account_id, tran_date text, tran_amt).

Running balances and statistics, sliding windows, positions, neighbours,
ranks and ledger-wide running totals. Dates are parsed as ``yyyy-MM-dd``;
other text gives NULL, and NULL dates sort first as peers of each other.
Entries tie on (date, amount) only when they are identical, so every result
here is a fixed bag of rows. Account activity is skewed, so every query is
built from the skew-safe operators in :mod:`quarry.operators.windows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import midnight_utc, parse_date, parse_date_any
from quarry.operators.sequence import sequence_rows
from quarry.operators.windows import (
    dense_rank_by,
    first_last_by_peers,
    first_last_rows,
    lead_lag,
    positions,
    running_by_peers,
    sliding_stats,
)
from quarry.session import load_table

ACCOUNT = "account_id"


def _date_order():
    return [F.col("tran_date").asc_nulls_first(), F.col("tran_amt").asc_nulls_first()]


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with ``tran_date`` parsed to a date."""
    txns = load_table(spark, base_dir, "account_txns")
    return txns.select(ACCOUNT, parse_date("tran_date").alias("tran_date"), "tran_amt")


def running_total(txns: DataFrame) -> DataFrame:
    """Running balance per account by date; entries of one date share the total."""
    out = running_by_peers(txns, [ACCOUNT], "tran_date", F.col("tran_amt"), {"running_total": "sum"})
    return out.select(ACCOUNT, "tran_date", "tran_amt", "running_total")


def running_stats(txns: DataFrame) -> DataFrame:
    """Running mean, count, min, max and sum per account by date, peers sharing results."""
    out = running_by_peers(
        txns,
        [ACCOUNT],
        "tran_date",
        F.col("tran_amt"),
        {
            "running_avg": "avg",
            "running_count": "count",
            "running_min": "min",
            "running_max": "max",
            "running_sum": "sum",
        },
    )
    return out.select(
        ACCOUNT, "tran_date", "tran_amt", "running_avg",
        F.col("running_count").cast("bigint").alias("running_count"),
        "running_min", "running_max", "running_sum",
    )


def row_numbers(txns: DataFrame) -> DataFrame:
    """Position of each entry in its account, by (date, amount)."""
    return positions(txns, [ACCOUNT], _date_order(), name="row_num")


def monthly_statement(txns: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance of each account and month with entries.

    Entries without a date form a month of their own before all others. The balances run over one
    row per account and month, so even a very busy account is a short list by then.
    """
    amount = F.col("tran_amt")
    months = txns.groupBy(ACCOUNT, F.trunc("tran_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("credits"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("debits"),
    )
    earlier = Window.partitionBy(ACCOUNT).orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credits") + F.col("debits")).over(earlier), F.lit(0.0))
    return months.withColumn("opening_balance", opening).select(
        ACCOUNT, "month", "entries", "opening_balance", "credits", "debits",
        (F.col("opening_balance") + F.col("credits") + F.col("debits")).alias("closing_balance"),
    )


def sliding(txns: DataFrame, rows: int = 3) -> DataFrame:
    """Statistics over each entry and the ``rows - 1`` entries before it, with its position."""
    numbered = row_numbers(txns)
    out = sliding_stats(numbered, [ACCOUNT], "row_num", F.col("tran_amt"), rows=rows)
    return out.select(
        ACCOUNT, "tran_date", "tran_amt", "row_num",
        "sliding_avg", "sliding_count", "sliding_min", "sliding_max", "sliding_sum",
    )


def first_last_of_rows(txns: DataFrame, rows: int = 4) -> DataFrame:
    """First and last amount among each entry and the ``rows - 1`` before it; NULLs kept."""
    numbered = row_numbers(txns)
    out = first_last_rows(numbered, [ACCOUNT], "row_num", F.col("tran_amt"), rows=rows)
    return out.select(ACCOUNT, "row_num", "tran_amt", "first_amt", "last_amt")


def neighbours(txns: DataFrame, offset: int = 1) -> DataFrame:
    """Amount ``offset`` entries before and after each entry within its account."""
    numbered = row_numbers(txns)
    out = lead_lag(numbered, [ACCOUNT], "row_num", F.col("tran_amt"), offset=offset)
    return out.select(ACCOUNT, "row_num", "tran_date", "tran_amt", "prev_amt", "next_amt")


def first_last_range(txns: DataFrame) -> DataFrame:
    """First amount of the account; last amount among entries of the same date."""
    out = first_last_by_peers(txns, [ACCOUNT], "tran_date", "tran_amt")
    return out.select(ACCOUNT, "tran_date", "tran_amt", "first_amt", "last_amt")


def amount_rank(txns: DataFrame) -> DataFrame:
    """Dense rank of the amount within the account, largest first, NULLs last."""
    out = dense_rank_by(txns, [ACCOUNT], "tran_amt", ascending=False, nulls_first=False, name="amount_rank")
    return out.select(ACCOUNT, "tran_amt", "amount_rank")


def global_running_rows(txns: DataFrame) -> DataFrame:
    """Ledger-wide running total in the order (date, account, amount); one total per row."""
    order = [
        F.col("tran_date").asc_nulls_first(),
        F.col(ACCOUNT).asc_nulls_first(),
        F.col("tran_amt").asc_nulls_first(),
    ]
    out = sequence_rows(txns, [], order, running={"running_total": ("sum", F.col("tran_amt"))})
    return out.select("position", ACCOUNT, "tran_date", "tran_amt", "running_total")


def global_running_range(txns: DataFrame) -> DataFrame:
    """Ledger-wide running total by date; all entries of one date share it."""
    out = running_by_peers(txns, [], "tran_date", F.col("tran_amt"), {"running_total": "sum"})
    return out.select(ACCOUNT, "tran_date", "tran_amt", "running_total")


def parsed_dates(raw: DataFrame) -> DataFrame:
    """ISO date, the first of ISO, ``yyyy/MM/dd`` or a bare year, and its UTC midnight."""
    any_date = parse_date_any("tran_date", ("yyyy-MM-dd", "yyyy/MM/dd"), bare_year=True)
    return raw.select(
        ACCOUNT,
        "tran_date",
        parse_date("tran_date").alias("iso_date"),
        any_date.alias("any_date"),
    ).withColumn("midnight", midnight_utc("any_date"))


# --- named queries over a folder of tables ---------------------------------


def ledger_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance of each account in date order; entries of one date share their total."""
    return running_total(ledger(spark, base_dir))


def ledger_monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statement of every account."""
    return monthly_statement(ledger(spark, base_dir))


def ledger_running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean, count, minimum, maximum and sum of each account's amounts in date order."""
    return running_stats(ledger(spark, base_dir))


def ledger_sliding_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics over each entry and the two before it in its account, with the entry's position."""
    return sliding(ledger(spark, base_dir))


def ledger_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each entry within its account, by date then amount."""
    return row_numbers(ledger(spark, base_dir)).select(ACCOUNT, "row_num", "tran_date", "tran_amt")


def ledger_lead_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous and next amount of each entry within its account."""
    return neighbours(ledger(spark, base_dir))


def ledger_first_last_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last amount among each entry and the three before it in its account."""
    return first_last_of_rows(ledger(spark, base_dir))


def ledger_first_last_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First amount of each account, and last amount among the entries of each entry's date."""
    return first_last_range(ledger(spark, base_dir))


def ledger_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of each amount within its account, largest first, NULLs last."""
    return amount_rank(ledger(spark, base_dir))


def ledger_global_running_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total over the whole ledger in one order (date, account, amount), one total per row."""
    return global_running_rows(ledger(spark, base_dir))


def ledger_global_running_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total over the whole ledger by date; all entries of one date share it."""
    return global_running_range(ledger(spark, base_dir))


def ledger_parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger date text read by ISO rule, by pattern or as a bare year, with its UTC midnight."""
    return parsed_dates(load_table(spark, base_dir, "account_txns"))


# --- reference SQL (DuckDB) over the same tables ---------------------------

_PARSED = (
    "(SELECT account_id, CAST(try_strptime(tran_date, '%Y-%m-%d') AS DATE) AS tran_date, tran_amt "
    "FROM account_txns)"
)

RUNNING_TOTAL_SQL = f"""
SELECT account_id, tran_date, tran_amt,
       SUM(tran_amt) OVER (PARTITION BY account_id ORDER BY tran_date ASC NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_PARSED} t
"""

MONTHLY_STATEMENT_SQL = """
WITH m AS (
  SELECT account_id, CAST(date_trunc('month', try_strptime(tran_date, '%Y-%m-%d')) AS DATE) AS month, COUNT(*) AS entries,
         COALESCE(SUM(tran_amt) FILTER (tran_amt > 0), 0) AS credits, COALESCE(SUM(tran_amt) FILTER (tran_amt < 0), 0) AS debits
  FROM account_txns GROUP BY ALL
), b AS (
  SELECT *, SUM(credits + debits) OVER (PARTITION BY account_id ORDER BY month NULLS FIRST) AS closing_balance FROM m
)
SELECT account_id, month, entries,
       COALESCE(lag(closing_balance) OVER (PARTITION BY account_id ORDER BY month NULLS FIRST), 0) AS opening_balance,
       credits, debits, closing_balance
FROM b
"""

RUNNING_STATS_SQL = f"""
SELECT account_id, tran_date, tran_amt,
       AVG(tran_amt) OVER w AS running_avg, COUNT(tran_amt) OVER w AS running_count,
       MIN(tran_amt) OVER w AS running_min, MAX(tran_amt) OVER w AS running_max,
       SUM(tran_amt) OVER w AS running_sum
FROM {_PARSED} t
WINDOW w AS (PARTITION BY account_id ORDER BY tran_date ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SLIDING_STATS_SQL = f"""
SELECT account_id, tran_date, tran_amt,
       CAST(ROW_NUMBER() OVER o AS INTEGER) AS row_num,
       AVG(tran_amt) OVER w AS sliding_avg, COUNT(tran_amt) OVER w AS sliding_count,
       MIN(tran_amt) OVER w AS sliding_min, MAX(tran_amt) OVER w AS sliding_max,
       SUM(tran_amt) OVER w AS sliding_sum
FROM {_PARSED} t
WINDOW o AS (PARTITION BY account_id ORDER BY tran_date ASC NULLS FIRST, tran_amt ASC NULLS FIRST),
       w AS (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

ROW_NUMBER_SQL = f"""
SELECT account_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY account_id
                               ORDER BY tran_date ASC NULLS FIRST, tran_amt ASC NULLS FIRST) AS INTEGER) AS row_num,
       tran_date, tran_amt
FROM {_PARSED} t
"""

LEAD_LAG_SQL = f"""
SELECT account_id, CAST(ROW_NUMBER() OVER o AS INTEGER) AS row_num, tran_date, tran_amt,
       LAG(tran_amt, 1) OVER o AS prev_amt, LEAD(tran_amt, 1) OVER o AS next_amt
FROM {_PARSED} t
WINDOW o AS (PARTITION BY account_id ORDER BY tran_date ASC NULLS FIRST, tran_amt ASC NULLS FIRST)
"""

FIRST_LAST_ROWS_SQL = f"""
SELECT account_id, CAST(ROW_NUMBER() OVER o AS INTEGER) AS row_num, tran_amt,
       FIRST_VALUE(tran_amt) OVER w AS first_amt, LAST_VALUE(tran_amt) OVER w AS last_amt
FROM {_PARSED} t
WINDOW o AS (PARTITION BY account_id ORDER BY tran_date ASC NULLS FIRST, tran_amt ASC NULLS FIRST),
       w AS (o ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

FIRST_LAST_RANGE_SQL = f"""
SELECT account_id, tran_date, tran_amt,
       FIRST_VALUE(tran_amt) OVER (PARTITION BY account_id
                                   ORDER BY tran_date ASC NULLS FIRST, tran_amt ASC NULLS FIRST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_amt,
       MAX(tran_amt) OVER (PARTITION BY account_id, tran_date) AS last_amt
FROM {_PARSED} t
"""

DENSE_RANK_SQL = """
SELECT account_id, tran_amt,
       CAST(DENSE_RANK() OVER (PARTITION BY account_id ORDER BY tran_amt DESC NULLS LAST) AS INTEGER) AS amount_rank
FROM account_txns
"""

GLOBAL_RUNNING_ROWS_SQL = f"""
SELECT ROW_NUMBER() OVER o AS position, account_id, tran_date, tran_amt,
       SUM(tran_amt) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_PARSED} t
WINDOW o AS (ORDER BY tran_date ASC NULLS FIRST, account_id ASC NULLS FIRST, tran_amt ASC NULLS FIRST)
"""

GLOBAL_RUNNING_RANGE_SQL = f"""
SELECT account_id, tran_date, tran_amt,
       SUM(tran_amt) OVER (ORDER BY tran_date ASC NULLS FIRST
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM {_PARSED} t
"""

PARSE_DATES_SQL = """
SELECT account_id, tran_date,
       CAST(try_strptime(tran_date, '%Y-%m-%d') AS DATE) AS iso_date,
       COALESCE(CAST(try_strptime(tran_date, '%Y-%m-%d') AS DATE),
                CAST(try_strptime(tran_date, '%Y/%m/%d') AS DATE),
                CASE WHEN regexp_full_match(tran_date, '[0-9]{4}') THEN make_date(CAST(tran_date AS INTEGER), 1, 1) END
       ) AS any_date,
       CAST(COALESCE(CAST(try_strptime(tran_date, '%Y-%m-%d') AS DATE),
                CAST(try_strptime(tran_date, '%Y/%m/%d') AS DATE),
                CASE WHEN regexp_full_match(tran_date, '[0-9]{4}') THEN make_date(CAST(tran_date AS INTEGER), 1, 1) END
       ) AS TIMESTAMP) AS midnight
FROM account_txns
"""
