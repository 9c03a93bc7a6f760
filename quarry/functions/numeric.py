"""Row-wise numbers: means, medians, vote histograms, safe division."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# centimetres in one foot
CM_PER_FOOT = 30.48


def convert_unit(col: Column | str, divisor: float = CM_PER_FOOT) -> Column:
    """A measure divided by the size of the new unit in the old one, as double (default: cm to feet)."""
    return _col(col).cast("double") / F.lit(float(divisor))


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Sum of the columns over their number, as double; any NULL gives NULL."""
    return reduce(add, [_col(c).cast("double") for c in cols]) / F.lit(float(len(cols)))


def array_median(arr: Column) -> Column:
    """Median of a numeric array, skipping NULLs; mean of the middle two for an even count."""
    vals = F.array_sort(F.array_compact(arr))
    n = F.size(vals)
    mid = F.floor(n / 2).cast("int")
    odd = F.get(vals, mid).cast("double")
    even = (F.get(vals, mid - 1).cast("double") + F.get(vals, mid).cast("double")) / 2
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, odd).otherwise(even)


def row_median(cols: Sequence[Column | str]) -> Column:
    """Median across columns of one row, skipping NULLs; NULL when all are NULL."""
    return array_median(F.array(*[_col(c).cast("double") for c in cols]))


def histogram_total(counts: Mapping[int, Column | str]) -> Column:
    """Total number of votes in a ``{score: count column}`` histogram; NULL counts as 0."""
    return reduce(add, [F.coalesce(_col(c).cast("bigint"), F.lit(0)) for c in counts.values()])


def histogram_mean(counts: Mapping[int, Column | str]) -> Column:
    """Mean score of a vote histogram; NULL when there are no votes."""
    total = histogram_total(counts)
    weighted = reduce(add, [F.lit(s) * F.coalesce(_col(c).cast("bigint"), F.lit(0)) for s, c in counts.items()])
    return F.try_divide(weighted.cast("double"), F.when(total > 0, total).cast("double"))


def histogram_median(counts: Mapping[int, Column | str]) -> Column:
    """Median of the individual scores a vote histogram stands for.

    The score at 1-based position ``p`` of the sorted votes is the smallest
    score whose cumulative count reaches ``p``; an even total averages the two
    middle positions. NULL when there are no votes.
    """
    scores = sorted(counts)
    total = histogram_total(counts)
    cumulative = []
    running = F.lit(0).cast("bigint")
    for s in scores:
        running = running + F.coalesce(_col(counts[s]).cast("bigint"), F.lit(0))
        cumulative.append((s, running))

    def score_at(pos: Column) -> Column:
        return F.coalesce(*[F.when(cum >= pos, F.lit(float(s))) for s, cum in cumulative])

    lower = score_at(F.floor((total + 1) / 2))
    upper = score_at(F.floor(total / 2) + 1)
    return F.when(total > 0, (lower + upper) / 2)


def pair_mean(a: Column | str, b: Column | str) -> Column:
    """Mean of two numbers as double; NULL if either is NULL."""
    return (_col(a).cast("double") + _col(b).cast("double")) / 2


def int_divide(a: str, b: str) -> Column:
    """Whole-number quotient of two integer columns, rounded toward zero; NULL for a zero or NULL divisor."""
    return F.expr(f"CAST(`{a}` AS BIGINT) div NULLIF(CAST(`{b}` AS BIGINT), 0)")
