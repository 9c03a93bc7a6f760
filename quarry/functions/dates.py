"""Date, epoch and time-zone conversions as Column expressions.

Everything here is independent of the session time zone: text is parsed as
UTC wall-clock time by appending an explicit ``+0000`` offset, calendar parts
come from day numbers rather than from a zone-dependent cast, and epoch values
carry an explicit unit. Bad text gives NULL through the ``try_`` parsers, never
an error, so ANSI mode can stay on.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# divisor that turns an epoch value of the given unit into seconds
EPOCH_UNITS = {"s": 1, "ms": 1_000, "us": 1_000_000, "ns": 1_000_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date with a pattern; text that does not fit gives NULL."""
    return F.try_to_date(_col(col), fmt)


def parse_date_any(col: Column | str, patterns: tuple[str, ...] = ("yyyy-MM-dd",), bare_year: bool = True) -> Column:
    """First pattern that fits wins; a bare four-digit year reads as 1 January."""
    c = _col(col)
    options = [F.try_to_date(c, p) for p in patterns]
    if bare_year:
        options.append(F.when(c.rlike(r"^[0-9]{4}$"), F.try_to_date(c, "yyyy")))
    return F.coalesce(*options)


def parse_utc_timestamp(col: Column | str, fmt: str) -> Column:
    """Patterned text read as UTC wall-clock time, as a timestamp instant; NULL if it does not fit."""
    return F.try_to_timestamp(F.concat(_col(col), F.lit(" +0000")), F.lit(f"{fmt} Z"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 UTC of a timestamp."""
    return F.unix_seconds(_col(ts))


def epoch_to_seconds(col: Column | str, unit: str = "s") -> Column:
    """Epoch number in ``unit`` (s, ms, us, ns) to whole epoch seconds, floored."""
    if unit not in EPOCH_UNITS:
        raise ValueError(f"unknown epoch unit {unit!r}; expected one of {sorted(EPOCH_UNITS)}")
    div = EPOCH_UNITS[unit]
    c = _col(col).cast("bigint")
    if div == 1:
        return c
    # whole-number division: doubles can't hold nanoseconds
    return F.call_function("div", c - F.pmod(c, F.lit(div).cast("bigint")), F.lit(div).cast("bigint"))


def epoch_to_utc_date(col: Column | str, unit: str = "s") -> Column:
    """UTC calendar date of an epoch number."""
    secs = epoch_to_seconds(col, unit)
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp instant."""
    return epoch_to_utc_date(epoch_seconds(ts))


def midnight_utc(date: Column | str) -> Column:
    """A date at 00:00:00 UTC as a timestamp instant."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("bigint") * F.lit(SECONDS_PER_DAY))


def format_epoch_utc(col: Column | str, fmt: str, unit: str = "s") -> Column:
    """Epoch number to UTC wall-clock text in a pattern.

    The instant is split into its UTC day and the seconds into that day, and
    the pattern is applied to that wall-clock value without a zone, so the
    session time zone plays no part.
    """
    secs = epoch_to_seconds(col, unit)
    wall = F.make_timestamp_ntz(
        F.year(epoch_to_utc_date(secs)),
        F.month(epoch_to_utc_date(secs)),
        F.dayofmonth(epoch_to_utc_date(secs)),
        F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("decimal(16,6)"),
    )
    return F.date_format(wall, fmt)


def format_utc(ts: Column | str, fmt: str) -> Column:
    """A timestamp instant as UTC wall-clock text in a pattern."""
    return format_epoch_utc(epoch_seconds(ts), fmt)


def local_to_utc(ts: Column | str, zone: str) -> Column:
    """Wall-clock time in ``zone`` to UTC, following daylight saving.

    A time in the spring gap moves forward by the gap; an ambiguous autumn
    time takes the earlier instant.
    """
    return F.to_utc_timestamp(_col(ts), zone)


def utc_to_local(ts: Column | str, zone: str) -> Column:
    """UTC time to wall-clock time in ``zone``; the inverse of :func:`local_to_utc`."""
    return F.from_utc_timestamp(_col(ts), zone)


def age_years(start: Column | str, as_of: _dt.date | Column) -> Column:
    """Whole years from ``start`` to ``as_of`` counted as elapsed days over 365, floored."""
    end = F.lit(as_of) if isinstance(as_of, _dt.date) else as_of
    return F.floor(F.datediff(end, _col(start)) / F.lit(365)).cast("bigint")


def four_digit_year(col: Column | str) -> Column:
    """Year text that is exactly four digits, as an int; anything else NULL."""
    c = _col(col)
    return F.when(c.rlike(r"^[0-9]{4}$"), c.try_cast("int"))


def years_since_year_start(year: Column | str, as_of: _dt.date | Column) -> Column:
    """Elapsed days from 1 January of an int year column to ``as_of``, over 365, floored."""
    y = _col(year)
    return age_years(F.make_date(y, F.lit(1), F.lit(1)), as_of)


def calendar_years_since(year: Column | str, as_of: _dt.date | Column) -> Column:
    """Calendar year of ``as_of`` minus an int year column."""
    end = F.lit(as_of) if isinstance(as_of, _dt.date) else as_of
    return (F.year(end) - _col(year)).cast("int")


def as_utc_timestamp(as_of: _dt.datetime) -> _dt.datetime:
    """A Python datetime as an aware UTC datetime, so its literal is one exact instant."""
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def run_stamp(as_of: _dt.datetime | None = None) -> dict[str, Column]:
    """Literal run-time columns taken from one instant (default: now, read once).

    ``run_date`` is its UTC date, ``run_ts`` the instant, ``run_epoch`` whole
    epoch seconds and ``run_text`` the UTC wall clock as ``yyyy-MM-dd HH:mm:ss``.
    """
    instant = as_utc_timestamp(as_of or _dt.datetime.now(_dt.timezone.utc))
    epoch = int(instant.timestamp() // 1)
    return {
        "run_date": F.lit(instant.date()),
        "run_ts": F.lit(instant).cast("timestamp"),
        "run_epoch": F.lit(epoch).cast("bigint"),
        "run_text": F.lit(instant.strftime("%Y-%m-%d %H:%M:%S")),
    }
