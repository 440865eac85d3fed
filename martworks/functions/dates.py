"""Date and time parsing, parts and arithmetic as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "2099-12-31 00:00:00"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to ``timestamp_ntz``; NULL when the text does not fit ``fmt``.

    ``try_to_timestamp`` never raises under ANSI; the cast keeps the wall
    clock because both steps use the session zone.
    """
    return F.try_to_timestamp(col_(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_ts_micros(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text to ``timestamp_ntz``."""
    return F.coalesce(parse_ts(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), parse_ts(c, "yyyy-MM-dd HH:mm:ss"))


def truncate_seconds(c: Column | str) -> Column:
    """Drop fractional seconds, keeping ``timestamp_ntz``."""
    return F.date_trunc("second", col_(c)).cast("timestamp_ntz")


def open_end() -> Column:
    """The end of an open SCD2 interval."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, quarter, month, day, hour, day of year, ISO weekday (Mon=1),
    ISO week and week-year, and epoch seconds of a date or timestamp."""
    x = col_(c)
    d = F.to_date(x)
    return {
        "year": F.year(x), "quarter": F.quarter(x), "month": F.month(x),
        "day": F.dayofmonth(x), "hour": F.hour(x), "day_of_year": F.dayofyear(x),
        "iso_weekday": F.weekday(d) + 1, "iso_week": F.weekofyear(d),
        "iso_year": F.extract(F.lit("YEAROFWEEK"), d),
        "epoch": F.unix_date(d).cast("long") * 86400,
    }


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(col_(c)), "month")


def iso_week_monday(c: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    d = F.to_date(col_(c))
    return F.date_sub(d, F.weekday(d))


def year_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(col_(c)), "year")


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970 of a ``timestamp_ntz`` read as UTC, whatever the session's zone."""
    x = col_(c)
    return (F.unix_date(F.to_date(x)).cast("long") * 86400 + F.hour(x) * 3600 + F.minute(x) * 60
            + F.floor(F.second(x)).cast("long"))
