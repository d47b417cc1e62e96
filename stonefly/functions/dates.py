"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stonefly.functions.util import as_col

# Formats tried in order when reading dates written by hand or by older exports.
DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "dd-MM-yyyy", "M/d/yyyy", "dd-MM-yy")

_EPOCH = _dt.datetime(1970, 1, 1)


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def parse_dates(col: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first format that parses the whole trimmed text to a valid date, else NULL."""
    c = F.trim(as_col(col))
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def date_parts(col: Column | str) -> dict[str, Column]:
    """Year, month, day, ISO-8601 week, ``yyyyMM`` period and weekday (1 Monday .. 7 Sunday)."""
    c = as_col(col)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "iso_week": F.weekofyear(c),
        "period": F.date_format(c, "yyyyMM"),
        "weekday": (F.weekday(c) + 1).cast("int"),
    }


def to_epoch_seconds(ts_ntz: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock (UTC) timestamp, rounded toward the past."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), as_col(ts_ntz).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def from_epoch_seconds(secs: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds formatted as UTC wall-clock text."""
    return F.date_format(F.timestamp_add("SECOND", as_col(secs), _epoch()), pattern)


def shift_date(col: Column | str, days: int = 0, months: int = 0) -> Column:
    """Move a date by whole months, then by days."""
    c = F.to_date(as_col(col))
    if months:
        c = F.add_months(c, months)
    return F.date_add(c, days) if days else c


def month_key(col: Column | str) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(as_col(col), "yyyy-MM")


def date_arithmetic(col: Column | str, days: int = 0, months: int = 0, until: Column | str | None = None) -> dict[str, Column]:
    """The date moved forward and back by ``days``, moved by ``months`` (clamped to the
    month's last day), and, with ``until``, the whole days from the date to it."""
    d = F.to_date(as_col(col))
    out = {
        "plus_days": F.date_add(d, days),
        "minus_days": F.date_sub(d, days),
        "plus_months": F.add_months(d, months),
    }
    if until is not None:
        out["days_between"] = F.datediff(F.to_date(as_col(until)), d)
    return out


def date_truncate(col: Column | str, unit: str) -> Column:
    """Start of the ``unit`` (year, quarter, month, week, day, hour, ...) holding the value;
    date units give a date, time units a timestamp of the same kind."""
    c = as_col(col)
    if unit.lower() in ("year", "quarter", "month", "week"):
        return F.trunc(F.to_date(c), unit)
    return F.date_trunc(unit, c)
