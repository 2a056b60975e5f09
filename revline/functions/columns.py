"""Column expressions: date parsing, periods, growth, errors and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A loaded day is written YYYY-MM-DD, optionally followed by a space and midnight.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"

# Days in an average calendar year, used to turn elapsed days into years.
DAYS_PER_YEAR = 365.25

# A forecast horizon month is a fixed block of days.
DAYS_PER_HORIZON_MONTH = 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_text(c: Column | str) -> Column:
    """The calendar day written in ``c``, or null when the text is not a real date.

    Surrounding blanks are ignored. Only ``YYYY-MM-DD`` and
    ``YYYY-MM-DD 00:00:00`` are accepted; impossible days such as ``2021-02-30``
    give null instead of raising.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DAY_TEXT_PATTERN),
                  F.substring(text, 1, 10).try_cast("date"))


def as_date(c: Column | str) -> Column:
    """Coerce text, a timestamp or a date to a date; unreadable text raises under ANSI mode."""
    return F.to_date(_col(c))


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that sums and extremes skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def period_start(c: Column | str, unit: str) -> Column:
    """First day of the month or year holding ``c``."""
    if unit not in ("month", "year"):
        raise ValueError(f"unit must be 'month' or 'year', not {unit!r}")
    return F.trunc(_col(c), unit)


def date_parts(c: Column | str) -> tuple[Column, Column]:
    """Year and month numbers of ``c``."""
    c = _col(c)
    return F.year(c), F.month(c)


def elapsed_years(start: Column | str, end: Column | str) -> Column:
    """Whole days between two dates divided by 365.25."""
    return F.date_diff(_col(end), _col(start)) / F.lit(DAYS_PER_YEAR)


def horizon_end(c: Column | str, months: int | Column) -> Column:
    """Last day of a horizon of ``months`` 30-day months after ``c``."""
    days = months * DAYS_PER_HORIZON_MONTH if isinstance(months, int) else months * F.lit(DAYS_PER_HORIZON_MONTH)
    return F.date_add(_col(c), days)


def percent_change(cur: Column | str, prev: Column | str) -> Column:
    """``(cur - prev) / prev * 100`` as a double; null when ``prev`` is zero or null."""
    cur = _col(cur).cast("double")
    prev = _col(prev).cast("double")
    return F.try_divide(cur - prev, prev) * F.lit(100.0)


def error_terms(y: Column | str, yhat: Column | str) -> tuple[Column, Column, Column]:
    """Signed (``yhat - y``), absolute and squared forecast error."""
    err = _col(yhat) - _col(y)
    return err, F.abs(err), err * err


def format_date(c: Column | str) -> Column:
    """ISO ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_money(c: Column | str) -> Column:
    """``$1,234.50``; a negative amount reads ``$-1,234.50``. Rounds half to even."""
    return F.concat(F.lit("$"), F.format_number(_col(c).cast("double"), 2))


def format_percent(c: Column | str) -> Column:
    """``12.35%``."""
    return F.concat(F.format_number(_col(c).cast("double"), 2), F.lit("%"))


def format_kpi(c: Column | str, kind: str) -> Column:
    """Display text for a KPI: ``kind`` is ``"money"`` (``$1,234.50``) or ``"percent"`` (``12.35%``)."""
    if kind == "money":
        return format_money(c)
    if kind == "percent":
        return format_percent(c)
    raise ValueError("kind must be 'money' or 'percent'")


def day_axis(kind: T.DataType, c: Column | str) -> Column:
    """Days since 1970-01-01 of a column of type ``kind``: whole for dates, with fractions for timestamps without a zone."""
    if isinstance(kind, T.DateType):
        return F.unix_date(_col(c))
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), _col(c)) / F.lit(86400.0)
