"""Column expressions that parse the text of a feed cell.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both end in \z, since $ would also match before a line break at the end.
# Integer text: optional minus, ASCII digits, optionally a fraction made only of zeros.
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?\z"
# A date written exactly as YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: Column | str) -> Column:
    """The 32-bit integer a cell spells, or null.

    Accepts ``12``, ``-1`` and ``2.0``; rejects spaces, plus signs, digit
    separators, currency marks, full-width digits and values outside the
    32-bit range.
    """
    c = _col(c)
    # Once the text is known to be integer text, the part before any dot is the number.
    whole = F.substring_index(c, ".", 1)
    return F.when(c.rlike(INTEGER_TEXT), whole.try_cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """The calendar date a cell spells as exactly ``YYYY-MM-DD``, or null.

    ``2024/03/15``, ``20240315``, a leading space, ``2024-02-30`` and
    ``2023-13-01`` all give null.
    """
    c = _col(c)
    # Behind the exact-format check a plain cast parses the same dates, and
    # still rejects impossible ones, faster than a pattern-driven parser.
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def received_between(ts: Column | str, first_day: dt.date, last_day: dt.date) -> Column:
    """True for timestamps on UTC days ``first_day`` through ``last_day``.

    Written as a range on the raw timestamp so that the Parquet reader can
    skip row groups by their statistics.
    """
    ts = _col(ts)
    lo = _utc_midnight(first_day)
    hi = _utc_midnight(last_day) + dt.timedelta(days=1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def received_on(ts: Column | str, day: dt.date) -> Column:
    """True for timestamps on the UTC day ``day``."""
    return received_between(ts, day, day)


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a date or ISO text for a parameter."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
