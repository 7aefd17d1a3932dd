"""Publication dates from the journal's free-text year, month and day."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsift.functions.citations import whole_integer

# Month abbreviations accepted as month names, in calendar order (case-sensitive).
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_DAY_PATTERN = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def pub_month(month: Column) -> Column:
    """Month number from its text.

    The integer value when the whole text is an integer (``13`` gives 13),
    else 1 to 12 for exactly ``Jan`` to ``Dec``, else NULL.
    """
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    by_name = F.nullif(F.array_position(names, month), F.lit(0)).cast("int")
    return F.coalesce(whole_integer(month, "int"), by_name)


def pub_date(journal: Column) -> Column:
    """UTC midnight of the journal's publication date, or NULL.

    The year must be a whole integer from 1 to 9999.  A NULL month or day
    defaults to 1, each on its own; a month or day that is present but not
    valid for that date makes the whole date NULL.
    """
    year = whole_integer(journal["pub_year"], "int")
    raw_month = journal["pub_month"]
    raw_day = journal["pub_day"]
    month = F.when(raw_month.isNull(), F.lit(1)).otherwise(pub_month(raw_month))
    day = F.when(raw_day.isNull(), F.lit(1)).otherwise(whole_integer(raw_day, "int"))
    stamp = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(year.between(1, 9999), stamp)


_MICROS_PER_DAY = 86_400_000_000


def utc_year(ts: Column) -> Column:
    """The calendar year of a timestamp in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


# 1970-01-04, the first Sunday after the epoch.
_FIRST_SUNDAY = 3 * _MICROS_PER_DAY


def week_start(ts: Column) -> Column:
    """Sunday 00:00 UTC of the week that holds ``ts``, whatever the session zone."""
    micros = F.unix_micros(ts)
    into_week = F.pmod(micros - F.lit(_FIRST_SUNDAY), F.lit(7 * _MICROS_PER_DAY))
    return F.timestamp_micros(micros - into_week)


def utc_timestamp_text(text: Column, pattern: str) -> Column:
    """Parse zone-less timestamp text as UTC, whatever the session zone; NULL if unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))


def day_bound(value: str) -> _dt.datetime:
    """Parse a ``YYYY-MM-DD`` bound as UTC midnight; raise ValueError otherwise."""
    if not isinstance(value, str) or not _DAY_PATTERN.match(value):
        raise ValueError(f"date bound must look like YYYY-MM-DD: {value!r}")
    day = _dt.date.fromisoformat(value)
    return _dt.datetime(day.year, day.month, day.day)


def utc_literal(value: _dt.datetime) -> Column:
    """A timestamp literal for ``value``; naive values are taken as UTC.

    The text carries its offset, so neither the Python process zone nor the
    session zone changes the instant.  It folds to a constant, so Parquet
    filters on it are pushed down.
    """
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")
