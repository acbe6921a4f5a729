"""Helpers for calendar months and timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    element_at,
    find_in_set,
    lit,
    lower,
    make_date,
    nullifzero,
    when,
)

from jornada.domain import MONTH_NAMES


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def month_index(date: Column | str) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_of_name(name: Column) -> Column:
    """Map a Spanish month abbreviation (case-insensitive) to 1-12, or null if unrecognised."""
    return nullifzero(find_in_set(lower(name), lit(",".join(MONTH_NAMES))))


def month_label(month: Column) -> Column:
    """Map month numbers 1-12 to the Spanish abbreviations 'Ene' through 'Dic'."""
    return element_at(lit([name.capitalize() for name in MONTH_NAMES]), month)


def months_after(month: Column | str, horizon: int) -> Column:
    """Return an array of the ``horizon`` months following ``month``."""
    return array(*(add_months(month, step) for step in range(1, horizon + 1)))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in the input tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal without session time zone conversion."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
