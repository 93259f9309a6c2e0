"""Helpers for dates, weeks and date ranges. All are independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    substring,
    trunc,
    unix_seconds,
)

from panelcast.functions import ColumnOrName, as_column

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The date range starts on {self.first}, after its end on {self.last}."
            )

    def has_day(self, day: ColumnOrName) -> Column:
        return as_column(day).between(
            expr(f"DATE '{self.first}'"), expr(f"DATE '{self.last}'")
        )

    def has_instant(self, instant: ColumnOrName) -> Column:
        """Check whether the UTC date of ``instant`` is in the range, in a form that allows predicate pushdown."""
        instant = as_column(instant)
        start = expr(f"TIMESTAMP_LTZ '{self.first} 00:00:00Z'")
        end = expr(f"TIMESTAMP_LTZ '{self.last + timedelta(days=1)} 00:00:00Z'")
        return (instant >= start) & (instant < end)

    def has_year(self, year: ColumnOrName) -> Column:
        return as_column(year).between(self.first.year, self.last.year)


def utc_day(instant: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def leading_date(text: ColumnOrName) -> Column:
    """Parse the YYYY-MM-DD prefix of ``text`` as a date, or return null if it is missing or invalid."""
    return regexp_extract(text, "^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def leading_year(text: ColumnOrName) -> Column:
    """Parse the first four characters of ``text`` as an integer, or return 0 if parsing fails."""
    return coalesce(substring(text, 1, 4).try_cast("int"), lit(0))
