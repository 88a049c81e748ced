"""Date arithmetic and formatting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# In a persistent view, `current_date()` would use the time zone of the session that created it.
_QUERY_DATE_SQL = """date(convert_timezone('UTC', current_timezone(),
    timestampadd(SECOND, unix_seconds(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')))"""


def days_since(day: Column | str, as_of: Column | date) -> Column:
    """Return the number of days from `day` to `as_of`, negative if `day` is later."""
    return F.datediff(F.lit(as_of), day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    """Format a date as its year and quarter, e.g. 2023-Q4."""
    return F.date_format(day, "yyyy-'Q'Q")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count calendar months between two dates, e.g. 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def shift_month(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def date_sql(day: date | None) -> str:
    """Return a SQL literal for `day`, or an expression for the query-time date if it is None."""
    return _QUERY_DATE_SQL if day is None else f"DATE '{day.isoformat()}'"
