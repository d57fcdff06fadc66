"""Date expressions that are independent of the session time zone."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    month,
    quarter,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months have consecutive indices."""
    return year(date) * 12 + month(date) - 1


def quarter_index(date: Column | str) -> Column:
    """Return the number of quarters since year 0, so that consecutive quarters have consecutive indices."""
    return year(date) * 4 + quarter(date) - 1


def within_cycles(date_column: str, cycles: Sequence[int]) -> Column:
    """Check whether a date falls within the years spanned by ``cycles``. Dates in filings can be off by years."""
    return col(date_column).between(
        datetime.date(min(cycles) - 1, 1, 1), datetime.date(max(cycles), 12, 31)
    )
