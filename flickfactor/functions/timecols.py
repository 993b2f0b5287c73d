"""Calendar fields of epoch seconds in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(seconds) -> Column:
    """The UTC calendar date of a count of seconds since 1970-01-01."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def utc_month(seconds) -> Column:
    """'YYYY-MM' of the UTC date."""
    return F.date_format(utc_date(seconds), "yyyy-MM")


def utc_year(seconds) -> Column:
    return F.year(utc_date(seconds))
