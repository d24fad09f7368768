"""Conversions between epoch seconds and UTC dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date. Only valid for timestamps from 1970 onward."""
    return expr(f"date_from_unix_date(int({epoch_seconds} DIV {SECONDS_PER_DAY}))")


def utc_midnight_epoch(day: str) -> Column:
    """Return midnight UTC of the given date in epoch seconds."""
    return expr(f"bigint(unix_date({day})) * {SECONDS_PER_DAY}")
