"""Calendar parts of dates and wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_name(ts: Column) -> Column:
    """English weekday name with a capital, e.g. 'Monday'."""
    return F.date_format(ts, "EEEE")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("long")


def day_of_month(ts: Column) -> Column:
    return F.dayofmonth(ts).cast("long")
