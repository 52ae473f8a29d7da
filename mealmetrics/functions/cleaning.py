"""Placeholder clearing and text-to-time parsing for the delivery tables.

The raw delivery tables spell "nothing" in several ways.  Which spellings
count as missing differs per column, and nothing is trimmed or case-folded:
``' '`` and ``'NULL'`` are kept as typed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings cleared from customer_orders.exclusions.
EXCLUSION_PLACEHOLDERS = ("", "null")
# Spellings cleared from customer_orders.extras.
EXTRA_PLACEHOLDERS = ("", "null", "NaN")
# Spellings cleared from runner_orders.distance and runner_orders.duration.
MEASURE_PLACEHOLDERS = ("null",)
# Spellings cleared from runner_orders.cancellation.
CANCELLATION_PLACEHOLDERS = ("", "null", "NaN")

# A pickup time is text laid out as yyyy-MM-dd HH:mm:ss, with 'T' allowed
# in place of the blank.
PICKUP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def cleared(col: str | Column, placeholders: Iterable[str]) -> Column:
    """The text, or NULL when it is one of ``placeholders`` (exact match)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(placeholders)), F.lit(None).cast("string")).otherwise(c)


def clean_exclusions(col: str | Column = "exclusions") -> Column:
    return cleared(col, EXCLUSION_PLACEHOLDERS)


def clean_extras(col: str | Column = "extras") -> Column:
    return cleared(col, EXTRA_PLACEHOLDERS)


def clean_cancellation(col: str | Column = "cancellation") -> Column:
    return cleared(col, CANCELLATION_PLACEHOLDERS)


def is_cancelled(col: str | Column = "cancellation") -> Column:
    """True when a delivery row carries a real cancellation reason; never NULL."""
    return clean_cancellation(col).isNotNull()


def parse_pickup_time(col: str | Column = "pickup_time") -> Column:
    """Pickup text as a wall-clock ``timestamp_ntz``; NULL when not a valid time.

    The layout is checked first, then the calendar (``try_cast`` turns an
    impossible date such as 2023-02-30 into NULL instead of failing the job).
    """
    c = F.col(col) if isinstance(col, str) else col
    normalised = F.regexp_replace(c, "T", " ")
    return F.when(c.rlike(PICKUP_TIME_PATTERN), normalised.try_cast("timestamp_ntz"))


def is_bad_pickup_time(col: str | Column = "pickup_time") -> Column:
    """Pickup text that is neither missing nor a valid time."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != "null") & parse_pickup_time(c).isNull()
