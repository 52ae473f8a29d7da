"""Numbers read out of free-text delivery measures such as '12.6 km' or '18 mins'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A distance in kilometres: a number, optionally followed by 'km' in any case.
DISTANCE_PATTERN = r"(?i)^ *([0-9]+(\.[0-9]+)?) *(km)? *\z"
# A duration in minutes: a number, optionally followed by min, mins, minute or minutes.
DURATION_PATTERN = r"(?i)^ *([0-9]+(\.[0-9]+)?) *(minutes|minute|mins|min)? *\z"
# The same for whole minutes only.
WHOLE_MINUTES_PATTERN = r"(?i)^ *([0-9]+) *(minutes|minute|mins|min)? *\z"


def _number(col: str | Column, pattern: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).cast("double"))


def distance_km(col: str | Column = "distance") -> Column:
    """Kilometres as a double; NULL when the text is not a distance."""
    return _number(col, DISTANCE_PATTERN)


def duration_minutes(col: str | Column = "duration") -> Column:
    """Minutes as a double; NULL when the text is not a duration."""
    return _number(col, DURATION_PATTERN)


def is_whole_minutes(col: str | Column = "duration") -> Column:
    """True when the text is a whole number of minutes; never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(WHOLE_MINUTES_PATTERN), F.lit(False))


def whole_minutes(col: str | Column = "duration") -> Column:
    """Whole minutes as a long, NULL when the text is none; the largest long for anything beyond."""
    c = F.col(col) if isinstance(col, str) else col
    number = F.regexp_extract(c, WHOLE_MINUTES_PATTERN, 1).try_cast("bigint")
    return F.when(is_whole_minutes(c), F.coalesce(number, F.lit(2**63 - 1)))


def id_list(col: str | Column) -> Column:
    """Comma-separated ids as an array of ints; entries that are not ids are dropped."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.transform(F.split(c, ","), lambda x: F.trim(x).try_cast("int"))
    return F.coalesce(F.filter(parsed, lambda x: x.isNotNull()), F.array().cast("array<int>"))
