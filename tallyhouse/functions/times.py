"""Arithmetic on ``timestamp_ntz`` values. All results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Divide by ``MINUTE``, ``HOUR`` or ``DAY`` to convert units.

    ``timestamp_diff`` would convert via the session time zone and shift times that fall in a daylight-saving gap.
    """
    seconds = (F.to_timestamp_ntz(end) - F.to_timestamp_ntz(start)).cast(
        "decimal(18,6)"
    )
    return (seconds * SECOND).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months between two dates, ignoring days: 31 January to 1 February is one month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def recency_bucket(
    last_seen: Column,
    now: Column,
    buckets: Sequence[tuple[int, str]],
    *,
    older: str,
    never: str,
) -> Column:
    """Return the label of the first ``(days, label)`` bucket where ``last_seen`` is at most ``days`` before ``now``."""
    bucket_expr = F.when(last_seen.isNull(), never)
    for days, label in buckets:
        bucket_expr = bucket_expr.when(
            last_seen >= now - F.lit(timedelta(days=days)), label
        )
    return bucket_expr.otherwise(older)
