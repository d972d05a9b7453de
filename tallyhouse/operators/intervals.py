"""Time interval operators: merge overlapping or nearby intervals and fill gaps in daily series."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, and compute ``aggregates`` per merged interval.

    All intervals for a key land in one window partition. Pre-aggregate events into time buckets no longer than
    ``max_gap``, so the partition size is bounded by the time range rather than the event count.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    merge_cutoff = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(max_gap)
    return (
        intervals.withColumn("_breaks", F.col(start_col) > merge_cutoff)
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates
        )
        .drop("_run")
    )


def fill_missing_days(
    daily_df: DataFrame, key: str, day: str, value_col: str, through: date
) -> DataFrame:
    """Return one row per key and day from the key's first day to ``through``, with null values on missing days.

    ``daily_df`` has at most one row per key and day, so the date range bounds the window size. Each row is exploded
    over the missing days that follow it, which avoids cross joining the keys with a date spine.
    """
    next_day = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    return (
        daily_df.filter(F.col(day) <= through)
        .withColumn("_until", F.coalesce(F.date_sub(next_day, 1), F.lit(through)))
        .select(
            key,
            value_col,
            F.posexplode(F.sequence(day, "_until")).alias("_days_later", day),
        )
        .select(
            key,
            day,
            F.when(F.col("_days_later") == 0, F.col(value_col)).alias(value_col),
        )
    )
