"""Streaming jobs for web events."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.intermediate import FUNNEL_EVENTS, session_progress
from tallyhouse.models.staging import EVENT_DEDUP_KEY, stg_web_events
from tallyhouse.operators.intervals import merge_intervals
from tallyhouse.optimizer import is_broadcastable
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.updates import (
    get_partition_names,
    read_rows_for_dates,
    stage_append,
    stage_change,
)
from tallyhouse.storage.warehouse import TableVersion, Warehouse
from tallyhouse.streaming.folding import MergeOnReadTable
from tallyhouse.streaming.runner import run_stream

LANDED_EVENTS = "live.web_events"
ACTIVITY_WINDOWS = "live.activity_spells"


def land_events(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Ingest the cleaned clickstream, deduplicating events no matter how late a duplicate arrives.

    Duplicates share a timestamp, so a batch is compared only with stored events on the same dates or, for a small
    batch, the same timestamps. A single aggregation deduplicates both within the batch and against stored events.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        candidates = batch_df.withColumn("is_new", F.lit(True))
        if current_version := warehouse.tables.get(LANDED_EVENTS):
            existing = read_rows_for_dates(
                warehouse, current_version, batch_df.select("event_date")
            )
            if is_broadcastable(timestamps := batch_df.select("event_ts")):
                existing = existing.join(timestamps, "event_ts", "left_semi")
            candidates = candidates.unionByName(
                existing.withColumn("is_new", F.lit(False))
            )
        deduped = candidates.groupBy("event_date", *EVENT_DEDUP_KEY).agg(
            F.min("event_id").alias("event_id"), F.bool_and("is_new").alias("is_new")
        )
        return [
            stage_append(
                warehouse,
                LANDED_EVENTS,
                deduped.filter("is_new").select(batch_df.columns),
                "event_date",
            )
        ]

    run_stream(
        stg_web_events(events), warehouse, LANDED_EVENTS, stage_batch, every=every
    )


def _aggregate_session_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("session_id").agg(
        *(F.bool_or(flag).alias(flag) for flag in FUNNEL_EVENTS),
        F.sum("event_count").alias("event_count"),
        F.min("first_event_ts").alias("first_event_ts"),
        *(
            F.max(column).alias(column)
            for column in ("last_event_ts", "purchase_order_id")
        ),
    )


SESSION_PROGRESS = MergeOnReadTable(
    "live.session_progress", "session_id", _aggregate_session_progress
)


def track_sessions(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Track each session's funnel progress incrementally. Use ``read_session_funnel`` to read the result.

    Partial aggregates can be merged later, so a batch writes one row per session without reading earlier state.
    """

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        progress = batch_df.groupBy("session_id").agg(
            *session_progress(),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
        return [
            SESSION_PROGRESS.stage(warehouse, _aggregate_session_progress(progress))
        ]

    run_stream(
        stg_web_events(events),
        warehouse,
        SESSION_PROGRESS.name,
        stage_batch,
        every=every,
    )


def read_session_funnel(warehouse: Warehouse) -> DataFrame:
    """Read each session's funnel flags as of the latest batch. Only recently active sessions are re-aggregated."""
    return SESSION_PROGRESS.read(warehouse)


def track_activity(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    idle_minutes: int = 30,
) -> None:
    """Cut each session into spells of activity that more than ``idle_minutes`` of silence separate.

    A late event may extend a stored spell or join two, so a batch is merged with the stored spells near it.
    Spells are kept by the day on which they start. A batch opens only the days within reach of its events, for
    which the table remembers its longest spell, and rewrites only those in which it replaces one.
    """
    gap = timedelta(minutes=idle_minutes)
    time_bucket = F.floor(
        (F.hour("event_ts") * 60 + F.minute("event_ts")) / idle_minutes
    ).alias("slot")

    def merge_windows(intervals: DataFrame) -> DataFrame:
        aggregations = [
            F.sum("event_count").alias("event_count"),
            F.bool_or("purchased").alias("purchased"),
        ]
        return merge_intervals(
            intervals, "session_id", "spell_start", "spell_end", gap, aggregations
        )

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        bucket_stats = batch_df.groupBy("session_id", "event_date", time_bucket).agg(
            F.min("event_ts").alias("spell_start"),
            F.max("event_ts").alias("spell_end"),
            F.count("*").alias("event_count"),
            F.bool_or(F.col("event_name") == "purchase").alias("purchased"),
        )
        intervals = bucket_stats.drop("event_date", "slot")
        current_version = warehouse.extendable(ACTIVITY_WINDOWS)
        if current_version is None:
            with materialized(merge_windows(intervals)) as windows:
                version = warehouse.stage_partitioned(
                    ACTIVITY_WINDOWS, windows, "spell_start", "day"
                )
                return [
                    version.with_properties(longest_days=_get_max_window_days(windows))
                ]
        with (
            materialized(intervals) as new_intervals,
            materialized(
                _read_nearby_windows(warehouse, current_version, new_intervals, gap)
            ) as nearby,
            materialized(merge_windows(new_intervals.unionByName(nearby))) as windows,
        ):
            replaced = nearby.select("session_id", "spell_start")
            partitions = get_partition_names(nearby, current_version.period)
            version = stage_change(
                warehouse,
                current_version,
                add=windows,
                remove=replaced,
                from_periods=partitions,
            )
            return [
                version.with_properties(
                    longest_days=max(
                        _get_max_window_days(windows),
                        current_version.properties["longest_days"],
                    )
                )
            ]

    run_stream(
        stg_web_events(events), warehouse, ACTIVITY_WINDOWS, stage_batch, every=every
    )


def _get_max_window_days(windows: DataFrame) -> int:
    return windows.agg(F.max(F.datediff("spell_end", "spell_start"))).first()[0] or 0


def _read_nearby_windows(
    warehouse: Warehouse, version: TableVersion, intervals: DataFrame, gap: timedelta
) -> DataFrame:
    """Read a superset of the stored windows that are within ``gap`` of any of their session's ``intervals``."""
    earliest = F.col("spell_start") - F.lit(gap)
    latest = F.col("spell_end") + F.lit(gap)
    date_ranges = intervals.select(
        F.date_sub(earliest, version.properties["longest_days"]), F.to_date(latest)
    ).distinct()
    days = date_ranges.toDF("first", "last").select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    candidates = warehouse.load(version, get_partition_names(days, F.col("day")))
    bounds = intervals.groupBy("session_id").agg(
        F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
    )
    joined = candidates.join(bounds, "session_id")
    return joined.filter("spell_end >= earliest and spell_start <= latest").select(
        candidates.columns
    )
