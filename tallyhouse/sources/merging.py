"""Sync a raw table with full extracts of its source by applying inserts, updates and deletes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.extracts import extract_times, sightings
from tallyhouse.sources.schemas import EXTRACTED_AT, SourceTable
from tallyhouse.storage.warehouse import Warehouse


class MergedTable:
    """A raw table with audit columns for each row's insert time, last change time and update count."""

    def __init__(self, warehouse: Warehouse, source: SourceTable):
        self.warehouse = warehouse
        self.source = source
        self.name = f"raw.{source.name}_merged"

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first merge."""
        if self.name in self.warehouse.tables:
            return self.warehouse.read(self.name)
        schema = self.source.delivered_schema.add("inserted_at", "timestamp_ntz").add(
            "changed_at", "timestamp_ntz"
        )
        return create_small_dataframe(
            self.warehouse.spark, [], schema.add("update_count", "long")
        )

    def merge_log(self) -> list[dict]:
        """Return the timestamp and the inserted, updated and deleted row counts of each merged extract."""
        version = self.warehouse.tables.get(self.name)
        return version.properties["merges"] if version else []

    def merged_through(self) -> datetime | None:
        """Return the timestamp of the latest merged extract, or None before the first merge."""
        merges = self.merge_log()
        return datetime.fromisoformat(merges[-1][EXTRACTED_AT]) if merges else None

    def merge(self, extract_df: DataFrame, extracted_at: datetime) -> None:
        """Sync the table with a full extract. Skip the extract if it is not newer than the last one merged."""
        watermark = self.merged_through()
        if watermark is None or extracted_at > watermark:
            self._merge(
                extract_df.withColumn(EXTRACTED_AT, timestamp_ntz_lit(extracted_at)),
                [extracted_at],
            )

    def catch_up(self, extracts_df: DataFrame, batch_size: int = 7) -> None:
        """Merge all pending extracts in chronological order.

        The resulting rows and merge log are the same as merging one at a time, but the table is written only
        once per ``batch_size`` extracts. An interruption loses at most one batch of work.
        """
        pending_times = extract_times(extracts_df, after=self.merged_through())
        for start in range(0, len(pending_times), batch_size):
            self._merge(extracts_df, pending_times[start : start + batch_size])

    def _merge(self, extracts_df: DataFrame, run_times: Sequence[datetime]) -> None:
        snapshots_df, presence_window = sightings(
            extracts_df, self.source, run_times, self.read()
        )
        run = F.col("run")
        values = F.struct(*self.source.columns)
        inserted = F.col("inserted")
        updated = F.col("updated")
        last_seen = F.col("last_seen")
        events_df = snapshots_df.withColumns(
            {
                "inserted": F.isnull(F.lag(run).over(presence_window)) & (run > 0),
                "updated": F.coalesce(
                    values != F.lag(values).over(presence_window), F.lit(False)
                ),
                "last_seen": F.isnull(F.lead(run).over(presence_window)),
            }
        ).filter(inserted | updated | last_seen | (run == 0))

        def count_per_run(condition: Column, run_number: Column) -> Column:
            return F.array(
                *(
                    F.count_if(condition & (run_number == index + 1))
                    for index in range(len(run_times))
                )
            )

        metrics = Observation()
        audit_columns = {
            "inserted_at": F.min(F.coalesce("inserted_at", EXTRACTED_AT)),
            "changed_at": F.max(
                F.when(inserted | updated, F.col(EXTRACTED_AT)).otherwise(
                    F.col("changed_at")
                )
            ),
            "update_count": F.sum(F.coalesce("update_count", updated.cast("int"))),
        }
        merged_df = (
            events_df.withColumns(
                {
                    name: expr.over(presence_window)
                    for name, expr in audit_columns.items()
                }
            )
            .observe(
                metrics,
                count_per_run(inserted, run).alias("inserted"),
                count_per_run(updated, run).alias("updated"),
                count_per_run(last_seen, run + 1).alias("deleted"),
            )
            .filter(last_seen & (run == len(run_times)))
            .select(*self.source.columns, *audit_columns)
        )
        version = self.warehouse.stage(self.name, merged_df)
        log_entries = [
            {
                EXTRACTED_AT: run_time.isoformat(),
                **{action: counts[index] for action, counts in metrics.get.items()},
            }
            for index, run_time in enumerate(run_times)
        ]
        self.warehouse.commit(
            version.with_properties(merges=self.merge_log() + log_entries)
        )
