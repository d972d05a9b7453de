"""A merge-on-read table with one row per key, where a streaming update's cost scales with the size of the batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.storage.warehouse import TableVersion, Warehouse

FOLDED, RECENT = "folded", "recent"

# Delta rows (RECENT) are compacted into the base (FOLDED) once they exceed this fraction of the base row count,
# and are merged with each other once this many batches have accumulated.
COMPACTION_THRESHOLD_RATIO = 0.25
MAX_RECENT_BATCHES = 32


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose rows are reduced to one per ``key`` by ``combine``, which must not depend on arrival order.

    Each batch appends its rows as a delta. Readers merge the deltas with the base rows that have matching keys,
    and pass all other base rows through unchanged.
    """

    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return one row per key, as of the latest batch."""
        return self._combined(warehouse, warehouse.version_of(self.name))

    def stage(self, warehouse: Warehouse, df: DataFrame) -> TableVersion:
        """Stage a version that includes ``df``, compacting if needed. ``df`` must have at most one row per key."""
        current_version = warehouse.extendable(self.name)
        if current_version is None:
            return self._fold(warehouse, df)
        delta_version = warehouse.stage(self.name, df, RECENT)
        delta_row_count = (
            current_version.properties["recent_rows"]
            + warehouse.load(delta_version).count()
        )
        version = delta_version.on_top_of(current_version)
        if (
            delta_row_count
            > COMPACTION_THRESHOLD_RATIO * current_version.properties["folded_rows"]
        ):
            return self._fold(warehouse, self._combined(warehouse, version))
        if len(version.parts[RECENT]) >= MAX_RECENT_BATCHES:
            merged_deltas = warehouse.stage(
                self.name, self.combine(warehouse.load(version, [RECENT])), RECENT
            )
            version = merged_deltas.on_top_of(current_version, dropping=[RECENT])
        return version.with_properties(recent_rows=delta_row_count)

    def _fold(self, warehouse: Warehouse, df: DataFrame) -> TableVersion:
        version = warehouse.stage(self.name, df, FOLDED)
        return version.with_properties(
            folded_rows=warehouse.load(version).count(), recent_rows=0
        )

    def _combined(self, warehouse: Warehouse, version: TableVersion) -> DataFrame:
        base_df = warehouse.load(version, [FOLDED])
        if RECENT not in version.parts:
            return base_df
        delta_df = warehouse.load(version, [RECENT])
        changed_df, unchanged_df = (
            base_df.join(delta_df, self.key, how) for how in ("left_semi", "left_anti")
        )
        return self.combine(delta_df.unionByName(changed_df)).unionByName(unchanged_df)
