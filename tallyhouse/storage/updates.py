"""Incremental updates to time-partitioned tables. Unaffected partitions keep their existing files."""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.warehouse import TableVersion, Warehouse

MAX_LOOSE_FOLDERS = 32


def get_partition_names(df: DataFrame, part: Column) -> set[str]:
    """Return the distinct partition names in ``df``. There is at most one per calendar day."""
    return {str(name) for (name,) in df.select(part).distinct().collect()}


def read_rows_for_dates(
    warehouse: Warehouse, version: TableVersion, days: DataFrame
) -> DataFrame:
    """Read the rows for the dates in the single-column DataFrame ``days``, scanning only the matching partitions."""
    partition_by_date = dict(
        days.toDF("day")
        .select("day", version.period_of(F.col("day")))
        .distinct()
        .collect()
    )
    df = warehouse.load(version, map(str, partition_by_date.values()))
    return df.filter(F.to_date(version.partition_by).isin(list(partition_by_date)))


def stage_append(
    warehouse: Warehouse, name: str, df: DataFrame, partition_by: str
) -> TableVersion:
    """Stage a table version with ``df`` appended."""
    current_version = warehouse.extendable(name)
    if current_version is None:
        return warehouse.stage_partitioned(name, df, partition_by)
    return stage_change(warehouse, current_version, add=df)


def stage_upsert(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
) -> TableVersion:
    """Stage a table version with ``df`` upserted on ``keys``."""
    current_version = warehouse.extendable(name)
    if current_version is None:
        return warehouse.stage_partitioned(name, df, partition_by)
    with materialized(df) as changes_df:
        # Unless the key includes the partition column, an updated row may change partitions, so find its old one.
        affected_df = (
            changes_df
            if partition_by in keys
            else warehouse.load(current_version).join(
                changes_df, list(keys), "left_semi"
            )
        )
        partitions = get_partition_names(affected_df, current_version.period)
        return stage_change(
            warehouse,
            current_version,
            add=changes_df,
            remove=changes_df.select(*keys),
            from_periods=partitions,
        )


def stage_change(
    warehouse: Warehouse,
    current_version: TableVersion,
    *,
    add: DataFrame,
    remove: DataFrame | None = None,
    from_periods: Collection[str] = (),
) -> TableVersion:
    """Stage a version that deletes rows matching ``remove`` from the ``from_periods`` partitions and appends ``add``.

    Partitions with deletes are rewritten; those with only appends get a new uncompacted folder. At
    ``MAX_LOOSE_FOLDERS``, these folders are compacted into one that is never compacted again, so a row appended
    by a stream is written at most twice.
    """
    compacted_counts = {
        period: count
        for period, count in current_version.settled.items()
        if period not in from_periods
    }
    uncompacted = {
        period: folders[compacted_counts.get(period, 0) :]
        for period, folders in current_version.parts.items()
    }
    periods_to_rewrite = {
        period
        for period in uncompacted
        if period in from_periods or len(uncompacted[period]) >= MAX_LOOSE_FOLDERS
    }

    retained_df = warehouse.load(
        replace(current_version, parts=uncompacted), periods_to_rewrite
    )
    if remove is not None:
        retained_df = retained_df.join(remove, remove.columns, "left_anti")
    output_df = retained_df.unionByName(add).select(*current_version.schema.names)
    base_version = current_version.without_folders(
        folder for period in periods_to_rewrite for folder in uncompacted[period]
    )
    version = warehouse.stage_partitioned(
        current_version.name,
        output_df,
        current_version.partition_by,
        current_version.grain,
    ).on_top_of(base_version)
    return replace(
        version,
        settled=compacted_counts
        | {period: len(version.parts.get(period, [])) for period in periods_to_rewrite},
    )
