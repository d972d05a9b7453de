"""Incremental ingestion of source deliveries with key constraints and schema evolution."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models.catalog import stored_name
from tallyhouse.sources.landing import (
    STAMPED_THROUGH,
    RejectedBatch,
    stage_load,
    validate,
)
from tallyhouse.sources.schemas import INGESTED_AT, SourceTable
from tallyhouse.storage.warehouse import WHOLE_TABLE_PARTITION, TableVersion, Warehouse

log = logging.getLogger(__name__)

DELIVERY_COLUMN = "_delivery"


class DeliveryResult(NamedTuple):
    """Inserted and replaced row counts for a delivery, and the names of the columns it added."""

    inserted: int
    replaced: int
    new_columns: list[str]


def land_delivery(
    warehouse: Warehouse,
    table: SourceTable,
    delivery_id: str,
    df: DataFrame,
    load_time: datetime,
) -> DeliveryResult:
    """Upsert ``df`` into a raw table by primary key, tagging each row with ``delivery_id``.

    Reruns do not create duplicates. Only earlier deliveries that contain replaced rows are rewritten. New columns
    are added to the schema and read as null for older rows. The ingestion timestamp is ``load_time``, advanced to
    just after the table's previous load if necessary, so incremental updates never miss these rows.

    Raises ``RejectedBatch`` and rejects the entire delivery on a duplicate key, a unique constraint conflict with
    another stored row, a null in a required column, or a column type change.
    """
    current_version = warehouse.extendable(stored_name(table.name))
    if current_version and (
        watermark := current_version.properties.get(STAMPED_THROUGH)
    ):
        load_time = max(
            load_time, datetime.fromisoformat(watermark) + timedelta(microseconds=1)
        )
    df = df.withColumns(
        {INGESTED_AT: timestamp_ntz_lit(load_time), DELIVERY_COLUMN: F.lit(delivery_id)}
    )
    added_fields = (
        _find_added_columns(table, current_version.schema, df.schema)
        if current_version
        else []
    )
    load = stage_load(warehouse, table, df, load_time, part=delivery_id)
    validate([load], warehouse)

    version, replaced_count = load.version, 0
    if current_version:
        merged_schema = (
            StructType([*current_version.schema, *added_fields])
            .toNullable()
            .jsonValue()
        )
        base_version, replaced_count = _remove_redelivered_rows(
            warehouse,
            table,
            replace(current_version, columns=merged_schema),
            warehouse.load(version),
        )
        version = replace(version.on_top_of(base_version), columns=merged_schema)
    warehouse.commit(version)
    new_source_fields = [
        field for field in added_fields if field.name != DELIVERY_COLUMN
    ]
    for field in new_source_fields:
        log.warning(
            "%s gains the column %s with the delivery %s",
            table.name,
            field.simpleString(),
            delivery_id,
        )
    return DeliveryResult(
        load.rows - replaced_count,
        replaced_count,
        [field.name for field in new_source_fields],
    )


def _remove_redelivered_rows(
    warehouse: Warehouse,
    table: SourceTable,
    current_version: TableVersion,
    incoming_df: DataFrame,
) -> tuple[TableVersion, int]:
    """Stage a version without the rows whose keys are in ``incoming_df``. Return it and the removed row count."""
    keys_df = incoming_df.select(table.key)
    existing_df = warehouse.load(current_version)
    for column in table.unique[1:]:
        if (
            conflict_count := existing_df.join(incoming_df, column, "left_semi")
            .join(keys_df, table.key, "left_anti")
            .count()
        ):
            raise RejectedBatch(
                f"{table.name}.{column} repeats {conflict_count} values of other stored rows"
            )
    matched_df = existing_df.join(keys_df, table.key, "left_semi")
    removed_counts = dict(
        matched_df.groupBy(F.coalesce(DELIVERY_COLUMN, F.lit(WHOLE_TABLE_PARTITION)))
        .count()
        .collect()
    )
    version = current_version
    for partition in removed_counts:
        retained_df = warehouse.load(current_version, [partition]).join(
            keys_df, table.key, "left_anti"
        )
        version = warehouse.stage(
            current_version.name, retained_df, partition
        ).on_top_of(version, dropping=[partition])
    return version, sum(removed_counts.values())


def _find_added_columns(
    table: SourceTable, current_schema: StructType, incoming_schema: StructType
) -> list[StructField]:
    for field in incoming_schema:
        if (
            field.name in current_schema.names
            and current_schema[field.name].dataType != field.dataType
        ):
            raise RejectedBatch(
                f"{table.name} has {current_schema[field.name].simpleString()}, not {field.simpleString()}"
            )
    return [
        field for field in incoming_schema if field.name not in current_schema.names
    ]
