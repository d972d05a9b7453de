"""Incrementally update the two large fact tables by recomputing only the rows affected by newly ingested data.

Each fact table stores a watermark per source: the latest ``_ingested_at`` it has processed. No rows are missed
when one source lags behind the others. Rows and watermarks are committed atomically, so an interrupted update
restarts from the watermarks and rerunning a completed update is a no-op. Affected rows are computed by the same
model functions as a full build, which keeps the two results identical.

This supports sources that append rows, or replace a changed row with one that has a new ingestion timestamp. Hard
deletes cannot be detected, so a full reload of a source also triggers a full rebuild of the fact table.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models import core, staging
from tallyhouse.models.catalog import MODELS, Models, stored_name
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.build import stage_mart
from tallyhouse.session import run_concurrently, union_all
from tallyhouse.settings import Settings
from tallyhouse.sources.drift import DeliveryResult, land_delivery
from tallyhouse.sources.schemas import INGESTED_AT, INPUTS, RELOAD_ID, SourceTable
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.updates import get_partition_names, stage_change, stage_upsert
from tallyhouse.storage.warehouse import TableVersion, Warehouse

# New order ids are matched against each day partition's id range using at most about 2^12 buckets.
ID_BUCKET_BITS = 12

_ORDER_HEADER_COLUMNS = ("order_id", "customer_id", "order_date", "is_completed")


@dataclass(frozen=True)
class Batch:
    """The source rows ingested so far (``arrived``) and the watermarks (``marks``) after which rows count as new."""

    arrived: Mapping[str, DataFrame]
    marks: Mapping[str, datetime]

    def new(self, source: str) -> DataFrame:
        """Return the rows of ``source`` that have not yet been processed into the fact table."""
        return self.arrived[source].filter(self.is_new(source))

    def earlier(self, source: str) -> DataFrame:
        """Return the rows of ``source`` ingested at or before its watermark."""
        return self.arrived[source].filter(~self.is_new(source))

    def new_values(self, column: str) -> DataFrame:
        """Union a shared column across the new rows of all sources, tagging each row with its ``source``."""
        return union_all(
            self.new(source).select(F.lit(source).alias("source"), column)
            for source in self.arrived
        )

    def new_marks(self) -> dict[str, datetime]:
        """Return the latest ingestion timestamp of each source that has new rows."""
        return dict(
            self.new_values(INGESTED_AT)
            .groupBy("source")
            .agg(F.max(INGESTED_AT))
            .collect()
        )

    def is_new(self, source: str) -> Column:
        """Return a predicate matching the rows of ``source`` ingested after its watermark."""
        return (
            F.col(INGESTED_AT) > timestamp_ntz_lit(self.marks[source])
            if source in self.marks
            else F.lit(True)
        )


@dataclass(frozen=True)
class IncrementalFact:
    """An incrementally updated mart, its sources, and the function that stages a batch's changes.

    ``grain`` overrides the warehouse's partition granularity. ``index`` merges each batch into a small index that
    is stored with the mart.
    """

    name: str
    sources: tuple[str, ...]
    stage_batch: Callable[[Batch, Warehouse, TableVersion], TableVersion]
    grain: str | None = None
    index: Callable[[Batch, dict], dict] | None = None

    def marks(self, warehouse: Warehouse) -> dict[str, datetime]:
        """Return the stored watermark of each source. If there are none, the next update is a full build."""
        current = warehouse.tables.get(stored_name(self.name))
        watermarks = current.properties.get("ingested_through", {}) if current else {}
        return {
            source: datetime.fromisoformat(watermark)
            for source, watermark in watermarks.items()
        }

    def update(
        self,
        models: Models,
        warehouse: Warehouse,
        landed_before: date | datetime | None = None,
    ) -> None:
        """Process the source rows ingested after the watermarks and, if given, before ``landed_before``."""
        before_cutoff = (
            F.lit(True)
            if landed_before is None
            else F.col(INGESTED_AT) < timestamp_ntz_lit(landed_before)
        )
        current = warehouse.extendable(stored_name(self.name))
        reload_ids = [
            models[source].schema[INGESTED_AT].metadata.get(RELOAD_ID)
            for source in self.sources
        ]
        watermarks = (
            self.marks(warehouse)
            if current and current.properties.get("reloads") == reload_ids
            else {}
        )
        batch = Batch(
            {source: models[source].filter(before_cutoff) for source in self.sources},
            watermarks,
        )
        new_watermarks = batch.new_marks()

        if not watermarks:
            staged = stage_mart(
                Models(models.spark, batch.new, models.settings),
                warehouse,
                self.name,
                self.grain,
            )
        elif new_watermarks:
            staged = self.stage_batch(batch, warehouse, current)
        else:
            return
        if self.index:
            staged = staged.with_properties(
                index=self.index(
                    batch, current.properties["index"] if watermarks else {}
                )
            )
        ingested_through = {
            source: ts.isoformat()
            for source, ts in (watermarks | new_watermarks).items()
        }
        warehouse.commit(
            staged.with_properties(
                ingested_through=ingested_through, reloads=reload_ids
            )
        )


def _stage_orders(
    batch: Batch, warehouse: Warehouse, stored: TableVersion
) -> TableVersion:
    """Recompute orders referenced by new rows, and those whose new/repeat status changes with a first order date.

    Previous versions of redelivered orders are looked up only in day partitions whose id range could contain them.
    All other partitions with rows to remove are derived from the sources, and only those partitions are rewritten.
    """

    def select_headers(raw_orders: DataFrame) -> DataFrame:
        return staging.stg_orders(raw_orders).select(*_ORDER_HEADER_COLUMNS)

    existing = select_headers(batch.earlier("raw_orders"))
    incoming = select_headers(batch.new("raw_orders"))
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        batch_order_ids = materialize(batch.new_values("order_id").distinct())
        incoming_ids = batch_order_ids.filter("source = 'raw_orders'")
        candidates = warehouse.load(
            stored, _find_candidate_days(incoming_ids, stored.properties["index"])
        )
        redelivered = candidates.select(*_ORDER_HEADER_COLUMNS).join(
            incoming_ids, "order_id", "semi"
        )
        updated = existing.join(batch_order_ids, "order_id", "semi")
        changed = materialize(
            _add_presence_flags(before=redelivered, after=incoming, throughout=updated)
        )
        first_order_dates = materialize(_get_first_order_dates(changed, existing))

        date_changes = first_order_dates.filter("not former_date <=> first_order_date")
        affected_dates = date_changes.select(
            "customer_id",
            F.explode(F.array("former_date", "first_order_date")).alias("order_date"),
        )
        reclassified = _add_presence_flags(
            throughout=existing.join(
                affected_dates, ["customer_id", "order_date"], "semi"
            )
        )
        affected = materialize(changed.unionByName(reclassified))
        affected_ids = affected.select("order_id")

        def read_affected_rows(source: str) -> DataFrame:
            return lookup(
                batch.arrived[source],
                affected_ids,
                ["order_id"],
                "left_semi",
                spread_by=[INPUTS[source].key],
            )

        models = Models(warehouse.spark, read_affected_rows)
        models["int_customer_first_order"] = first_order_dates
        partitions = get_partition_names(affected.filter("before"), stored.period)
        return stage_change(
            warehouse,
            stored,
            add=models["fct_orders"],
            remove=affected_ids,
            from_periods=partitions,
        )


def _update_order_id_ranges(
    batch: Batch, known: dict[str, list[int]]
) -> dict[str, list[int]]:
    """Return the minimum and maximum order id seen for each day, merging the batch into the ``known`` ranges."""
    orders_by_day = staging.stg_orders(batch.new("raw_orders")).groupBy(
        F.col("order_date").cast("string")
    )
    id_ranges = dict(known)
    for day, *bounds in orders_by_day.agg(
        F.min("order_id"), F.max("order_id")
    ).collect():
        bounds += known.get(day, [])
        id_ranges[day] = [min(bounds), max(bounds)]
    return id_ranges


def _find_candidate_days(
    orders: DataFrame, id_ranges: dict[str, list[int]]
) -> list[str]:
    bounds = [bound for id_range in id_ranges.values() for bound in id_range] or [0]
    shift = max(0, (max(bounds) - min(bounds)).bit_length() - ID_BUCKET_BITS)
    in_range_df = orders.filter(F.col("order_id").between(min(bounds), max(bounds)))
    buckets = sorted(
        bucket
        for (bucket,) in in_range_df.select(F.shiftright("order_id", shift))
        .distinct()
        .collect()
    )
    return [
        day
        for day, (min_id, max_id) in id_ranges.items()
        if bisect_left(buckets, min_id >> shift)
        < bisect_right(buckets, max_id >> shift)
    ]


def _add_presence_flags(**headers_by_phase: DataFrame) -> DataFrame:
    """Union order headers, flagging them as valid ``before`` the batch, ``after`` it, or both (``throughout``)."""
    return union_all(
        df.withColumns(
            {"before": F.lit(phase != "after"), "after": F.lit(phase != "before")}
        )
        for phase, df in headers_by_phase.items()
    )


def _get_first_order_dates(
    changed_orders: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Return the first completed order date, before and after the batch, for each customer in ``changed_orders``."""
    customers = changed_orders.select("customer_id").distinct()
    history = lookup(
        existing_orders, customers, ["customer_id"], "left_semi", spread_by=["order_id"]
    )
    completed = changed_orders.unionByName(
        _add_presence_flags(throughout=history)
    ).filter("is_completed")
    return completed.groupBy("customer_id").agg(
        F.min(F.when(F.col("before"), F.col("order_date"))).alias("former_date"),
        F.min(F.when(F.col("after"), F.col("order_date"))).alias("first_order_date"),
    )


def _stage_order_lines(
    batch: Batch, warehouse: Warehouse, stored: TableVersion
) -> TableVersion:
    """Upsert new lines whose order has arrived, and previously ingested lines of new orders.

    Lines stay in the source until their order arrives. The new rows are materialized first so that Spark knows
    their size and a small batch does not shuffle either source in full.
    """

    def build_fact(lines: DataFrame, orders: DataFrame) -> DataFrame:
        return core.fct_order_items(
            staging.stg_order_items(lines), staging.stg_orders(orders)
        )

    with materialized(batch.new("raw_order_items")) as lines, materialized(
        batch.new("raw_orders")
    ) as orders:
        updates_df = build_fact(lines, batch.arrived["raw_orders"]).union(
            build_fact(batch.earlier("raw_order_items"), orders)
        )
        return stage_upsert(
            warehouse,
            stored.name,
            updates_df,
            MODELS["fct_order_items"].key,
            stored.partition_by,
        )


ORDER_FACT = IncrementalFact(
    "fct_orders",
    ("raw_orders", "raw_order_items", "raw_payments", "raw_shipments"),
    _stage_orders,
    grain="day",
    index=_update_order_id_ranges,
)
ORDER_LINE_FACT = IncrementalFact(
    "fct_order_items", ("raw_order_items", "raw_orders"), _stage_order_lines
)


def append_delivery(
    warehouse: Warehouse,
    table: SourceTable,
    delivery_id: str,
    df: DataFrame,
    settings: Settings,
) -> DeliveryResult:
    """Run ``land_delivery``, then update each fact table that reads ``table`` and whose sources have all landed."""
    result = land_delivery(warehouse, table, delivery_id, df, settings.run_time)
    models = Models.landed_in(warehouse, settings)
    ready_facts = [
        fact
        for fact in (ORDER_FACT, ORDER_LINE_FACT)
        if table.name in fact.sources
        and all(stored_name(source) in warehouse.tables for source in fact.sources)
    ]
    run_concurrently(
        warehouse.spark, lambda fact: fact.update(models, warehouse), ready_facts
    )
    return result
