"""Streaming jobs for orders, payments and the product catalog."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio, total
from tallyhouse.functions.times import SECOND, micros_between
from tallyhouse.models.staging import stg_orders, stg_payments
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import EXTRACTED_AT
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.updates import read_rows_for_dates, stage_append, stage_upsert
from tallyhouse.storage.warehouse import TableVersion, Warehouse
from tallyhouse.streaming.folding import MergeOnReadTable
from tallyhouse.streaming.runner import run_stream

DAILY_REVENUE = "live.revenue_daily"
CONFIRMED_CAPTURES = "live.confirmed_captures"
SEEN_ORDERS = "live.seen_orders"
UNMATCHED_CAPTURES = "live.unmatched_captures"

# Orders are partially aggregated before the shuffle, so the revenue state stays small regardless of cluster size.
REVENUE_STATE_PARTITIONS = 4


def track_revenue(
    orders: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain revenue from completed orders per day and channel. A late order restates the totals for its order date.

    The state store holds one row per day and channel, and only the days that a batch changed are upserted.
    """
    order_count = F.count("*")
    revenue = total("gross_amount")
    daily_revenue = (
        stg_orders(orders)
        .filter("is_completed")
        .groupBy("order_date", "order_channel")
        .agg(
            order_count.alias("orders_count"),
            revenue.alias("gross_revenue"),
            total("discount_amount").alias("discounts"),
            ratio(revenue, order_count, places=2).alias("average_order_value"),
        )
    )

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        return [
            stage_upsert(
                warehouse,
                DAILY_REVENUE,
                batch_df,
                ["order_date", "order_channel"],
                "order_date",
            )
        ]

    run_stream(
        daily_revenue,
        warehouse,
        DAILY_REVENUE,
        stage_batch,
        every=every,
        state_partitions=REVENUE_STATE_PARTITIONS,
    )


def _get_latest_products(changes: DataFrame) -> DataFrame:
    latest_record = F.max_by(
        F.struct(*changes.columns), F.struct("updated_at", EXTRACTED_AT)
    )
    return changes.groupBy("product_id").agg(latest_record.alias("row")).select("row.*")


CURRENT_PRODUCTS = MergeOnReadTable("live.products", "product_id", _get_latest_products)


def track_products(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> None:
    """Maintain the latest record per product from a change feed that may contain duplicate or out-of-order records.

    A batch writes only records that are newer than the stored ones. Use ``CURRENT_PRODUCTS.read`` to read the result.
    """
    recency = F.struct("updated_at", EXTRACTED_AT)

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        with materialized(_get_latest_products(batch_df)) as updates:
            if CURRENT_PRODUCTS.name in warehouse.tables:
                existing = warehouse.read(CURRENT_PRODUCTS.name).join(
                    updates, "product_id", "left_semi"
                )
                existing_recency = existing.groupBy("product_id").agg(
                    F.max(recency).alias("to_beat")
                )
                is_newer = F.isnull("to_beat") | (recency > F.col("to_beat"))
                updates = (
                    updates.join(existing_recency, "product_id", "left")
                    .filter(is_newer)
                    .drop("to_beat")
                )
            return [CURRENT_PRODUCTS.stage(warehouse, updates)]

    run_stream(changes, warehouse, CURRENT_PRODUCTS.name, stage_batch, every=every)


def confirm_captures(
    orders: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within_minutes: int = 60,
) -> None:
    """Join captured payments to orders placed up to ``within_minutes`` earlier, regardless of arrival order.

    Either side can be arbitrarily late, so a stream-stream join would keep both streams in state indefinitely.
    Instead, orders and unmatched captures are appended to tables partitioned by event time, and a batch reads only
    the dates that could contain a match. Each pair is emitted once, in the batch where its second side arrives.
    """
    max_delay = timedelta(minutes=within_minutes)
    order_stream = stg_orders(orders).select(
        F.struct("order_id", "customer_id", "order_ts").alias("placed")
    )
    capture = F.struct("payment_id", "order_id", "paid_at", "payment_method", "amount")
    capture_stream = (
        stg_payments(payments)
        .filter("is_captured and paid_at is not null")
        .select(capture.alias("paid"))
    )

    def read_candidates(
        table_name: str,
        template_df: DataFrame,
        probe_df: DataFrame,
        time_col: str,
        offset: timedelta,
    ) -> DataFrame:
        current_version = warehouse.tables.get(table_name)
        if current_version is None:
            return template_df.filter(F.lit(False))
        days = F.sequence(
            F.to_date(time_col), F.to_date(F.col(time_col) + F.lit(offset))
        )
        return read_rows_for_dates(
            warehouse, current_version, probe_df.select(F.explode(days))
        )

    def join_orders(
        captures: DataFrame, candidate_orders: DataFrame, how: str
    ) -> DataFrame:
        in_window = F.col("paid_at").between(
            F.col("order_ts"), F.col("order_ts") + F.lit(max_delay)
        )
        return lookup(
            captures,
            candidate_orders,
            ["order_id"],
            how,
            spread_by=["payment_id"],
            condition=in_window,
        )

    def stage_batch(batch_df: DataFrame) -> list[TableVersion]:
        with materialized(batch_df) as new_records:
            new_orders = new_records.filter(F.isnotnull("placed")).select("placed.*")
            new_captures = new_records.filter(F.isnotnull("paid")).select("paid.*")
            known_orders = read_candidates(
                SEEN_ORDERS, new_orders, new_captures, "paid_at", -max_delay
            ).union(new_orders)
            unmatched = read_candidates(
                UNMATCHED_CAPTURES, new_captures, new_orders, "order_ts", max_delay
            )
            matches = join_orders(new_captures, known_orders, "inner").union(
                join_orders(unmatched, new_orders, "inner")
            )
            appends = [
                (CONFIRMED_CAPTURES, _select_confirmations(matches), "paid_at"),
                (SEEN_ORDERS, new_orders, "order_ts"),
                (
                    UNMATCHED_CAPTURES,
                    join_orders(new_captures, known_orders, "left_anti"),
                    "paid_at",
                ),
            ]
            return run_concurrently(
                warehouse.spark, lambda args: stage_append(warehouse, *args), appends
            )

    run_stream(
        order_stream.unionByName(capture_stream, allowMissingColumns=True),
        warehouse,
        CONFIRMED_CAPTURES,
        stage_batch,
        every=every,
    )


def _select_confirmations(matches: DataFrame) -> DataFrame:
    delay = F.floor(micros_between("order_ts", "paid_at") / SECOND).alias(
        "seconds_to_capture"
    )
    columns = (
        "payment_id",
        "order_id",
        "customer_id",
        "order_ts",
        "paid_at",
        "payment_method",
        "amount",
    )
    return matches.select(*columns, delay)
