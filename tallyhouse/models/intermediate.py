"""Intermediate joins shared by several marts. These are never written to the warehouse.

Child tables are pre-aggregated to one row per join key. Map-side aggregation reduces skew from bulk orders and
bot sessions, each join is one-to-one, and Spark can eliminate joins whose columns are unused downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.functions.times import DAY, micros_between

# Maps each stage's flag to the event that sets it, in funnel order.
FUNNEL_EVENTS = {
    "reached_page_view": "page_view",
    "reached_product_view": "view_product",
    "reached_add_to_cart": "add_to_cart",
    "reached_checkout": "checkout_start",
    "reached_purchase": "purchase",
}

STATUS_FLAGS = ("is_completed", "is_cancelled", "is_refunded")


def int_orders_enriched(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_payments: DataFrame,
    stg_shipments: DataFrame,
) -> DataFrame:
    """Each order with a summary of its lines, payments and parcels; null where it has none of a kind."""
    item_summary = stg_order_items.groupBy("order_id").agg(
        F.sum("quantity").alias("items_quantity"),
        F.count("*").alias("items_count"),
        *(
            total(f"line_{metric}").alias(f"items_{metric}")
            for metric in ("revenue", "cost", "margin")
        ),
    )
    is_captured = F.col("is_captured")
    payment_summary = stg_payments.groupBy("order_id").agg(
        F.max(F.when(is_captured, F.col("paid_at"))).alias("captured_at"),
        F.bool_or(is_captured).alias("has_capture"),
        F.bool_or("is_failed").alias("has_failed_attempt"),
        F.bool_or("is_refunded").alias("has_refund"),
        F.max(F.when(is_captured, F.col("payment_method"))).alias(
            "primary_payment_method"
        ),
    )
    # Average integer microseconds so floating-point error does not push a mean of exactly seven days above seven.
    shipment_summary = stg_shipments.groupBy("order_id").agg(
        F.min("shipped_at").alias("shipped_at"),
        F.min("delivered_at").alias("delivered_at"),
        (F.avg(micros_between("shipped_at", "delivered_at")) / DAY).alias(
            "transit_days"
        ),
    )
    enriched = stg_orders
    for summary in (item_summary, payment_summary, shipment_summary):
        enriched = enriched.join(summary, "order_id", "left")
    return enriched.select(
        *(column for column in enriched.columns if column not in STATUS_FLAGS),
        *STATUS_FLAGS,
    )


def int_customer_first_order(stg_orders: DataFrame) -> DataFrame:
    """When each customer first completed an order: the anchor for cohorts and for new versus repeat."""
    first_order_ts = F.min("order_ts")
    return (
        stg_orders.filter("is_completed")
        .groupBy("customer_id")
        .agg(
            F.to_date(first_order_ts).alias("first_order_date"),
            first_order_ts.alias("first_order_ts"),
        )
    )


def session_progress() -> list[Column]:
    """Return aggregate expressions over a session's staged events: funnel flags, event count and purchase order ID."""
    event_name = F.col("event_name")
    return [
        *(
            F.bool_or(event_name == event).alias(flag)
            for flag, event in FUNNEL_EVENTS.items()
        ),
        F.count("*").alias("event_count"),
        F.max(F.when(event_name == "purchase", F.col("order_id"))).alias(
            "purchase_order_id"
        ),
    ]


def int_session_funnel(
    stg_web_sessions: DataFrame, stg_web_events: DataFrame
) -> DataFrame:
    """Each session with the funnel stages it reached, in whatever order."""
    return sessions_with_progress(stg_web_sessions, events_by_session(stg_web_events))


def events_by_session(stg_web_events: DataFrame) -> DataFrame:
    """Compute the ``session_progress`` aggregates per session ID, including IDs with no matching session."""
    return stg_web_events.groupBy("session_id").agg(*session_progress())


def sessions_with_progress(
    stg_web_sessions: DataFrame, events_by_session: DataFrame
) -> DataFrame:
    """Build ``int_session_funnel`` from pre-aggregated events."""
    return stg_web_sessions.join(events_by_session, "session_id", "left").select(
        "session_id",
        "customer_id",
        "started_at",
        "session_date",
        "device",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "is_anonymous",
        "session_minutes",
        *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in FUNNEL_EVENTS),
        F.zeroifnull("event_count").alias("event_count"),
        "purchase_order_id",
    )
