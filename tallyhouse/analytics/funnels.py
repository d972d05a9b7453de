"""Funnel drop-off and cart abandonment analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio
from tallyhouse.functions.times import SECOND, micros_between
from tallyhouse.models.intermediate import FUNNEL_EVENTS
from tallyhouse.models.marketing import FUNNEL_COUNTS
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize


def ordered_funnel(stg_web_sessions: DataFrame, stg_web_events: DataFrame) -> DataFrame:
    """Count daily sessions reaching each funnel stage in chronological order, with the average time to purchase.

    Each stage uses the earliest matching event at or after the previous stage. Taking a minimum allows map-side
    aggregation, so large bot sessions are never sorted or collected.
    Events are scanned once into a narrow table partitioned by event name.
    """
    first_stage, *later_stages = FUNNEL_COUNTS
    event_names = {stage: FUNNEL_EVENTS[flag] for stage, flag in FUNNEL_COUNTS.items()}
    funnel_events = stg_web_events.filter(
        F.col("event_name").isin(*event_names.values())
    )
    events = materialize(
        funnel_events.select("event_id", "session_id", "event_ts", "event_name"),
        "event_name",
    )

    def get_stage_events(stage: str) -> DataFrame:
        return events.filter(F.col("event_name") == event_names[stage]).drop(
            "event_name"
        )

    stage_times = (
        get_stage_events(first_stage)
        .groupBy("session_id")
        .agg(F.min("event_ts").alias(first_stage))
    )
    sessions = stg_web_sessions.join(stage_times, "session_id", "left")
    for previous_stage, stage in zip(FUNNEL_COUNTS, later_stages):
        subsequent_events = lookup(
            get_stage_events(stage),
            stage_times,
            ["session_id"],
            spread_by=["event_id"],
            condition=F.col("event_ts") >= F.col(previous_stage),
            skew_like=events,
        )
        stage_times = subsequent_events.groupBy("session_id").agg(
            F.min("event_ts").alias(stage)
        )
        sessions = sessions.join(stage_times, "session_id", "left")
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        *(F.count(stage).alias(stage) for stage in FUNNEL_COUNTS),
        (F.avg(micros_between(first_stage, later_stages[-1])) / SECOND).alias(
            "avg_seconds_to_purchase"
        ),
    )


def cart_abandonment(stg_products: DataFrame, stg_web_events: DataFrame) -> DataFrame:
    """Count sessions per product with a view, an add-to-cart, and an add-to-cart but no purchase of any product.

    Events are aggregated in a single scan to three flags per session and product.
    """
    event_name = F.col("event_name")
    flags = {"viewed": "view_product", "carted": "add_to_cart", "bought": "purchase"}
    interactions = materialize(
        stg_web_events.filter(event_name.isin(*flags.values()))
        .groupBy(
            "session_id",
            F.when(event_name != "purchase", F.col("product_id")).alias("product_id"),
        )
        .agg(
            *(
                F.bool_or(event_name == event).alias(flag)
                for flag, event in flags.items()
            )
        )
    )
    purchase_sessions = interactions.filter("bought").select("session_id", "bought")
    cart_items = interactions.filter("carted").select("session_id", "product_id")
    view_counts = (
        interactions.filter("viewed")
        .groupBy("product_id")
        .agg(F.count("*").alias("viewed_sessions"))
    )
    cart_counts = (
        lookup(
            cart_items,
            purchase_sessions,
            ["session_id"],
            "left",
            spread_by=["product_id"],
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("carted_sessions"),
            F.count_if(F.isnull("bought")).alias("abandoned_sessions"),
        )
    )
    counts = [
        F.zeroifnull(f"{kind}_sessions").alias(f"{kind}_sessions")
        for kind in ("viewed", "carted", "abandoned")
    ]
    return (
        stg_products.join(view_counts, "product_id", "left")
        .join(cart_counts, "product_id", "left")
        .select(
            "product_id",
            "sku",
            *counts,
            ratio("abandoned_sessions", "carted_sessions").alias("abandonment_rate"),
        )
    )
