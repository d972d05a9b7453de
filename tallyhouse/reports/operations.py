"""Operations reports: shipping and delivery performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    DAY,
    timestamp_ntz_lit,
    micros_between,
    month_start,
)
from tallyhouse.settings import Settings


def fulfilment_times(fct_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return average days to ship, average days in transit and SLA breach counts per month and channel."""
    days_to_ship = micros_between("order_ts", "shipped_at") / DAY
    return (
        fct_orders.filter("is_completed")
        .groupBy(month_start("order_date").alias("order_month"), "order_channel")
        .agg(
            F.count("*").alias("orders_count"),
            F.count_if(F.isnull("shipped_at")).alias("unshipped_orders"),
            F.avg(days_to_ship).alias("avg_days_to_ship"),
            F.avg("transit_days").alias("avg_transit_days"),
            F.count_if(days_to_ship > settings.ship_within_days).alias("slow_to_ship"),
            F.count_if(F.col("transit_days") > settings.deliver_within_days).alias(
                "slow_in_transit"
            ),
        )
    )


def overdue_orders(fct_orders: DataFrame, settings: Settings) -> DataFrame:
    """Completed orders of which nothing has arrived and that are past a target now: the ones to chase today.

    What left or arrived after the run time has not happened yet, so a past run can be replayed.
    """
    run_time = timestamp_ntz_lit(settings.run_time)
    orders_as_of = fct_orders.withColumns(
        {
            column: F.when(F.col(column) <= run_time, F.col(column))
            for column in ("shipped_at", "delivered_at")
        }
    )
    is_shipped = F.isnotnull("shipped_at")
    waiting_since = F.coalesce("shipped_at", "order_ts")
    sla_days = F.when(is_shipped, settings.deliver_within_days).otherwise(
        settings.ship_within_days
    )
    days_overdue = micros_between(waiting_since, run_time) / DAY - sla_days
    return orders_as_of.filter(
        F.col("is_completed") & F.isnull("delivered_at") & (days_overdue > 0)
    ).select(
        "order_id",
        "customer_id",
        "order_channel",
        "gross_revenue",
        F.when(is_shipped, "in_transit").otherwise("not_shipped").alias("stuck_at"),
        waiting_since.alias("waiting_since"),
        days_overdue.alias("days_overdue"),
    )
