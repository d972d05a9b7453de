"""Daily revenue, margin and payment metrics. Amounts are summed without currency conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    coalesce_zero,
    ratio,
    ratio_or_zero,
    total,
    sum_where,
)
from tallyhouse.optimizer import is_broadcastable
from tallyhouse.settings import Settings


def fct_revenue_daily(fct_orders: DataFrame) -> DataFrame:
    """Completed orders, buyers, revenue and margin per day and sales channel."""
    order_count = F.count("*")
    revenue = total("gross_revenue")
    margin = total("gross_margin")
    new_customer_orders = F.count_if(F.col("customer_order_type") == "new")
    return (
        fct_orders.filter("is_completed")
        .groupBy("order_date", "order_channel")
        .agg(
            order_count.alias("orders_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            new_customer_orders.alias("new_customer_orders"),
            (order_count - new_customer_orders).alias("repeat_customer_orders"),
            F.sum("items_quantity").alias("units_sold"),
            revenue.alias("gross_revenue"),
            total("items_revenue").alias("net_item_revenue"),
            total("discount_amount").alias("discounts"),
            total("shipping_amount").alias("shipping"),
            total("tax_amount").alias("tax"),
            margin.alias("gross_margin"),
            ratio_or_zero(margin, revenue).alias("margin_pct"),
            ratio(revenue, order_count, places=2).alias("average_order_value"),
        )
    )


def fct_margin_by_category(
    fct_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Units, revenue, cost and margin of completed orders per day and parent category.

    Unless the product dimension can be broadcast, order items are pre-aggregated by product and day so that
    best-selling products do not skew the join.
    """
    metrics = ("revenue", "cost", "margin")
    agg_exprs = [
        F.sum("units_sold").alias("units_sold"),
        *(total(metric).alias(metric) for metric in metrics),
    ]
    categories = dim_products.select("product_id", "parent_category_name")
    sales = fct_order_items.filter("is_completed").withColumnsRenamed(
        {"quantity": "units_sold"} | {f"line_{metric}": metric for metric in metrics}
    )
    if not is_broadcastable(categories):
        sales = sales.groupBy("order_date", "product_id").agg(*agg_exprs)
    return (
        sales.join(categories, "product_id")
        .groupBy("order_date", "parent_category_name")
        .agg(*agg_exprs)
        .withColumn("margin_pct", ratio_or_zero("margin", "revenue"))
    )


def fct_payments_summary(stg_payments: DataFrame, settings: Settings) -> DataFrame:
    """Payment attempts and their outcomes per day and method. Undated attempts count on the as-of date."""
    payment_date = F.coalesce(F.to_date("paid_at"), F.lit(settings.as_of)).alias(
        "payment_date"
    )
    counts = [
        F.count_if(f"is_{outcome}").alias(f"{outcome}_count")
        for outcome in ("captured", "failed", "refunded")
    ]
    amounts = [
        coalesce_zero(sum_where(f"is_{outcome}", "amount")).alias(f"{outcome}_amount")
        for outcome in ("captured", "refunded")
    ]
    return (
        stg_payments.groupBy(payment_date, "payment_method")
        .agg(F.count("*").alias("attempt_count"), *counts, *amounts)
        .withColumn("capture_rate", ratio("captured_count", "attempt_count"))
    )
