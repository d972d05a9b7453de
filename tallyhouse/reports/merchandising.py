"""Merchandising reports: top products, dead inventory, refund rates and leaf categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    GRAND_TOTAL,
    coalesce_zero,
    ratio,
    total,
    sum_where,
)
from tallyhouse.functions.times import month_start
from tallyhouse.settings import Settings


def top_products(
    fct_order_items: DataFrame,
    dim_products: DataFrame,
    settings: Settings,
    days: int = 30,
    top: int = 25,
) -> DataFrame:
    """Return the catalog products with the highest recent revenue."""
    sales = (
        fct_order_items.filter(
            F.col("is_completed") & (F.col("order_date") >= settings.days_ago(days))
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            *(
                total(f"line_{metric}", GRAND_TOTAL).alias(metric)
                for metric in ("revenue", "margin")
            ),
        )
    )
    return (
        sales.join(dim_products, "product_id")
        .select(
            "sku",
            "product_name",
            "parent_category_name",
            "units_sold",
            "revenue",
            "margin",
        )
        .orderBy(F.desc("revenue"), "sku")
        .limit(top)
    )


def refund_rates(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return line revenue and the share later refunded, by order month and parent category.

    The revenue marts exclude refunded orders, so they cannot show which products are refunded.
    """
    monthly_product_sales = (
        fct_order_items.filter("is_completed or is_refunded")
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(
            total("line_revenue", GRAND_TOTAL).alias("sold"),
            sum_where("is_refunded", "line_revenue", GRAND_TOTAL).alias("refunded"),
        )
    )
    return (
        monthly_product_sales.join(
            dim_products.select("product_id", "parent_category_name"), "product_id"
        )
        .groupBy("order_month", "parent_category_name")
        .agg(
            *(
                coalesce_zero(F.sum(metric), GRAND_TOTAL).alias(metric)
                for metric in ("sold", "refunded")
            )
        )
        .withColumn("refund_rate", ratio("refunded", "sold"))
    )


def dead_inventory(dim_products: DataFrame) -> DataFrame:
    """Products that once sold but no longer do."""
    dead_stock = dim_products.filter(F.col("product_velocity") == "dead_inventory")
    return dead_stock.select("sku", "product_name", "last_sold_at")


def childless_categories(raw_categories: DataFrame) -> DataFrame:
    """Return the leaf categories with their raw source names."""
    parents = raw_categories.select(F.col("parent_id").alias("category_id")).distinct()
    return raw_categories.join(parents, "category_id", "left_anti").select(
        "category_id", "category_name", "parent_id"
    )
