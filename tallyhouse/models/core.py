"""Core dimension and fact tables used by all downstream marts and reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, ratio_or_zero, total, sum_where
from tallyhouse.functions.times import timestamp_ntz_lit, month_start, recency_bucket
from tallyhouse.models.intermediate import STATUS_FLAGS
from tallyhouse.operators.joins import lookup
from tallyhouse.settings import Settings

CUSTOMER_SEGMENTS = ("active", "at_risk", "churned", "never_purchased")
PRODUCT_VELOCITIES = ("fast_mover", "slow_mover", "dead_inventory", "never_sold")
ORDER_TYPES = ("new", "repeat")


def customer_segment(
    last_order_ts: Column, as_of_ts: Column, settings: Settings
) -> Column:
    """Return a customer's activity segment at ``as_of_ts``, based on their latest completed order."""
    thresholds = [(settings.active_days, "active"), (settings.churn_days, "at_risk")]
    return recency_bucket(
        last_order_ts, as_of_ts, thresholds, older="churned", never="never_purchased"
    )


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Generate one ``date_day`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range((end - start).days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


def dim_dates(spark: SparkSession, settings: Settings) -> DataFrame:
    """The calendar, one row per day."""
    weekday = F.dayofweek("date_day") - 1
    return date_spine(spark, settings.calendar_start, settings.calendar_end).select(
        "date_day",
        F.year("date_day").alias("year_number"),
        F.quarter("date_day").alias("quarter_number"),
        F.month("date_day").alias("month_number"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
        F.monthname("date_day").alias("month_short_name"),
        F.weekofyear("date_day").alias("iso_week"),
        F.dayofmonth("date_day").alias("day_of_month"),
        weekday.alias("day_of_week"),
        F.rpad(F.date_format("date_day", "EEEE"), len("Wednesday"), " ").alias(
            "day_name"
        ),
        weekday.isin(0, 6).alias("is_weekend"),
        *(
            F.trunc("date_day", unit).alias(f"{unit}_start_date")
            for unit in ("month", "quarter", "year")
        ),
    )


def dim_customers(
    stg_customers: DataFrame, fct_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Every customer account with its lifetime value and activity segment."""
    is_completed = F.col("is_completed")
    lifetime_metrics = (
        fct_orders.filter(is_completed | F.col("is_refunded"))
        .groupBy("customer_id")
        .agg(
            F.min(F.when(is_completed, F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(is_completed, F.col("order_ts"))).alias("last_order_ts"),
            F.count_if(is_completed).alias("orders"),
            sum_where(is_completed, "gross_revenue").alias("revenue"),
            sum_where(is_completed, "gross_margin").alias("margin"),
            sum_where(~is_completed, "gross_revenue").alias("refunded"),
        )
    )
    return stg_customers.join(lifetime_metrics, "customer_id", "left").select(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "country_code",
        "city",
        "signup_date",
        "signup_ts",
        "acquisition_channel",
        "is_active",
        "first_order_date",
        month_start("first_order_date").alias("cohort_month"),
        F.zeroifnull("orders").alias("lifetime_orders"),
        *(
            coalesce_zero(metric).alias(f"lifetime_{metric}")
            for metric in ("revenue", "margin", "refunded")
        ),
        "last_order_ts",
        customer_segment(
            F.col("last_order_ts"), timestamp_ntz_lit(settings.as_of), settings
        ).alias("customer_segment"),
    )


def category_rollup(stg_categories: DataFrame) -> DataFrame:
    """Return each category with its direct parent's name, falling back to its own name if no parent is found."""
    parents = stg_categories.select(
        F.col("category_id").alias("parent_category_id"),
        F.col("category_name").alias("parent_name"),
    )
    categories_with_parent = stg_categories.join(
        parents, "parent_category_id", "left"
    ).select(
        "category_id",
        "category_name",
        F.coalesce("parent_name", "category_name").alias("parent_category_name"),
    )
    # The IDs are already unique. Deduplicating lets Spark eliminate the join when no category name is selected.
    return categories_with_parent.dropDuplicates(["category_id"])


def dim_products(
    stg_products: DataFrame,
    stg_categories: DataFrame,
    stg_order_items: DataFrame,
    stg_orders: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Every catalogue product with its categories, lifetime sales and sales velocity."""
    sales = (
        join_lines_to_orders(
            stg_order_items,
            stg_orders.filter("is_completed").select("order_id", "order_ts"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            total("line_revenue").alias("revenue"),
            total("line_margin").alias("margin"),
            F.max("order_ts").alias("last_sold_at"),
        )
    )
    thresholds = [
        (settings.fast_mover_days, "fast_mover"),
        (settings.dead_inventory_days, "slow_mover"),
    ]
    velocity = recency_bucket(
        F.col("last_sold_at"),
        timestamp_ntz_lit(settings.as_of),
        thresholds,
        older="dead_inventory",
        never="never_sold",
    )
    return (
        lookup(
            stg_products,
            category_rollup(stg_categories),
            ["category_id"],
            "left",
            spread_by=["product_id"],
        )
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "sku",
            "product_name",
            "category_id",
            "category_name",
            "parent_category_name",
            "unit_price",
            "unit_cost",
            "unit_margin",
            "margin_pct",
            "is_active",
            "created_at",
            "updated_at",
            F.zeroifnull("units").alias("units_sold_lifetime"),
            coalesce_zero("revenue").alias("revenue_lifetime"),
            coalesce_zero("margin").alias("margin_lifetime"),
            "last_sold_at",
            velocity.alias("product_velocity"),
        )
    )


def with_order_type(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Add ``customer_order_type``: 'new' on the day of the customer's first completed order, else 'repeat'.

    Including the order date in the join key reduces skew from guest accounts with many orders. If those orders
    are concentrated on one date, adaptive query execution splits the skewed partition.
    """
    first_order_dates = first_orders.select(
        "customer_id",
        F.col("first_order_date").alias("order_date"),
        F.lit("new").alias("customer_order_type"),
    )
    return orders.join(first_order_dates, ["customer_id", "order_date"], "left").fillna(
        {"customer_order_type": "repeat"}
    )


def fct_orders(
    int_orders_enriched: DataFrame, int_customer_first_order: DataFrame
) -> DataFrame:
    """Every order, in any status, with its revenue, margin, payment method, shipping times and order type."""
    return _select_order_facts(
        with_order_type(int_orders_enriched, int_customer_first_order)
    )


def orders_typed_by_id(
    int_orders_enriched: DataFrame, int_customer_first_order: DataFrame
) -> DataFrame:
    """Build ``fct_orders`` assuming unique, non-null order IDs, which holds for landed orders.

    Only three columns are shuffled for the first-order join. The full rows stay partitioned by ``order_id``.
    """
    order_types = with_order_type(
        int_orders_enriched["order_id", "customer_id", "order_date"],
        int_customer_first_order,
    )
    new_orders = order_types.filter("customer_order_type = 'new'").select(
        "order_id", "customer_order_type"
    )
    return _select_order_facts(
        int_orders_enriched.join(new_orders, "order_id", "left").fillna(
            {"customer_order_type": "repeat"}
        )
    )


def _select_order_facts(orders_with_type: DataFrame) -> DataFrame:
    return orders_with_type.select(
        "order_id",
        "customer_id",
        "order_ts",
        "order_date",
        "order_status",
        "order_channel",
        "currency",
        "primary_payment_method",
        "subtotal_amount",
        "shipping_amount",
        "tax_amount",
        "discount_amount",
        F.col("gross_amount").alias("gross_revenue"),
        "items_quantity",
        "items_count",
        "items_revenue",
        "items_cost",
        F.col("items_margin").alias("gross_margin"),
        ratio_or_zero("items_margin", "items_revenue").alias("margin_pct"),
        "customer_order_type",
        *STATUS_FLAGS,
        "shipped_at",
        "delivered_at",
        "transit_days",
    )


def join_lines_to_orders(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join ``order_items`` to ``orders``, splitting bulk orders across tasks to mitigate skew."""
    return lookup(order_items, orders, ["order_id"], spread_by=["order_item_id"])


def fct_order_items(stg_order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Every line of a known order, with the order's customer, date, status and channel."""
    order_columns = [
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "order_channel",
    ]
    flags = ["is_completed", "is_refunded"]
    return join_lines_to_orders(
        stg_order_items, stg_orders.select(*order_columns, *flags)
    ).select(
        "order_item_id",
        *order_columns,
        "product_id",
        "quantity",
        "unit_price",
        "unit_cost",
        "line_revenue",
        "line_cost",
        "line_margin",
        *flags,
    )
