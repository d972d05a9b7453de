"""Finance reports: revenue, margin, payments and the month-end close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    AMOUNT,
    GRAND_TOTAL,
    TOTAL,
    coalesce_zero,
    ratio,
    total,
    sum_where,
)
from tallyhouse.functions.times import month_start
from tallyhouse.history.point_in_time import valid_at
from tallyhouse.settings import Settings


def revenue_yesterday(fct_revenue_daily: DataFrame, settings: Settings) -> DataFrame:
    """Return yesterday's revenue, order value and margin per channel."""
    return fct_revenue_daily.filter(F.col("order_date") == settings.days_ago(1))


def revenue_trend(
    fct_revenue_daily: DataFrame, settings: Settings, days: int = 90
) -> DataFrame:
    """Return recent daily revenue and margin with seven-day moving averages, skipping days without sales.

    The window is unpartitioned because its input has only one row per day.
    """
    moving_avg_window = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return (
        fct_revenue_daily.filter(F.col("order_date") >= settings.days_ago(days))
        .groupBy("order_date")
        .agg(
            total("gross_revenue", GRAND_TOTAL).alias("revenue"),
            total("gross_margin", GRAND_TOTAL).alias("margin"),
        )
        .select(
            "order_date",
            "revenue",
            F.avg(F.col("revenue").cast("double")).over(moving_avg_window).alias("ma7"),
            "margin",
            F.avg(F.col("margin").cast("double"))
            .over(moving_avg_window)
            .alias("margin_ma7"),
        )
    )


def recent_margin_by_category(
    fct_margin_by_category: DataFrame, settings: Settings, days: int = 30
) -> DataFrame:
    """Return recent revenue and margin per parent category, highest margin first."""
    return (
        fct_margin_by_category.filter(F.col("order_date") >= settings.days_ago(days))
        .groupBy("parent_category_name")
        .agg(
            *(
                total(metric, GRAND_TOTAL).alias(metric)
                for metric in ("revenue", "margin")
            )
        )
        .withColumn("margin_pct", ratio("margin", "revenue"))
        .orderBy(F.desc("margin"))
    )


def capture_rate_by_method(fct_payments_summary: DataFrame) -> DataFrame:
    """Return the capture rate per payment method as a ratio of totals, not an average of daily rates."""
    count_columns = (
        "attempt_count",
        "captured_count",
        "failed_count",
        "refunded_count",
    )
    return (
        fct_payments_summary.groupBy("payment_method")
        .agg(
            *(F.sum(column).alias(column) for column in count_columns),
            total("captured_amount", GRAND_TOTAL).alias("captured_amount"),
        )
        .withColumn("capture_rate", ratio("captured_count", "attempt_count"))
    )


def revenue_in_usd(fct_orders: DataFrame, currency_rates: DataFrame) -> DataFrame:
    """Convert completed revenue per day and currency to USD at the rate effective that day, or null if there is none.

    If a day has multiple rates, the highest is used. Orders are aggregated before the join, so the conversion
    is rounded once and the dominant currency contributes only one row per day, avoiding skew.
    """
    rate_window = Window.partitionBy("rate_currency").orderBy("valid_from")
    rates = (
        currency_rates.dropna()
        .groupBy(
            F.upper("currency_code").alias("rate_currency"),
            F.col("rate_date").alias("valid_from"),
        )
        .agg(F.max("rate").alias("rate"))
        .withColumn("valid_to", F.lead("valid_from").over(rate_window))
    )
    daily_revenue = (
        fct_orders.filter("is_completed")
        .groupBy("order_date", F.upper("currency").alias("currency"))
        .agg(
            F.count("*").alias("orders_count"),
            total("gross_revenue").alias("revenue_local"),
        )
    )
    join_condition = (F.col("currency") == F.col("rate_currency")) & valid_at(
        F.col("order_date")
    )
    revenue_usd = (F.col("revenue_local") * F.col("rate")).cast(GRAND_TOTAL)
    return daily_revenue.join(rates, join_condition, "left").select(
        *daily_revenue.columns, "rate", revenue_usd.alias("revenue_usd")
    )


def monthly_books(fct_orders: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Return month-end sales, cost, refunds and YTD revenue for every month in the calendar or with an order."""
    is_completed = F.col("is_completed")
    metric_columns = {
        "gross_revenue": "gross_revenue",
        "discounts": "discount_amount",
        "shipping": "shipping_amount",
        "tax": "tax_amount",
        "cost": "items_cost",
        "gross_margin": "gross_margin",
    }
    monthly_totals = fct_orders.groupBy(
        month_start("order_date").alias("month_start")
    ).agg(
        F.count_if(is_completed).alias("orders_count"),
        F.count_distinct(F.when(is_completed, F.col("customer_id"))).alias(
            "unique_customers"
        ),
        *(
            sum_where(is_completed, column, GRAND_TOTAL).alias(metric)
            for metric, column in metric_columns.items()
        ),
        sum_where("is_refunded", "gross_revenue", GRAND_TOTAL).alias("refunded"),
    )
    calendar = dim_dates.select(
        F.col("month_start_date").alias("month_start")
    ).distinct()
    monthly_summary = calendar.join(monthly_totals, "month_start", "full").select(
        "month_start",
        *(
            F.zeroifnull(column).alias(column)
            for column in ("orders_count", "unique_customers")
        ),
        *(
            coalesce_zero(metric, GRAND_TOTAL).alias(metric)
            for metric in (*metric_columns, "refunded")
        ),
    )
    ytd_window = Window.partitionBy(F.year("month_start")).orderBy("month_start")
    return monthly_summary.withColumn(
        "revenue_ytd", F.sum("gross_revenue").over(ytd_window).cast(GRAND_TOTAL)
    )


def unreconciled_payments(
    stg_orders: DataFrame, stg_payments: DataFrame, settings: Settings
) -> DataFrame:
    """Completed orders whose captured payments miss their total, and captures for orders that do not exist."""
    captures = (
        stg_payments.filter("is_captured")
        .groupBy("order_id")
        .agg(F.count("*").alias("capture_count"), total("amount").alias("captured"))
    )
    amount_due = coalesce_zero("gross_amount", AMOUNT)
    captured_amount = coalesce_zero("captured")
    difference = (captured_amount - amount_due).cast(TOTAL)
    is_unknown_order = F.isnull("is_completed")
    finding = (
        F.when(is_unknown_order, "unknown_order")
        .when(F.isnull("capture_count"), "unpaid")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        stg_orders.join(captures, "order_id", "full")
        .filter(
            (is_unknown_order | F.col("is_completed"))
            & (F.abs(difference) > settings.money_tolerance)
        )
        .select(
            "order_id",
            amount_due.alias("amount_due"),
            F.zeroifnull("capture_count").alias("capture_count"),
            captured_amount.alias("captured_amount"),
            difference.alias("difference"),
            finding.alias("finding"),
        )
    )
