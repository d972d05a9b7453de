"""Entry points for running reports on a directory of source tables.

No intermediate marts are materialized, so date filters and column pruning are pushed down to the source files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import Models
from tallyhouse.reports import finance, marketing, merchandising, operations
from tallyhouse.reports.running import run_report


def bi_revenue_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's revenue, order value and margin per channel."""
    return run_report(Models.over(spark, data_dir), finance.revenue_yesterday)


def bi_revenue_ma7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and margin for the last 90 days, with seven-point moving averages."""
    return run_report(Models.over(spark, data_dir), finance.revenue_trend)


def bi_margin_by_category_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin per parent category for the last 30 days."""
    return run_report(Models.over(spark, data_dir), finance.recent_margin_by_category)


def bi_capture_rate_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time capture rate of each payment method."""
    return Models.over(spark, data_dir).apply(finance.capture_rate_by_method)


def revenue_daily_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per currency, converted to US dollars."""
    return Models.over(spark, data_dir).apply(finance.revenue_in_usd)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly financial totals with year-to-date revenue."""
    return Models.over(spark, data_dir).apply(finance.monthly_books)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between orders and captured payments."""
    return Models.over(spark, data_dir).apply(finance.unreconciled_payments)


def bi_rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and average lifetime value per RFM segment."""
    return Models.over(spark, data_dir).apply(marketing.rfm_summary)


def bi_cannot_lose_them(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-spending customers in the 'Cannot Lose Them' segment."""
    return Models.over(spark, data_dir).apply(marketing.top_of_segment)


def bi_ltv_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value per acquisition channel."""
    return Models.over(spark, data_dir).apply(marketing.lifetime_value_by_channel)


def bi_channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative margin per account by acquisition channel and months since signup."""
    return Models.over(spark, data_dir).apply(marketing.channel_payback)


def bi_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer acquisition cost and payback month per channel."""
    return Models.over(spark, data_dir).apply(marketing.acquisition_cost)


def bi_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for each cohort."""
    return Models.over(spark, data_dir).apply(marketing.retention_rates)


def bi_cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active customer counts with one row per cohort and one column per month offset."""
    return Models.over(spark, data_dir).apply(marketing.cohort_heatmap)


def bi_funnel_waterfall_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts per funnel stage for the last 30 days."""
    return run_report(Models.over(spark, data_dir), marketing.funnel_waterfall)


def bi_attribution_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and margin percentage per traffic source for the last 30 days."""
    return run_report(Models.over(spark, data_dir), marketing.recent_attribution)


def bi_top_products_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 products by revenue for the last 30 days."""
    return run_report(Models.over(spark, data_dir), merchandising.top_products)


def bi_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunded share of each month's sales per parent category."""
    return Models.over(spark, data_dir).apply(merchandising.refund_rates)


def bi_dead_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have not sold for six months."""
    return Models.over(spark, data_dir).apply(merchandising.dead_inventory)


def leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with no subcategories."""
    return Models.over(spark, data_dir).apply(merchandising.childless_categories)


def bi_fulfilment_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping and delivery times per month and channel."""
    return Models.over(spark, data_dir).apply(operations.fulfilment_times)


def bi_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undelivered orders that are past their shipping or delivery SLA."""
    return Models.over(spark, data_dir).apply(operations.overdue_orders)
