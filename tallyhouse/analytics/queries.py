"""Entry points for running each analysis on a directory of landed source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import baskets, categories, estimates, funnels, identity
from tallyhouse.models.catalog import Models


def funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel, counting only stages reached in chronological order."""
    return Models.over(spark, data_dir).apply(funnels.ordered_funnel)


def product_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view, add-to-cart and abandoned-cart sessions per product."""
    return Models.over(spark, data_dir).apply(funnels.cart_abandonment)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return Models.over(spark, data_dir).apply(baskets.product_pairs)


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up completed-order revenue over the category hierarchy."""
    return Models.over(spark, data_dir).apply(categories.revenue_by_subtree)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts to person ids and compute each person's revenue."""
    return Models.over(spark, data_dir).apply(identity.identity_groups)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a trailing 30-day window."""
    return Models.over(spark, data_dir).apply(estimates.trailing_active_customers)


def approx_rfm_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintile boundaries of recency, frequency and spend."""
    return Models.over(spark, data_dir).apply(estimates.rfm_cutoffs)


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 transit days per month and carrier."""
    return Models.over(spark, data_dir).apply(estimates.transit_percentiles)
