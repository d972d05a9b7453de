"""Entry points for building each model from a directory of landed source tables.

Staging and intermediate models are returned as lazy views. Marts are written to their schema in a temporary
warehouse and read back; use ``plans.build`` or the CLI to store them permanently.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.catalog import Models, stored_name
from tallyhouse.plans.build import refresh_marts
from tallyhouse.settings import DEFAULTS
from tallyhouse.storage.warehouse import Warehouse


def _build_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    refresh_marts(Models.over(spark, data_dir), warehouse, [mart])
    return warehouse.read(stored_name(mart))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned customer accounts."""
    return Models.over(spark, data_dir)["stg_customers"]


def stg_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned categories with their parent category IDs."""
    return Models.over(spark, data_dir)["stg_categories"]


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with unit margins."""
    return Models.over(spark, data_dir)["stg_products"]


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order headers with status flags."""
    return Models.over(spark, data_dir)["stg_orders"]


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items with revenue, cost and margin."""
    return Models.over(spark, data_dir)["stg_order_items"]


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payment records with outcome flags."""
    return Models.over(spark, data_dir)["stg_payments"]


def stg_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with transit times."""
    return Models.over(spark, data_dir)["stg_shipments"]


def stg_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned web sessions with durations and defaults for missing UTM tags."""
    return Models.over(spark, data_dir)["stg_web_sessions"]


def stg_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned clickstream events."""
    return Models.over(spark, data_dir)["stg_web_events"]


def int_orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders enriched with item, payment and shipment aggregates."""
    return Models.over(spark, data_dir)["int_orders_enriched"]


def int_customer_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and timestamp of each customer's first completed order."""
    return Models.over(spark, data_dir)["int_customer_first_order"]


def int_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel stages that each session reached."""
    return Models.over(spark, data_dir)["int_session_funnel"]


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with lifetime value and activity segment."""
    return _build_mart(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with categories, lifetime sales and velocity."""
    return _build_mart(spark, data_dir, "dim_products")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table."""
    return _build_mart(spark, data_dir, "fct_orders")


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact table."""
    return _build_mart(spark, data_dir, "fct_order_items")


def fct_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and margin by day and sales channel."""
    return _build_mart(spark, data_dir, "fct_revenue_daily")


def fct_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, cost and margin by day and parent category."""
    return _build_mart(spark, data_dir, "fct_margin_by_category")


def fct_payments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment outcomes by day and method."""
    return _build_mart(spark, data_dir, "fct_payments_summary")


def fct_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by first-order month."""
    return _build_mart(spark, data_dir, "fct_customer_cohorts")


def dim_customers_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM quintiles and segments, with 1 as the best score."""
    return _build_mart(spark, data_dir, "dim_customers_rfm")


def fct_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and conversion rates by day, traffic source and device."""
    return _build_mart(spark, data_dir, "fct_funnel_daily")


def fct_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and campaign, attributing each order to its first purchase event."""
    return _build_mart(spark, data_dir, "fct_channel_attribution")


def dim_customers_rfm_best5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a view of RFM quintiles and segments with 5 as the best score, without writing the mart."""
    return Models.over(spark, data_dir, replace(DEFAULTS, rfm_best_is_five=True))[
        "dim_customers_rfm"
    ]


def fct_channel_attribution_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a view of revenue attributed to each order's latest purchase event, without writing the mart."""
    return Models.over(spark, data_dir, replace(DEFAULTS, last_touch=True))[
        "fct_channel_attribution"
    ]
