"""Entry points for running data quality checks and monitors on a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models.catalog import Models
from tallyhouse.plans.build import refresh_marts
from tallyhouse.quality import monitors, suites
from tallyhouse.quality.checks import AcceptedValues, Between, Check, Relationship
from tallyhouse.quality.compare import diff_builds
from tallyhouse.quality.counting import count_failures
from tallyhouse.sources.schemas import INGESTED_AT
from tallyhouse.storage.warehouse import Warehouse


def dq_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and freshness of each source table."""
    return Models.over(spark, data_dir).apply(monitors.freshness)


def dq_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's daily ingested row count with its recent baseline."""
    return Models.over(spark, data_dir).apply(monitors.load_volumes)


def dq_arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distribution of days between event time and ingestion."""
    return Models.over(spark, data_dir).apply(monitors.arrival_lags)


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and missing parent keys for each source foreign key."""
    return Models.over(spark, data_dir).apply(monitors.link_health)


def dq_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories with no path to a root, and the reason for each."""
    return Models.over(spark, data_dir).apply(monitors.category_links)


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row count against its downstream model."""
    return Models.over(spark, data_dir).apply(monitors.row_counts)


def dq_revenue_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across four marts."""
    return Models.over(spark, data_dir).apply(monitors.revenue_agreement)


def dq_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated under different IDs."""
    return Models.over(spark, data_dir).apply(monitors.duplicate_records)


def dq_compare_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue metrics added or restated by orders ingested since the start of last month."""
    baseline = Models.over(spark, data_dir)
    current = Models.over(spark, data_dir)
    baseline["raw_orders"] = baseline["raw_orders"].filter(
        F.col(INGESTED_AT) < timestamp_ntz_lit(baseline.settings.month_start(1))
    )
    metrics = {"orders": "orders_count", "revenue": "gross_revenue"}
    return diff_builds(
        baseline["fct_revenue_daily"],
        current["fct_revenue_daily"],
        ["order_date", "order_channel"],
        metrics,
    )
