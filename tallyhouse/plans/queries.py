"""Single-call build jobs that read a directory of source tables and write to a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.catalog import Models, stored_name
from tallyhouse.plans.build import register_staging_views, refresh_marts
from tallyhouse.plans.checked import build_checked
from tallyhouse.plans.incremental import ORDER_FACT, ORDER_LINE_FACT, IncrementalFact
from tallyhouse.plans.inspection import (
    compute_control_totals,
    build_data_dictionary,
    count_table_rows,
    verify_marts,
)
from tallyhouse.settings import DEFAULTS
from tallyhouse.storage.warehouse import Warehouse


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve marts without running checks, and return their control totals."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    register_staging_views(models)
    refresh_marts(models, warehouse)
    return compute_control_totals(warehouse)


def build_with_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with checks, skipping models downstream of a failure, and return the outcome of each source and model."""
    return build_checked(Models.over(spark, data_dir), Warehouse.temporary(spark))


def mart_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and return each column's type, description, checks and null count."""
    warehouse = Warehouse.temporary(spark)
    refresh_marts(Models.over(spark, data_dir), warehouse)
    return build_data_dictionary(warehouse)


def dq_determinism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, recompute each directly from the sources, and compare the results."""
    warehouse = Warehouse.temporary(spark)
    refresh_marts(Models.over(spark, data_dir), warehouse)
    return verify_marts(Models.over(spark, data_dir), warehouse)


def incremental_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table as of two months ago, then apply monthly incremental updates."""
    return _update_monthly(ORDER_FACT, Models.over(spark, data_dir))


def incremental_fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table as of two months ago, then apply monthly incremental updates."""
    return _update_monthly(ORDER_LINE_FACT, Models.over(spark, data_dir))


def _update_monthly(fact: IncrementalFact, models: Models) -> DataFrame:
    warehouse = Warehouse.temporary(models.spark)
    for landed_before in (
        models.settings.month_start(2),
        models.settings.month_start(1),
        None,
    ):
        fact.update(models, warehouse, landed_before)
    return warehouse.read(stored_name(fact.name))
