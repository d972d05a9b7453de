"""Tests for physical plan properties that are not observable on small data but matter at scale."""

import re
import shutil
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Column, DataFrame
from tallyhouse.models.catalog import MODELS, Models
from tallyhouse.plans.build import refresh_marts
from tallyhouse.quality.checks import NotNull
from tallyhouse.quality.counting import count_failures
from tallyhouse.reports import merchandising
from tallyhouse.reports.running import run_report
from tallyhouse.sources.formats import get_table_path

GUEST_ID = -1


@pytest.fixture
def models(spark, tidy_shop) -> Models:
    return Models.over(spark, tidy_shop)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def compute_largest_guest_share(df: DataFrame, partition_expr: Column) -> float:
    partition_sizes = Counter(
        row.piece
        for row in df.withColumn("piece", partition_expr).collect()
        if row.customer_id == GUEST_ID
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_scanned_tables(plan: str) -> set[str]:
    return set(re.findall(r"Location: .*/(\w+)\.parquet", plan))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("fct_revenue_daily", {"raw_orders", "raw_order_items"}),
        ("fct_customer_cohorts", {"raw_orders"}),
        (
            "fct_margin_by_category",
            {"raw_orders", "raw_order_items", "raw_products", "raw_categories"},
        ),
    ],
)
def test_unused_joins_are_eliminated(models, plan_of, name, tables):
    assert get_scanned_tables(plan_of(models[name])) == tables


def test_missing_table_fails_only_jobs_that_read_it(spark, tidy_shop, tmp_path):
    for name in ("raw_orders", "raw_order_items", "raw_products"):
        shutil.copy(get_table_path(tidy_shop, name), tmp_path)
    models = Models.over(spark, str(tmp_path))
    assert len(models["fct_revenue_daily"].collect()) == 2
    assert models.apply(merchandising.dead_inventory).collect() == []
    for action in (
        models["fct_orders"].collect,
        models["raw_payments"].count,
        models["fct_payments_summary"].isEmpty,
    ):
        with pytest.raises(
            Exception, match=r"raw_(payments|shipments)\.parquet, which does not exist"
        ):
            action()
    with pytest.raises(Exception, match="raw_payments"):
        count_failures([NotNull("stg_payments", "payment_id")], models)


def test_recent_report_prunes_older_fact_partitions(models, warehouse):
    marts = ["fct_order_items", "dim_products"]
    refresh_marts(models, warehouse, marts)
    input_files = " ".join(
        run_report(
            models.with_marts_of(warehouse, marts), merchandising.top_products
        ).inputFiles()
    )
    assert re.findall("part=([-0-9]+)", input_files) == ["2025-04-01"]


def test_top_n_query_avoids_full_sort(models, plan_of):
    assert "TakeOrderedAndProject" in plan_of(models.apply(merchandising.top_products))
