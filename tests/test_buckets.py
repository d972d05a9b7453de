"""Tests for when tables are bucketed and that bucketing does not change results."""

import math
from pathlib import Path

import pytest
from tallyhouse.plans.inspection import verify_marts
from tallyhouse.storage import buckets
from tallyhouse.storage.buckets import BucketSpec, choose_join_buckets
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import assert_dataframes_equal, values


def test_small_tables_are_not_bucketed(spark):
    assert choose_join_buckets([spark.range(100), spark.range(200)], "id") == [
        None,
        None,
    ]


def test_writes_one_file_per_bucket_above_open_file_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_OPEN_FILES", 4)
    version = warehouse.stage(
        "shop.orders", spark.range(1000, numPartitions=3), buckets=BucketSpec("id", 5)
    )
    assert len(warehouse.load(version).inputFiles()) == 5


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_bucketing_persists_across_jobs_and_is_dropped_on_append(
    spark, tmp_path, file_format
):
    root = str(tmp_path / "the shop's tables")
    df = spark.range(100)
    warehouse = Warehouse(spark, root, file_format)
    warehouse.commit(
        warehouse.stage(
            "shop.orders", df.filter("id < 90"), buckets=BucketSpec("id", 4)
        )
    )

    reopened = Warehouse(spark, root, file_format)
    stored_version = reopened.version_of("shop.orders")
    assert stored_version.bucketed_folder and stored_version == warehouse.version_of(
        "shop.orders"
    )
    assert_dataframes_equal(
        reopened.load_bucketed(stored_version).distinct(), df.filter("id < 90")
    )
    appended_version = reopened.stage("shop.orders", df.filter("id >= 90")).on_top_of(
        stored_version
    )
    assert_dataframes_equal(reopened.load_bucketed(appended_version).distinct(), df)
    assert not spark.catalog.listTables(pattern="buckets_*")


def test_sequential_ids_are_delta_encoded(spark, warehouse):
    warehouse.stage("shop.orders", spark.range(100_000, numPartitions=1))
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 10_000
    )
