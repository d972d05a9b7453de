from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from tallyhouse.models.catalog import MARTS, Models, stored_name
from tallyhouse.plans import queries
from tallyhouse.plans.build import list_built_marts, rebuild_downstream, refresh_marts
from tallyhouse.plans.checked import build_checked, rebuild_checked
from tallyhouse.plans.incremental import ORDER_FACT, ORDER_LINE_FACT
from tallyhouse.plans.inspection import build_data_dictionary, verify_marts
from tallyhouse.statements import statement
from tallyhouse.storage.warehouse import Warehouse
from tests.comparing import values
from tests.shops import CLEAN_SHOP, make_rows, write_shop
from tests.stops import reopen_warehouse, stopping_at_commit


def write_shop_with_extra_rows(folder, **extra_rows) -> str:
    return write_shop(
        folder,
        **{
            name: [*rows, *extra_rows.get(name, [])]
            for name, rows in CLEAN_SHOP.items()
        },
    )


@pytest.fixture(scope="module")
def built(spark, tidy_shop, tmp_path_factory) -> Warehouse:
    """Return a warehouse with marts built from the clean shop dataset. Tests must not modify them."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    refresh_marts(Models.over(spark, tidy_shop), warehouse)
    return warehouse


def test_checked_rebuild_stops_at_first_failed_step(
    spark, warehouse, tidy_shop, tmp_path
):
    refresh_marts(Models.over(spark, tidy_shop), warehouse)
    versions_before = warehouse.tables

    def run_rebuild(start_model: str, **table_overrides) -> list[tuple]:
        shop = write_shop(
            tmp_path / "-".join([start_model, *table_overrides]),
            **CLEAN_SHOP | table_overrides,
        )
        return [
            row[1:4]
            for row in rebuild_checked(
                Models.over(spark, shop), warehouse, start_model
            ).collect()
        ]

    skipped = ("skipped", None, None)
    assert run_rebuild("stg_products", raw_products=CLEAN_SHOP["raw_products"][1:]) == [
        ("failed", 3, 1),
        skipped,
        skipped,
    ]
    assert warehouse.tables == versions_before
    assert run_rebuild("stg_products", raw_categories=[]) == [
        ("passed", 0, 2),
        ("passed", 0, 2),
        ("failed", 2, 2),
    ]
    assert [
        name
        for name in versions_before
        if warehouse.tables[name] != versions_before[name]
    ] == ["mart_core.dim_products"]
    assert run_rebuild("stg_categories") == [("passed", 0, 2)] * 3
    assert (
        verify_marts(Models.over(spark, tidy_shop), warehouse)
        .filter("not is_same")
        .isEmpty()
    )


def test_rebuild_updates_only_downstream_marts(spark, warehouse, tidy_shop, tmp_path):
    refresh_marts(Models.over(spark, tidy_shop), warehouse)
    versions_before = warehouse.tables
    updated_shop = write_shop_with_extra_rows(
        tmp_path / "late", raw_web_sessions=[{}], raw_products=[{"category_id": 1}]
    )
    rebuilt_marts = rebuild_downstream(
        Models.over(spark, updated_shop), warehouse, "stg_web_sessions"
    )
    assert rebuilt_marts == ["fct_funnel_daily", "fct_channel_attribution"]
    assert [
        mart
        for mart in MARTS
        if warehouse.tables[stored_name(mart)] != versions_before[stored_name(mart)]
    ] == rebuilt_marts

    stale_df = verify_marts(Models.over(spark, updated_shop), warehouse).filter(
        "not is_same"
    )
    assert values(stale_df, "table_name", "stored_rows", "recomputed_rows") == [
        ("dim_products", 2, 3)
    ]
    with pytest.raises(LookupError):
        rebuild_downstream(Models.over(spark, updated_shop), warehouse, "stg_nothing")


def test_checked_build_skips_only_models_downstream_of_failure(
    spark, warehouse, tmp_path
):
    # The event fails a source check. The product causes no failure until a mart aggregates its sales by category.
    shop = write_shop_with_extra_rows(
        tmp_path / "shop",
        raw_web_events=[{"session_id": "a", "event_name": "scroll"}],
        raw_products=[{"category_id": 99}],
        raw_order_items=[{"order_id": 1, "product_id": 3}],
    )
    results_df = build_checked(Models.over(spark, shop), warehouse)
    assert results_df.count() == 34
    assert values(
        results_df.filter("status != 'passed'"),
        "model_name",
        "status",
        "failed_checks",
        "blocked_by",
    ) == [
        ("fct_channel_attribution", "skipped", None, "raw_web_events"),
        ("fct_funnel_daily", "skipped", None, "raw_web_events"),
        (
            "fct_margin_by_category",
            "failed",
            "not_null_fct_margin_by_category_parent_category_name",
            None,
        ),
        ("int_session_funnel", "skipped", None, "raw_web_events"),
        ("raw_web_events", "failed", "accepted_values_raw_web_events_event_name", None),
        ("stg_web_events", "skipped", None, "raw_web_events"),
    ]
    unbuilt_marts = {
        "fct_channel_attribution",
        "fct_funnel_daily",
        "fct_margin_by_category",
    }
    assert (
        set(list_built_marts(reopen_warehouse(warehouse))) == set(MARTS) - unbuilt_marts
    )


def test_data_dictionary_describes_and_profiles_every_column(built):
    entries = {
        (row.table_name, row.column_name): row
        for row in build_data_dictionary(built).collect()
    }
    for mart in MARTS:
        mart_df = built.read(stored_name(mart))
        rows = mart_df.collect()
        for position, (column, data_type) in enumerate(mart_df.dtypes):
            entry = entries.pop((mart, column))
            null_count = sum(row[column] is None for row in rows)
            assert (entry.position, entry.data_type) == (position, data_type)
            assert (entry.row_count, entry.null_rows) == (len(rows), null_count)
            assert entry.description.endswith(".")
    assert not entries


def test_column_and_table_descriptions_are_persisted(spark, built):
    version = built.tables["mart_finance.fct_revenue_daily"]
    parquet_df = spark.read.parquet(f"{built.root}/{version.parts['all'][0]}")
    assert parquet_df.schema["discounts"].metadata == {
        "comment": "Discounts given on completed orders."
    }
    assert version.properties["description"].startswith("Completed orders")


def test_incremental_update_resumes_from_watermark_and_skips_unaffected_partitions(
    spark, warehouse, tmp_path
):
    orders = make_rows(
        "order_id customer_id order_ts _ingested_at",
        (1, 1, "2024-06-01", "2025-01-01"),
        (2, 2, "2024-07-01", "2025-01-01"),
        (3, 1, "2024-05-01", "2025-02-01"),
    )
    order_items = make_rows(
        "order_id line_total _ingested_at", (3, 5, "2025-01-01"), (2, 7, "2025-01-01")
    )
    models = Models.over(
        spark,
        write_shop(tmp_path / "shop", raw_orders=orders, raw_order_items=order_items),
    )
    for fact in (ORDER_FACT, ORDER_LINE_FACT):
        fact.update(models, warehouse, landed_before=date(2025, 1, 15))
    assert values(warehouse.read("mart_core.fct_order_items"), "order_id") == [(2,)]
    july_partition = warehouse.tables["mart_core.fct_orders"].parts["2024-07-01"]

    with stopping_at_commit(1):
        ORDER_FACT.update(models, warehouse)
    warehouse = reopen_warehouse(warehouse)
    assert values(
        warehouse.read("mart_core.fct_orders"), "order_id", "customer_order_type"
    ) == [(1, "new"), (2, "new")]
    for fact in (ORDER_FACT, ORDER_LINE_FACT):
        fact.update(models, warehouse)
    stored_rows = values(
        warehouse.read("mart_core.fct_orders"),
        "order_id",
        "customer_order_type",
        "items_revenue",
    )
    assert stored_rows == [(1, "repeat", None), (2, "new", 7), (3, "new", 5)]
    assert values(warehouse.read("mart_core.fct_order_items"), "order_id") == [
        (2,),
        (3,),
    ]
    assert (
        warehouse.tables["mart_core.fct_orders"].parts["2024-07-01"] == july_partition
    )

    current_versions = warehouse.tables
    ORDER_FACT.update(models, warehouse)
    assert reopen_warehouse(warehouse).tables == current_versions
