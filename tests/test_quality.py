from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tallyhouse.models.catalog import Models
from tallyhouse.quality import monitors, queries
from tallyhouse.quality.checks import (
    AcceptedValues,
    Between,
    NotNull,
    Relationship,
    Unique,
)
from tallyhouse.quality.compare import diff_builds, fingerprint
from tallyhouse.quality.counting import count_failures, count_rows_per_key
from tallyhouse.quality.suites import ALL_CHECKS, SUITES
from tallyhouse.session import create_small_dataframe
from tallyhouse.statements import statement
from tests.comparing import values
from tests.shops import CLEAN_SHOP, make_rows, write_shop

# Maps each check to its expected failure count and the failing row numbers in the "child" table.
EXPECTED_FAILURES = {
    Unique("child", "number"): (2, [1, 2, 3, 5, 6]),
    Unique("child", "code"): (1, [1, 3]),
    Unique("child", "row"): (0, []),
    NotNull("child", "number"): (2, [7, 8]),
    AcceptedValues("child", "code", ("a", "b")): (3, [2, 4, 5]),
    Between("child", "number", -64, 0): (1, [4]),
    Between("child", "number", -64, strictly=True): (2, [5, 6]),
    Relationship("child", "number", "parent"): (3, [4, 5, 6]),
    Relationship("child", "code", "parent"): (3, [2, 4, 6]),
    Relationship("child", "row", "child", "number"): (8, [1, 2, 3, 4, 5, 6, 7, 8]),
}


@pytest.fixture
def planted_tables(spark):
    child_rows = [
        (0, "a"),
        (0, "A"),
        (0, "a"),
        (64, "a "),
        (-64, ""),
        (-64, "b"),
        (None, None),
        (None, None),
    ]
    return {
        "child": create_small_dataframe(
            spark,
            [(row_number, *row) for row_number, row in enumerate(child_rows, start=1)],
            "row int, number long, code string",
        ),
        "parent": create_small_dataframe(
            spark, [(0, "a"), (0, ""), (None, None)], "number int, code string"
        ),
    }


def test_suites_contain_139_distinct_checks():
    suite_sizes = {suite: len(checks) for suite, checks in SUITES.items()}
    assert suite_sizes == {
        "source": 48,
        "staging": 46,
        "core": 23,
        "reporting": 19,
        "invariants": 3,
    }
    assert len({check.name for check in ALL_CHECKS}) == 139
    assert Counter(check.kind for check in ALL_CHECKS) == {
        "unique": 30,
        "not_null": 69,
        "relationships": 14,
        "accepted_values": 7,
        "between": 16,
        "invariant": 3,
    }


def test_each_check_type_counts_expected_failures(planted_tables):
    assert count_failures(list(EXPECTED_FAILURES), planted_tables) == {
        check: count for check, (count, _) in EXPECTED_FAILURES.items()
    }


def test_unique_checks_count_same_duplicates_without_relationship_checks(
    planted_tables,
):
    checks = [check for check in EXPECTED_FAILURES if isinstance(check, Unique)]
    assert count_failures(checks, planted_tables) == {
        check: EXPECTED_FAILURES[check][0] for check in checks
    }


def test_view_reuses_source_scan_only_if_key_is_preserved(spark, tidy_shop, capsys):
    models = Models.over(spark, tidy_shop)
    models["halved"] = models["stg_orders"].withColumn(
        "order_id", F.expr("order_id div 2")
    )
    unique_checks = [
        Unique(table, "order_id")
        for table in ("raw_orders", "stg_orders", "int_orders_enriched", "halved")
    ]
    count_rows_per_key(unique_checks, models).explain()
    assert capsys.readouterr().out.count("FileScan") == 2
    assert list(count_failures(unique_checks, models).values()) == [0, 0, 0, 1]
    relationship_checks = [
        Relationship(table, "order_id", "raw_orders")
        for table in ("stg_orders", "halved")
    ]
    assert list(
        count_failures(unique_checks + relationship_checks, models).values()
    ) == [0, 0, 0, 1, 0, 1]


def test_freshness_status_at_threshold_boundaries(spark, tmp_path):
    ingestion_times = {
        "raw_customers": "2025-04-30T07:00",
        "raw_products": "2025-04-30T06:59:59.999999",
        "raw_orders": "2025-04-29T07:00",
        "raw_payments": "2025-04-29T06:59:59.999999",
    }
    shop = write_shop(
        tmp_path,
        **{
            table: [{"_ingested_at": timestamp}]
            for table, timestamp in ingestion_times.items()
        }
    )
    statuses = dict(values(queries.dq_freshness(spark, shop), "table_name", "status"))
    assert [statuses[table] for table in (*ingestion_times, "raw_shipments")] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]


def test_flags_missing_low_and_high_load_volumes(spark, tmp_path):
    def make_daily_loads(*volumes: int) -> list[dict]:
        start = datetime(2025, 5, 1, 6) - timedelta(days=len(volumes) - 1)
        return [
            {"_ingested_at": start + timedelta(days=day)}
            for day, row_count in enumerate(volumes)
            for _ in range(row_count)
        ]

    shop = write_shop(
        tmp_path,
        raw_orders=make_daily_loads(*[90, 100, 110, 100] * 7, 200, 50, 300, 30, 115),
        raw_payments=make_daily_loads(*[20] * 5, *[0] * 60, 20),
        raw_products=make_daily_loads(*[5, 0, 0] * 3, 0, 0),
    )
    status_rows = values(
        queries.dq_load_volumes(spark, shop), "table_name", "load_date", "status"
    )
    statuses = {
        name: [status for *_, status in daily_rows]
        for name, daily_rows in groupby(status_rows, itemgetter(0))
    }
    assert statuses["raw_orders"] == [
        "first",
        *["normal"] * 27,
        "high",
        "low",
        "high",
        "low",
        "normal",
    ]
    assert statuses["raw_payments"] == [
        "first",
        *["normal"] * 4,
        *["missing"] * 60,
        "normal",
    ]
    assert (
        statuses["raw_products"][3:]
        == ["normal", "quiet", "quiet"] * 2 + ["missing"] * 2
    )
    assert statuses["raw_shipments"] == ["missing"] and len(statuses) == 9


def test_arrival_lags_match_expected_values(spark, tmp_path):
    timestamps = [("2025-01-01T23:00", "2025-01-02T06:00")] * 3 + [
        ("2025-01-01", "2025-01-11")
    ]
    shop = write_shop(
        tmp_path,
        raw_orders=make_rows("order_ts _ingested_at", *timestamps),
        raw_payments=[{"paid_at": None}],
    )
    assert values(queries.dq_arrival_lags(spark, shop)) == [
        ("raw_orders", 1, 3, 0.75),
        ("raw_orders", 10, 1, 1.0),
    ]


def test_counts_orphaned_and_dropped_rows(spark, tmp_path):
    order_items = make_rows("order_id product_id", (1, 1), (8, 1), (8, 1), (9, 1))
    categories = make_rows("category_id parent_id", (1, None), (2, 7))
    table_overrides = {
        "raw_order_items": order_items,
        "raw_orders": [{"customer_id": 1}] * 5,
        "raw_categories": categories,
    }
    shop = write_shop(tmp_path, **CLEAN_SHOP | table_overrides | {"raw_shipments": []})
    assert values(
        queries.dq_referential_integrity(spark, shop).filter("orphan_rows > 0")
    ) == [
        ("raw_categories", "parent_id", "raw_categories", False, 1, 1, 1, 1.0),
        ("raw_order_items", "order_id", "raw_orders", True, 4, 3, 2, 0.75),
    ]
    assert values(
        queries.dq_row_counts(spark, shop).filter("is_short or rows_lost != 0")
    ) == [
        ("raw_order_items", "fct_order_items", 4, 1, 5, 3, True),
        ("raw_shipments", "stg_shipments", 0, 0, 1, 0, True),
    ]


def test_detects_missing_parents_and_cycles_in_category_hierarchy(spark, tmp_path):
    parent_ids = {1: None, 2: 1, 3: 99, 4: 3, 5: 5, 6: 7, 7: 8, 8: 6, 9: 8, 10: 9}
    shop = write_shop(
        tmp_path,
        raw_categories=make_rows("category_id parent_id", *parent_ids.items()),
        raw_products=make_rows("category_id", (4,), (4,), (2,)),
    )
    assert values(
        queries.dq_category_links(spark, shop), "category_id", "finding", "products"
    ) == [
        *[(3, "unknown_parent", 0), (4, "broken_ancestor", 2)],
        *[(category_id, "in_loop", 0) for category_id in (5, 6, 7, 8)],
        *[(9, "broken_ancestor", 0), (10, "broken_ancestor", 0)],
    ]


def test_stale_mart_fails_revenue_reconciliation(spark, tidy_shop):
    models = Models.over(spark, tidy_shop)
    models["fct_revenue_daily"] = models["fct_revenue_daily"].filter(
        "order_date < '2025-04-01'"
    )
    monthly_rows = values(
        models.apply(monitors.revenue_agreement),
        "month_start",
        "by_order",
        "by_day",
        "agree",
    )
    assert monthly_rows == [
        (date(2025, 1, 1), 22, 22, True),
        (date(2025, 4, 1), 33, 0, False),
    ]


def test_diff_reports_added_changed_and_removed_rows(spark):
    old_df = create_small_dataframe(
        spark, [("a", 1), ("b", None), (None, 3), ("gone", 4)], "key string, n int"
    )
    new_df = create_small_dataframe(
        spark, [("a", None), ("b", None), (None, 3), ("new", 5)], "key string, n int"
    )
    assert values(diff_builds(old_df, new_df, ["key"], {"n": "n"})) == [
        ("a", "changed", 1, None),
        ("gone", "removed", 4, None),
        ("new", "added", None, 5),
    ]


def test_fingerprint_ignores_row_order_but_not_column_order_or_duplicates(spark):
    df = create_small_dataframe(spark, [(1, None), (2, 2), (2, 2)], "a int, b int")
    assert values(fingerprint(df)) == values(
        fingerprint(df.orderBy(F.desc("a")).repartition(3))
    )
    assert values(fingerprint(df)) != values(fingerprint(df.select("b", "a")))
    assert values(fingerprint(df)) != values(fingerprint(df.distinct()))
