from datetime import datetime

import pytest

from tallyhouse.reports import queries
from tallyhouse.statements import statement
from tests.comparing import values
from tests.shops import CLEAN_SHOP, make_rows, write_shop

STATEMENTS = {
    queries.bi_revenue_yesterday: "revenue_yesterday",
    queries.bi_revenue_ma7: "revenue_trend",
    queries.bi_margin_by_category_30d: "recent_margin_by_category",
    queries.bi_capture_rate_by_method: "capture_rate_by_method",
    queries.revenue_daily_usd: "revenue_in_usd",
    queries.month_end_close: "monthly_books",
    queries.payment_reconciliation: "unreconciled_payments",
    queries.bi_rfm_summary: "rfm_summary",
    queries.bi_cannot_lose_them: "top_of_segment",
    queries.bi_ltv_by_channel: "lifetime_value_by_channel",
    queries.bi_channel_payback: "channel_payback",
    queries.bi_acquisition_cost: "acquisition_cost",
    queries.bi_retention_rate: "retention_rates",
    queries.bi_cohort_heatmap: "cohort_heatmap",
    queries.bi_funnel_waterfall_30d: "funnel_waterfall",
    queries.bi_attribution_30d: "recent_attribution",
    queries.bi_top_products_30d: "top_products",
    queries.bi_refund_rates: "refund_rates",
    queries.bi_dead_inventory: "dead_inventory",
    queries.leaf_categories: "childless_categories",
    queries.bi_fulfilment_days: "fulfilment_times",
    queries.bi_overdue_orders: "overdue_orders",
}


def test_funnel_waterfall_has_five_stages_without_sessions(spark, empty_shop):
    waterfall_df = queries.bi_funnel_waterfall_30d(spark, empty_shop)
    assert values(waterfall_df, "stage_order", "session_count") == [
        (stage, 0) for stage in range(1, 6)
    ]


def test_order_is_overdue_only_after_exceeding_sla(spark, tmp_path):
    orders = make_rows(
        "order_ts",
        ("2025-04-28T07:00",),
        ("2025-04-27T07:00",),
        ("2025-04-01",),
        ("2025-04-01",),
    )
    shipments = make_rows(
        "order_id shipped_at delivered_at",
        (3, "2025-04-23T19:00", None),
        (4, None, "2025-04-30"),
    )
    overdue_df = queries.bi_overdue_orders(
        spark, write_shop(tmp_path, raw_orders=orders, raw_shipments=shipments)
    )
    assert values(
        overdue_df, "order_id", "stuck_at", "waiting_since", "days_overdue"
    ) == [
        (2, "not_shipped", datetime(2025, 4, 27, 7), 1.0),
        (3, "in_transit", datetime(2025, 4, 23, 19), 0.5),
    ]


def test_overdue_orders_ignores_shipment_events_after_run_time(spark, tmp_path):
    orders = make_rows("order_ts", ("2025-04-01T07:00",), ("2025-04-01T07:00",))
    shipments = make_rows(
        "shipped_at delivered_at",
        ("2025-05-10", None),
        ("2025-04-02T07:00", "2025-05-20"),
    )
    overdue_df = queries.bi_overdue_orders(
        spark, write_shop(tmp_path, raw_orders=orders, raw_shipments=shipments)
    )
    assert values(overdue_df, "order_id", "stuck_at", "days_overdue") == [
        (1, "not_shipped", 27.0),
        (2, "in_transit", 22.0),
    ]


def test_payback_and_acquisition_cost_match_expected_values(spark, tmp_path):
    spend_rows = [
        ("2025-02-01", " ADS", 30),
        ("2025-03-01", "ads", -6),
        ("2025-05-01", "ads", 99),
        ("2025-01-01", "tv", 5),
    ]
    shop = write_shop(
        tmp_path,
        raw_customers=make_rows(
            "signup_ts marketing_channel", ("2025-02-20", "ads"), ("2025-04-01", "ads")
        ),
        raw_orders=make_rows(
            "customer_id order_ts",
            (1, "2025-02-21"),
            (1, "2025-04-30"),
            (2, "2025-04-02"),
            (2, "2025-05-01"),
        ),
        raw_order_items=make_rows("line_total", (10,), (7,), (4,), (100,)),
        marketing_spend=make_rows("spend_date marketing_channel amount", *spend_rows),
    )
    monthly_payback = values(queries.bi_channel_payback(spark, shop))
    assert monthly_payback == [
        ("ads", 0, 2, 14, 7.0),
        ("ads", 1, 1, 0, 7.0),
        ("ads", 2, 1, 7, 14.0),
    ]
    assert values(queries.bi_acquisition_cost(spark, shop)) == [
        ("ads", 2, 24, 12.0, 2),
        ("tv", 0, 5, None, None),
    ]


def test_refund_rates_match_expected_values(spark, tmp_path):
    orders = make_rows("status", ("paid",), ("refunded",), ("cancelled",))
    order_items = make_rows("product_id line_total", (1, 30), (2, 10), (1, 500))
    shop = write_shop(
        tmp_path, **CLEAN_SHOP | {"raw_orders": orders, "raw_order_items": order_items}
    )
    assert values(
        queries.bi_refund_rates(spark, shop), "parent_category_name", "refund_rate"
    ) == [("Home", 0.25)]
