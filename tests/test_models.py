from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.models import queries
from tallyhouse.models.catalog import MARTS, MODELS, Models, get_downstream_models
from tallyhouse.models.glossary import GLOSSARY
from tallyhouse.settings import Settings
from tallyhouse.sources.schemas import INPUTS
from tallyhouse.statements import statement
from tests.comparing import values
from tests.shops import make_rows, write_shop

VARIANTS = ("dim_customers_rfm_best5", "fct_channel_attribution_last_touch")


def test_daily_revenue_matches_hand_computed_values(spark, tidy_shop):
    revenue_df = Models.over(spark, tidy_shop)["fct_revenue_daily"]
    assert values(
        revenue_df,
        "order_date",
        "new_customer_orders",
        "gross_revenue",
        "gross_margin",
        "margin_pct",
    ) == [
        (date(2025, 1, 15), 1, Decimal(22), Decimal(8), 0.3636),
        (date(2025, 4, 30), 0, Decimal(33), Decimal(19), 0.5758),
    ]


def test_orders_on_first_completed_order_date_are_classified_as_new(spark, tmp_path):
    orders = make_rows(
        "customer_id order_ts status",
        (1, "2025-01-01", "cancelled"),
        (1, "2025-01-02T08:00", "refunded"),
        (1, "2025-01-02T23:59", "PAID"),
        (1, "2025-01-03", "paid"),
        (2, "2025-01-02", "paid "),
    )
    fct_orders_df = Models.over(spark, write_shop(tmp_path, raw_orders=orders))[
        "fct_orders"
    ]
    order_types = [
        order_type
        for _, order_type in values(fct_orders_df, "order_id", "customer_order_type")
    ]
    assert order_types == ["repeat", "new", "new", "repeat", "repeat"]


def test_customer_segments_depend_on_as_of_date(spark, tidy_shop):
    def get_segments(as_of: date) -> list[str]:
        customers_df = Models.over(spark, tidy_shop, Settings(as_of=as_of))[
            "dim_customers"
        ]
        return [
            segment
            for _, segment in values(customers_df, "customer_id", "customer_segment")
        ]

    assert get_segments(date(2025, 5, 30)) == [
        "active",
        "never_purchased",
        "never_purchased",
    ]
    assert get_segments(date(2025, 5, 31))[0] == "at_risk"
    assert get_segments(date(2025, 7, 30))[0] == "churned"


def test_models_are_in_topological_order():
    available_inputs = set(INPUTS)
    for name, model in MODELS.items():
        assert available_inputs.issuperset(model.inputs), name
        available_inputs.add(name)


def test_lineage_includes_transitive_downstream_models():
    expected = [
        "stg_web_sessions",
        "int_session_funnel",
        "fct_funnel_daily",
        "fct_channel_attribution",
    ]
    assert get_downstream_models(["raw_web_sessions"]) == expected


def test_glossary_matches_mart_columns(spark, tidy_shop):
    models = Models.over(spark, tidy_shop)
    columns = {(mart, column) for mart in MARTS for column in models[mart].columns}
    expected_keys = {
        f"{mart}.{column}" if f"{mart}.{column}" in GLOSSARY else column
        for mart, column in columns
    }
    assert expected_keys == set(GLOSSARY)
