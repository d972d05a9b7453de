"""Data quality check suites, grouped by warehouse layer."""

from tallyhouse.models.core import CUSTOMER_SEGMENTS, ORDER_TYPES, PRODUCT_VELOCITIES
from tallyhouse.models.marketing import RFM_SEGMENTS, RFM_TILES
from tallyhouse.quality import invariants
from tallyhouse.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    Invariant,
    NotNull,
    Relationship,
    Unique,
)

# Accepted values for source system codes.
ORDER_STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled", "refunded")
PAYMENT_STATUSES = ("captured", "failed", "refunded")
EVENT_NAMES = ("page_view", "view_product", "add_to_cart", "checkout_start", "purchase")

NON_NEGATIVE = (0, None)
AT_LEAST_ONE = (1, None)


def build_table_checks(
    table: str,
    *,
    keys: tuple[str, ...] = (),
    filled: tuple[str, ...] = (),
    parents: dict[str, str] | None = None,
    values: dict[str, tuple[str, ...]] | None = None,
    ranges: dict[str, tuple[float | None, float | None]] | None = None,
) -> list[Check]:
    """Build a table's checks. Each ``keys`` column must be unique and non-null; ``filled`` columns must be non-null."""
    return [
        *(Unique(table, column) for column in keys),
        *(NotNull(table, column) for column in keys + filled),
        *(
            Relationship(table, column, parent)
            for column, parent in (parents or {}).items()
        ),
        *(
            AcceptedValues(table, column, accepted)
            for column, accepted in (values or {}).items()
        ),
        *(Between(table, column, *bounds) for column, bounds in (ranges or {}).items()),
    ]


SOURCE_CHECKS = [
    *build_table_checks(
        "raw_customers", keys=("customer_id",), filled=("email", "signup_ts")
    ),
    *build_table_checks(
        "raw_categories", keys=("category_id",), filled=("category_name",)
    ),
    *build_table_checks(
        "raw_products",
        keys=("product_id", "sku"),
        filled=("unit_price", "unit_cost"),
        ranges={"unit_price": NON_NEGATIVE},
    ),
    *build_table_checks(
        "raw_orders",
        keys=("order_id",),
        filled=("customer_id", "order_ts", "status", "grand_total"),
        parents={"customer_id": "raw_customers"},
        values={"status": ORDER_STATUSES},
        ranges={"grand_total": NON_NEGATIVE},
    ),
    *build_table_checks(
        "raw_order_items",
        keys=("order_item_id",),
        filled=("order_id", "product_id", "quantity"),
        parents={"order_id": "raw_orders", "product_id": "raw_products"},
        ranges={"quantity": AT_LEAST_ONE},
    ),
    *build_table_checks(
        "raw_payments",
        keys=("payment_id",),
        filled=("order_id",),
        parents={"order_id": "raw_orders"},
        values={"payment_status": PAYMENT_STATUSES},
    ),
    *build_table_checks(
        "raw_shipments",
        keys=("shipment_id",),
        filled=("order_id",),
        parents={"order_id": "raw_orders"},
    ),
    *build_table_checks(
        "raw_web_sessions", keys=("session_id",), filled=("started_at",)
    ),
    *build_table_checks(
        "raw_web_events",
        keys=("event_id",),
        filled=("session_id",),
        parents={"session_id": "raw_web_sessions"},
        values={"event_name": EVENT_NAMES},
    ),
]

STAGING_CHECKS = [
    *build_table_checks(
        "stg_customers", keys=("customer_id",), filled=("email", "signup_date")
    ),
    *build_table_checks("stg_categories", keys=("category_id",)),
    *build_table_checks(
        "stg_products",
        keys=("product_id", "sku"),
        filled=("unit_price",),
        ranges={"unit_price": NON_NEGATIVE, "margin_pct": (-1, 1)},
    ),
    *build_table_checks(
        "stg_orders",
        keys=("order_id",),
        filled=("customer_id", "gross_amount"),
        parents={"customer_id": "stg_customers"},
        ranges={"gross_amount": NON_NEGATIVE},
    ),
    *build_table_checks(
        "stg_order_items",
        keys=("order_item_id",),
        filled=("order_id", "product_id"),
        parents={"order_id": "stg_orders", "product_id": "stg_products"},
        ranges={"quantity": AT_LEAST_ONE},
    ),
    *build_table_checks(
        "stg_payments", keys=("payment_id",), parents={"order_id": "stg_orders"}
    ),
    *build_table_checks("stg_shipments", keys=("shipment_id",)),
    *build_table_checks("stg_web_sessions", keys=("session_id",)),
    *build_table_checks(
        "stg_web_events", keys=("event_id",), parents={"session_id": "stg_web_sessions"}
    ),
    *build_table_checks("int_orders_enriched", keys=("order_id",)),
    *build_table_checks(
        "int_customer_first_order", keys=("customer_id",), filled=("first_order_date",)
    ),
    *build_table_checks("int_session_funnel", keys=("session_id",)),
    *build_table_checks(
        "currency_rates",
        filled=("currency_code", "rate"),
        ranges={"rate": NON_NEGATIVE},
    ),
]

CORE_CHECKS = [
    *build_table_checks("dim_dates", keys=("date_day",)),
    *build_table_checks(
        "dim_customers",
        keys=("customer_id",),
        filled=("email",),
        values={"customer_segment": CUSTOMER_SEGMENTS},
        ranges={"lifetime_revenue": NON_NEGATIVE},
    ),
    *build_table_checks(
        "dim_products",
        keys=("product_id", "sku"),
        values={"product_velocity": PRODUCT_VELOCITIES},
    ),
    *build_table_checks(
        "fct_orders",
        keys=("order_id",),
        filled=("customer_id", "gross_revenue"),
        parents={"customer_id": "dim_customers"},
        values={"customer_order_type": ORDER_TYPES},
        ranges={"gross_revenue": NON_NEGATIVE},
    ),
    *build_table_checks(
        "fct_order_items",
        keys=("order_item_id",),
        parents={"order_id": "fct_orders", "product_id": "dim_products"},
    ),
]

REPORTING_CHECKS = [
    *build_table_checks(
        "fct_revenue_daily",
        filled=("order_date", "gross_revenue"),
        ranges={"gross_revenue": NON_NEGATIVE, "margin_pct": (-1, 1)},
    ),
    *build_table_checks(
        "fct_margin_by_category", filled=("order_date", "parent_category_name")
    ),
    *build_table_checks(
        "fct_payments_summary",
        filled=("payment_date",),
        ranges={"capture_rate": (0, 1)},
    ),
    *build_table_checks(
        "fct_customer_cohorts",
        filled=("cohort_month", "months_since_first_order"),
        ranges={"months_since_first_order": NON_NEGATIVE},
    ),
    *build_table_checks(
        "dim_customers_rfm",
        keys=("customer_id",),
        values={"rfm_segment": tuple(RFM_SEGMENTS)},
        ranges={"r_score": (1, RFM_TILES)},
    ),
    *build_table_checks(
        "fct_funnel_daily", filled=("session_date",), ranges={"sessions": NON_NEGATIVE}
    ),
    *build_table_checks(
        "fct_channel_attribution", filled=("order_date", "attributed_revenue")
    ),
]

INVARIANT_CHECKS = [
    Invariant("fct_orders", "subtotal_amount", invariants.mismatched_order_totals),
    Invariant("fct_orders", "order_ts", invariants.future_orders),
    Invariant("int_session_funnel", "session_id", invariants.sessions_skipping_a_stage),
]

SUITES = {
    "source": SOURCE_CHECKS,
    "staging": STAGING_CHECKS,
    "core": CORE_CHECKS,
    "reporting": REPORTING_CHECKS,
    "invariants": INVARIANT_CHECKS,
}

ALL_CHECKS = [check for suite in SUITES.values() for check in suite]


def select_checks(selector: str) -> list[Check]:
    """Return the checks whose name, table or kind matches ``selector``."""
    return [
        check
        for check in ALL_CHECKS
        if selector in (check.name, check.table, check.kind)
    ]
