"""Staging models: one cleaned view per source table, with no filtering, deduplication or shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT, PRICE, ratio_or_zero
from tallyhouse.functions.text import normalize_code, folded, title_case
from tallyhouse.functions.times import DAY, MINUTE, micros_between

# Order statuses that count as a sale in every mart.
COMPLETED_STATUSES = ("paid", "shipped", "delivered")

# Default values for a session's missing device and campaign tags.
SESSION_TAG_DEFAULTS = {
    "device": "unknown",
    "utm_source": "direct",
    "utm_medium": "none",
    "utm_campaign": "none",
}

# Staged events that match on these columns are duplicates, even if their event IDs differ.
EVENT_DEDUP_KEY = ("session_id", "event_ts", "event_name", "product_id", "order_id")


def is_completed(status: Column | str) -> Column:
    """Return whether an order status counts as a sale (case-insensitive)."""
    return F.lower(status).isin(*COMPLETED_STATUSES)


def session_tag(name: str) -> Column:
    """Lowercase a session's device or campaign tag, filling missing values with its default."""
    return normalize_code(name, SESSION_TAG_DEFAULTS[name]).alias(name)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer accounts with a normalized email, title-cased names and an acquisition channel."""
    return raw_customers.select(
        "customer_id",
        folded("email").alias("email"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        F.upper("country").alias("country_code"),
        title_case("city").alias("city"),
        "signup_ts",
        F.to_date("signup_ts").alias("signup_date"),
        F.coalesce("marketing_channel", F.lit("unknown")).alias("acquisition_channel"),
        "is_active",
        "_ingested_at",
    )


def stg_categories(raw_categories: DataFrame) -> DataFrame:
    """Categories with title-cased names and their parent category ID."""
    return raw_categories.select(
        "category_id",
        title_case("category_name").alias("category_name"),
        F.col("parent_id").alias("parent_category_id"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Products with their margin at the current price and cost."""
    margin = F.col("unit_price") - F.col("unit_cost")
    return raw_products.select(
        "product_id",
        "sku",
        "product_name",
        "category_id",
        "unit_price",
        "unit_cost",
        margin.cast(PRICE).alias("unit_margin"),
        ratio_or_zero(margin, "unit_price").alias("margin_pct"),
        "is_active",
        "created_at",
        "updated_at",
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Order headers with the canonical completed-order flag. Amounts stay in the order's currency."""
    status = F.lower("status")
    return raw_orders.select(
        "order_id",
        "customer_id",
        "order_ts",
        F.to_date("order_ts").alias("order_date"),
        status.alias("order_status"),
        normalize_code("channel", "unknown").alias("order_channel"),
        F.coalesce("currency", F.lit("USD")).alias("currency"),
        F.col("subtotal").alias("subtotal_amount"),
        "shipping_amount",
        "tax_amount",
        "discount_amount",
        F.col("grand_total").alias("gross_amount"),
        is_completed("status").alias("is_completed"),
        *(
            (status == outcome).alias(f"is_{outcome}")
            for outcome in ("cancelled", "refunded")
        ),
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with revenue as charged, and cost and margin based on the unit cost at order time."""
    cost = F.col("unit_cost") * F.col("quantity")
    return raw_order_items.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "unit_cost",
        F.col("line_total").alias("line_revenue"),
        cost.cast(AMOUNT).alias("line_cost"),
        (F.col("line_total") - cost).cast(AMOUNT).alias("line_margin"),
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Payment attempts and refunds, flagged by outcome."""
    status = F.lower("payment_status")
    return raw_payments.select(
        "payment_id",
        "order_id",
        F.lower("payment_method").alias("payment_method"),
        status.alias("payment_status"),
        "amount",
        "paid_at",
        *(
            (status == outcome).alias(f"is_{outcome}")
            for outcome in ("captured", "refunded", "failed")
        ),
    )


def stg_shipments(raw_shipments: DataFrame) -> DataFrame:
    """Shipment records with transit time in fractional days."""
    return raw_shipments.select(
        "shipment_id",
        "order_id",
        "carrier",
        "shipped_at",
        "delivered_at",
        "tracking_no",
        (micros_between("shipped_at", "delivered_at") / DAY).alias("transit_days"),
    )


def stg_web_sessions(raw_web_sessions: DataFrame) -> DataFrame:
    """Web sessions with their duration and defaults for missing device or campaign tags."""
    return raw_web_sessions.select(
        "session_id",
        "customer_id",
        "started_at",
        "ended_at",
        F.to_date("started_at").alias("session_date"),
        *map(session_tag, SESSION_TAG_DEFAULTS),
        (micros_between("started_at", "ended_at") / MINUTE).alias("session_minutes"),
        F.isnull("customer_id").alias("is_anonymous"),
    )


def stg_web_events(raw_web_events: DataFrame) -> DataFrame:
    """Clickstream events with an event date and a lowercase event name."""
    return raw_web_events.select(
        "event_id",
        "session_id",
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        F.lower("event_name").alias("event_name"),
        "product_id",
        "order_id",
    )
