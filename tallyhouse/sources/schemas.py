"""Explicit schemas and keys for all input tables. Nothing is inferred from the files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.money import AMOUNT, PRICE

INGESTED_AT = "_ingested_at"
EXTRACTED_AT = "extracted_at"

# A full reload gives all rows the same timestamp and stores a unique ID under this key in that column's metadata.
RELOAD_ID = "reload_id"

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()


@dataclass(frozen=True)
class SourceTable:
    """An input table. ``unique`` lists the primary key first; ``stamp`` names the load or extract timestamp column."""

    name: str
    fields: tuple[StructField, ...]
    unique: tuple[str, ...] = ()
    stamp: str | None = INGESTED_AT

    @property
    def key(self) -> str:
        """The primary key."""
        return self.unique[0]

    @property
    def columns(self) -> list[str]:
        """The names of the columns that the source system delivers."""
        return [field.name for field in self.fields]

    @property
    def delivered_schema(self) -> StructType:
        """The schema as delivered by the source system."""
        return StructType(list(self.fields))

    @property
    def schema(self) -> StructType:
        """The source schema followed by the audit timestamp column, if any."""
        return (
            self.delivered_schema.add(self.stamp, TIME, False)
            if self.stamp
            else self.delivered_schema
        )


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


CUSTOMERS = SourceTable(
    "raw_customers",
    (
        _required_field("customer_id", ID),
        _required_field("email", TEXT),
        _optional_field("first_name", TEXT),
        _optional_field("last_name", TEXT),
        _optional_field("country", TEXT),
        _optional_field("city", TEXT),
        _required_field("signup_ts", TIME),
        _optional_field("marketing_channel", TEXT),
        _optional_field("is_active", FLAG),
    ),
    unique=("customer_id",),
)

CATEGORIES = SourceTable(
    "raw_categories",
    (
        _required_field("category_id", ID),
        _required_field("category_name", TEXT),
        _optional_field("parent_id", ID),
    ),
    unique=("category_id",),
)

PRODUCTS = SourceTable(
    "raw_products",
    (
        _required_field("product_id", ID),
        _required_field("sku", TEXT),
        _required_field("product_name", TEXT),
        _required_field("category_id", ID),
        _required_field("unit_price", PRICE),
        _required_field("unit_cost", PRICE),
        _optional_field("is_active", FLAG),
        _required_field("created_at", TIME),
        _required_field("updated_at", TIME),
    ),
    unique=("product_id", "sku"),
)

ORDERS = SourceTable(
    "raw_orders",
    (
        _required_field("order_id", ID),
        _required_field("customer_id", ID),
        _required_field("order_ts", TIME),
        _required_field("status", TEXT),
        _optional_field("channel", TEXT),
        _optional_field("currency", TEXT),
        _required_field("subtotal", AMOUNT),
        _required_field("shipping_amount", AMOUNT),
        _required_field("tax_amount", AMOUNT),
        _required_field("discount_amount", AMOUNT),
        _required_field("grand_total", AMOUNT),
    ),
    unique=("order_id",),
)

ORDER_ITEMS = SourceTable(
    "raw_order_items",
    (
        _required_field("order_item_id", ID),
        _required_field("order_id", ID),
        _required_field("product_id", ID),
        _required_field("quantity", IntegerType()),
        _required_field("unit_price", PRICE),
        _required_field("unit_cost", PRICE),
        _required_field("line_total", AMOUNT),
    ),
    unique=("order_item_id",),
)

PAYMENTS = SourceTable(
    "raw_payments",
    (
        _required_field("payment_id", ID),
        _required_field("order_id", ID),
        _required_field("payment_method", TEXT),
        _required_field("payment_status", TEXT),
        _required_field("amount", AMOUNT),
        _optional_field("paid_at", TIME),
    ),
    unique=("payment_id",),
)

SHIPMENTS = SourceTable(
    "raw_shipments",
    (
        _required_field("shipment_id", ID),
        _required_field("order_id", ID),
        _optional_field("carrier", TEXT),
        _optional_field("shipped_at", TIME),
        _optional_field("delivered_at", TIME),
        _optional_field("tracking_no", TEXT),
    ),
    unique=("shipment_id",),
)

WEB_SESSIONS = SourceTable(
    "raw_web_sessions",
    (
        _required_field("session_id", TEXT),
        _optional_field("customer_id", ID),
        _required_field("started_at", TIME),
        _optional_field("ended_at", TIME),
        _optional_field("device", TEXT),
        _optional_field("utm_source", TEXT),
        _optional_field("utm_medium", TEXT),
        _optional_field("utm_campaign", TEXT),
    ),
    unique=("session_id",),
)

WEB_EVENTS = SourceTable(
    "raw_web_events",
    (
        _required_field("event_id", ID),
        _required_field("session_id", TEXT),
        _required_field("event_ts", TIME),
        _required_field("event_name", TEXT),
        _optional_field("product_id", ID),
        _optional_field("order_id", ID),
    ),
    unique=("event_id",),
)

CURRENCY_RATES = SourceTable(
    "currency_rates",
    (
        _optional_field("currency_code", TEXT),
        _optional_field("rate", DecimalType(10, 6)),
        _optional_field("rate_date", DateType()),
    ),
    stamp=None,
)

MARKETING_SPEND = SourceTable(
    "marketing_spend",
    (
        _required_field("spend_id", ID),
        _required_field("spend_date", DateType()),
        _optional_field("marketing_channel", TEXT),
        _optional_field("amount", AMOUNT),
    ),
    unique=("spend_id",),
    stamp=None,
)

CUSTOMER_EXTRACTS = SourceTable(
    "customer_extracts", CUSTOMERS.fields, stamp=EXTRACTED_AT
)
PRODUCT_EXTRACTS = SourceTable("product_extracts", PRODUCTS.fields, stamp=EXTRACTED_AT)

# Tables in the daily batch, ordered so that parent tables precede the tables that reference them.
RAW_TABLES = (
    CUSTOMERS,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    SHIPMENTS,
    WEB_SESSIONS,
    WEB_EVENTS,
)

INPUTS = {
    table.name: table
    for table in (
        *RAW_TABLES,
        CURRENCY_RATES,
        MARKETING_SPEND,
        CUSTOMER_EXTRACTS,
        PRODUCT_EXTRACTS,
    )
}
