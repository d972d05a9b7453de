"""Small shop datasets for tests. All people, addresses and orders are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.sources.formats import get_table_path
from tallyhouse.sources.schemas import INPUTS, SourceTable

DEFAULT_VALUES = {
    "status": "paid",
    "payment_status": "captured",
    "payment_method": "card",
    "event_name": "page_view",
}


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and one tuple of values per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


CLEAN_SHOP = {
    "raw_customers": make_rows(
        "customer_id first_name", (1, "ada"), (2, "bo"), (3, None)
    ),
    "raw_categories": make_rows(
        "category_id category_name parent_id", (1, "home", None), (2, "lamps", 1)
    ),
    "raw_products": make_rows(
        "product_id category_id unit_price unit_cost", (1, 2, 10, 6), (2, 1, 20, 5)
    ),
    "raw_orders": make_rows(
        "order_id customer_id order_ts status channel subtotal grand_total",
        (1, 1, "2025-01-15T09:00", "delivered", "web", 20, 22),
        (2, 1, "2025-04-30T10:00", "paid", "web", 30, 33),
        (3, 2, "2025-04-30T11:00", "cancelled", "mobile", 10, 11),
    ),
    "raw_order_items": make_rows(
        "order_id product_id quantity unit_price unit_cost line_total",
        (1, 1, 2, 10, 6, 20),
        (2, 1, 1, 10, 6, 10),
        (2, 2, 1, 20, 5, 20),
        (3, 1, 1, 10, 6, 10),
    ),
    "raw_payments": make_rows(
        "order_id amount paid_at",
        (1, 22, "2025-01-15T09:01"),
        (2, 33, "2025-04-30T10:01"),
    ),
    "raw_shipments": make_rows(
        "order_id shipped_at delivered_at", (1, "2025-01-16", "2025-01-18T12:00")
    ),
    "raw_web_sessions": make_rows(
        "session_id customer_id started_at utm_source",
        ("a", 1, "2025-04-30T09:50", "Ads"),
    ),
    "raw_web_events": [
        {
            "session_id": "a",
            "event_name": name,
            "order_id": 2 if name == "purchase" else None,
        }
        for name in (
            "page_view",
            "view_product",
            "add_to_cart",
            "checkout_start",
            "purchase",
        )
    ],
    "currency_rates": make_rows(
        "currency_code rate rate_date", ("USD", 1, "2024-01-01")
    ),
}


def write_shop(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``data_dir``, leaving omitted tables empty. See ``write_rows`` for the row format."""
    for name, table in INPUTS.items():
        write_rows(
            Path(get_table_path(str(data_dir), name)), table, tables.get(name, ())
        )
    return str(data_dir)


def write_rows(path: Path, table: SourceTable, rows: Iterable[dict]) -> None:
    """Write one Parquet file. Dates, timestamps and decimals may be strings; missing required columns get defaults."""
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert set(row) <= set(
            table.schema.names
        ), f"{table.name} has no {set(row) - set(table.schema.names)}"
        required = (column for column in table.schema if not column.nullable)
        filled_row = {
            column.name: _get_default_value(column.name, column.dataType, row_number)
            for column in required
        } | row
        records.append(
            {
                name: _cast_value(value, table.schema[name].dataType)
                for name, value in filled_row.items()
            }
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema.toNullable())), path
    )


def _get_default_value(name: str, data_type: DataType, row_number: int) -> object:
    if isinstance(data_type, TimestampNTZType):
        return "2025-01-01"
    if isinstance(data_type, StringType):
        return DEFAULT_VALUES.get(name, f"{name}-{row_number}")
    return (
        0
        if isinstance(data_type, DecimalType)
        else 1 if name == "quantity" else row_number
    )


def _cast_value(value: object, data_type: DataType) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType | DateType):
        return (date if isinstance(data_type, DateType) else datetime).fromisoformat(
            value
        )
    return value


# Business rule cutoffs, a leap day, and a time in New York's daylight saving gap.
BOUNDARY_TIMESTAMPS = (
    "2021-12-31 2023-01-01 2024-01-01 2024-01-31 2024-02-29 2024-03-10T02:30 2024-08-15 2024-11-02 2025-01-01 "
    "2025-01-31 2025-02-01 2025-03-01 2025-03-02 2025-04-01 2025-04-30 2025-05-01 2025-05-02T07:00 2027-06-01"
).split()
TIME_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(minutes=60),
    timedelta(days=3),
    timedelta(days=7),
    timedelta(days=-30),
]
EDGE_CASE_NAMES = (
    None,
    "",
    " ",
    "o'vek-lo_jr 3RD",
    "ÉLODIE",
    " élodie",
    "NA",
    'say "hi",\n\\ ok\t',
    "жми",
    "ミロ",
    "bo",
    "al",
)
EDGE_CASE_AMOUNTS = (
    "0",
    "0.01",
    "0.02",
    "0.03",
    "-5",
    "2.50",
    "-2.50",
    "19.99",
    "20",
    "200",
    "4999.95",
)


def write_edge_case_shop(data_dir: Path, seed: int) -> str:
    """Write a dataset of edge cases: nulls, ties, orphans, duplicates, cycles, and timestamps at or near boundaries."""
    rng = random.Random(seed)

    def pick(*values: object) -> object:
        return rng.choice(values)

    def pick_timestamp(base: datetime | None = None) -> datetime:
        return (base or datetime.fromisoformat(pick(*BOUNDARY_TIMESTAMPS))) + pick(
            *TIME_OFFSETS
        )

    def add_ingested_at(rows: Iterable[dict]) -> list[dict]:
        return [row | {"_ingested_at": pick_timestamp()} for row in rows]

    def make_customer(key: int) -> dict:
        return {
            "customer_id": key,
            "email": pick(
                "", " ", "\tm{}@x.example", " M{}@x.example ", "m{}@x.example"
            ).format(rng.randrange(12)),
            **{
                column: pick(*EDGE_CASE_NAMES, *EDGE_CASE_NAMES[4:6] * 6)
                for column in ("first_name", "last_name", "city")
            },
            "country": pick(None, "", "na", "NA", "se"),
            "signup_ts": pick_timestamp(),
            "marketing_channel": pick(None, "", "Email", "email", "unknown"),
            "is_active": pick(None, True, False),
        }

    def make_product(key: int) -> dict:
        return {
            "product_id": key,
            "sku": f"{pick('a', 'B', 'é')}-{key}",
            "product_name": pick(*EDGE_CASE_NAMES[1:]),
            "category_id": rng.randrange(16),
            **{
                column: pick(*EDGE_CASE_AMOUNTS)
                for column in ("unit_price", "unit_cost")
            },
            "is_active": pick(None, True, False),
            "updated_at": pick_timestamp(),
        }

    def make_extracts(make_row, keys: range) -> list[dict]:
        extract_times = sorted({pick_timestamp() for _ in range(7)})
        rows = []
        for key in keys:
            state = make_row(key)
            for extracted_at in extract_times:
                state = state | {
                    column: value
                    for column, value in make_row(key).items()
                    if rng.random() < 0.2
                }
                rows += [state | {"extracted_at": extracted_at}] * pick(0, 1, 1, 1, 2)
        return rows

    order_times = {key: pick_timestamp() for key in range(150)}
    session_starts = {f"s{key}": pick_timestamp() for key in range(110)}
    orders = [
        {
            "order_id": key,
            "customer_id": pick(0, rng.randrange(-2, 44), rng.randrange(44)),
            "order_ts": order_times[key],
            "status": pick(
                "paid",
                "PAID",
                "Shipped",
                "delivered",
                "delivered",
                "paid ",
                "",
                "Refunded",
                "cancelled",
            ),
            "channel": pick(None, "", "web", "WEB", "unknown"),
            "currency": pick(None, "usd", "EUR", "eur", "SEK", ""),
            **{
                column: pick(*EDGE_CASE_AMOUNTS)
                for column in (
                    "subtotal",
                    "shipping_amount",
                    "discount_amount",
                    "grand_total",
                )
            },
        }
        for key in range(145)
    ]
    order_items = [
        {
            "order_id": pick(
                0, rng.randrange(150), rng.randrange(150), rng.randrange(150)
            ),
            "product_id": pick(1, 2, rng.randrange(33)),
            "quantity": pick(-1, 0, 1, 1, 3),
            **{
                column: pick(*EDGE_CASE_AMOUNTS)
                for column in ("unit_price", "unit_cost", "line_total")
            },
        }
        for _ in range(420)
    ]
    payments = [
        {
            "order_id": key,
            "payment_method": pick("card", "CARD", "wallet", "éwallet", ""),
            "payment_status": pick(
                "captured", "Captured", "captured ", "failed", "REFUNDED"
            ),
            "amount": pick(*EDGE_CASE_AMOUNTS[:5]),
            "paid_at": pick(
                None, pick_timestamp(order_times[key]), pick_timestamp(order_times[key])
            ),
        }
        for key in rng.choices(range(150), k=170) + [0] * 40
    ]
    shipments = [
        {
            "order_id": key,
            "carrier": pick(None, "", "Swift", "swift"),
            "shipped_at": pick(None, *[pick_timestamp(order_times[key])] * 4),
            "delivered_at": pick(
                None, *[pick_timestamp(pick_timestamp(order_times[key]))] * 4
            ),
            "tracking_no": pick(None, "", "t1", "T1"),
        }
        for key in rng.choices(range(150), k=200)
    ]
    sessions = [
        {
            "session_id": key,
            "customer_id": pick(None, 0, rng.randrange(44), rng.randrange(10)),
            "started_at": start,
            "ended_at": pick(None, pick_timestamp(start)),
            "device": pick(None, "", "Mobile", "mobile"),
            **{
                f"utm_{tag}": pick(None, "", "ÉTÉ", "été", "unattributed")
                for tag in ("source", "medium", "campaign")
            },
        }
        for key, start in list(session_starts.items())[:105]
    ]
    event_names = (
        "page_view",
        "view_product",
        "View_Product",
        "add_to_cart",
        "checkout_start",
        "PURCHASE",
        "purchase ",
    )
    events = [
        {
            "session_id": key,
            "event_ts": pick_timestamp(
                pick(
                    None, session_starts[key], session_starts[key], session_starts[key]
                )
            ),
            "event_name": pick(*event_names),
            "product_id": pick(None, 1, rng.randrange(33)),
            "order_id": pick(None, 0, rng.randrange(150)),
        }
        for key in rng.choices(list(session_starts), k=450) + ["s0"] * 250
    ]
    rates = [
        {
            "currency_code": pick(None, "", "USD", "EUR", "eur", " EUR"),
            "rate": pick(None, "-1", "0.5", "1.000001", "1.234567"),
            "rate_date": pick(None, "2023-01-01", "2025-01-31", "2025-04-01"),
        }
        for _ in range(30)
    ]
    categories = [
        {
            "category_id": key,
            "category_name": pick(*EDGE_CASE_NAMES[1:]),
            "parent_id": pick(None, key - 1, rng.randrange(16)),
        }
        for key in range(14)
    ]
    return write_shop(
        data_dir,
        raw_customers=add_ingested_at(map(make_customer, range(-2, 40))),
        raw_categories=add_ingested_at(categories),
        raw_products=add_ingested_at(map(make_product, range(31))),
        raw_orders=add_ingested_at(orders),
        raw_order_items=add_ingested_at(order_items),
        raw_payments=add_ingested_at(payments),
        raw_shipments=add_ingested_at(shipments),
        raw_web_sessions=add_ingested_at(sessions),
        raw_web_events=add_ingested_at(events + events[:40]),
        currency_rates=rates,
        customer_extracts=make_extracts(make_customer, range(25)),
        product_extracts=make_extracts(make_product, range(25)),
    )
