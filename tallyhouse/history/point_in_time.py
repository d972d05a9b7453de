"""Point-in-time lookups on the product and customer SCD2 tables.

Validity intervals are half-open: ``valid_from`` is inclusive and ``valid_to`` is exclusive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import AMOUNT
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models.core import join_lines_to_orders
from tallyhouse.operators.joins import lookup
from tallyhouse.settings import Settings
from tallyhouse.sources.schemas import PRODUCTS

PROFILE_COLUMNS = ("email", "country", "city", "marketing_channel", "is_active")


def valid_at(timestamp: Column, version: Column | None = None) -> Column:
    """Return whether the row, or the ``version`` struct if given, is valid at ``timestamp``."""
    start, end = (
        F.col(bound) if version is None else version[bound]
        for bound in ("valid_from", "valid_to")
    )
    return (start <= timestamp) & (end.isNull() | (timestamp < end))


def build_timeline(history: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` over non-overlapping validity intervals, resolving overlaps by the latest ``opened_at``.

    A product re-added to the catalogue with an old ``updated_at`` overlaps its earlier versions. Resolving this
    on the smaller dimension side means each fact matches at most one row, avoiding an aggregation after the join.
    A key has at most one version per snapshot run, which bounds the size of the collected arrays.
    """
    version = F.struct("opened_at", "valid_from", "valid_to", *columns)
    boundaries = F.array_sort(
        F.array_compact(F.array_union("versions.valid_from", "versions.valid_to"))
    )
    valid_versions = F.filter(
        "versions", lambda candidate: valid_at(F.col("cut"), candidate)
    )
    return (
        history.groupBy(key)
        .agg(F.collect_list(version).alias("versions"))
        .withColumn("cuts", boundaries)
        .select("*", F.posexplode("cuts").alias("place", "cut"))
        .withColumn("holder", F.array_max(valid_versions))
        .filter(F.isnotnull("holder"))
        .select(
            key,
            F.col("cut").alias("valid_from"),
            F.get("cuts", F.col("place") + 1).alias("valid_to"),
            *(f"holder.{column}" for column in columns),
        )
    )


def prices_at_order_time(
    stg_order_items: DataFrame, stg_orders: DataFrame, scd2_products: DataFrame
) -> DataFrame:
    """Return each order line's charged price with the list price and cost as of order time."""
    order_lines = join_lines_to_orders(
        stg_order_items, stg_orders.select("order_id", "order_ts")
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "order_ts",
        F.col("unit_price").alias("charged_price"),
    )
    rename_map = {
        "unit_price": "list_price",
        "unit_cost": "list_cost",
        "updated_at": "version_from",
    }
    prices = build_timeline(
        scd2_products, "product_id", list(rename_map)
    ).withColumnsRenamed(rename_map)
    joined_df = lookup(
        order_lines,
        prices,
        ["product_id"],
        "left",
        spread_by=["order_item_id"],
        condition=valid_at(F.col("order_ts")),
        skew_like=stg_order_items,
    )
    price_gap = (F.col("charged_price") - F.col("list_price")).cast(AMOUNT)
    return joined_df.select(
        *order_lines.columns, *rename_map.values(), price_gap.alias("price_gap")
    )


def past_catalog(scd2_products: DataFrame, settings: Settings) -> DataFrame:
    """Return catalogue prices and costs at the start of the as-of date, with each product's current price."""
    version = F.struct("opened_at", "sku", "unit_price", "unit_cost", "updated_at")
    is_valid_as_of = valid_at(timestamp_ntz_lit(settings.as_of))
    is_current = F.isnull("valid_to")
    return (
        scd2_products.filter(is_valid_as_of | is_current)
        .groupBy("product_id")
        .agg(
            F.max(F.when(is_valid_as_of, version)).alias("then"),
            F.max(F.when(is_current, F.col("unit_price"))).alias("price_now"),
        )
        .filter(F.isnotnull("then"))
        .select(
            "product_id",
            "then.sku",
            F.col("then.unit_price").alias("price_then"),
            F.col("then.unit_cost").alias("cost_then"),
            F.col("then.updated_at").alias("version_from"),
            "price_now",
        )
    )


def unrecorded_product_changes(
    scd2_products: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Find source values that differ from the product's current SCD2 version without a newer ``updated_at``.

    Change detection relies on ``updated_at``, so snapshots never capture these changes and lookups return stale values.
    """
    columns = [
        column
        for column in PRODUCTS.columns
        if column not in (PRODUCTS.key, "updated_at")
    ]

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(PRODUCTS.key, F.struct("updated_at", *columns).alias(alias))

    def build_comparison(column: str) -> Column:
        values = (
            F.col(alias)[column].cast("string").alias(f"{alias}_value")
            for alias in ("recorded", "source")
        )
        return F.struct(F.lit(column).alias("column_name"), *values)

    return (
        pack_as_struct(scd2_products.filter(F.isnull("valid_to")), "recorded")
        .join(pack_as_struct(raw_products, "source"), PRODUCTS.key)
        .filter("source.updated_at <= recorded.updated_at and source != recorded")
        .select(
            PRODUCTS.key,
            "recorded.updated_at",
            F.inline(F.array(*map(build_comparison, columns))),
        )
        .filter("recorded_value is distinct from source_value")
    )


def profiles_at_order_time(
    stg_orders: DataFrame, scd2_customers: DataFrame
) -> DataFrame:
    """Join each order to the customer's profile as of order time."""
    orders = stg_orders.select("order_id", "customer_id", "order_ts")
    profiles = scd2_customers.select(
        "customer_id", "valid_from", "valid_to", *PROFILE_COLUMNS
    )
    joined_df = lookup(
        orders,
        profiles,
        ["customer_id"],
        "left",
        spread_by=["order_id"],
        condition=valid_at(F.col("order_ts")),
    )
    return joined_df.select(
        *orders.columns,
        F.isnotnull("valid_from").alias("has_profile"),
        *PROFILE_COLUMNS,
    )
