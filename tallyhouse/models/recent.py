"""Incremental versions of the shared joins, limited to data since ``day`` to avoid aggregating the full history.

Order items, payments and events count regardless of when they occurred, so child tables are filtered by parent key,
never by their own timestamps.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models import intermediate, marketing
from tallyhouse.optimizer import is_broadcastable
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize

# Maximum number of parent keys to broadcast, as 64-bit hashes.
MAX_BROADCAST_KEYS = 4_000_000


def int_orders_enriched(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_payments: DataFrame,
    stg_shipments: DataFrame,
    day: date,
) -> DataFrame:
    """Return orders placed since ``day`` with their item, payment and shipment summaries."""
    orders = _filter_orders_since(stg_orders, day)
    child_dfs = _prefilter_by_parent_keys(
        orders, "order_id", stg_order_items, stg_payments, stg_shipments
    )
    return intermediate.int_orders_enriched(orders, *child_dfs)


def int_customer_first_order(stg_orders: DataFrame, day: date) -> DataFrame:
    """Return the first-ever order of each customer who ordered since ``day``. Other customers may be included."""
    return intermediate.int_customer_first_order(
        *_prefilter_by_parent_keys(
            _filter_orders_since(stg_orders, day), "customer_id", stg_orders
        )
    )


def int_session_funnel(
    stg_web_sessions: DataFrame, stg_web_events: DataFrame, day: date
) -> DataFrame:
    """Return sessions started since ``day`` with the funnel stages they reached."""
    sessions = stg_web_sessions.filter(F.col("started_at") >= timestamp_ntz_lit(day))
    return intermediate.int_session_funnel(
        sessions, *_prefilter_by_parent_keys(sessions, "session_id", stg_web_events)
    )


def fct_channel_attribution(
    fct_orders: DataFrame,
    stg_web_events: DataFrame,
    stg_web_sessions: DataFrame,
    settings: Settings,
    day: date,
) -> DataFrame:
    """Attribute orders placed since ``day`` to their sessions' campaigns, regardless of session age."""
    (events,) = _prefilter_by_parent_keys(
        _filter_orders_since(fct_orders, day), "order_id", stg_web_events
    )
    (sessions,) = _prefilter_by_parent_keys(events, "session_id", stg_web_sessions)
    return marketing.fct_channel_attribution(fct_orders, events, sessions, settings)


MODELS = (
    int_orders_enriched,
    int_customer_first_order,
    int_session_funnel,
    fct_channel_attribution,
)


def _filter_orders_since(orders: DataFrame, day: date) -> DataFrame:
    return orders.filter(F.col("order_ts") >= timestamp_ntz_lit(day))


def _prefilter_by_parent_keys(
    parent_df: DataFrame, join_key: str, *child_dfs: DataFrame
) -> Iterator[DataFrame]:
    """Yield each of ``child_dfs`` with most rows that have no match in ``parent_df`` dropped in the scan stage.

    A min/max filter on ``join_key`` is pushed down regardless of the key count. If there are few enough keys, a
    broadcast semi join is applied too. If all child key columns are broadcastable, no filter is applied.
    """
    if all(is_broadcastable(child_df.select(join_key)) for child_df in child_dfs):
        yield from child_dfs
        return
    parent_keys = materialize(parent_df.select(join_key).distinct())
    key_count, min_key, max_key = parent_keys.agg(
        F.count(join_key), F.min(join_key), F.max(join_key)
    ).first()
    key_hashes = F.broadcast(parent_keys.select(F.xxhash64(join_key).alias("_wanted")))
    for child_df in child_dfs:
        in_range = child_df.filter(F.col(join_key).between(min_key, max_key))
        hash_matches = F.xxhash64(join_key) == F.col("_wanted")
        yield (
            in_range.join(key_hashes, hash_matches, "left_semi")
            if key_count <= MAX_BROADCAST_KEYS
            else in_range
        )
