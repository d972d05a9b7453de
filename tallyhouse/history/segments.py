"""Point-in-time customer activity segments."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, sum_where
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models.core import customer_segment
from tallyhouse.models.staging import is_completed
from tallyhouse.settings import Settings
from tallyhouse.sources.extracts import extract_at
from tallyhouse.sources.schemas import EXTRACTED_AT, INGESTED_AT


def segments_as_known(
    customer_extracts: DataFrame, raw_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return segments and revenue at the start of last month, as reported then and restated with late-arriving orders.

    The difference explains why a figure in an old report no longer matches the warehouse.
    """
    cutoff = timestamp_ntz_lit(settings.month_start(1))
    ingested_before_cutoff = F.col(INGESTED_AT) < cutoff
    view_filters = {"known": ingested_before_cutoff, "restated": F.lit(True)}
    activity = (
        raw_orders.filter(is_completed("status") & (F.col("order_ts") < cutoff))
        .groupBy("customer_id")
        .agg(
            *(
                F.max(F.when(cond, F.col("order_ts"))).alias(f"latest_{view}")
                for view, cond in view_filters.items()
            ),
            *(
                sum_where(cond, "grand_total").alias(f"spend_{view}")
                for view, cond in view_filters.items()
            ),
        )
    )
    profile_cols = ["customer_id", "country", "marketing_channel"]
    customers = (
        _latest_extract(customer_extracts, settings.month_start(1))
        .select(*profile_cols)
        .distinct()
    )
    metrics = []
    for view in view_filters:
        metrics.append(
            customer_segment(F.col(f"latest_{view}"), cutoff, settings).alias(
                f"segment_{view}"
            )
        )
        metrics.append(coalesce_zero(f"spend_{view}").alias(f"revenue_{view}"))
    return customers.join(activity, "customer_id", "left").select(
        *profile_cols, *metrics
    )


def segment_transitions(
    stg_customers: DataFrame,
    stg_orders: DataFrame,
    settings: Settings,
    months: int = 28,
) -> DataFrame:
    """Count customers by opening and closing segment for each of the last ``months`` complete months.

    A single aggregation finds each customer's latest order before every month start, so orders are shuffled once
    and the exploded per-month rows exist only between that step and the final count.
    """
    month_starts = [
        timestamp_ntz_lit(settings.month_start(months_ago))
        for months_ago in range(months, -1, -1)
    ]
    order_ts = F.col("order_ts")
    latest_orders = (
        stg_orders.filter(F.col("is_completed") & (order_ts < month_starts[-1]))
        .groupBy("customer_id")
        .agg(
            F.array(
                *(F.max(F.when(order_ts < start, order_ts)) for start in month_starts)
            ).alias("latest")
        )
    )
    month = F.col("month")
    period_start = F.get(F.array(*month_starts), month)
    period_end = F.get(F.array(*month_starts), month + 1)
    return (
        stg_customers.join(latest_orders, "customer_id", "left")
        .select(
            "signup_ts", "latest", F.explode(F.lit(list(range(months)))).alias("month")
        )
        .filter(F.col("signup_ts") < period_end)
        .groupBy(
            F.to_date(period_start).alias("month_start"),
            customer_segment(F.get("latest", month), period_start, settings).alias(
                "from_segment"
            ),
            customer_segment(F.get("latest", month + 1), period_end, settings).alias(
                "to_segment"
            ),
        )
        .agg(F.count("*").alias("customers"))
    )


def _latest_extract(extracts: DataFrame, cutoff: date | datetime) -> DataFrame:
    (latest_ts,) = (
        extracts.filter(F.col(EXTRACTED_AT) <= timestamp_ntz_lit(cutoff))
        .agg(F.max(EXTRACTED_AT))
        .first()
    )
    return (
        extracts.filter(F.lit(False))
        if latest_ts is None
        else extract_at(extracts, latest_ts)
    )
