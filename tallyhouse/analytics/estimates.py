"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_code
from tallyhouse.functions.times import month_start
from tallyhouse.models.marketing import rfm_measures
from tallyhouse.settings import Settings

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
HLL_LG_CONFIG_K = 14

# Relative rank error is at most 1 / accuracy. Sketch size scales with accuracy; one task merges each group's sketches.
QUANTILE_ACCURACY = 1_000


def trailing_active_customers(stg_orders: DataFrame, days: int = 30) -> DataFrame:
    """Count orders and approximate distinct buyers over a trailing window of ``days``, per order date and channel.

    Orders are scanned once to build daily HyperLogLog sketches, so the window only has to merge sketches.
    """
    daily_sketches = (
        stg_orders.filter("is_completed")
        .groupBy("order_date", "order_channel")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    trailing_window = (
        Window.partitionBy("order_channel")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    order_count = F.sum("orders").over(trailing_window)
    buyer_count = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(trailing_window))
    return daily_sketches.select(
        "order_date",
        "order_channel",
        order_count.alias(f"orders_{days}d"),
        F.least(buyer_count, order_count).alias(f"customers_{days}d"),
    )


def rfm_cutoffs(dim_customers: DataFrame, settings: Settings) -> DataFrame:
    """Estimate quintile boundaries of recency, frequency and spend, to score customers without a global ranking."""
    measures = ["recency_days", "frequency", "monetary"]
    percentiles = [20, 40, 60, 80]
    fractions = [percentile / 100 for percentile in percentiles]
    cutoffs = (
        F.percentile_approx(F.col(name).cast("double"), fractions, QUANTILE_ACCURACY)
        for name in measures
    )
    return (
        rfm_measures(dim_customers, settings)
        .agg(
            F.count("*").alias("customers"),
            F.map_from_arrays(F.lit(measures), F.array(*cutoffs)).alias("cutoffs"),
        )
        .select("customers", F.explode("cutoffs").alias("measure", "cutoffs"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(percentiles), "cutoffs")).alias(
                "percentile", "cutoff"
            ),
        )
        .select("measure", "percentile", "customers", "cutoff")
    )


def transit_percentiles(stg_shipments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 transit days for delivered shipments, per month and carrier."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "transit_days",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        stg_shipments.filter(F.isnotnull("transit_days"))
        .groupBy(
            month_start("shipped_at").alias("ship_month"),
            normalize_code("carrier", "unknown").alias("carrier"),
        )
        .agg(
            F.count("*").alias("shipments"),
            *(
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
