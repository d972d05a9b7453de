"""Cohorts, RFM segments, the conversion funnel and campaign attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents, ratio, total
from tallyhouse.functions.times import month_start, calendar_months_between
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_ntiles
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize

RFM_TILES = 5

# Inclusive recency, frequency and monetary score ranges per RFM segment. The first matching segment is used.
RFM_SEGMENTS = {
    "Champions": {"r_score": (4, 5), "f_score": (4, 5), "m_score": (4, 5)},
    "Loyal": {"r_score": (4, 5), "f_score": (3, 5)},
    "Recent": {"r_score": (4, 5)},
    "At Risk": {"r_score": (1, 2), "f_score": (3, 5)},
    "Cannot Lose Them": {"r_score": (1, 2), "m_score": (4, 5)},
    "Hibernating": {"r_score": (1, 2)},
    "Needs Attention": {},
}

# Maps each funnel count column after "sessions" to the session flag it counts.
FUNNEL_COUNTS = {
    "product_views": "reached_product_view",
    "add_to_carts": "reached_add_to_cart",
    "checkouts": "reached_checkout",
    "purchases": "reached_purchase",
}

# Maps each conversion rate to its (numerator, denominator) session counts.
FUNNEL_RATES = {
    "pdp_rate": ("product_views", "sessions"),
    "atc_rate": ("add_to_carts", "product_views"),
    "checkout_rate": ("checkouts", "add_to_carts"),
    "purchase_rate": ("purchases", "checkouts"),
    "session_to_purchase_rate": ("purchases", "sessions"),
}

CAMPAIGN_TAGS = ("utm_source", "utm_medium", "utm_campaign")
UNATTRIBUTED = "unattributed"


def customer_months(fct_orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by customer and month, and add each customer's cohort.

    Aggregating first limits each window partition to one row per month, even for high-volume guest accounts.
    """
    return (
        fct_orders.filter("is_completed")
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.count("*").alias("orders"), total("gross_revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since_first_order",
            calendar_months_between("cohort_month", "order_month"),
        )
    )


def fct_customer_cohorts(fct_orders: DataFrame) -> DataFrame:
    """Returning customers, orders and revenue by the month of the first order and the months since."""
    return (
        customer_months(fct_orders)
        .groupBy("cohort_month", "months_since_first_order")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("orders_count"),
            total("revenue").alias("cohort_revenue"),
        )
    )


def rfm_measures(dim_customers: DataFrame, settings: Settings) -> DataFrame:
    """Return days since the last order, order count and total spend for each customer with a completed order."""
    return dim_customers.filter(F.col("lifetime_orders") > 0).select(
        "customer_id",
        "email",
        "cohort_month",
        "acquisition_channel",
        F.datediff(F.lit(settings.as_of), F.to_date("last_order_ts")).alias(
            "recency_days"
        ),
        F.col("lifetime_orders").alias("frequency"),
        F.col("lifetime_revenue").alias("monetary"),
    )


def rfm_scores(
    dim_customers: DataFrame, settings: Settings, tiles: int = RFM_TILES
) -> DataFrame:
    """Score each buyer's recency, frequency and spend using ``tiles`` quantiles (e.g. 10 for deciles)."""
    sort_keys = {
        "r_score": F.col("recency_days"),
        "f_score": -F.col("frequency"),
        "m_score": -to_cents("monetary"),
    }
    scored = with_ntiles(
        materialize(rfm_measures(dim_customers, settings)),
        sort_keys,
        "customer_id",
        tiles,
    )
    if settings.rfm_best_is_five:
        return scored.withColumns(
            {score: tiles + 1 - F.col(score) for score in sort_keys}
        )
    return scored


def rfm_segment() -> Column:
    """Return the first segment label matching the ``r_score``, ``f_score`` and ``m_score`` columns."""
    segment_exprs = []
    for label, ranges in RFM_SEGMENTS.items():
        condition = F.lit(True)
        for score, (low, high) in ranges.items():
            condition &= F.col(score).between(low, high)
        segment_exprs.append(F.when(condition, label))
    return F.coalesce(*segment_exprs)


def dim_customers_rfm(dim_customers: DataFrame, settings: Settings) -> DataFrame:
    """Every buyer's recency, frequency and monetary quintile, and the segment that they add up to.

    By default the best quintile scores 1, although the segment labels assume 5 is best. Existing dashboards
    depend on this behaviour; set ``Settings.rfm_best_is_five`` to make scores consistent with the labels.
    """
    return rfm_scores(dim_customers, settings).withColumns(
        {
            "rfm_score": F.col("r_score") * 100
            + F.col("f_score") * 10
            + F.col("m_score"),
            "rfm_segment": rfm_segment(),
        }
    )


def fct_funnel_daily(int_session_funnel: DataFrame) -> DataFrame:
    """Sessions reaching each funnel stage, and the conversion rates, per day, traffic source and device."""
    return (
        int_session_funnel.groupBy("session_date", "utm_source", "device")
        .agg(
            F.count("*").alias("sessions"),
            *(F.count_if(flag).alias(name) for name, flag in FUNNEL_COUNTS.items())
        )
        .withColumns({name: ratio(*counts) for name, counts in FUNNEL_RATES.items()})
    )


def order_touches(
    stg_web_events: DataFrame, stg_web_sessions: DataFrame, *, last: bool
) -> DataFrame:
    """Return the session's UTM tags for each order's earliest purchase event, or its latest if ``last`` is set."""
    purchases = stg_web_events.filter(
        (F.col("event_name") == "purchase") & F.isnotnull("order_id")
    )
    sessions = stg_web_sessions.select(
        "session_id", F.struct(*CAMPAIGN_TAGS).alias("tags")
    )
    agg_func = F.max_by if last else F.min_by
    return (
        lookup(purchases, sessions, ["session_id"], spread_by=["event_id"])
        .groupBy("order_id")
        .agg(agg_func("tags", F.struct("event_ts", "event_id")).alias("tags"))
        .select("order_id", "tags.*")
    )


def fct_channel_attribution(
    fct_orders: DataFrame,
    stg_web_events: DataFrame,
    stg_web_sessions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Completed orders, revenue and margin per day and campaign. Each order is credited to exactly one.

    The credit goes to the order's earliest purchase event, or to its latest with ``Settings.last_touch``.
    """
    return (
        fct_orders.filter("is_completed")
        .join(
            order_touches(stg_web_events, stg_web_sessions, last=settings.last_touch),
            "order_id",
            "left",
        )
        .fillna(UNATTRIBUTED, subset=CAMPAIGN_TAGS)
        .groupBy("order_date", *CAMPAIGN_TAGS)
        .agg(
            F.count("*").alias("orders_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            total("gross_revenue").alias("attributed_revenue"),
            total("gross_margin").alias("attributed_margin"),
        )
    )
