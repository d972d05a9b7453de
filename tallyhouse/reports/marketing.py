"""Marketing reports: segmentation, retention, the conversion funnel and channel performance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import GRAND_TOTAL, coalesce_zero, ratio, total
from tallyhouse.functions.times import month_start, calendar_months_between
from tallyhouse.models.marketing import FUNNEL_COUNTS, customer_months
from tallyhouse.settings import Settings


def rfm_summary(dim_customers_rfm: DataFrame) -> DataFrame:
    """Return the customer count and average lifetime value per RFM segment, highest value first."""
    customer_count = F.count("*")
    return (
        dim_customers_rfm.groupBy("rfm_segment")
        .agg(
            customer_count.alias("customers"),
            ratio(F.sum("monetary"), customer_count, places=2).alias("avg_ltv"),
        )
        .orderBy(F.desc("avg_ltv"))
    )


def top_of_segment(
    dim_customers_rfm: DataFrame, segment: str = "Cannot Lose Them", top: int = 50
) -> DataFrame:
    """Return the highest-spending customers in an RFM segment for outreach."""
    segment_customers = dim_customers_rfm.filter(F.col("rfm_segment") == segment)
    return segment_customers.orderBy(F.desc("monetary"), "customer_id").limit(top)


def lifetime_value_by_channel(dim_customers: DataFrame) -> DataFrame:
    """Return lifetime value per acquisition channel. The average includes customers with no purchases."""
    return (
        dim_customers.groupBy("acquisition_channel")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("lifetime_orders") > 0).alias("buyers"),
            *(
                total(metric, GRAND_TOTAL).alias(metric)
                for metric in ("lifetime_revenue", "lifetime_margin")
            ),
        )
        .withColumn("avg_ltv", ratio("lifetime_revenue", "customers", places=2))
    )


def channel_payback(
    stg_customers: DataFrame, fct_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Return cumulative average margin per account by acquisition channel and months since signup.

    A channel breaks even once ``margin_to_date`` covers its acquisition cost per account. Lifetime value is
    biased toward older channels, so each month here includes only accounts old enough to have completed it.
    Orders dated before signup are assigned to month 0.
    """
    current_month = F.lit(settings.month_start())
    accounts = stg_customers.filter(F.col("signup_date") < current_month).select(
        "customer_id",
        "acquisition_channel",
        month_start("signup_date").alias("signup_month"),
    )
    completed_months = F.sequence(
        F.lit(0), calendar_months_between("signup_month", current_month) - 1
    )
    account_counts = (
        accounts.groupBy("acquisition_channel", "signup_month")
        .count()
        .withColumn("months_since_signup", F.explode(completed_months))
        .groupBy("acquisition_channel", "months_since_signup")
        .agg(F.sum("count").alias("accounts"))
    )
    months_since_signup = F.greatest(
        calendar_months_between("signup_month", "order_month"), F.lit(0)
    ).alias("months_since_signup")
    monthly_margin = (
        fct_orders.filter(F.col("is_completed") & (F.col("order_date") < current_month))
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(total("gross_margin", GRAND_TOTAL).alias("margin"))
        .join(accounts, "customer_id")
        .groupBy("acquisition_channel", months_since_signup)
        .agg(F.sum("margin").alias("margin"))
    )
    cumulative_window = Window.partitionBy("acquisition_channel").orderBy(
        "months_since_signup"
    )
    return (
        account_counts.join(
            monthly_margin, ["acquisition_channel", "months_since_signup"], "left"
        )
        .withColumn("margin", coalesce_zero("margin", GRAND_TOTAL))
        .withColumn(
            "margin_to_date",
            F.sum(F.col("margin").cast("double") / F.col("accounts")).over(
                cumulative_window
            ),
        )
    )


def acquisition_cost(
    stg_customers: DataFrame,
    fct_orders: DataFrame,
    marketing_spend: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return spend, accounts acquired, acquisition cost and payback month per channel, using completed months only.

    ``payback_month`` is the first month since signup (zero-based) by whose end the cumulative margin per account
    covers its cost, or null if not yet reached. Credit notes reduce spend, and uninvoiced costs are excluded.
    Channel names are trimmed and lowercased before joining.
    """

    def normalize_channel(column: str) -> Column:
        return F.coalesce(
            F.nullif(F.lower(F.trim(column)), F.lit("")), F.lit("unknown")
        )

    spend = (
        marketing_spend.filter(F.col("spend_date") < settings.month_start())
        .groupBy(normalize_channel("marketing_channel").alias("acquisition_channel"))
        .agg(F.sum("amount").alias("spend"))
    )
    customers = stg_customers.withColumn(
        "acquisition_channel", normalize_channel("acquisition_channel")
    )
    payback_curves = channel_payback(customers, fct_orders, settings).groupBy(
        "acquisition_channel"
    )
    payback_curves = payback_curves.agg(
        F.max("accounts").alias("accounts"),
        F.collect_list(F.struct("months_since_signup", "margin_to_date")).alias(
            "curve"
        ),
    )
    break_even_months = F.filter(
        "curve",
        lambda month: F.round(month["margin_to_date"], 6) >= F.col("cost_per_account"),
    )
    return (
        payback_curves.join(spend, "acquisition_channel", "full")
        .withColumns(
            {
                "accounts": F.zeroifnull("accounts"),
                "spend": coalesce_zero("spend", GRAND_TOTAL),
            }
        )
        .withColumn("cost_per_account", ratio("spend", "accounts", places=2))
        .withColumn(
            "payback_month", F.array_min(break_even_months["months_since_signup"])
        )
        .drop("curve")
    )


def retention_rates(fct_customer_cohorts: DataFrame) -> DataFrame:
    """Return each cohort's retention rate by months since first order."""
    initial_customers = F.when(
        F.col("months_since_first_order") == 0, F.col("active_customers")
    )
    return fct_customer_cohorts.select(
        "cohort_month",
        "months_since_first_order",
        "active_customers",
        F.max(initial_customers)
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size"),
    ).withColumn("retention_rate", ratio("active_customers", "cohort_size"))


def cohort_heatmap(fct_orders: DataFrame, months: int = 28) -> DataFrame:
    """Pivot active customer counts by cohort and month offset, with a final column for all later months.

    The final column counts distinct customers across those months. This cannot be derived from the cohort mart's
    monthly counts, so the report reads the orders instead.
    """
    offset = F.col("months_since_first_order")
    is_latest = offset == F.max(offset).over(Window.partitionBy("customer_id"))
    pivot_columns = [f"m{month}" for month in range(months)] + [f"m{months}_plus"]
    return (
        customer_months(fct_orders)
        .withColumn("counts", (offset < months) | is_latest)
        .filter("counts")
        .withColumn("cell", F.get(F.lit(pivot_columns), F.least(offset, F.lit(months))))
        .groupBy("cohort_month")
        .pivot("cell", pivot_columns)
        .count()
    )


def funnel_waterfall(
    fct_funnel_daily: DataFrame, settings: Settings, days: int = 30
) -> DataFrame:
    """Count recent sessions reaching each funnel stage, with one row per stage."""
    stages = ["sessions", *FUNNEL_COUNTS]
    return (
        fct_funnel_daily.filter(F.col("session_date") >= settings.days_ago(days))
        .agg(*(F.zeroifnull(F.sum(stage)).alias(stage) for stage in stages))
        .unpivot([], stages, "stage", "session_count")
        .select(
            F.array_position(F.lit(stages), F.col("stage"))
            .cast("int")
            .alias("stage_order"),
            "*",
        )
    )


def recent_attribution(
    fct_channel_attribution: DataFrame, settings: Settings, days: int = 30
) -> DataFrame:
    """Return recent orders, revenue and margin percentage per traffic source, highest revenue first."""
    revenue = total("attributed_revenue", GRAND_TOTAL)
    return (
        fct_channel_attribution.filter(F.col("order_date") >= settings.days_ago(days))
        .groupBy("utm_source")
        .agg(
            F.sum("orders_count").alias("orders"),
            revenue.alias("revenue"),
            ratio(F.sum("attributed_margin"), revenue).alias("margin_pct"),
        )
        .orderBy(F.desc("revenue"))
    )
