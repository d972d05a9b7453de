"""Customer churn prediction."""

from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.learning.classifier import with_predicted_probability
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize

LOOKBACK_DAYS = (30, 90, 180, 365)
FEATURES = ["idle_days", "log_idle_days", "log_tenure", "log_orders", "log_overdue"]
FEATURES += [f"log_orders_{days}d" for days in LOOKBACK_DAYS]


def churn_backtest(
    stg_orders: DataFrame, settings: Settings, training_windows: int = 4
) -> DataFrame:
    """Return each buyer's churn probability as of the start of the latest churn window, with the actual outcome.

    Churn means placing no order in the window. The model trains on the preceding ``training_windows`` windows
    to avoid data leakage. To predict future churn, move ``as_of`` forward by one churn window.
    """
    windows = materialize(_build_buyer_windows(stg_orders, settings, training_windows))
    train_df = windows.filter("windows_ago > 0").withColumns(
        {"label": F.col("churned"), "weight": F.lit(1)}
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    scored = with_predicted_probability(
        windows.filter("windows_ago = 0"), train_df, assembler, "churn_probability"
    )
    return scored.select("customer_id", "prior_orders", "churned", "churn_probability")


def _build_buyer_windows(
    orders: DataFrame, settings: Settings, training_windows: int
) -> DataFrame:
    """Build order history features and a churn label for each window and each customer who ordered before it."""
    latest_start = settings.as_of - timedelta(days=settings.churn_days)
    order_age = (
        F.datediff(F.lit(latest_start), "order_date")
        - F.col("windows_ago") * settings.churn_days
    )
    prior_order_age = F.when(order_age > 0, order_age)
    prior_orders = F.count(prior_order_age)
    idle_days = F.min(prior_order_age)
    tenure = F.max(prior_order_age)
    return (
        orders.filter(F.col("is_completed") & (F.col("order_date") < settings.as_of))
        .withColumn("windows_ago", F.explode(F.lit(list(range(training_windows + 1)))))
        .filter(order_age > -settings.churn_days)
        .groupBy("customer_id", "windows_ago")
        .agg(
            prior_orders.alias("prior_orders"),
            F.bool_and(order_age > 0).alias("churned"),
            idle_days.alias("idle_days"),
            F.log(idle_days).alias("log_idle_days"),
            F.log(tenure).alias("log_tenure"),
            F.log1p(prior_orders).alias("log_orders"),
            # Expected number of orders since the last one, given the customer's historical order rate.
            F.log1p(idle_days * prior_orders / tenure).alias("log_overdue"),
            *(
                F.log1p(F.count_if(prior_order_age <= days)).alias(
                    f"log_orders_{days}d"
                )
                for days in LOOKBACK_DAYS
            ),
        )
        .filter("prior_orders > 0")
    )
