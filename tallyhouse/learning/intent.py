"""Purchase intent prediction from features available at session start."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.learning.classifier import with_predicted_probability
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize

CATEGORICAL_FEATURES = [
    "device",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "is_anonymous",
]
BUCKETED_FEATURES = ["time_of_day", "earlier_visits", "earlier_purchases"]

# Feature hashing avoids building a vocabulary and needs no special handling for unseen UTM tags.
NUM_HASHED_FEATURES = 2**12


def purchase_backtest(
    int_session_funnel: DataFrame, settings: Settings, months: int = 3
) -> DataFrame:
    """Predict the purchase probability of each session in the last ``months``, training on all earlier sessions.

    Features are the device, UTM tags, time of day and the customer's activity on earlier days. All of them are
    categorical, so the training sessions are aggregated into a small set of weighted rows before fitting.
    """
    sessions = materialize(
        int_session_funnel.select(
            "session_id",
            "customer_id",
            "session_date",
            *CATEGORICAL_FEATURES,
            F.floor(F.hour("started_at") / 6).alias("time_of_day"),
            F.col("reached_purchase").alias("purchased"),
        )
    )
    features_df = sessions.join(
        _aggregate_prior_activity(sessions), ["customer_id", "session_date"], "left"
    )
    is_training = F.col("session_date") < settings.month_start(months)
    grouped = features_df.filter(is_training).groupBy(
        *CATEGORICAL_FEATURES, *BUCKETED_FEATURES, F.col("purchased").alias("label")
    )
    train_df = materialize(grouped.agg(F.count("*").alias("weight")))
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_FEATURES + BUCKETED_FEATURES,
        categoricalCols=BUCKETED_FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    scored = with_predicted_probability(
        features_df.filter(~is_training), train_df, hasher, "purchase_probability"
    )
    return scored.select("session_id", "purchased", "purchase_probability")


def _aggregate_prior_activity(sessions: DataFrame) -> DataFrame:
    """Return bucketed prior visit and purchase counts per customer and day. The daily grain bounds the window size."""
    prior_days = (
        Window.partitionBy("customer_id")
        .orderBy("session_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def bucket_prior_count(count_col: str) -> Column:
        return F.floor(
            F.log2(F.zeroifnull(F.sum(count_col).over(prior_days)) + 1)
        ).alias(f"earlier_{count_col}")

    return (
        sessions.filter(~F.col("is_anonymous"))
        .groupBy("customer_id", "session_date")
        .agg(F.count("*").alias("visits"), F.count_if("purchased").alias("purchases"))
        .select(
            "customer_id",
            "session_date",
            bucket_prior_count("visits"),
            bucket_prior_count("purchases"),
        )
    )
