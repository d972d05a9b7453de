"""Query entry points that train and score each model over a directory of landed source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import churn, clusters, forecast, intent, recommendations
from tallyhouse.models.catalog import Models


def predict_customer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted probability of placing no order in the last 90 days, with the actual outcome."""
    return Models.over(spark, data_dir).apply(churn.churn_backtest)


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent session's predicted purchase probability, with the actual outcome."""
    return Models.over(spark, data_dir).apply(intent.purchase_backtest)


def cluster_customers_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into seven RFM segments."""
    return Models.over(spark, data_dir).apply(clusters.rfm_clusters)


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product recommendations for each buyer."""
    return Models.over(spark, data_dir).apply(recommendations.next_best_products)


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last month's out-of-sample daily revenue forecast per channel, with the actual revenue."""
    return Models.over(spark, data_dir).apply(forecast.revenue_backtest)
