"""Daily revenue forecasts by classical decomposition."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.intervals import fill_missing_days
from tallyhouse.settings import Settings

# Number of trailing days of history used to estimate the forecast's starting level.
LEVEL_DAYS = 91

# Prior strength, in average days, used to shrink each factor towards 1 and the trend slope towards 0.
PRIOR_DAYS = 14


def revenue_backtest(stg_orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the out-of-sample forecast and actual daily revenue per channel for the last complete month.

    Order count is forecast as a linear trend multiplied by day-of-week, month-of-year and recent-level factors,
    each fitted to the residual of the previous steps. Revenue is that count times the channel's average order
    value, so that an outlier order is not mistaken for seasonality. Each channel's series has one row per day.
    """
    start = settings.month_start(1)
    end = settings.month_start() - timedelta(days=1)
    day = F.datediff("order_date", F.lit(start))
    series = _daily_series(stg_orders, start, end).withColumn(
        "known", F.when(day < 0, F.col("orders"))
    )

    by_channel = Window.partitionBy("order_channel")
    history_days = F.count("known").over(by_channel)
    slope = (
        F.zeroifnull(F.regr_slope("known", day).over(by_channel))
        * history_days
        / (history_days + PRIOR_DAYS)
    )
    midpoint = F.avg(F.when(day < 0, day)).over(by_channel)
    series = series.withColumn("mean", F.avg("known").over(by_channel))
    series = series.withColumn(
        "fit", F.greatest(F.col("mean") + slope * (day - midpoint), F.lit(0.0))
    )
    for season_key in (
        F.dayofweek("order_date"),
        F.month("order_date"),
        day >= -LEVEL_DAYS,
    ):
        series = series.withColumn("fit", F.col("fit") * _seasonal_factor(season_key))
    historical_revenue = (
        F.sum(F.when(day < 0, F.col("actual_revenue"))).over(by_channel).cast("double")
    )
    avg_order_value = F.greatest(
        historical_revenue / F.sum("known").over(by_channel), F.lit(0.0)
    )
    return (
        series.withColumn("forecast_revenue", F.col("fit") * avg_order_value)
        .filter(day >= 0)
        .select("order_date", "order_channel", "actual_revenue", "forecast_revenue")
    )


def _seasonal_factor(season_key: Column) -> Column:
    """Return the smoothed ratio of observed to fitted orders per channel and ``season_key``."""
    by_season = Window.partitionBy("order_channel", season_key)
    prior = F.col("mean") * PRIOR_DAYS
    observed = F.zeroifnull(F.sum("known").over(by_season))
    fitted = F.zeroifnull(
        F.sum(F.when(F.isnotnull("known"), F.col("fit"))).over(by_season)
    )
    return F.zeroifnull(F.try_divide(observed + prior, fitted + prior))


def _daily_series(orders: DataFrame, start: date, end: date) -> DataFrame:
    """Return zero-filled daily sales from first sale through ``end`` for each channel with sales before ``start``."""
    metrics = F.struct(
        F.count("*").alias("orders"), total("gross_amount").alias("revenue")
    )
    daily = (
        orders.filter("is_completed")
        .groupBy("order_channel", "order_date")
        .agg(metrics.alias("sales"))
    )
    return (
        fill_missing_days(daily, "order_channel", "order_date", "sales", through=end)
        .withColumn(
            "opened", F.min("order_date").over(Window.partitionBy("order_channel"))
        )
        .filter(F.col("opened") < start)
        .withColumns(
            {
                "orders": F.zeroifnull("sales.orders"),
                "actual_revenue": coalesce_zero("sales.revenue"),
            }
        )
    )
