"""Tests for ML model quality on holdout data and model invariants on the edge-case dataset."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.learning import queries
from tallyhouse.models.catalog import Models
from tallyhouse.statements import prepend_dependencies
from tests.comparing import run_query_and_check_columns, run_sql

HOLDOUT_START = datetime(2025, 1, 31)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def build_models_before_cutoff(spark, data_dir: str, cutoff: date) -> Models:
    models = Models.over(spark, data_dir)
    models["raw_orders"] = models["raw_orders"].where(
        F.col("order_ts") < timestamp_ntz_lit(cutoff)
    )
    return models


def purchases(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return the catalog products each customer bought before and during the holdout period."""
    sql = """select customer_id, product_id, order_ts
             from completed_orders join raw_order_items using (order_id) join raw_products using (product_id)"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql(prepend_dependencies(sql), data_dir):
        (train if row["order_ts"] < HOLDOUT_START else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
    return dict(train), holdout


def get_offers_by_customer(spark, data_dir: str) -> dict[int, list[int]]:
    offers = defaultdict(list)
    for customer_id, rank, product_id in sorted(
        queries.recommend_products(spark, data_dir).collect()
    ):
        offers[customer_id].append(product_id)
        assert rank == len(offers[customer_id])
    return offers


def test_churn_model_meets_auc_threshold(spark, large_shop):
    predictions = run_query_and_check_columns(
        queries.predict_customer_churn, spark, large_shop
    ).toPandas()
    assert area_under_curve(predictions.churned, predictions.churn_probability) >= 0.75


def test_purchase_intent_model_meets_auc_threshold_and_is_calibrated(spark, large_shop):
    predictions = run_query_and_check_columns(
        queries.predict_session_purchase, spark, large_shop
    ).toPandas()
    assert (
        area_under_curve(predictions.purchased, predictions.purchase_probability) >= 0.7
    )
    assert predictions.purchase_probability.mean() == pytest.approx(
        predictions.purchased.mean(), abs=0.05
    )


def test_purchase_intent_falls_back_to_base_rate_with_insufficient_history(
    spark, tidy_shop
):
    assert run_query_and_check_columns(
        queries.predict_session_purchase, spark, tidy_shop
    ).collect() == [("a", True, 0.5)]


def test_rfm_clusters_are_compact_and_non_empty(spark, sample_shop):
    buyers = run_query_and_check_columns(
        queries.cluster_customers_rfm, spark, sample_shop
    ).toPandas()
    spend = buyers.monetary.astype(float).clip(lower=0)
    features = np.column_stack(
        [buyers.recency_days.clip(lower=0), np.log(buyers.frequency), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers.cluster_id) == set(range(7))
    centroids = np.array(
        [features[buyers.cluster_id == cluster].mean(axis=0) for cluster in range(7)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == buyers.cluster_id).mean() >= 0.95
    assert ((features - centroids[buyers.cluster_id]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()
