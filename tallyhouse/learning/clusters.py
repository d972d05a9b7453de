"""Customer segmentation using k-means clustering instead of fixed rules."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.marketing import rfm_measures
from tallyhouse.settings import Settings
from tallyhouse.storage.scratch import materialize


def rfm_clusters(
    dim_customers: DataFrame, settings: Settings, clusters: int = 7
) -> DataFrame:
    """Assign each buyer to a k-means cluster by recency, frequency and spend.

    Frequency and spend are log-transformed so that a few very large accounts do not dominate the clusters. All
    three features are standardised so that differences in scale do not bias the distances.
    """
    rfm_cols = ["customer_id", "recency_days", "frequency", "monetary"]
    buyers = materialize(rfm_measures(dim_customers, settings).select(*rfm_cols))
    if buyers.isEmpty():
        return buyers.withColumn("cluster_id", F.lit(0))
    feature_exprs = {
        "idle": F.greatest("recency_days", F.lit(0)),
        "log_frequency": F.log("frequency"),
        "log_spend": F.log1p(F.greatest("monetary", F.lit(0))),
    }
    stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(
            k=clusters,
            seed=0,
            maxIter=60,
            tol=0.01,
            solver="row",
            predictionCol="cluster_id",
        ),
    ]
    features_df = buyers.withColumns(feature_exprs)
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*rfm_cols, "cluster_id")
    )
