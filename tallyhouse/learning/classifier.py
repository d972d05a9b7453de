"""Logistic regression classifier shared by the prediction models."""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.storage.scratch import create_scratch_folder

MIN_EXAMPLES_PER_CLASS = 10

# L2 regularisation strength as an equivalent number of examples, so its effect shrinks as the training set grows.
PRIOR_EXAMPLES = 10.0


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, encoder: Transformer, output_col: str
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the positive-class probability to ``df`` as ``output_col``.

    ``train_df`` has a boolean ``label`` and a ``weight``, the number of examples each row represents; it is read
    more than once. ``encoder`` produces ``features``. If either class has too few examples, all rows get the
    smoothed base rate.
    """
    num_examples, num_positives = train_df.agg(
        F.zeroifnull(F.sum("weight")),
        F.zeroifnull(F.sum(F.when(F.col("label"), F.col("weight")))),
    ).first()
    if min(num_positives, num_examples - num_positives) < MIN_EXAMPLES_PER_CLASS:
        return df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_examples + 2))
        )
    regression = LogisticRegression(
        weightCol="weight", regParam=PRIOR_EXAMPLES / num_examples, maxIter=50, tol=1e-5
    )
    model = regression.fit(
        encoder.transform(train_df).withColumn("label", F.col("label").cast("double"))
    )

    # A newly fitted model is serialised to every task with its training summary, which references the session. That
    # fails once the session has observed any metric. Saving and reloading the model drops the summary.
    path = f"{create_scratch_folder(df.sparkSession, 'model').path}/{output_col}"
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(encoder.transform(df))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
