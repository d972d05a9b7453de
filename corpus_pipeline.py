"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination and tokenisation.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the ``labels``
and ``benchmark`` tables. The first three stages preserve their input columns, regardless of column names.
All stages process the full text, treat null text as empty, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, near_duplicates, quality, queries
from tallyhouse.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Identical texts get the same result; with no labels, all rows are kept."""
    return quality.drop_low_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir), queries.MIN_QUALITY
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with no words or a null id are retained."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows whose text contains a copy of a benchmark item, regardless of id."""
    return decontamination.drop_leaks(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with checksums of the ids and of the decoded bytes."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
