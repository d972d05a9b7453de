"""Synthetic text for the corpus operator tests, and helpers for reading the sample corpus."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import create_small_dataframe


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random synthetic words. In practice, different seeds produce no phrases in common."""
    return [
        f"w{word_id}" for word_id in random.Random(seed).choices(range(5_000), k=length)
    ]


def replace_words(
    words: list[str], positions: Iterable[int], marker: object = ""
) -> list[str]:
    """Return a copy of ``words`` with placeholder tokens at ``positions``."""
    positions = set(positions)
    return [
        f"x{marker}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_cols: str
) -> DataFrame:
    """Build a DataFrame from (ID, text or word list) pairs, adding a dummy column for each of ``conflicting_cols``."""
    records = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return add_conflicting_columns(
        create_small_dataframe(spark, records, "doc_id long, text string"),
        *conflicting_cols,
    )


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add a dummy column for each of ``column_names`` to test for name collisions."""
    return df.withColumns({name: F.lit("clash") for name in column_names})


def read_sample_table(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_sample_table(sql: str, data_dir: str, table_name: str) -> list[dict]:
    """Run ``sql`` in DuckDB against one sample table and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.sql(
            f"create view {table_name} as select * from '{data_dir}/{table_name}.parquet'"
        )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
