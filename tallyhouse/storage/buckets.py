"""Read and write folders as Spark bucketed tables, so joins and aggregations on the bucket key avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so the folder is registered as an external table for the
duration of each call. Other readers see a folder of ordinary files.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.optimizer import is_broadcastable
from tallyhouse.session import run_concurrently
from tallyhouse.storage.views import sql_literal

# Target row count per join task, summed across all tables that share the join key.
ROWS_PER_BUCKET = 4_000_000

# Skew limit: the maximum ratio of a table's largest bucket to its mean bucket size.
MAX_SHARES = 2

# Up to this many buckets, each write task keeps one file open per bucket, with a small dictionary per column.
MAX_OPEN_FILES = 64
DICTIONARY_BYTES = 128 * 1024


class BucketSpec(NamedTuple):
    """A table layout that hash-partitions rows into ``count`` buckets by the column ``key``."""

    key: str
    count: int


def choose_join_buckets(
    tables: Sequence[DataFrame], key: str
) -> list[BucketSpec | None]:
    """Return a bucket spec for joining each of ``tables`` on ``key``, or None where bucketing would not help.

    Bucketing is skipped if all tables can be broadcast. Skewed tables are also left unbucketed: a single task
    reads an entire bucket, whereas a shuffle allows a hot key to be pre-aggregated or salted.
    """
    if all(map(is_broadcastable, tables)):
        return [None] * len(tables)
    spark = tables[0].sparkSession
    min_buckets = math.ceil(
        sum(run_concurrently(spark, lambda df: df.count(), tables)) / ROWS_PER_BUCKET
    )
    num_buckets = max(
        min_buckets, min(spark.sparkContext.defaultParallelism, MAX_OPEN_FILES)
    )

    def get_spec_unless_skewed(df: DataFrame) -> BucketSpec | None:
        sizes = [
            size
            for _, size in df.groupBy(F.pmod(F.hash(key), F.lit(num_buckets)))
            .count()
            .collect()
        ]
        return (
            BucketSpec(key, num_buckets)
            if sizes and max(sizes) * num_buckets <= MAX_SHARES * sum(sizes)
            else None
        )

    return run_concurrently(spark, get_spec_unless_skewed, tables)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks write all buckets without sorting or spilling."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(config_key, MAX_OPEN_FILES + 1)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def write_bucketed_table(
    df: DataFrame,
    path: str,
    file_format: str,
    buckets: BucketSpec,
    options: Mapping[str, str],
) -> None:
    """Append ``df`` to ``path``. Above ``MAX_OPEN_FILES`` buckets, repartition first to write one file per bucket."""
    if buckets.count > MAX_OPEN_FILES:
        df = df.repartition(buckets.count, buckets.key)
    options = {
        **options,
        "parquet.dictionary.page.size": str(DICTIONARY_BYTES),
        "path": path,
    }
    with _temporary_external_table(
        df.sparkSession, df.schema, file_format, buckets, options
    ) as table_name:
        df.write.insertInto(table_name)


def read_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str,
    buckets: BucketSpec,
) -> DataFrame:
    """Read the data that ``write_bucketed_table`` wrote to ``path``."""
    with _temporary_external_table(
        spark, schema, file_format, buckets, {"path": path}
    ) as table_name:
        return spark.table(table_name).to(schema)


@contextmanager
def _temporary_external_table(
    spark: SparkSession,
    schema: StructType,
    file_format: str,
    buckets: BucketSpec,
    options: Mapping[str, str],
) -> Iterator[str]:
    table_name = f"buckets_{uuid4().hex}"
    options_sql = ", ".join(
        f"{sql_literal(option)} = {sql_literal(value)}"
        for option, value in options.items()
    )
    spark.sql(
        f"create table {table_name} ({schema.toNullable().toDDL()}) using {file_format} options ({options_sql}) "
        f"clustered by (`{buckets.key}`) into {buckets.count} buckets"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"drop table {table_name}")
