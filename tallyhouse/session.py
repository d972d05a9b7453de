"""SparkSession setup and common Spark utilities."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# Both groups of settings are performance tuning only and do not affect results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run generates several times more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
QUERY_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.useIdInClassName": "false",
}


def start_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession, preserving any query settings already configured on the cluster."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=STARTUP_SETTINGS | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in QUERY_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so small Spark jobs can use cores that large ones leave idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)
