"""Inspect a DataFrame's optimized plan and statistics without running a job. PySpark has no public API for this."""

from pyspark.sql import DataFrame


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on its input file sizes."""
    return int(str(_get_optimized_plan(rows).stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total input file size of ``rows`` is within the advisory shuffle partition size."""
    spark = rows.sparkSession
    leaves = _get_optimized_plan(rows).collectLeaves()
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    threshold = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return (
        sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
        <= threshold
    )


def is_same_query(left: DataFrame, right: DataFrame) -> bool:
    """Return whether the optimized plans are equivalent, e.g. the same column selected from a table and its view."""
    return _get_optimized_plan(left).sameResult(_get_optimized_plan(right))


def query_semantic_hash(rows: DataFrame) -> int:
    """Return the optimized plan's semantic hash. Equivalent queries have equal hashes; collisions are rare."""
    return _get_optimized_plan(rows).semanticHash()


def _get_optimized_plan(rows: DataFrame):
    return rows._jdf.queryExecution().optimizedPlan()
