"""Compare two builds of a table using row-level diffs and checksums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_builds(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Return the rows added, removed or changed between two builds. ``keys`` must uniquely identify a row.

    ``columns`` maps a label to a compared column; the result has ``old_<label>`` and ``new_<label>`` for each.
    The join on ``keys`` is null-safe.
    """

    def pack_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*columns.values()).alias(alias)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_columns = [
        F.col(build)[column].alias(f"{build}_{label}")
        for label, column in columns.items()
        for build in ("old", "new")
    ]
    return (
        pack_structs(old_df, "old")
        .join(pack_structs(new_df, "new"), "key", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select("key.*", change_type.alias("difference"), *value_columns)
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``checksum``, independent of row order and partitioning."""
    # Cast doubles to float, because the last digits of a floating-point mean depend on summation order.
    columns = [
        F.col(name).cast("float") if dtype == "double" else F.col(name)
        for name, dtype in df.dtypes
    ]
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent null column undetected.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return df.agg(
        F.count("*").alias("row_count"), F.zeroifnull(F.sum(row_hash)).alias("checksum")
    )
