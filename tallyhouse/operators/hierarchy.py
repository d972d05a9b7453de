"""Rollups over parent-child hierarchies of any depth, including those with cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import IterationCheckpoint


def roll_up(
    nodes: DataFrame, key: str, parent_key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each node's ``root_id`` and ``depth``, with ``value_cols`` summed over the node and its descendants.

    A node with a null or unknown parent is a root. A node whose ancestor path enters a cycle has a null root and
    depth. Each cycle member gets the total of the whole cycle and all its descendants.

    Uses pointer jumping: at span s, each node holds its ancestor s levels up and the sum over its descendants
    fewer than s levels down. This takes log(depth) iterations with one row per node, whereas a transitive closure
    would need depth rows per node.
    """
    paths, has_cycles = _traverse_ancestors(nodes, key, parent_key, value_cols)
    reaches_root = F.isnull("ahead")
    return (_with_cycle_totals(paths, value_cols) if has_cycles else paths).select(
        F.col("node").alias(key),
        F.when(reaches_root, F.col("last")).alias("root_id"),
        F.when(reaches_root, F.col("steps")).alias("depth"),
        *value_cols,
    )


def trace_roots(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return each node's ``root_id``, as in ``roll_up``, and an ``in_loop`` flag for cycle members."""
    paths, _ = _traverse_ancestors(
        nodes.select(key, parent_key, F.lit(0).alias("nothing")),
        key,
        parent_key,
        ["nothing"],
    )
    cycle_nodes = paths.select(
        F.col("ahead").alias("node"), F.lit(True).alias("in_loop")
    ).distinct()
    return paths.join(cycle_nodes, "node", "left").select(
        F.col("node").alias(key),
        F.when(F.isnull("ahead"), F.col("last")).alias("root_id"),
        F.isnotnull("in_loop").alias("in_loop"),
    )


def _traverse_ancestors(
    nodes: DataFrame, key: str, parent_key: str, value_cols: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Follow each node's ancestors to a root or a cycle. Return the path state and whether any cycles exist."""
    parent_lookup = nodes.select(
        F.col(key).alias(parent_key), F.col(key).alias("ahead")
    )
    checkpoint = IterationCheckpoint()
    paths = checkpoint.store(
        lookup(nodes, parent_lookup, [parent_key], "left", spread_by=[key]).select(
            F.col(key).alias("node"),
            "ahead",
            F.col(key).alias("last"),
            F.col(key).alias("lowest"),
            F.lit(0).alias("steps"),
            F.struct(*value_cols).alias("own"),
            *value_cols,
        )
    )
    span, prev_target_count = 1, None
    while target_count := paths.agg(F.count_distinct("ahead")).first()[0]:
        # Once the set of pointer targets stops shrinking, only cycles remain, and its size bounds their length.
        if target_count == prev_target_count and span >= target_count:
            break
        paths = checkpoint.store(_pointer_jump(paths, span, value_cols))
        span, prev_target_count = 2 * span, target_count
    return paths, target_count > 0


def _pointer_jump(paths: DataFrame, span: int, value_cols: Sequence[str]) -> DataFrame:
    """Extend each path of ``span`` nodes with the path of the ancestor it points to, and propagate sums upward."""
    ancestor_paths = paths.select(
        F.col("node").alias("ahead"),
        F.struct("ahead", "last", "lowest", "steps").alias("onward"),
    )
    descendant_sums = paths.groupBy(F.col("ahead").alias("node")).agg(
        _sum_struct(value_cols).alias("below")
    )
    return (
        lookup(paths, ancestor_paths, ["ahead"], "left", spread_by=["node"])
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            "onward.ahead",
            F.coalesce("onward.last", "last").alias("last"),
            F.least("onward.lowest", "lowest").alias("lowest"),
            F.coalesce(F.col("onward.steps") + span, "steps").alias("steps"),
            "own",
            *(
                (F.col(column) + F.zeroifnull(f"below.{column}")).alias(column)
                for column in value_cols
            ),
        )
    )


def _with_cycle_totals(paths: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Replace the double-counted sums of cycle members with the total of the cycle and its descendants."""
    cycle_ids = paths.select(
        F.col("node").alias("ahead"), F.col("lowest").alias("loop")
    )
    member_sums = (
        paths.select("ahead", "own.*")
        .groupBy("ahead")
        .agg(_sum_struct(value_cols).alias("own"))
        .join(cycle_ids, "ahead")
    )
    cycle_totals = (
        member_sums.select("loop", "own.*")
        .groupBy("loop")
        .agg(_sum_struct(value_cols).alias("looped"))
    )
    cycle_nodes = lookup(
        member_sums.select(F.col("ahead").alias("node"), "loop"),
        cycle_totals,
        ["loop"],
        spread_by=["node"],
    )
    return paths.join(cycle_nodes, "node", "left").withColumns(
        {column: F.coalesce(f"looped.{column}", column) for column in value_cols}
    )


def _sum_struct(value_cols: Sequence[str]) -> Column:
    return F.struct(*(F.sum(column).alias(column) for column in value_cols))
