"""Co-locate linked documents in equal-sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start with a round-robin assignment. In each pass a join finds the shards of every document's
neighbours, and the shard holding most of them becomes its target. Move requests are counted per pair of shards and
converted to quotas that respect shard capacity, and the documents with the highest gain are moved. Unlinked
documents do not affect the edge cut, so they are assigned last and fill every shard exactly to capacity.

Only tables with at most one row per pair of shards are collected to the driver or broadcast.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import lengths_to_offsets
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_row_index
from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.scratch import materialize, materialized

MAX_SHARDS = 2_048


def assign_shards(
    documents: DataFrame, links: DataFrame, num_shards: int, max_passes: int = 12
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based index within each shard.

    Shard row counts differ by at most one, so a connected component larger than a shard is split. ``links`` has two
    columns of ``doc_id`` values and is treated as undirected and deduplicated; links to null or unknown ids are
    ignored. Rows with a null or duplicate id are treated as unlinked. Ties are broken by id, so the result does not
    depend on partitioning. ``documents`` is scanned several times and sorted once: pass a narrow, materialized table.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"There must be between 1 and {MAX_SHARDS} shards.")
    rows_df = documents.select(
        F.col("doc_id").alias("node"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    base_size, remainder = divmod(rows_df.count(), num_shards)
    capacity = base_size + (np.arange(num_shards) < remainder)

    bidirectional_df = (
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
    )
    with materialized(bidirectional_df.distinct()) as edges_df:
        unique_ids_df = rows_df.groupBy("node").count().filter("count = 1")
        # Spark would push a semi-join below the aggregation, shuffling all edges of a high-degree node to one task.
        linked_df = (
            edges_df.groupBy("node")
            .agg(F.count("*").alias("degree"))
            .join(unique_ids_df.select("node"), "node")
        )
        initial_df = with_row_index(linked_df, [F.xxhash64("node"), "node"])
        initial_df = initial_df.select(
            "node",
            "degree",
            (F.col("position") % num_shards).cast("int").alias("shard"),
        )
        assigned_df, loads = _propagate_labels(
            initial_df, edges_df, capacity, max_passes
        )
    return _assign_slots(
        lookup(
            rows_df,
            assigned_df.select("node", "shard"),
            ["node"],
            "left",
            spread_by=["row"],
        ),
        loads,
        capacity,
    )


def link_duplicates(documents: DataFrame, key: str) -> DataFrame:
    """Link each duplicate's ``doc_id`` to the lowest with the same ``key``: one link per row, for any group size."""
    groups_df = documents.groupBy(key).agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    originals_df = groups_df.filter("copies > 1").select(key, "original")
    return lookup(
        documents.select("doc_id", key), originals_df, [key], spread_by=["doc_id"]
    ).select("doc_id", "original")


def compute_move_quotas(requests: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Return how many moves in ``requests[source, target]`` are allowed within each shard's ``free_capacity``.

    Swaps between two shards are always allowed. The remaining moves into any shard that would overflow are scaled
    down proportionally until none overflows, which leaves longer cycles and moves into free capacity.
    """
    swaps = np.minimum(requests, requests.T)
    remaining = requests - swaps
    while (
        excess := remaining.sum(axis=0) - remaining.sum(axis=1) - free_capacity
    ).max() > 0:
        for shard in np.flatnonzero(excess > 0):
            cum_inflow = np.cumsum(remaining[:, shard]).astype(object)
            remaining[:, shard] = np.diff(
                cum_inflow * (cum_inflow[-1] - int(excess[shard])) // cum_inflow[-1],
                prepend=0,
            )
    return swaps + remaining


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacity: np.ndarray, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the assignment with the smallest edge cut across all passes, and its node count per shard."""
    best, best_cut, stalled_passes = None, None, 0
    for iteration in range(max_passes + 1):
        nodes = materialize(
            _with_target_shards(nodes, edges, downhill=iteration % 2 == 0)
        )
        pair_stats = (
            nodes.groupBy("shard", "target").agg(F.count("*"), F.sum("cut")).toArrow()
        )
        source, target, counts, cuts = (
            column.to_numpy() for column in pair_stats.columns
        )
        requests = np.zeros((len(capacity), len(capacity)), np.int64)
        requests[source, target] = counts
        loads = requests.sum(axis=1)
        np.fill_diagonal(requests, 0)

        stalled_passes += 1
        if best_cut is None or cuts.sum() < best_cut:
            best = (nodes, loads)
            best_cut = cuts.sum()
            stalled_passes = 0
        quotas = compute_move_quotas(requests, capacity - loads)
        if (
            best_cut == 0
            or iteration == max_passes
            or stalled_passes + (not quotas.any()) >= 2
        ):
            break
        nodes = _apply_moves(nodes, requests, quotas).select("node", "degree", "shard")
    return best


def _with_target_shards(
    nodes: DataFrame, edges: DataFrame, downhill: bool
) -> DataFrame:
    """Add each node's ``cut`` edge count, ``target`` shard (its own if no move helps), ``gain`` and ``crowd``.

    Two neighbours moving at once would only swap shards, so passes alternate: a node moves towards neighbours with
    lower ids when ``downhill`` is true, and higher ids otherwise. ``crowd`` is the minimum degree of its neighbours
    in the best candidate shard.
    """
    neighbours_df = nodes.selectExpr(
        "node as neighbour", "shard as target", "degree as crowd"
    )
    is_eligible = (F.col("neighbour") < F.col("node")) == F.lit(downhill)
    candidates_df = lookup(
        edges, neighbours_df, ["neighbour"], spread_by=["node"]
    ).groupBy("node", "target")
    candidates_df = candidates_df.agg(
        F.count("*").alias("links"),
        F.min("crowd").alias("crowd"),
        F.bool_or(is_eligible).alias("leads"),
    )
    scored_df = nodes.join(candidates_df, "node", "left").groupBy(
        "node", "degree", "shard"
    )
    scored_df = scored_df.agg(
        F.expr("sum(if(target = shard, links, 0)) as at_home"),
        F.expr("sum(if(target != shard, links, 0)) as cut"),
        F.expr(
            "max(struct(links, -crowd as ease, target)) filter (where leads and target != shard) as best"
        ),
    )
    move_exprs = (
        "if(best.links > at_home, best.target, shard) as target",
        "best.links - at_home as gain",
    )
    return scored_df.selectExpr(
        "node", "degree", "shard", "cut", *move_exprs, "-best.ease as crowd"
    )


def _apply_moves(
    nodes: DataFrame, requests: np.ndarray, quotas: np.ndarray
) -> DataFrame:
    """Move the highest-gain nodes per pair of shards. Ties favour small groups, which can be fully co-located."""
    if not quotas.any():
        return nodes
    if np.array_equal(quotas, requests):
        return nodes.withColumn("shard", F.col("target"))
    ranked_df = with_row_index(
        nodes.filter("target != shard"),
        ["shard", "target", F.desc("gain"), "crowd", "node"],
    )
    quota_ends = (
        lengths_to_offsets(requests.ravel())[:-1].reshape(requests.shape) + quotas
    )
    quota_rows = [
        (*pair, int(quota_ends[*pair])) for pair in np.argwhere(requests).tolist()
    ]
    quotas_df = F.broadcast(
        create_small_dataframe(
            nodes.sparkSession, quota_rows, "shard int, target int, quota_end long"
        )
    )
    new_shard = F.expr("if(position < quota_end, target, shard)")
    updated_df = ranked_df.join(quotas_df, ["shard", "target"]).withColumn(
        "shard", new_shard
    )
    return nodes.filter("target = shard").unionByName(updated_df.select(*nodes.columns))


def _assign_slots(df: DataFrame, loads: np.ndarray, capacity: np.ndarray) -> DataFrame:
    """Index the rows by shard, with unassigned rows last, and map each index range to a shard and its slots."""
    sort_keys = [
        F.asc_nulls_last("shard"),
        F.xxhash64("node"),
        "node",
        F.xxhash64("row"),
    ]
    run_starts = lengths_to_offsets(np.concatenate([loads, capacity - loads]))[:-1]
    slot_offsets = run_starts - np.concatenate([np.zeros_like(loads), loads])
    run_index = (
        F.size(F.filter(F.lit(run_starts), lambda start: start <= F.col("position")))
        - 1
    )
    indexed_df = with_row_index(df, sort_keys).withColumn("run", run_index)
    slot = F.col("position") - F.lit(slot_offsets)[F.col("run")]
    return indexed_df.select(
        "row.*", (F.col("run") % len(capacity)).alias("shard"), slot.alias("slot")
    )
