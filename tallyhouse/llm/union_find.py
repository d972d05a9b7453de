"""Connected components using union-find, with a bounded number of edges per task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.components import connected_components
from tallyhouse.storage.scratch import materialize

LINKS_PER_TASK = 1_000_000
FOREST_SCHEMA = "node long, component long"


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest id in its connected component, omitting the root nodes themselves.

    ``edges`` is a materialized table of ``node`` and ``component`` pairs. Each task reduces its partition of the
    edges to star graphs. If there is more than one partition, overlapping stars are then merged using joins.
    """
    num_partitions = math.ceil(edges.count() / LINKS_PER_TASK)
    if num_partitions <= 1:
        return materialize(
            edges.coalesce(1).mapInArrow(_union_partition_edges, FOREST_SCHEMA)
        )
    return connected_components(
        edges.repartitionByRange(num_partitions, "component", "node").mapInArrow(
            _union_partition_edges, FOREST_SCHEMA
        )
    )


def union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left`` and ``right`` pair.

    Both the input ``parent`` and the returned array map each element to the lowest member of its set.
    """
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def build_forest_table(ids: np.ndarray, parent: np.ndarray) -> pa.Table:
    """Build a ``FOREST_SCHEMA`` table of the non-root nodes from ascending ``ids`` and their ``parent`` array."""
    is_child = ids != ids[parent]
    return pa.table({"node": ids[is_child], "component": ids[parent][is_child]})


def _union_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        yield from build_forest_table(
            ids, union_sets(np.arange(len(ids)), *endpoints.reshape(2, -1))
        ).to_batches()
