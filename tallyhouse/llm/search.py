"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Vectors are hash-partitioned into shards of bounded size. In a shard's index each dimension is a term, and its
postings are grouped into segments by quantised impact. A query processes the segments of all its terms in
descending order of contribution, updating one accumulator per vector. After each pass, the unread postings and the
quantisation error give an upper bound on every score, and the exact scores of the top candidates give a lower bound
on the k-th score. A vector has at most one posting per term, so its upper bound tightens as more of its postings
are read. Vectors are pruned only when these bounds rule them out; the rest are rescored exactly.

Queries are hash-partitioned into blocks, and a task searches one shard for one block. Nothing is broadcast. The
whole index is replicated for each block, so blocks are large, and are made smaller only to use idle cores.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import lengths_to_offsets
from tallyhouse.storage.scratch import materialize

IMPACT_LEVELS = 64

# Cumulative fractions of a query's postings at which to check for early termination.
PASS_FRACTIONS = (0.5, 0.7, 0.85)

# After each pass, the top TOP_CANDIDATES * k vectors are scored exactly.
TOP_CANDIDATES = 8

# Blocks with fewer queries than this do not justify another copy of the index.
MIN_BLOCK_ROWS = 256

_INDEX_SCHEMA = """shard long, vec_ids array<long>, components array<long>, step long,
    dimensions array<long>, impacts array<long>, sizes array<long>, members array<int>"""
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def build_index(vectors: DataFrame, shard_rows: int = 16_384) -> DataFrame:
    """Build a materialized index with one row per shard of about ``shard_rows`` vectors.

    Reads ``vec_id`` and ``vector``, an array of integers, and ignores other columns. Rows with a null id, vector or
    component are dropped. Shorter vectors are zero-padded, and duplicate rows are removed.
    """
    valid_df = _filter_valid_vectors(vectors)
    sharded_df = _assign_groups(
        valid_df, max(1, math.ceil(valid_df.count() / shard_rows)), "shard"
    )
    return materialize(
        sharded_df.groupBy("shard").applyInArrow(_index_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 8_192
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` follows the same input rules as ``build_index``. A query never matches its own id. Ties go to the
    lower ``vec_id``. Different queries with the same id share one ranking. Scores beyond 64 bits fail the job.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_df = _filter_valid_vectors(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = block_count(
        valid_df.count(),
        block_rows,
        num_shards,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    query_blocks_df = _assign_groups(valid_df, num_blocks, "block")
    index_tiles_df = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))
    )
    query_tiles_df = query_blocks_df.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1).cast("long")))
    )
    tiles = index_tiles_df.groupBy("shard", "block").cogroup(
        query_tiles_df.groupBy("shard", "block")
    )
    hits_df = tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k), _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def block_count(queries: int, block_rows: int, shards: int, cores: int) -> int:
    """Return the number of blocks needed for about ``block_rows`` queries each, or more if cores would be idle."""
    return max(
        1,
        math.ceil(queries / block_rows),
        min(math.ceil(cores / shards), queries // MIN_BLOCK_ROWS),
    )


class ShardIndex:
    """One shard's inverted index. Segments are sorted by dimension, then by descending absolute impact."""

    def __init__(self, row: pa.Table):
        def read_array(name: str) -> np.ndarray:
            return row[name][0].values.to_numpy()

        self.ids = read_array("vec_ids")
        self.step = row["step"][0].as_py()
        self.vectors = read_array("components").reshape(len(self.ids), -1)
        self.largest = np.abs(self.vectors.astype(float)).max(axis=0)
        self.dimensions = read_array("dimensions")
        self.impacts = read_array("impacts")
        self.sizes = read_array("sizes")
        self.members, self.offsets = read_array("members").astype(
            np.intp
        ), lengths_to_offsets(self.sizes)

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors in this shard."""
        candidates = self.possible_members(query_id, query, k)
        scores = self.vectors[candidates] @ query
        top_indices = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Return the row indices left after pruning, stopping once rescoring them is cheaper than the next pass."""
        weights = query.astype(float)
        score_bound = np.abs(weights) @ self.largest
        if score_bound >= 2.0**63:
            raise OverflowError(
                f"The scores of query {query_id} may not fit in 64 bits."
            )
        candidates = np.flatnonzero(self.ids != query_id)
        contributions = weights[self.dimensions] * self.impacts * self.step
        # Each posting adds a constant larger than any score, so one accumulator holds both posting count and score.
        count_unit = 8 * score_bound + 1
        error_bound = (
            np.abs(weights).sum() * (self.step // 2)
            + count_unit * (len(query) + 4) ** 2 * np.finfo(float).eps
        )
        accumulators = np.zeros(len(self.ids))
        for segments in self._waves(contributions):
            if (
                len(candidates) <= k
                or len(candidates) * len(query) <= self.sizes[segments].sum()
            ):
                break
            increments = np.repeat(
                contributions[segments] + count_unit, self.sizes[segments]
            )
            accumulators += np.bincount(
                self._postings(segments), increments, len(accumulators)
            )
            contributions[segments] = 0
            max_unread = np.zeros(len(query))
            np.maximum.at(max_unread, self.dimensions, contributions)
            remaining_bounds = np.append(np.cumsum(np.sort(max_unread)[::-1])[::-1], 0)
            postings_read = np.rint(accumulators[candidates] / count_unit)
            partial_scores = accumulators[candidates] - postings_read * count_unit
            top_rows = candidates[
                np.argpartition(
                    partial_scores, -min(TOP_CANDIDATES * k, len(partial_scores))
                )[-TOP_CANDIDATES * k :]
            ]
            threshold = np.partition(self.vectors[top_rows] @ query, -k)[-k]
            candidates = candidates[
                partial_scores
                + remaining_bounds[postings_read.astype(np.intp)]
                + error_bound
                >= threshold
            ]
        return candidates

    def _waves(self, contributions: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        offsets = lengths_to_offsets(self.sizes[order])
        passes = np.split(
            order, np.searchsorted(offsets, np.multiply(PASS_FRACTIONS, offsets[-1]))
        )
        return [np.sort(segments) for segments in passes if len(segments)]

    def _postings(self, segments: np.ndarray) -> np.ndarray:
        """Return the postings of ``segments`` (sorted ascending), copying adjacent segments as a single slice."""
        run_starts = np.flatnonzero(np.diff(segments, prepend=-2) != 1)
        starts = self.offsets[segments[run_starts]]
        ends = self.offsets[segments[np.append(run_starts[1:], 0) - 1] + 1]
        return np.concatenate(
            [self.members[start:end] for start, end in zip(starts, ends, strict=True)]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _assign_groups(vectors: DataFrame, num_groups: int, group_col: str) -> DataFrame:
    """Deduplicate the rows and add each row's hash bucket as ``group_col``."""
    return vectors.distinct().withColumn(
        group_col, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_groups))
    )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    vectors = _to_matrix(rows["vector"], 1)
    step = max(1, math.ceil(np.abs(vectors.astype(float)).max() / IMPACT_LEVELS))
    quantised = np.rint(vectors / step).astype(np.int64)
    row_indices, dimensions = np.nonzero(quantised)
    impacts = quantised[row_indices, dimensions]
    order = np.lexsort((impacts, -np.abs(impacts), dimensions))
    dimensions = dimensions[order]
    impacts = impacts[order]
    segment_starts = np.flatnonzero(
        np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
    )
    columns = {
        "shard": rows["shard"][0].as_py(),
        "vec_ids": rows["vec_id"].to_numpy(),
        "components": vectors.ravel(),
        "step": step,
        "dimensions": dimensions[segment_starts],
        "impacts": impacts[segment_starts],
        "sizes": np.diff(segment_starts, append=len(order)),
        "members": row_indices[order].astype(np.int32),
    }
    return pa.table({name: [value] for name, value in columns.items()})


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        index = ShardIndex(shard)
        width = index.vectors.shape[1]
        for query_id, query in zip(
            block["vec_id"].to_numpy(), _to_matrix(block["vector"], width), strict=True
        ):
            ids, scores = index.top(query_id, query[:width], k)
            hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])
