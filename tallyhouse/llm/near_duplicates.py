"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH bucket are candidates, but
candidate pairs are never materialized, because one bucket may hold a third of the corpus. Instead:

* A bucket is *open* while it contains more than one connected component. Its *anchor* is the largest of them. Open
  buckets with the same anchor form a *neighbourhood*, in which nodes are deduplicated across bands.
* A neighbourhood is hash-partitioned into blocks of bounded size, with separate blocks for nodes *inside* and
  *outside* the anchor. Each task takes a *tile* (a pair of blocks), compares full shingle sets, and returns only a
  spanning forest of the links.
* A *sampling* pass assigns each outside node to one tile. This takes linear work and merges most of any large
  cluster into its anchor. The final pass assigns the remaining outside nodes to all their tiles, so every candidate
  pair is resolved. Nodes inside the anchor are never compared with each other.
* Pages with common boilerplate share buckets without being linked, so sampling cannot merge them. If the final pass
  would be expensive, the shingles that each node shares with other components are counted first. Nodes with too few
  provably have no links to each other, and they replace the anchor's nodes as the inside set if they outnumber them.
"""

import math
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.hashing import (
    NOT_SPACE,
    RaggedArray,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    word_hashes,
)
from tallyhouse.llm.superminhash import band_keys, compute_signatures
from tallyhouse.llm.union_find import (
    FOREST_SCHEMA,
    build_forest_table,
    find_components,
    union_sets,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.scratch import materialize, materialized


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking documents, and the LSH parameters for finding candidates.

    With the defaults, a pair at exactly the threshold shares no band with a probability of 2 in a million, and a
    pair at 85 percent with less than 1 in 10^12. ``block_shingles`` sets the tile size and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_slots: int = 5
    block_shingles: int = 1 << 17


def find_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    Text is split on ASCII whitespace, with A-Z lowercased, and represented as a set of 64-bit shingle hashes. A text
    shorter than a shingle counts as one shingle. Documents are linked when their Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the lowest id in the connected component, and that document is ``kept``.

    Null texts and texts without words are never linked. Neither are rows with a null id, which are kept with a null
    component. Duplicate rows get the same result. Different texts with the same id each get a row, but a link to one
    may pull the other into its component. Texts are never truncated, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    with materialized(
        map_texts(texts, partial(_compute_sketches, likeness), schema)
    ) as sketches:
        nodes = materialize(_with_node_ids(sketches.drop("buckets")))
        buckets = materialize(_find_candidate_buckets(sketches, nodes))
    candidates = texts.withColumnRenamed("doc_id", "node").join(
        buckets.select("node").distinct(), "node", "left_semi"
    )
    with materialized(candidates) as candidate_texts:
        components = _find_components(buckets, candidate_texts, likeness)
    component = F.coalesce("component", "node", "doc_id")
    return lookup(nodes, components, ["node"], "left", spread_by=["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by non-null ``doc_id``."""
    doc_status = (
        find_near_duplicates(documents, likeness)
        .filter("doc_id is not null")
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected = materialize(doc_status.filter("not kept or copies > 1"))
    unaffected = documents.join(affected.select("doc_id"), "doc_id", "left_anti").to(
        documents.schema
    )
    duplicate_ids = affected.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected
    duplicate_rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    first_row = F.min_by("row", F.struct("row.text")).alias("row")
    return unaffected.unionByName(
        duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = ngram_hashes(
        word_hashes(pc.ascii_lower(texts), NOT_SPACE), shingle_words
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return RaggedArray(
        shingles.values[first_indices], np.searchsorted(first_indices, shingles.offsets)
    )


def _compute_sketches(likeness: SimilarityConfig, rows: pa.RecordBatch) -> dict:
    sets = shingle_sets(rows["text"], likeness.shingle_words)
    keys = band_keys(
        compute_signatures(sets, likeness.bands * likeness.band_slots), likeness.bands
    )
    is_linkable = (sets.lengths > 0) & rows["doc_id"].is_valid().to_numpy(
        zero_copy_only=False
    )
    return {
        "doc_id": rows["doc_id"],
        "n_shingles": sets.lengths,
        "fingerprint": [
            sha256(sets[row]).digest()[:16] if is_linkable[row] else None
            for row in range(len(sets))
        ],
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * likeness.bands, keys.ravel()
        ),
    }


def _with_node_ids(sketches: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with ``node``, the lowest ``doc_id`` that has the same shingle set."""
    node_ids = sketches.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    return lookup(
        sketches, node_ids, ["fingerprint"], "left", spread_by=["doc_id"]
    ).drop("fingerprint")


def _find_candidate_buckets(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``n_shingles`` for the members of buckets with more than one node."""
    bucket = F.explode("buckets").alias("bucket")
    representatives = sketches.join(
        nodes.filter("doc_id = node").select("doc_id"), "doc_id", "left_semi"
    )
    banded = representatives.select(bucket, F.col("doc_id").alias("node"), "n_shingles")
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return lookup(
        banded,
        shared_buckets,
        ["bucket"],
        "left_semi",
        spread_by=["node"],
        skew_like=sketches.select(bucket),
    )


def _find_components(
    buckets: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Run sampling passes while they substantially reduce the work, then resolve all remaining open buckets."""
    components = create_small_dataframe(buckets.sparkSession, [], FOREST_SCHEMA)
    labelled = buckets.withColumns({"component": F.col("node"), "followers": F.lit(0)})
    prev_n_tiles = math.inf
    while True:
        with materialized(_build_neighbourhoods(labelled, buckets)) as members:
            n_blocks, n_tiles = (
                _block_counts(members, likeness)
                .agg(
                    F.expr("sum(outside + inside)"),
                    F.expr("sum(outside * ((outside - 1) / 2 + inside))"),
                )
                .first()
            )
            if not n_tiles:
                return components
            is_cheap = n_tiles <= 4 * n_blocks
            is_final = prev_n_tiles < math.inf and (
                is_cheap or n_tiles > 0.75 * prev_n_tiles
            )
            if is_final and not is_cheap:
                members = _prune_and_reassign_members(
                    members, _count_shared_shingles(members, texts, likeness), likeness
                )
            tiled = _replicate_to_tiles(
                members if is_final else _keep_nearest_neighbourhood(members),
                likeness,
                every_tile=is_final,
            )
            with materialized(_verified_links(tiled, texts, likeness)) as links:
                components = find_components(links.union(components))
        if is_final:
            return components
        labelled = _with_component_labels(buckets, components)
        prev_n_tiles = n_tiles


def _with_component_labels(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``component`` and that component's non-root node count (``followers``) to ``buckets``."""
    sizes = components.groupBy("component").agg(F.count("*").alias("followers"))
    node_labels = lookup(components, sizes, ["component"], spread_by=["node"])
    node_labels = node_labels.unionByName(sizes.withColumn("node", F.col("component")))
    return buckets.join(node_labels, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "followers": F.coalesce("followers", F.lit(0)),
        }
    )


def _build_neighbourhoods(labelled: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per ``anchor`` and node in its open buckets, with a ``bands`` count and an ``is_inside`` flag."""
    largest = F.min(F.struct(-F.col("followers"), "component"))["component"]
    anchors = labelled.groupBy("bucket").agg(
        largest.alias("anchor"), F.expr("min(component) < max(component) as open")
    )
    with_anchor = lookup(
        labelled,
        anchors.filter("open"),
        ["bucket"],
        spread_by=["node"],
        skew_like=buckets,
    )
    members = with_anchor.groupBy("anchor", "node", "component", "n_shingles").agg(
        F.count("*").alias("bands")
    )
    return members.withColumn("is_inside", F.col("component") == F.col("anchor"))


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Count the shingles ``shared`` with another component per ``node``, omitting nodes that have none."""

    def explode_shingles(rows: pa.RecordBatch) -> dict:
        sets = shingle_sets(rows["text"], likeness.shingle_words)
        id_columns = {
            name: rows[name].take(sets.owners) for name in ("node", "component")
        }
        return id_columns | {"shingle": sets.values.view(np.int64)}

    member_texts = texts.join(members.select("node", "component").distinct(), "node")
    shingles = map_texts(
        member_texts, explode_shingles, f"{FOREST_SCHEMA}, shingle long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) as is_shared")
    )
    with materialized(
        shingle_flags.filter("is_shared").select("shingle")
    ) as shared_shingles:
        occurrences = lookup(
            shingles, shared_shingles, ["shingle"], "left_semi", spread_by=["node"]
        )
        return materialize(
            occurrences.groupBy("node").agg(F.count("*").alias("shared"))
        )


def _prune_and_reassign_members(
    members: DataFrame, shared_counts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune nodes that cannot link to another component, and make low-overlap nodes the inside set if they outnumber it.

    A node's ``shared`` count is an upper bound on its intersection with any node of another component. A node is
    low-overlap (``is_aloof``) if that bound is too small to link it to a node of equal or greater size. In any pair
    of such nodes, one is no larger than the other, so the pair cannot be linked.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("shared")
    candidates = members.join(shared_counts, "node").filter(
        100 * max_overlap >= likeness.percent * size
    )
    candidates = candidates.withColumn(
        "is_aloof", 100 * max_overlap < likeness.percent * (2 * size - max_overlap)
    )
    anchor_flags = candidates.groupBy("anchor").agg(
        F.expr("count_if(is_aloof) > count_if(is_inside) as is_crowd")
    )
    flagged = lookup(
        candidates, anchor_flags, ["anchor"], spread_by=["node"], skew_like=members
    )
    reassigned = flagged.withColumn(
        "is_inside", F.expr("if(is_crowd, is_aloof, is_inside)")
    )
    return materialize(reassigned.select(*members.columns))


def _keep_nearest_neighbourhood(members: DataFrame) -> DataFrame:
    """Keep each outside node only in the neighbourhood with which it shares the most bands."""
    nearest = F.min_by(
        F.struct("*"), F.struct(-F.col("bands"), "anchor", "n_shingles")
    ).alias("member")
    outside_members = (
        members.filter("not is_inside").groupBy("node").agg(nearest).select("member.*")
    )
    return members.filter("is_inside").unionByName(outside_members)


def _block_counts(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Count the ``outside`` and ``inside`` blocks, sized for 4 to 1,024 nodes, for each anchor with outside nodes."""
    block_fraction = F.least(
        F.greatest(F.col("n_shingles") / likeness.block_shingles, F.lit(1 / 1024)),
        F.lit(1 / 4),
    )
    load = F.ceil(block_fraction * 1024)
    is_inside = F.col("is_inside")
    counts = members.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(~is_inside, load)) / 1024).alias("outside"),
        F.greatest(F.ceil(F.sum(F.when(is_inside, load)) / 1024), F.lit(1)).alias(
            "inside"
        ),
    )
    return counts.filter("outside > 0")


def _replicate_to_tiles(
    members: DataFrame, likeness: SimilarityConfig, every_tile: bool
) -> DataFrame:
    """Replicate each member to its block's tiles (``anchor``, ``low``, ``high``). Outside blocks are numbered first."""
    outside = F.col("outside")
    inside = F.col("inside")
    block = F.col("block")
    is_inside = F.col("is_inside")
    node_hash = F.xxhash64("node")
    if every_tile:
        partners = F.array_remove(
            F.sequence(F.lit(0), outside - 1 + F.when(is_inside, 0).otherwise(inside)),
            block,
        )
    else:
        probe_blocks = F.when(
            block < 2 * outside, F.sequence(block - outside, outside - 1, inside)
        )
        partners = F.when(is_inside, probe_blocks).otherwise(
            F.array(outside + block % inside)
        )
    return (
        lookup(
            members, _block_counts(members, likeness), ["anchor"], spread_by=["node"]
        )
        .withColumn(
            "block",
            F.when(is_inside, outside + F.pmod(node_hash, inside)).otherwise(
                F.pmod(node_hash, outside)
            ),
        )
        .withColumn("partner", F.explode(partners))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select(
            "anchor",
            "low",
            "high",
            "node",
            "component",
            (block == F.col("low")).alias("probes"),
        )
    )


def _verified_links(
    placed: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    tiles = placed.join(texts, "node").groupBy("anchor", "low", "high")
    return tiles.applyInArrow(lambda tile: _link_tile(tile, likeness), FOREST_SCHEMA)


def _link_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compare each probe row with the whole tile using an inverted index, and union the matching components."""
    sets = shingle_sets(tile["text"].combine_chunks(), likeness.shingle_words)
    sizes = sets.lengths
    order = np.argsort(sets.values)
    shingles, counts = np.unique(sets.values, return_counts=True)
    postings = sets.owners[order]
    starts = lengths_to_offsets(counts)
    ids, component = np.unique(tile["component"].to_numpy(), return_inverse=True)
    parent = np.arange(len(ids))
    for row in np.flatnonzero(tile["probes"].to_numpy() & (sizes > 0)):
        shingle_idx = np.searchsorted(shingles, sets[row])
        overlap = np.bincount(
            postings[concat_ranges(starts[shingle_idx], counts[shingle_idx])],
            minlength=len(sets),
        )
        linked = component[
            100 * overlap >= likeness.percent * (sizes[row] + sizes - overlap)
        ]
        parent = union_sets(parent, linked, np.full_like(linked, component[row]))
        if not parent.any():
            break
    return build_forest_table(ids, parent)
