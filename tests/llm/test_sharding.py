"""Tests that shards are balanced and linked documents are co-located."""

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import assign_shards, link_duplicates, compute_move_quotas
from tallyhouse.session import create_small_dataframe
from tests.comparing import values
from tests.llm.corpora import documents, read_sample_table

LINK_SCHEMA = "one long, other long"


def assert_shards_balanced(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@settings(deadline=None, database=None)
@given(
    arrays(np.int64, (4, 4), elements=st.integers(0, 50)),
    arrays(np.int64, 4, elements=st.integers(0, 20)),
)
def test_move_quotas_never_exceed_shard_capacity(requested_moves, free_capacity):
    np.fill_diagonal(requested_moves, 0)
    quotas = compute_move_quotas(requested_moves, free_capacity)
    assert (np.minimum(requested_moves, requested_moves.T) <= quotas).all() and (
        quotas <= requested_moves
    ).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= free_capacity).all()


def test_move_quotas_allow_cyclic_moves_between_full_shards():
    requested_moves = np.array([[0, 5, 0], [0, 0, 3], [9, 0, 0]]) * 10**10
    assert (
        compute_move_quotas(requested_moves, np.zeros(3, np.int64)).tolist()
        == (3 * 10**10 * (requested_moves > 0)).tolist()
    )


def test_sample_corpus_colocates_duplicate_texts(spark, corpus):
    sharded_df = queries.document_shards(spark, corpus)
    columns = "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    assert sharded_df.schema.simpleString() == f"struct<{columns}>"
    rows = sharded_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(corpus, "documents")
    }
    assert_shards_balanced(rows, queries.SHARDS)
    assert {row[:3] for row in rows} == {
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_colocates_communities_when_every_shard_is_full(spark):
    rng = random.Random(0)
    links = [
        (node, node // 30 * 30 + rng.randrange(30))
        for node in range(90)
        for _ in range(6)
    ]
    documents_df = documents(spark, [(node, "") for node in range(90)])
    sharded_rows = assign_shards(
        documents_df, create_small_dataframe(spark, links, LINK_SCHEMA), 3, max_passes=8
    ).collect()
    assert_shards_balanced(sharded_rows, 3)
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded_rows}
    assert (
        np.mean([shard_by_doc_id[src] != shard_by_doc_id[dst] for src, dst in links])
        < 0.2
    )


def test_assigns_all_edge_case_rows_regardless_of_partitioning(spark):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (2, None), (3, ""), (4, "d")]
    documents_df = documents(spark, rows, "shard", "slot", "position", "row", "node")
    links_df = create_small_dataframe(
        spark, [(2, 3), (3, 2), (2, 2), (1, 4), (4, 99), (None, 4)], LINK_SCHEMA
    )
    sharded_df = assign_shards(documents_df, links_df, 3)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "position",
        "row",
        "node",
        "shard",
        "slot",
    ]
    assert_shards_balanced(sharded_df.collect(), 3)
    assert values(sharded_df, "doc_id", "text", "row") == values(
        documents_df, "doc_id", "text", "row"
    )
    assert sharded_df.filter("doc_id in (2, 3)").select("shard").distinct().count() == 1
    assert values(assign_shards(documents_df.repartition(3), links_df, 3)) == values(
        sharded_df
    )


def test_fewer_rows_than_shards(spark):
    empty_links_df = create_small_dataframe(spark, [], LINK_SCHEMA)
    assert assign_shards(documents(spark, []), empty_links_df, 24).isEmpty()
    sharded_df = assign_shards(
        documents(spark, [(1, "a"), (2, "a")]), empty_links_df, 24
    )
    assert values(sharded_df, "shard", "slot") == [(0, 0), (1, 0)]
