"""Tests for vector index search against a brute-force baseline."""

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.search import ShardIndex, block_count, build_index, search
from tallyhouse.session import create_small_dataframe
from tallyhouse.statements import statement
from tests.comparing import assert_rows_equal, values
from tests.llm.corpora import query_sample_table, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"
RNG = np.random.default_rng(0)
VECTOR_DATASETS = {
    "dense": RNG.normal(0, 40, (900, 24)).astype(int),
    "ties": RNG.integers(-1, 2, (900, 4)),
    "sparse": RNG.integers(0, 5_000, (900, 60)) * (RNG.random((900, 60)) < 0.1),
    "outliers": RNG.standard_cauchy((900, 8)).clip(-1e4, 1e4).astype(int) * 999,
}


def test_sample_embeddings_match_reference_sql(spark, corpus):
    result_df = queries.nearest_embeddings(spark, corpus)
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert_rows_equal(
        result_df,
        query_sample_table(statement("best_inner_products"), corpus, "embeddings"),
    )


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_many_shards_and_blocks_match_brute_force(spark, shape):
    matrix, expected = VECTOR_DATASETS[shape], []
    for query_id in range(0, len(matrix), 10):
        scores = matrix @ matrix[query_id]
        top_ids = sorted(
            set(range(len(matrix))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = create_small_dataframe(
        spark, enumerate(matrix.tolist()), VECTOR_SCHEMA
    )
    assert (
        values(
            search(
                build_index(vectors_df, 300),
                vectors_df.filter("vec_id % 10 = 0"),
                5,
                block_rows=40,
            )
        )
        == expected
    )


def test_index_is_replicated_only_for_full_blocks_or_idle_cores():
    assert (
        block_count(queries=1_000_000, block_rows=10_000, shards=5_000, cores=4_000)
        == 100
    )
    assert block_count(queries=5_000, block_rows=10_000, shards=2, cores=8) == 4
    assert block_count(queries=100, block_rows=10_000, shards=1, cores=4_000) == 1


def test_score_bounds_prune_most_candidates(spark):
    matrix = VECTOR_DATASETS["dense"]
    index = ShardIndex(
        build_index(
            create_small_dataframe(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
        ).toArrow()
    )
    assert (
        np.mean(
            [
                len(index.possible_members(query_id, matrix[query_id], 5))
                for query_id in range(50)
            ]
        )
        < len(matrix) / 5
    )


def test_edge_case_rows(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [-1, 0, 7]),
    ]
    vectors_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA), "shard", "block", "score"
    )
    index_df = build_index(vectors_df, 2)
    empty_df = create_small_dataframe(spark, [], VECTOR_SCHEMA)
    assert values(search(index_df, vectors_df.filter("vec_id in (1, 3, 4, 5)"), 5)) == [
        *[
            (1, 1, 2, 6),
            (1, 2, 3, 0),
            (1, 3, 6, -2),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
            (3, 3, 6, 0),
        ]
    ]
    assert (
        search(index_df, empty_df, 5).isEmpty()
        and search(build_index(empty_df), vectors_df, 5).isEmpty()
    )


def test_embeddings_are_floored_and_must_be_finite(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (2, [float("nan"), 1.0]),
        (3, [float("inf"), 1.0]),
        (50, [None, 1.0]),
    ]
    create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert values(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 256 * 128 - 256)
    ]
