"""Tests for SuperMinHash signatures against the published algorithm, and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import near_duplicates as grouping
from tallyhouse.llm import queries, union_find
from tallyhouse.llm.hashing import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
)
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    shingle_sets,
)
from tallyhouse.llm.superminhash import EMPTY_SLOT, compute_signatures
from tallyhouse.session import create_small_dataframe
from tallyhouse.statements import statement
from tests.comparing import assert_rows_equal, values
from tests.llm.corpora import (
    documents,
    replace_words,
    generate_words,
    query_sample_table,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(rows: list[tuple[int, list[str]]]) -> list[tuple]:
    shingles = {doc_id: get_shingles(" ".join(words)) for doc_id, words in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def to_ragged_array(sets: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(sets),
        lengths_to_offsets(np.array([len(elements) for elements in sets])),
    )


def reference_minhash_signature(elements: np.ndarray, size: int) -> list[int]:
    signature = [EMPTY_SLOT] * size
    for element in elements:
        slots = list(range(size))
        for rank, hash_value in enumerate(
            mix64(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
        ):
            swap_index = rank + ((hash_value & 0xFFFFFFFF) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | hash_value >> 32
            )
    return signature


def test_early_stopping_matches_full_permutation_signatures():
    sets = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (0, 1, 2, 7, 60, 900)
    ]
    assert compute_signatures(to_ragged_array(sets), 60).tolist() == [
        reference_minhash_signature(elements, 60) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**64, (400, 40), np.uint64)
    left, right = (
        compute_signatures(to_ragged_array(list(side)), 240)
        for side in (unions[:, :35], unions[:, 5:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / 240


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé\0 \t\n\x0b\x1c\xa0", max_size=40),
        min_size=2,
        max_size=4,
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes = shingle_sets(pa.array(["ignored", *texts], pa.string())[1:], 5)
    assert hashes.lengths.tolist() == [len(get_shingles(text)) for text in texts]
    assert len(np.intersect1d(hashes[0], hashes[1])) == len(
        get_shingles(texts[0]) & get_shingles(texts[1])
    )


def test_sample_corpus_matches_reference_sql(spark, corpus):
    groups_df = queries.near_duplicate_groups(spark, corpus)
    assert (
        groups_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows_equal(
        groups_df,
        query_sample_table(statement("shingle_components"), corpus, "documents"),
    )


def test_edited_variants_are_grouped_exactly_across_many_tiles(spark):
    rng = random.Random(1)
    variants = [generate_words(1, 70)]
    for i in range(150):
        variants.append(
            replace_words(
                rng.choice(variants[:25]),
                rng.sample(range(70), rng.choice([1, 1, 2, 3])),
                i,
            )
        )
    rng.shuffle(variants)
    rows = list(
        enumerate(
            variants
            + [
                generate_words(1, 40) + generate_words(seed, 12)
                for seed in range(2, 22)
            ]
        )
    )
    expected = brute_force_near_duplicates(rows)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 120
    assert (
        values(
            find_near_duplicates(
                documents(spark, rows), SimilarityConfig(block_shingles=600)
            )
        )
        == expected
    )


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    boilerplate = generate_words(1, 100)
    original_verified_links = grouping._verified_links
    candidate_counts = []
    pages = [
        boilerplate + generate_words(seed, 22 + seed % 16) for seed in range(2, 402)
    ]
    # The short page matches some pages on boilerplate alone; the edited pages match their originals.
    pages += [
        boilerplate + generate_words(500, 9),
        *(replace_words(page, [110]) for page in pages[10:14]),
    ]
    rows = list(enumerate(pages))

    def spy_verified_links(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified_links(candidates_df, *args)

    monkeypatch.setattr(grouping, "_verified_links", spy_verified_links)
    expected = brute_force_near_duplicates(rows)
    config = SimilarityConfig(block_shingles=600)
    assert 300 < sum(is_kept for *_, is_kept in expected) < 380
    assert values(find_near_duplicates(documents(spark, rows), config)) == expected
    assert max(candidate_counts) < 10 * len(rows)


def test_edge_case_rows_and_similarity_threshold(spark):
    long_text = generate_words(5, 150_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS "),
            (6, "two words more"),
        ],
        *[(None, "two words"), (7, "École"), (7, "École"), (8, "école")],
        *[
            (10, generate_words(3, 8)),
            (11, generate_words(3, 7)),
            (12, generate_words(4, 103)),
            (13, generate_words(4, 78)),
        ],
        *[
            (20, long_text),
            (21, generate_words(6, 9_000) + long_text[9_000:]),
            (22, long_text[:60_000] + generate_words(7, 90_000)),
        ],
    ]
    result_df = find_near_duplicates(
        documents(spark, rows, "node", "component", "kept", "n_shingles", "bucket")
    )
    assert values(result_df) == [
        *[
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            (6, 1, 6, True),
        ],
        *[(7, 1, 7, True), (7, 1, 7, True), (8, 1, 8, True)],
        *[
            (10, 4, 10, True),
            (11, 3, 10, False),
            (12, 99, 12, True),
            (13, 74, 13, True),
        ],
        *[
            (20, 149_996, 20, True),
            (21, 149_996, 20, False),
            (22, 149_996, 22, True),
            (None, 1, None, True),
        ],
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(3, "a b"), (2, "A b"), (2, "A b"), (None, "a b"), (4, None), (5, None)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, "kept", "row").select("kept", "text", "doc_id", "row")
    )
    assert deduplicated_df.columns == ["kept", "text", "doc_id", "row"]
    assert values(deduplicated_df, "doc_id", "kept") == [
        (2, "clash"),
        (4, "clash"),
        (5, "clash"),
        (None, "clash"),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("links_per_task", [1_000, 10])
def test_connected_components_are_independent_of_partitioning(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", links_per_task)
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, 100) for leaf in range(101, 115)),
    ]
    expected = [(node, 0) for node in range(1, 20)] + [
        (leaf, 100) for leaf in range(101, 115)
    ]
    assert (
        values(
            union_find.find_components(
                create_small_dataframe(spark, edges, union_find.FOREST_SCHEMA)
            )
        )
        == expected
    )
