"""Tests for detecting verbatim, edited and heavily duplicated leaks of synthetic benchmark items."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    LeakConfig,
    align,
    drop_leaks,
    find_leaks,
)
from tests.comparing import values
from tests.llm.corpora import (
    documents,
    replace_words,
    get_physical_plan,
    generate_words,
    read_sample_table,
)

ITEM = generate_words(1, 40)
LONG_ITEM = generate_words(2, 400)


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, first, last = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[first : last + 1])
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2, st.sampled_from([3, 100]))
def test_alignment_score_is_bounded_by_lcs(item, passage, strip_words):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "_STRIP_WORDS", strip_words)
        assert reference_alignment_score(
            item, passage
        ) <= MATCH * decontamination.lcs_length(item, passage)


def test_lcs_length_respects_word_order():
    assert decontamination.lcs_length([1, 2, 3, 4, 5], [5, 4, 1, 9, 3, 3, 2, 5]) == 3


def test_sample_corpus_leaks_match_substring_search(spark, corpus):
    def read_normalised_texts(table_name: str, id_column: str) -> dict[int, str]:
        return {
            row[id_column]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in read_sample_table(corpus, table_name)
        }

    texts = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = sorted(
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    )
    assert (
        expected
        and values(queries.benchmark_leaks(spark, corpus), "doc_id", "item_id")
        == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_detects_edited_copies_and_ignores_short_quotations(spark, block_bytes):
    rows = [
        (1, generate_words(10, 100) + ITEM + generate_words(11, 100)),
        (2, "“" + "”, — ".join(ITEM).upper()),
        (3, replace_words(ITEM, range(3, 39, 4))),
        (4, ITEM[:10] + ["as", "it", "were"] + ITEM[10:25] + ITEM[27:]),
        (5, generate_words(12, 200_000) + LONG_ITEM[200:220]),
        (6, generate_words(13, 50) + ITEM[:7] + generate_words(14, 50)),
        (7, ITEM[::-1]),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        benchmark(spark, [(1, ITEM), (2, LONG_ITEM)]),
        LeakConfig(block_bytes=block_bytes),
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert values(leaks_df) == [
        (1, 1, 80, 1.0, 100, 139),
        (2, 1, 80, 1.0, 0, 39),
        (3, 1, 53, 53 / 80, 0, 39),
        (4, 1, 71, 71 / 80, 0, 40),
        (5, 2, 40, 40 / 800, 200_000, 200_019),
    ]


def test_detects_heavily_duplicated_leaks(spark):
    rows = [
        (
            seed,
            generate_words(seed, 9)
            + replace_words(ITEM, range(4, 40, 5))
            + generate_words(seed + 500, 9),
        )
        for seed in range(100, 400)
    ]
    assert (
        find_leaks(documents(spark, rows), benchmark(spark, [(1, ITEM)])).count() == 300
    )


def test_detects_copies_without_shared_trigrams(spark):
    with_substitutions = replace_words(ITEM, range(2, 40, 3))
    with_insertions = [
        word
        for position in range(0, 40, 2)
        for word in (*ITEM[position : position + 2], "um")
    ]
    with_deletions = [word for position, word in enumerate(ITEM) if position % 3 != 2]
    leaks_df = find_leaks(
        documents(
            spark, enumerate([with_substitutions, with_insertions, with_deletions])
        ),
        benchmark(spark, [(1, ITEM)]),
    )
    assert values(leaks_df, "doc_id", "score") == [
        (0, 2 * 27 - 13),
        (1, 2 * 40 - 19),
        (2, 2 * 27 - 13),
    ]


def test_detects_leak_composed_of_frequent_ngrams(spark):
    excerpt = LONG_ITEM[100:113]
    ngrams = [excerpt[start : start + 4] for start in range(10)] * 30
    rows = [
        (seed, generate_words(seed, 3) + ngram + generate_words(seed + 500, 3))
        for seed, ngram in enumerate(ngrams, 100)
    ]
    leaks_df = find_leaks(
        documents(spark, [*rows, (1, excerpt)]), benchmark(spark, [(2, LONG_ITEM)])
    )
    assert values(leaks_df, "doc_id", "item_id", "score") == [(1, 2, 26)]


def test_repeated_word_does_not_cause_quadratic_matching(spark):
    leaks_df = find_leaks(
        documents(spark, [(1, ["0"] * 100_000)]), benchmark(spark, [(1, ["0"] * 1_000)])
    )
    assert values(leaks_df) == [(1, 1, 2_000, 1.0, 0, 999)]


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, ITEM),
        (3, ITEM),
        (None, ITEM + ITEM),
        (None, "clean"),
        (4, "Yes!"),
        (5, "yes it is"),
    ]
    items_df = benchmark(
        spark, [(None, ITEM), (None, ITEM), (2, None), (3, " ?"), (4, "yes")]
    )
    docs_df = documents(spark, rows, "item_id", "score")
    assert values(find_leaks(docs_df, items_df), "doc_id", "item_id", "first_word") == [
        *[(3, None, 0), (3, None, 0), (4, 4, 0), (None, None, 0)]
    ]
    clean_df = drop_leaks(docs_df, items_df, LeakConfig(block_bytes=150))
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (5, "yes it is"),
        (None, "clean"),
    ]


def test_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, ITEM)])).isEmpty()
    assert drop_leaks(documents(spark, [(1, ITEM)]), benchmark(spark, [])).count() == 1
