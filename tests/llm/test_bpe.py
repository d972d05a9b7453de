"""Tests for chunked BPE encoding: parity with tiktoken and encode/decode round trips."""

import os
import random
import sys
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, merges, queries
from tallyhouse.llm.pretokens import splitter
from tallyhouse.session import create_small_dataframe
from tests.comparing import values
from tests.llm.corpora import documents, read_sample_table

# Synthetic fragments that produce tricky pre-tokenisation boundaries when concatenated.
TEXT_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "\t",
    "word",
    "É",
    "語",
    "🙂",
    "12",
    "!?",
    "\x1c",
    "\x85",
    "\xa0",
    "\0",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def tables(vocabulary) -> dict:
    return merges.build_merge_tables(vocabulary.ranks)


@settings(deadline=None, database=None)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("ab =", max_size=300)
)
def test_batch_and_heap_merges_match_tiktoken(vocabulary, tables, library, text):
    pretokens = splitter(vocabulary.pattern)(text)
    heap_ids = [
        token
        for pretoken in pretokens
        for token in merges.merge_by_heap(pretoken.encode(), vocabulary.ranks)
    ]
    assert (
        merges.encode_pieces(pretokens, tables).values.tolist()
        == heap_ids
        == library.encode_ordinary(text)
    )


def test_pretokenisation_matches_tiktoken_for_every_character(vocabulary):
    # With these ranks, a probe merges with the next character's first byte if and only if they share a pre-token.
    probes = "a1\t"
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [probe.encode() + token for probe in probes for token in tokens]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "probes", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    split = splitter(vocabulary.pattern)
    merge_tables = merges.build_merge_tables(ranks)
    for start in range(0, sys.maxunicode, 0x10000):
        plane = [
            chr(code)
            for code in range(start, start + 0x10000)
            if not 0xD800 <= code < 0xE000
        ]
        text = "".join(
            f"{probe}{character}\n\n" for probe in probes for character in plane
        )
        assert np.array_equal(
            merges.encode_pieces(split(text), merge_tables).values,
            reference.encode_ordinary(text),
        )


def test_custom_patterns_preserve_escapes_and_negated_classes():
    split = splitter(r"\\s|\[\d\]|[\]\p{Lu}]++|\P{L}")
    assert split("\\s[٣]É]x🙂 ") == ["\\s", "[٣]", "É]", "🙂", " "]


def test_sample_corpus_matches_tiktoken(spark, corpus, library):
    def compute_digests(row: dict) -> tuple:
        ids = np.array(library.encode_ordinary(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )

    result_df = queries.token_digests(spark, corpus)
    expected_fields = (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
    )
    assert result_df.schema.simpleString() == f"struct<{expected_fields}>"
    assert values(result_df) == sorted(
        map(compute_digests, read_sample_table(corpus, "documents"))
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(1, 1), (3, 2), (7, 3), (16, 16), (50, 20)]
)
def test_token_ids_are_independent_of_chunk_size(
    spark, vocabulary, library, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(400)
    ]
    texts += [
        "a" * 500,
        "x" + " " * 300 + "y z",
        "one two " + "=" * 200 + "'s three " * 20,
        "<|endoftext|>",
    ]
    encoded_df = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, chunk_chars, overlap
    )
    assert values(encoded_df) == [
        (doc_id, library.encode_ordinary(text)) for doc_id, text in enumerate(texts)
    ]


def test_edge_case_rows_round_trip_byte_for_byte(spark, vocabulary):
    long_text = "Très long 語 text. " * 40_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, long_text + "!"),
        (None, "A"),
        (None, long_text),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows, "token_ids", "number", "count"), vocabulary
    )
    actual = values(bpe.with_decoded(encoded_df, vocabulary), "doc_id", "decoded")
    assert actual == [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_decoding_returns_raw_bytes_or_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [
        (1, [lead_byte_id]),
        (2, None),
        (3, [1, None]),
        (4, [-1]),
        (5, [10**6]),
        (6, []),
    ]
    decoded_df = bpe.with_decoded(
        create_small_dataframe(spark, rows, "doc_id long, token_ids array<int>"),
        vocabulary,
    )
    assert [row[-1] for row in values(decoded_df)] == [
        b"\xc3",
        None,
        None,
        None,
        None,
        b"",
    ]
