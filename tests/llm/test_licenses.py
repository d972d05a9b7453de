"""Tests for the licence scanner against a brute-force phrase search."""

import random
import re

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import LicenseNotice, scan_licenses
from tests.comparing import values
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_words,
    read_sample_table,
)

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def brute_force_license_matches(doc_id: int, text: str | None) -> tuple:
    words = [
        word.decode()
        for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    ]
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_sample_corpus_is_scanned_without_python_udfs_or_shuffle(spark, corpus):
    result_df = queries.document_licenses(spark, corpus)
    assert result_df.columns == [*BASE_COLUMNS, "labels", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 5 + [
        "string",
        "string",
        "double",
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|from_json", get_physical_plan(result_df)
    )
    expected = sorted(
        brute_force_license_matches(row["doc_id"], row["text"])
        for row in read_sample_table(corpus, "documents")
    )
    assert values(result_df, *BASE_COLUMNS) == expected
    label_scores = set(values(result_df, "base_labels", "labels", "score"))
    assert {("", "", 0.0), ("", "gpl-3", 1.0), ("mit", "mit", 1.0)} <= label_scores


def test_random_phrases_and_edge_case_rows_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Under the",
        "MIT",
        "license",
        "Apache_License,",
        "version\n2",
        "2.0",
        "CC-BY",
        "nc",
        "cc",
        "é",
        "mit\xa0",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=doc_id % 80)))
        for doc_id in range(400)
    ]
    rows += [
        (400, None),
        (401, "cc by nc"),
        (401, "cc by nc"),
        (402, " ".join(generate_words(1, 200_000)) + " CC BY-NC" * 5_000),
    ]
    rows += [(None, "under the MIT license")]
    documents(spark, rows, "words", "votes", "matches", "score").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(queries.document_licenses(spark, str(tmp_path)), *BASE_COLUMNS) == [
        brute_force_license_matches(*row) for row in rows
    ]


def test_fuzzy_matches_require_key_phrases(spark):
    # The second and third notices are altered for the test.
    rows = [
        (
            1,
            "Intro. Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ),
        (
            2,
            "Permission is hereby granted, free of charge, to any natural person obtaining a copy of this program",
        ),
        (
            3,
            "Permission is hereby granted, for a small charge, to any person obtaining a copy of this software",
        ),
    ]
    (exact,), (fuzzy,), nonfree_matches = (
        matches for *_, matches in values(scan_licenses(documents(spark, rows)))
    )
    assert (exact.label, exact.word, exact.score) == ("mit", 1, 1.0)
    assert fuzzy.label == "mit" and 0.6 < fuzzy.score < 1 and not nonfree_matches


def test_overlapping_custom_notices_and_empty_table(spark):
    notices = [LicenseNotice("echo", "la la"), LicenseNotice("one", "Solo")]
    ((_, n_words, matches),) = values(
        scan_licenses(documents(spark, [(1, "La la la, solo")]), notices)
    )
    assert n_words == 4 and [(match.label, match.word) for match in matches] == [
        ("echo", 0),
        ("echo", 1),
        ("one", 3),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
