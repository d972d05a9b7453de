"""Detect licence notices with a positional inverted index of their rarest words, using only built-in Spark functions.

The first scan computes the document frequency of each word in the notices. Each notice is then indexed by its few
words with the highest inverse document frequency (IDF), along with their offsets. The second scan looks up each
document's words in that index, and every posting votes for the position where its notice would start. Positions
with enough votes are checked for the required phrases and scored by the IDF-weighted fraction of words present.

The index grows only with the list of notices and is embedded in the query plan, so the documents are never shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A notice is indexed by the rarer half of its words, up to MAX_ANCHORS. A fuzzy match needs MIN_VOTES of them aligned.
MAX_ANCHORS = 6
MIN_VOTES = 2
MIN_SCORE = 0.6

# Number of words a fuzzy match may extend beyond the notice's expected span, on either side.
SLACK_WORDS = 8


@dataclass(frozen=True)
class LicenseNotice:
    """Notice text that identifies the licence ``label``. Without ``key_phrases``, it must match word for word."""

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that name a licence explicitly.
BASE_NOTICES = (
    LicenseNotice("mit", "under the MIT license"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
)

# Opening phrases and names of widely used licences.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenseNotice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice("gpl-2", "GNU General Public License, version 2"),
    LicenseNotice(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseNotice("gpl-3", "GNU General Public License, version 3"),
    LicenseNotice(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseNotice("lgpl", "GNU Lesser General Public License"),
    LicenseNotice("agpl", "GNU Affero General Public License"),
    LicenseNotice(
        "mpl-2",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("redistribution and use", "are permitted"),
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("permission to use", "with or without fee"),
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc0", "CC0 1.0"),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
)

_POSTINGS_SCHEMA = "map<string, array<struct<notice: int, offset: int>>>"
_PROFILES_SCHEMA = """array<struct<label: string, length: int, slack: int, votes: int, phrases: array<string>,
    shares: array<struct<word: string, share: double>>>>"""


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches`` for each row of ``doc_id`` and ``text``.

    Each match holds the ``notice`` index in ``notices``, its ``label``, the zero-based ``word`` position where it
    starts, and a ``score`` of at most 1. All occurrences are reported, even overlapping ones, ordered by notice and
    then by position. Case and ASCII punctuation are ignored. A null or empty text has no words. Each row is scanned
    independently and in full, regardless of its id or any duplicates. Other columns are ignored.
    """
    # Replace the Kelvin sign first: it is the only non-ASCII character that lowercases to a plain ASCII letter.
    lowercased = F.lower(
        F.replace(
            F.coalesce("text", F.lit("")),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{DEGREE SIGN}"),
        )
    )
    tokenized = documents.select(
        "doc_id",
        _evaluate_once(F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)).alias(
            "words"
        ),
    )
    notice_words = [_tokenize(notice.wording) for notice in notices]
    if not notice_words or not all(notice_words):
        raise ValueError("There must be notices, and each must have words.")
    idf = inverse_document_frequencies(
        tokenized, sorted({word for words in notice_words for word in words})
    )
    postings = _postings(notice_words, idf)
    profiles = _json_literal(
        [_build_notice_profile(notice, idf) for notice in notices], _PROFILES_SCHEMA
    )

    with_votes = tokenized.withColumn(
        "votes", _evaluate_once(_collect_votes(F.col("words"), postings))
    )
    candidates = F.transform(
        _intersect_postings(F.col("votes"), profiles),
        lambda vote: _verify_match(vote, F.col("words"), profiles),
    )
    matches = F.filter(candidates, lambda match: match["score"] >= MIN_SCORE)
    return with_votes.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _evaluate_once(matches).alias("matches"),
    )


def inverse_document_frequencies(
    tokenized: DataFrame, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over the ``words`` column."""
    present = F.array_intersect("words", _json_literal(vocabulary, "array<string>"))
    exploded = tokenized.select(F.explode(F.array_append(present, "")).alias("word"))
    counts = dict(exploded.groupBy("word").count().collect())
    return {
        word: math.log((counts.get("", 0) + 2) / (counts.get(word, 0) + 1))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _anchor_count(words: list[str]) -> int:
    return min(MAX_ANCHORS, math.ceil(len(words) / 2))


def _postings(
    notice_words: list[list[str]], idf: dict[str, float]
) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for notice_idx, words in enumerate(notice_words):
        for offset, word in sorted(enumerate(words), key=lambda entry: -idf[entry[1]])[
            : _anchor_count(words)
        ]:
            postings[word].append({"notice": notice_idx, "offset": offset})
    return postings


def _build_notice_profile(notice: LicenseNotice, idf: dict[str, float]) -> dict:
    """Build the metadata for verifying a notice. Words and phrases are space-padded so that only whole words match."""
    words = _tokenize(notice.wording)
    weights = {word: idf[word] for word in words}
    return {
        "label": notice.label,
        "length": len(words),
        "slack": SLACK_WORDS if notice.key_phrases else 0,
        "votes": min(
            _anchor_count(words), MIN_VOTES if notice.key_phrases else MAX_ANCHORS
        ),
        "phrases": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in notice.key_phrases or [notice.wording]
        ],
        "shares": [
            {"word": f" {word} ", "share": weight / sum(weights.values())}
            for word, weight in weights.items()
        ],
    }


def _collect_votes(words: Column, postings: dict[str, list[dict]]) -> Column:
    """Return sorted (``notice``, ``start``) votes, one for each posting of each word in ``words``."""
    index = _json_literal(postings, _POSTINGS_SCHEMA)
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(list(postings)), pos))
    )

    def get_votes_at(pos: Column) -> Column:
        return F.transform(
            index[words[pos]],
            lambda posting: F.struct(
                posting["notice"].alias("notice"),
                (pos - posting["offset"]).alias("start"),
            ),
        )

    votes = F.sort_array(F.flatten(F.transform(positions, get_votes_at)))
    return F.when(F.arrays_overlap(words, F.map_keys(index)), votes).otherwise(
        F.array()
    )


def _intersect_postings(votes: Column, profiles: Column) -> Column:
    """Intersect the postings by keeping the first of each run of equal ``votes`` that meets its notice's threshold."""

    def starts_qualifying_run(vote: Column, i: Column) -> Column:
        min_votes = profiles[vote["notice"]]["votes"]
        return vote.eqNullSafe(F.get(votes, i + min_votes - 1)) & ~vote.eqNullSafe(
            F.get(votes, i - 1)
        )

    return F.filter(votes, starts_qualifying_run)


def _verify_match(vote: Column, words: Column, profiles: Column) -> Column:
    """Build the match struct for a candidate position. The score is 0 if a required phrase is missing."""
    profile = profiles[vote["notice"]]
    window_start = F.greatest(vote["start"] - profile["slack"], F.lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        vote["start"] + profile["length"] + profile["slack"] - window_start,
    )

    def score_passage(passage: Column) -> Column:
        matched_weights = F.filter(
            profile["shares"], lambda weight: passage.contains(weight["word"])
        )
        total = F.aggregate(
            matched_weights, F.lit(0.0), lambda acc, weight: acc + weight["share"]
        )
        return F.when(
            F.forall(profile["phrases"], lambda phrase: passage.contains(phrase)), total
        ).otherwise(0.0)

    score = F.transform(
        F.array(F.concat(F.lit(" "), F.array_join(window_words, " "), F.lit(" "))),
        score_passage,
    )[0]
    return F.struct(
        vote["notice"].alias("notice"),
        profile["label"].alias("label"),
        F.greatest(vote["start"], F.lit(0)).cast("long").alias("word"),
        F.round(score, 6).alias("score"),
    )


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer cannot inline it into downstream lambdas and filters."""
    return F.explode(F.array(value))
