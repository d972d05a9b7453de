"""Detect benchmark contamination in training documents, including edited or paraphrased copies.

The first corpus scan measures the frequency of each benchmark word n-gram. The second joins the rare n-grams
(seeds) to the documents and aligns the surrounding passage with the item using Smith-Waterman. The corpus is
never shuffled: the benchmark is broadcast one size-bounded block at a time.

Both sides also produce skip-grams, which skip one word before their last. A copy therefore still has seeds when
substitutions, insertions or deletions leave no n consecutive words intact.

An n-gram's frequency is its number of distinct contexts. A common phrase has many. A leaked passage has few no
matter how often it is duplicated, so duplication cannot hide a leak.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, make_text_udf
from tallyhouse.llm.hashing import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    RaggedArray,
    ngram_hashes,
    concat_ranges,
    skipgram_hashes,
    word_hashes,
)
from tallyhouse.session import union_all
from tallyhouse.storage.scratch import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Words per LCS chunk. Bounded because bit mask memory grows quadratically with the word count.
_STRIP_WORDS = 4_096

_LEAKS_SCHEMA = "array<struct<item_id: long, score: long, similarity: double, first_word: long, last_word: long>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": "int64",
        "score": "int64",
        "similarity": "float64",
        "first_word": "int64",
        "last_word": "int64",
    }
)


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds and search settings for leak detection.

    A passage must reach ``min_similarity`` times the score of a verbatim copy. This threshold is clamped between
    the scores of ``min_words`` and ``enough_words`` matching words, and never exceeds a verbatim copy's score.

    An n-gram of ``seed_words`` words is a seed if it has at most ``rare_surroundings`` distinct contexts, or no more
    than the median for its item. The rarest n-gram in every window long enough to be a leak is also a seed, so
    verbatim leaks are found at any corpus size. Candidate passages extend ``reach`` words beyond their seeds.
    ``block_bytes`` sets how much benchmark text is broadcast at a time and does not affect the results.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    rare_surroundings: int = 10
    reach: int = 32
    block_bytes: int = 8 << 20

    def points_needed(self, item_length: int) -> float:
        """Return the minimum alignment score that counts as a leak of an item with ``item_length`` words."""
        required_words = min(
            max(self.min_similarity * item_length, self.min_words),
            self.enough_words,
            item_length,
        )
        return MATCH * required_words


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) found in it.

    Each row has both ids, the best alignment's ``score``, its ``similarity`` (the ratio to a verbatim copy's score),
    and the passage's zero-based ``first_word`` and ``last_word``. Words are case-insensitive alphanumeric runs.

    Null texts and texts without words never match. An item shorter than a seed only matches a document with exactly
    the same words. Null ids are preserved. Duplicate documents are each reported, duplicate items count once, and
    ties go to the first passage. Texts are never truncated, and other columns are ignored.
    """
    leak_udfs = _build_leak_udfs(documents, benchmark, rule)
    return union_all(
        documents.select("doc_id", F.inline(leak_udf("text"))) for leak_udf in leak_udfs
    )


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving the columns unchanged."""
    clean_documents = documents
    for block_id, leak_udf in enumerate(_build_leak_udfs(documents, benchmark, rule)):
        clean_documents = (
            materialize(clean_documents) if block_id else clean_documents
        ).filter(F.size(leak_udf("text")) == 0)
    return clean_documents


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman local alignment's score and its first and last word positions in ``passage``.

    Only one row of the scoring matrix is kept. Each cell stores its score times ``scale`` plus the alignment's start
    position, so taking the maximum also propagates the start and no traceback is needed.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = GAP * scale * initial_row
    row, best = initial_row, initial_row
    for word in item:
        next_row = np.maximum(initial_row, row + GAP * scale)
        np.maximum(
            next_row[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale),
            out=next_row[1:],
        )
        row = np.maximum.accumulate(next_row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end - 1


def lcs_length(item: list[int], passage: list[int]) -> int:
    """Return an upper bound on the matching words in any alignment, using chunked Allison-Dix bit-parallel LCS."""
    shorter, longer = sorted((item, passage), key=len)
    total = 0
    for start in range(0, len(shorter), _STRIP_WORDS):
        chunk = shorter[start : start + _STRIP_WORDS]
        word_masks = {}
        for pos, word in enumerate(chunk):
            word_masks[word] = word_masks.get(word, 0) | 1 << pos
        full_mask = unmatched = (1 << len(chunk)) - 1
        for mask in filter(None, map(word_masks.get, longer)):
            matches = unmatched & mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        total += len(chunk) - unmatched.bit_count()
    return total


def _build_leak_udfs(
    documents: DataFrame, benchmark: DataFrame, rule: LeakConfig
) -> Iterator[Callable[[str], Column]]:
    """Yield one UDF per benchmark block, mapping a text column to an array of leaks."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text is not null")
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / rule.block_bytes
    )
    for block_id in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        index = documents.sparkSession.sparkContext.broadcast(
            _build_seed_index(documents, block_items, rule)
        )
        yield make_text_udf(partial(_find_batch_leaks, index, rule), _LEAKS_SCHEMA)


def _build_seed_index(documents: DataFrame, items: pa.Table, rule: LeakConfig) -> dict:
    """Index the items' word hashes and sorted seeds, recording each seed's item and first and last position in it."""
    words = _hash_normalized_words(items["text"].combine_chunks())
    gram_variants = _hash_ngrams_and_skipgrams(words, rule)
    distinct_grams = np.unique(
        np.concatenate([grams.values for grams in gram_variants])
    )
    context_counts = _count_ngram_contexts(documents, distinct_grams, rule)
    seeds = []
    for grams in gram_variants:
        distinct_idx = np.searchsorted(distinct_grams, grams.values)
        seed_idx = _select_rare_seeds(
            RaggedArray(context_counts[distinct_idx], grams.offsets),
            words.lengths,
            rule,
        )
        seeds.append(np.stack([distinct_idx[seed_idx], *grams.locate(seed_idx)]))
    seeds = np.hstack(seeds)
    gram_idx, item_idx, pos = seeds[:, np.lexsort(seeds[::-1])]
    group_starts = np.flatnonzero(
        np.diff(gram_idx, prepend=-1) | np.diff(item_idx, prepend=-1)
    )
    return _build_ngram_lookup(distinct_grams[gram_idx[group_starts]]) | {
        "places": (
            item_idx[group_starts],
            pos[group_starts],
            np.maximum.reduceat(pos, group_starts),
        ),
        "item_ids": items["item_id"].to_pylist(),
        "words": (words.values, words.offsets),
    }


def _select_rare_seeds(
    frequency: RaggedArray, item_lengths: np.ndarray, rule: LeakConfig
) -> np.ndarray:
    """Return the flat indices of the item n-grams selected as seeds, given each n-gram's ``frequency``."""
    is_seed = RaggedArray(frequency.values <= rule.rare_surroundings, frequency.offsets)
    for item_idx in np.unique(frequency.owners[~is_seed.values]):
        counts = frequency[item_idx]
        min_leak_words = math.ceil(rule.points_needed(item_lengths[item_idx]) / MATCH)
        windows = sliding_window_view(
            counts, np.clip(min_leak_words - rule.seed_words + 1, 1, len(counts))
        )
        is_seed[item_idx][windows.argmin(axis=1) + np.arange(len(windows))] = True
        is_seed[item_idx][counts <= np.median(counts)] = True
    return np.flatnonzero(is_seed.values)


def _count_ngram_contexts(
    documents: DataFrame, grams: np.ndarray, rule: LeakConfig
) -> np.ndarray:
    """Estimate the corpus-wide count of distinct (previous word, next word) pairs for each of the sorted ``grams``."""
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        _build_ngram_lookup(grams)
    )

    def extract_contexts(batch: pa.RecordBatch) -> dict:
        words = _hash_normalized_words(batch["text"])
        text_idx, pos, span, gram_idx = _find_ngram_matches(
            words, broadcast_lookup.value, rule
        )
        start = words.offsets[text_idx] + pos
        prev_word = words.values[np.maximum(start - 1, words.offsets[text_idx])]
        next_word = words.values[
            np.minimum(start + span, words.offsets[text_idx + 1] - 1)
        ]
        return {
            "gram": gram_idx,
            "around": (prev_word * GOLDEN_RATIO_64 + next_word).view(np.int64),
        }

    contexts = map_texts(
        documents.select("text"), extract_contexts, "gram long, around long"
    )
    context_counts = (
        contexts.groupBy("gram")
        .agg(F.approx_count_distinct("around", 0.1).alias("count"))
        .toArrow()
    )
    broadcast_lookup.unpersist()
    counts = np.zeros(len(grams), np.int64)
    counts[context_counts["gram"].to_numpy()] = context_counts["count"].to_numpy()
    return counts


def _find_batch_leaks(shared: Broadcast, rule: LeakConfig, texts: pa.Array) -> pa.Array:
    index = shared.value
    words = _hash_normalized_words(texts)
    items = RaggedArray(*index["words"])
    best_leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
    for text_idx, item_idx, text_slice, item_slice in _find_candidate_passages(
        words, index, rule
    ):
        passage = words[text_idx][text_slice]
        item_passage = items[item_idx][item_slice]
        item_length = len(items[item_idx])
        min_score = (
            best_leaks[text_idx][item_idx][1] + 1
            if item_idx in best_leaks[text_idx]
            else rule.points_needed(item_length)
        )
        if MATCH * lcs_length(item_passage.tolist(), passage.tolist()) < min_score:
            continue
        score, first, last = align(item_passage, passage)
        if score >= min_score:
            similarity = score / (MATCH * item_length)
            best_leaks[text_idx][item_idx] = (
                index["item_ids"][item_idx],
                score,
                similarity,
                text_slice.start + first,
                text_slice.start + last,
            )
    return pa.array(
        [list(leaks.values()) for leaks in best_leaks], pa.list_(_LEAK_ARROW_TYPE)
    )


def _find_candidate_passages(
    words: RaggedArray, index: dict, rule: LeakConfig
) -> Iterator[tuple[int, int, slice, slice]]:
    """Chain nearby seed matches per (text, item) pair and return the text and item slices around each chain."""
    text_idx, text_pos, _, seed_idx = _find_ngram_matches(words, index, rule)
    item_idx, first, last = (column[seed_idx] for column in index["places"])
    order = np.lexsort((text_pos, item_idx, text_idx))
    text_idx, item_idx, text_pos, first, last = (
        column[order] for column in (text_idx, item_idx, text_pos, first, last)
    )
    is_new_pair = (np.diff(text_idx, prepend=-1) != 0) | (
        np.diff(item_idx, prepend=-1) != 0
    )
    chain_starts = np.flatnonzero(
        is_new_pair | (np.diff(text_pos, prepend=0) > 2 * rule.reach)
    )

    def expand_chains(first_pos: np.ndarray, last_pos: np.ndarray) -> Iterator[slice]:
        starts = np.maximum(
            np.minimum.reduceat(first_pos, chain_starts) - rule.reach, 0
        )
        ends = (
            np.maximum.reduceat(last_pos, chain_starts) + rule.seed_words + rule.reach
        )
        return map(slice, starts.tolist(), ends.tolist())

    return zip(
        text_idx[chain_starts].tolist(),
        item_idx[chain_starts].tolist(),
        expand_chains(text_pos, text_pos),
        expand_chains(first, last),
        strict=True,
    )


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return word_hashes(normalized, ALPHANUMERIC)


def _hash_ngrams_and_skipgrams(
    words: RaggedArray, rule: LeakConfig
) -> tuple[RaggedArray, RaggedArray]:
    """Return the hashes of contiguous n-grams and of skip-grams that skip one word."""
    return ngram_hashes(words, rule.seed_words), skipgram_hashes(words, rule.seed_words)


def _build_ngram_lookup(grams: np.ndarray) -> dict:
    """Build a lookup of sorted ``grams`` with a hash-prefix filter that rejects most non-matches in one read."""
    prefix_bits = max(18, len(grams).bit_length() + 3)
    prefix_filter = np.zeros(1 << prefix_bits, bool)
    prefix_filter[grams >> 64 - prefix_bits] = True
    return {"grams": grams, "sieve": prefix_filter, "shift": 64 - prefix_bits}


def _find_ngram_matches(
    words: RaggedArray, index: dict, rule: LeakConfig
) -> np.ndarray:
    """Join the texts' n-grams to ``index``, returning each match's text index, position, span and index entry."""
    matches = []
    for span, grams in enumerate(
        _hash_ngrams_and_skipgrams(words, rule), rule.seed_words
    ):
        candidates = np.flatnonzero(
            index["sieve"].take((grams.values >> index["shift"]).view(np.int64))
        )
        start, end = (
            np.searchsorted(index["grams"], grams.values[candidates], side)
            for side in ("left", "right")
        )
        text_idx, pos = grams.locate(np.repeat(candidates, end - start))
        matches.append(
            np.stack(
                [
                    text_idx,
                    pos,
                    np.full_like(pos, span),
                    concat_ranges(start, end - start),
                ]
            )
        )
    return np.hstack(matches)
