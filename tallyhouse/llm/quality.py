"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., "Bag of Tricks", 2016).

A text's words, word bigrams and character n-grams are hashed into an embedding table. The mean embedding feeds a
softmax over the two labels. Case and punctuation are preserved because they often signal low-quality text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import make_text_udf, slice_texts
from tallyhouse.llm.hashing import (
    GOLDEN_RATIO_64,
    NOT_SPACE,
    RaggedArray,
    ngram_hashes,
    lengths_to_offsets,
    word_hashes,
)

CHARACTER_NGRAMS = (2, 3, 4)

# An odd multiplier near 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training limits. Training runs in a single task.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. Loading stops once the examples'
    distinct features (8 bytes each) total ``max_features``. Examples are never truncated.
    """

    max_examples: int = 8_000
    max_features: int = 16_000_000
    hash_bits: int = 18
    dimensions: int = 8
    max_epochs: int = 25
    max_steps: int = 12_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hashed feature, and the softmax weights with one column per label."""

    embeddings: np.ndarray
    output: np.ndarray


def train(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is good, 0 is bad).

    Rows with a null id or a null or invalid label are ignored. Duplicate labels count once, and conflicting labels
    both count. With no examples, the model scores every text 0.5. Training is deterministic regardless of how the
    input is partitioned.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id is not null and label in (0, 1)"
    )
    sort_keys = [F.xxhash64("doc_id", F.lit(training.seed)), "doc_id", "label"]
    ordered_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
    )
    sample = documents.select("doc_id", "text").join(
        F.broadcast(ordered_labels.limit(training.max_examples)), "doc_id"
    )
    sample = (
        sample.repartition(1)
        .select("text", "label")
        .sortWithinPartitions(F.xxhash64("text"), "label")
    )
    weights = sample.mapInArrow(
        partial(_train_partition, training), "embeddings binary, output binary"
    ).first()
    if weights is None:
        return fit([], training)
    embeddings, output = (np.frombuffer(packed, np.float32) for packed in weights)
    return QualityModel(
        embeddings.reshape(-1, training.dimensions),
        output.reshape(training.dimensions, 2),
    )


def with_scores(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1 given only the full ``text``. Null is treated as empty."""
    return documents.withColumn("score", _build_score_udf(documents, model)("text"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return documents.filter(_build_score_udf(documents, model)("text") >= min_score)


def features(texts: pa.Array, hash_bits: int) -> list[RaggedArray]:
    """Return each text's embedding indices, with one array per feature group. Even an empty text has some features.

    A word that repeats the previous word is replaced by a sentinel, so that repetition looks the same for any word.
    """
    words = word_hashes(texts, NOT_SPACE)
    is_repeat = np.zeros(len(words.values) + 1, bool)
    is_repeat[1:-1] = words.values[1:] == words.values[:-1]
    is_repeat[words.offsets] = False
    words = RaggedArray(
        np.where(is_repeat[:-1], GOLDEN_RATIO_64, words.values), words.offsets
    )
    feature_groups = [
        RaggedArray(group.values >> 64 - hash_bits, group.offsets)
        for group in (words, ngram_hashes(words, 2))
    ]

    padding = "\n" * (max(CHARACTER_NGRAMS) - 1)
    padded = [padding + (text or "") for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    hashes = np.ones(offsets[-1], np.uint32)
    for size in range(1, max(CHARACTER_NGRAMS) + 1):
        hashes ^= code_points[size - 1 :][: len(hashes)]
        hashes *= _HASH_MULTIPLIER
        if size in CHARACTER_NGRAMS:
            feature_groups.append(RaggedArray(hashes >> 32 - hash_bits, offsets))
    return [
        RaggedArray(group.values.astype(np.int32), group.offsets)
        for group in feature_groups
    ]


def fit(examples: list[Example], training: TrainingConfig) -> QualityModel:
    """Minimize cross-entropy by stochastic gradient descent, with a learning rate that decays linearly to zero.

    Each example holds its distinct feature ids, their relative frequencies and its label. The embedding update is
    divided by the squared norm of the frequencies, so that the mean embedding moves equally for long and short texts.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.hash_bits, training.dimensions), np.float32)
    output = rng.normal(
        0, training.dimensions**-0.5, (training.dimensions, 2)
    ).astype(np.float32)
    epochs = [rng.permutation(len(examples)) for _ in range(training.max_epochs)]
    example_order = np.concatenate(epochs)[: training.max_steps]
    for step, example_idx in enumerate(example_order):
        feature_ids, frequencies, label = examples[example_idx]
        vectors = embeddings.take(feature_ids, axis=0)
        mean_embedding = frequencies @ vectors
        logits = mean_embedding @ output
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= training.learning_rate * (1 - step / len(example_order))
        embeddings[feature_ids] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), output @ error
        )
        output -= np.outer(mean_embedding, error) / (
            1 + mean_embedding @ mean_embedding
        )
    return QualityModel(embeddings, output)


def _train_partition(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = fit(list(_iter_examples(batches, training)), training)
    yield pa.record_batch(
        {"embeddings": [model.embeddings.tobytes()], "output": [model.output.tobytes()]}
    )


def _iter_examples(
    batches: Iterable[pa.RecordBatch], training: TrainingConfig
) -> Iterator[Example]:
    n_features = 0
    for rows in (
        batch[part] for batch in batches for part in slice_texts(batch["text"])
    ):
        feature_groups = features(rows["text"], training.hash_bits)
        for row, label in enumerate(rows["label"].to_pylist()):
            if n_features >= training.max_features:
                return
            feature_ids, counts = np.unique(
                np.concatenate([group[row] for group in feature_groups]),
                return_counts=True,
            )
            n_features += len(feature_ids)
            yield feature_ids, (counts / counts.sum()).astype(np.float32), label


def _build_score_udf(documents: DataFrame, model: QualityModel):
    """Build the scoring UDF. Averaging and the output layer are linear, so each embedding reduces to one log-odds."""
    log_odds = model.embeddings.astype(np.float64) @ (
        model.output[:, 1] - model.output[:, 0]
    )
    broadcast_log_odds = documents.sparkSession.sparkContext.broadcast(log_odds)
    return make_text_udf(
        lambda texts: _score_texts(texts, broadcast_log_odds.value), "double"
    )


def _score_texts(texts: pa.Array, log_odds: np.ndarray) -> pa.Array:
    totals = np.zeros(len(texts))
    counts = np.zeros(len(texts))
    for group in features(texts, len(log_odds).bit_length() - 1):
        has_features = group.lengths > 0
        totals[has_features] += np.add.reduceat(
            log_odds.take(group.values), group.offsets[:-1][has_features]
        )
        counts += group.lengths
    return pa.array(np.exp(-np.logaddexp(0, -totals / counts)))
