"""Tests for the quality classifier on held-out labels and edge-case rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import quality, queries
from tallyhouse.session import create_small_dataframe
from tests.comparing import values
from tests.llm.corpora import documents, generate_words

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark, corpus) -> quality.QualityModel:
    return queries.train_quality_model(
        spark, queries.read_table(spark, corpus, "documents"), corpus
    )


def test_held_out_recall_meets_thresholds(spark, corpus):
    scores_df = queries.quality_scores(spark, corpus)
    assert (
        scores_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    held_out = (
        scores_df.filter("held_out")
        .join(queries.read_table(spark, corpus, "labels"), "doc_id")
        .collect()
    )
    for label, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= min_recall
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, corpus, model, tmp_path
):
    flipped_quality = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = queries.read_table(spark, corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    retrained_model = queries.train_quality_model(
        spark,
        queries.read_table(spark, corpus, "documents").repartition(5),
        str(tmp_path),
    )
    assert np.allclose(retrained_model.embeddings, model.embeddings, atol=1e-5)


def test_scores_depend_only_on_full_text(spark, corpus, model):
    docs_df, labels_df = (
        queries.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    clean_text = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 and n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # The low-quality suffix is synthetic.
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, clean_text + " THE!! AND!! OF!!" * 60_000),
    ]
    scores = [
        score
        for _, score in values(
            quality.with_scores(documents(spark, rows, "score"), model),
            "doc_id",
            "score",
        )
    ]
    assert 0 <= scores[0] == scores[1] <= 1
    assert scores[2] == scores[3] == scores[5] > 0.9
    assert scores[4] < 0.1


def test_keeps_all_documents_when_no_labels_are_valid(spark):
    docs_df = documents(spark, [(1, "a"), (2, None), (None, "b")], "label", "score")
    untrained_model = quality.train(
        docs_df,
        create_small_dataframe(
            spark, [(1, None), (2, 7), (None, 0), (9, 0)], LABEL_SCHEMA
        ),
    )
    assert (
        values(quality.with_scores(docs_df, untrained_model), "score") == [(0.5,)] * 3
    )
    assert values(quality.drop_low_quality(docs_df, untrained_model, 0.3)) == values(
        docs_df
    )
    assert quality.with_scores(documents(spark, []), untrained_model).isEmpty()


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_features": 1}])
def test_training_respects_configured_limits(spark, bound):
    docs_df = documents(spark, [(seed, generate_words(seed, 5)) for seed in range(50)])
    labels_df = create_small_dataframe(
        spark, [(seed, seed % 2) for seed in range(50)] * 2, LABEL_SCHEMA
    )
    trained_model = quality.train(docs_df, labels_df, quality.TrainingConfig(**bound))
    assert 0 < trained_model.embeddings.any(axis=1).sum() < 120
