"""End-to-end tests for the four-stage corpus pipeline."""

import shutil

from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.storage.scratch import materialize
from tests.comparing import values
from tests.llm.corpora import documents, read_sample_table, add_conflicting_columns


def test_each_stage_removes_expected_rows(spark, corpus):
    sample_df = queries.read_table(spark, corpus, "documents").join(
        queries.read_table(spark, corpus, "labels"), "doc_id"
    )
    high_quality_rows = (
        sample_df.filter("quality = 1 and lang = 'en' and n_chars > 4000")
        .orderBy("doc_id")
        .take(2)
    )
    clean_text, leak_prefix = (
        " ".join(reversed(row.text.split())) for row in high_quality_rows
    )
    # Synthetic rows: a duplicated clean text, its near-duplicate, low-quality text, a leak, a very long text and nulls.
    synthetic_rows = [
        (-9, clean_text),
        (-9, clean_text),
        (-8, clean_text + " the end"),
        (-7, "!! ".join(clean_text.upper().split())),
    ]
    synthetic_rows += [
        (-6, f"{leak_prefix} {read_sample_table(corpus, 'benchmark')[0]['text']}"),
        (-5, " ".join(sorted(set(clean_text.split())) * 300)),
    ]
    synthetic_rows += [(-4, None), (-3, ""), (None, clean_text)]
    docs_df = sample_df.select("doc_id", "text").union(documents(spark, synthetic_rows))
    docs_df = add_conflicting_columns(
        docs_df, "score", "label", "kept", "item_id", "token_ids"
    )

    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == [
            "doc_id",
            "text",
            "score",
            "label",
            "kept",
            "item_id",
            "token_ids",
        ]
        docs_df = materialize(stage(spark, docs_df, corpus))
        remaining_ids.append(
            [
                doc_id
                for (doc_id,) in values(
                    docs_df.filter("doc_id < -4 or doc_id is null"), "doc_id"
                )
            ]
        )
    assert remaining_ids == [
        [-9, -9, -8, -6, -5, None],
        [-9, -6, -5, None],
        [-9, -5, None],
        [-9, -5, None],
    ]
    assert docs_df.filter("doc_id in (-4, -3)").count() in (0, 2)


def test_sample_corpus_output_is_clean_and_decodable(spark, corpus):
    tokens_df = corpus_pipeline.run(spark, corpus)
    retained_df = tokens_df.join(
        queries.read_table(spark, corpus, "documents"), "doc_id"
    )
    assert (
        650
        < retained_df.filter(F.sha2("text", 256) == F.col("decoded_sha256")).count()
        == tokens_df.count()
        < 850
    )
    assert retained_df.select("text").distinct().count() == tokens_df.count()
    assert retained_df.join(queries.benchmark_leaks(spark, corpus), "doc_id").isEmpty()


def test_no_documents(spark, corpus, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{corpus}/{name}.parquet", tmp_path)
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
