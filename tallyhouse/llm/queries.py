"""Entry points that run each corpus operator on a directory of tables with its production parameters."""

import os
from datetime import datetime
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    decontamination,
    extraction,
    licenses,
    near_duplicates,
    quality,
    search,
    sharding,
    warc,
)
from tallyhouse.storage.scratch import materialize, create_scratch_folder

ARCHIVE_DATE = datetime(2025, 5, 1)
RANK_FILE = "byte_bpe_50k.tiktoken"
SHARDS = 24
MIN_QUALITY = 0.3

# Embeddings are quantized to fixed point at this scale. Every 50th vector is a query for its five nearest neighbours.
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in scratch space, then read them back and list their records."""
    archive_dir = create_scratch_folder(spark, "archive").path
    files = warc.archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, ARCHIVE_DATE
    )
    records = warc.list_records(warc.read_archives(files))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item that it contains. Uncontaminated documents are omitted."""
    return decontamination.find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``token_digests`` columns plus ``token_ids``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )

    @F.arrow_udf("string")
    def checksum(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                sha256(ids.values.to_numpy().astype(bpe.TOKEN_ID_DTYPE)).hexdigest()
                for ids in token_ids
            ]
        )

    return bpe.with_decoded(bpe.encode(documents, vocabulary), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        checksum("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts where capacity allows.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. ``size`` is the text's length
    in bytes (0 if null) plus 8 for the id. A document's shard is not a function of its key, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    metadata_columns = {
        "size": F.length(text).cast("long") + 8,
        "text_crc32": F.crc32(text),
        "digest": F.unhex(F.md5(text)),
    }
    metadata = materialize(
        read_table(spark, data_dir, "documents")
        .withColumns(metadata_columns)
        .select("doc_id", *metadata_columns)
    )
    sharded = sharding.assign_shards(
        metadata.drop("digest"), sharding.link_duplicates(metadata, "digest"), SHARDS
    )
    balance_policy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_policy, "shard", "slot", grown_shard
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other embeddings to every 50th embedding by inner product. Non-finite vectors are excluded."""

    def to_fixed_point(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"),
            F.floor(component.cast("double") * VECTOR_SCALE),
        )

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", to_fixed_point).alias("vector")
    )
    return search.search(
        search.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels, best score, and first and last ``BASE_NOTICES`` match positions."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.with_scores(
        documents, train_quality_model(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the classifier on ``documents`` and the labels in ``data_dir``, holding out a fifth of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
