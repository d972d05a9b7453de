"""End-to-end tests for the corpus CLI commands. All pages and turns here are synthetic."""

import gzip
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.cli import main
from tests.llm.corpora import generate_words

pytestmark = pytest.mark.usefixtures("spark")


def table(path: Path, **columns: list) -> Path:
    pq.write_table(pa.table(columns), path)
    return path


def run(command: str, source: Path, *options: object) -> Path:
    target = source.with_name(command)
    main([command, *map(str, (source, target, *options))])
    return target


def read_sorted_rows(path: Path, *columns: str) -> list[tuple]:
    return sorted(
        tuple(row[name] for name in columns) for row in pq.read_table(path).to_pylist()
    )


def test_pages_are_cleaned_and_tokenised(tmp_path):
    clean_text, leaked_text = (" ".join(generate_words(seed, 60)) for seed in (1, 2))
    articles = [
        f"<nav>Home</nav><article>{text}</article>"
        for text in (clean_text, clean_text, leaked_text)
    ]
    pages_path = table(
        tmp_path / "pages",
        page_id=[1, 2, 3],
        url=["https://example.com/"] * 3,
        html=articles,
    )
    labels_path = table(tmp_path / "labels", doc_id=[1, 3], quality=[1, 1])
    items_path = table(tmp_path / "items", item_id=[1], text=[leaked_text])
    ranks_path = Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)

    deduplicated_path = run(
        "deduplicate",
        run("screen", run("extract", pages_path), "--labels", labels_path),
    )
    assert read_sorted_rows(deduplicated_path, "doc_id", "text") == [
        (1, clean_text),
        (3, leaked_text),
    ]
    encoded_path = run(
        "encode",
        run("decontaminate", deduplicated_path, "--benchmark", items_path),
        "--ranks",
        ranks_path,
    )
    ((doc_id, token_ids),) = read_sorted_rows(encoded_path, "doc_id", "token_ids")
    tokens_by_id = {
        rank: token for token, rank in bpe.Vocabulary.read(ranks_path).ranks.items()
    }
    assert (doc_id, b"".join(map(tokens_by_id.get, token_ids)).decode()) == (
        1,
        clean_text,
    )


def test_archive_writes_warc_records(tmp_path):
    pages_path = table(
        tmp_path / "pages",
        page_id=[1],
        url=["https://example.com/"],
        html=["<p>Hello</p>"],
    )
    (archive_path,) = run(
        "archive", pages_path, "--captured-at", "2025-05-01T07:00"
    ).glob("*.warc.gz")
    record = gzip.decompress(archive_path.read_bytes())
    assert b"WARC-Date: 2025-05-01T07:00:00Z" in record and record.endswith(
        b"<p>Hello</p>\r\n\r\n"
    )


def test_shard_partitions_output_without_splitting_documents(tmp_path):
    docs_path = table(
        tmp_path / "documents", doc_id=[1, 2, 3, 4], text=["a", "b", "a", "c"]
    )
    rows = read_sorted_rows(
        run("shard", docs_path, "--shards", 2), "text", "doc_id", "shard"
    )
    assert [row[:2] for row in rows] == [("a", 1), ("a", 3), ("b", 2), ("c", 4)]
    assert [row[2] for row in rows] in ([0, 0, 1, 1], [1, 1, 0, 0])


def test_notices_lists_license_matches(tmp_path):
    docs_path = table(
        tmp_path / "documents",
        doc_id=[1, 2],
        text=["Released under the MIT License.", "No notice"],
    )
    assert read_sorted_rows(run("notices", docs_path), "doc_id", "label", "word") == [
        (1, "mit", 1)
    ]


def test_nearest_vectors(tmp_path):
    vectors_path = table(tmp_path / "vectors", vec_id=[1, 2], vector=[[1, 0], [0, 3]])
    queries_path = table(tmp_path / "asked", vec_id=[9], vector=[[2, 1]])
    assert read_sorted_rows(
        run("nearest", vectors_path, "--queries", queries_path, "--top", 1),
        "query_id",
        "vec_id",
        "score",
    ) == [(9, 2, 3)]


def test_existing_output_is_not_overwritten(tmp_path):
    turns_path = table(
        tmp_path / "turns", conv_id=[1], turn=[0], role=["user"], text=["Hi"]
    )
    rendered_path = run("render", turns_path, "--generation-prompt")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("render", turns_path)
    assert read_sorted_rows(rendered_path, "text") == [("<s>[INST]Hi[/INST][REPLY]",)]
