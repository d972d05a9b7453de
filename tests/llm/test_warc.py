"""Tests for chunked WARC reads and writes. All pages and records are synthetic."""

import gzip
import re
from base64 import b32encode
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhouse.llm import queries, warc
from tallyhouse.session import create_small_dataframe
from tests.comparing import values
from tests.llm.corpora import read_sample_table

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)
LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\ncontent-length: 10\r\n\r\n0123456789\r\n\r\n"


def digest(payload: str | bytes) -> str:
    return b32encode(
        sha1(payload.encode() if isinstance(payload, str) else payload).digest()
    ).decode()


def write_and_read_archive(spark, path: Path, content: bytes):
    path.write_bytes(content)
    return warc.read_archives(
        create_small_dataframe(spark, [(str(path),)], "path string"), chunk_bytes=4
    )


def test_sample_pages_round_trip(spark, corpus):
    records_df = queries.archived_pages(spark, corpus)
    assert records_df.dtypes[:5] == list(
        zip(
            LISTING_COLUMNS,
            ["bigint", "bigint", "string", "string", "bigint"],
            strict=True,
        )
    )
    pages = [
        (page["page_id"], page["html"].encode())
        for page in read_sample_table(corpus, "pages")
    ]
    assert values(records_df) == sorted(
        (page_id, len(html), digest(html), "response", None, True)
        for page_id, html in pages
    )


def test_writes_standard_gzipped_warc_and_keeps_small_duplicates_as_responses(
    spark, tmp_path
):
    pages_df = create_small_dataframe(
        spark,
        [(1, "https://a.example/", "héllo"), (2, "https://b.example/", "héllo")],
        PAGE_SCHEMA,
    )
    files_df = warc.archive_pages(
        pages_df, tmp_path.as_uri(), CAPTURED_AT, min_revisit_bytes=7, chunk_bytes=2
    )
    assert values(files_df, "path", "bytes") == sorted(
        (file.as_uri(), file.stat().st_size) for file in tmp_path.iterdir()
    )
    records = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    ).split(b"WARC/1.1\r\n")[1:]
    assert len(records) == 2
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            b"WARC-Type: response\r\n" in header
            and b"WARC-Date: 2025-01-02T03:04:05Z\r\n" in header
        )
        assert block.startswith(b"HTTP/1.1 200 OK") and block.endswith(
            "\r\n\r\nhéllo\r\n\r\n".encode()
        )
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
    with pytest.raises(FileExistsError):
        warc.archive_pages(pages_df, str(tmp_path), CAPTURED_AT)


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    chunks_df = write_and_read_archive(
        spark,
        tmp_path / "foreign.warc",
        RESOURCE_RECORD + RESOURCE_RECORD.replace(b"x:1", b"x:2"),
    )
    assert [row[1:] for row in values(chunks_df)[1:4]] == [
        (1, b"0123", 4, digest("0123"), False),
        (2, b"4567", 8, digest("01234567"), False),
        (3, b"89", 10, digest("0123456789"), True),
    ]
    files_df = warc.write_archives(
        chunks_df.union(chunks_df), str(tmp_path / "again"), file_bytes=1
    )
    assert values(files_df, "records") == [(1,), (1,)]
    assert values(warc.read_archives(files_df, chunk_bytes=4)) == values(chunks_df)


def test_corrupt_records_fail_the_job(spark, tmp_path):
    with pytest.raises(PythonException, match="truncated"):
        write_and_read_archive(
            spark, tmp_path / "short.warc.gz", gzip.compress(RESOURCE_RECORD[:-8])
        ).collect()
    chunks_df = write_and_read_archive(spark, tmp_path / "whole.warc", RESOURCE_RECORD)
    with pytest.raises(Exception, match="Chunk 2 of record <urn:x:1> is missing"):
        warc.write_archives(
            chunks_df.filter("chunk_number != 2"), str(tmp_path / "gap")
        )
    with pytest.raises(Exception, match="does not match its digest"):
        warc.write_archives(
            chunks_df.withColumn("data", F.lit(b"oops")), str(tmp_path / "changed")
        )
    assert not list(tmp_path.glob("*/*.warc.gz"))


def test_empty_table(spark, tmp_path):
    files_df = warc.archive_pages(
        create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert warc.list_records(warc.read_archives(files_df)).isEmpty()
