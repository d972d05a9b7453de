"""Read and write WARC 1.1 archives as a table of chunks, so that no record has to fit in memory.

Each row holds a ``record_id``, a ``chunk_number`` and its ``data``. Chunk 0 contains the record's WARC header and
its HTTP header, if any. Chunks from 1 onwards contain the payload. Every row carries the cumulative
``payload_bytes`` and ``payload_digest`` (base32 SHA-1) up to and including that chunk, so the row marked ``is_last``
describes the whole payload, and a missing, reordered or corrupt chunk is detected where it occurs.

Tasks stream chunks to and from files with one gzip member per record, on any file system that Arrow supports.
"""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_partition_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.files import Folder
from tallyhouse.storage.scratch import materialize, materialized

CHUNKS_SCHEMA = "record_id string, chunk_number int, data binary, payload_bytes long, payload_digest string, is_last boolean"
CHUNK_BYTES = 1 << 16
FILE_BYTES = 1 << 30

# Headers longer than this are treated as corrupt.
MAX_HEADER_BYTES = 1 << 24

_EMPTY_PAYLOAD_DIGEST = b32encode(sha1().digest()).decode()
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` to ``folder``, and return the ``write_archives`` manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id becomes the response record
    and the others become revisit records. Null html is an empty payload. A null url is written as ``about:blank``,
    and spaces and control characters in a url are percent-encoded. A null id is omitted from the header and sorts
    last. Duplicate rows are stored once, as a single capture. Other columns are ignored. ``captured_at`` is in UTC.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    records_df = pages.select(F.col("page_id").cast("long"), "url", payload).withColumn(
        "sha1", F.sha1("payload")
    )
    records_df = records_df.withColumn(
        "record_id",
        _record_id(F.lit(captured_at.isoformat()), "page_id", "url", "sha1"),
    )
    metadata_df = records_df.select(
        "record_id", "page_id", "url", F.length("payload").alias("size"), "sha1"
    )
    with materialized(metadata_df) as captures_df:
        first_capture = F.min(
            F.struct(F.isnull("page_id"), "page_id", "record_id", "url")
        ).alias("first")
        digests_df = (
            captures_df.filter(F.col("size") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(first_capture, F.count("*").alias("n"))
        )
        responses_df = digests_df.filter("n > 1").selectExpr(
            "sha1", "first.record_id as first_id", "first.url as first_url"
        )
        resolved_df = lookup(
            captures_df, responses_df, ["sha1"], "left", spread_by=["record_id"]
        )
        headers_df = map_partition_rows(
            resolved_df,
            partial(_page_header_chunks, captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")),
            CHUNKS_SCHEMA,
        )
        bodies_df = map_partition_rows(
            records_df.select("record_id", "payload"),
            partial(_page_body_chunks, chunk_bytes),
            CHUNKS_SCHEMA,
        )
        return write_archives(headers_df.union(bodies_df), folder)


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Stream chunks to the empty ``folder``, and return a manifest of each file's ``path``, ``records`` and ``bytes``.

    Duplicate chunks and chunks after a record's last are skipped. A missing chunk or digest mismatch fails the job.
    Output rolls over to a new file after the record that reaches ``file_bytes``. Files get their final name only
    once complete, and task retries are idempotent.
    """
    if Folder(chunks.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty.")
    columns = [column.split()[0] for column in CHUNKS_SCHEMA.split(",")]
    sorted_df = (
        chunks.select(*columns)
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_number")
    )
    manifest_df = map_partition_rows(
        sorted_df,
        partial(_write_files, folder, file_bytes),
        "path string, records long, bytes long",
    )
    return materialize(manifest_df)


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the ``path`` column into a table of chunks, using one task per file.

    Files ending in ``.gz`` are decompressed. An empty file has no records; a corrupt or truncated one fails the job.
    """
    paths_df = files.select("path").filter("path is not null").distinct()
    return map_partition_rows(
        paths_df.repartition(max(1, paths_df.count())),
        partial(_read_files, chunk_bytes),
        CHUNKS_SCHEMA,
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return each record's ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest``.

    A revisit takes its length and digest from the response it references, and has that response's page id in
    ``refers_to``; all three are null if the response is not in ``chunks``. ``intact`` indicates whether the digest
    matches the one declared in the header.
    """
    header_fields = {
        "record_type": "WARC-Type",
        "page_id": "WARC-Page-ID",
        "url": "WARC-Target-URI",
        "declared": "WARC-Payload-Digest",
        "response_id": "WARC-Refers-To",
    }
    header = F.when(
        F.col("chunk_number") == 0,
        F.substring_index(F.col("data").cast("string"), "\r\n\r\n", 1),
    )
    boundary_chunks = (
        chunks.filter("chunk_number = 0 or is_last")
        .withColumn("header", header)
        .groupBy("record_id")
    )
    records_df = materialize(
        boundary_chunks.agg(
            F.max("header").alias("header"),
            F.expr("max(struct(payload_bytes, payload_digest)) as payload"),
        )
        .withColumns(
            {name: _header_field(field) for name, field in header_fields.items()}
        )
        .withColumn("page_id", F.col("page_id").try_cast("long"))
        .drop("header")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses_df = records_df.selectExpr(
        "record_id as response_id", "payload", "page_id as refers_to"
    )
    revisits_df = records_df.filter(is_revisit).drop("payload")
    resolved_df = lookup(
        revisits_df, responses_df, ["response_id"], "left", spread_by=["record_id"]
    )
    digest_matches = (
        F.col("declared") == F.concat(F.lit("sha1:"), "payload.payload_digest")
    ).alias("intact")
    combined_df = resolved_df.unionByName(
        records_df.filter(~is_revisit), allowMissingColumns=True
    )
    return combined_df.select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "payload.*",
        "refers_to",
        digest_matches,
    )


def _header_field(name: str) -> Column:
    return F.nullif(
        F.regexp_extract("header", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _record_id(*key_cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID, so that a capture keeps the same id across retries."""
    hex_digest = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_header_chunks(date: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    for record_id, page_id, url, size, digest, first_id, first_url in rows:
        is_revisit = first_id not in (None, record_id)
        http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
        header_fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": _escape_uri(url),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(http_header) + (0 if is_revisit else size),
        }
        if is_revisit:
            header_fields |= {
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": first_id,
                "WARC-Refers-To-Target-URI": _escape_uri(first_url),
                "WARC-Refers-To-Date": date,
            }
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in header_fields.items()
            if value is not None
        )
        yield record_id, 0, f"WARC/1.1\r\n{lines}\r\n{http_header}".encode(), 0, _EMPTY_PAYLOAD_DIGEST, is_revisit or not size


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _page_body_chunks(chunk_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for record_id, payload in rows:
        yield from _payload_chunks(
            record_id, io.BytesIO(payload), len(payload), chunk_bytes
        )


def _payload_chunks(
    record_id: str, stream: BinaryIO, size: int, chunk_bytes: int
) -> Iterator[tuple]:
    hasher = sha1()
    for chunk_number, start in enumerate(range(0, size, chunk_bytes), 1):
        end = min(start + chunk_bytes, size)
        if len(data := stream.read(end - start)) < end - start:
            raise ValueError(f"Record {record_id} is truncated.")
        hasher.update(data)
        yield record_id, chunk_number, data, end, b32encode(
            hasher.digest()
        ).decode(), end == size


def _write_files(
    folder: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    filesystem, root = _file_system(folder)
    records = (chunks for _, chunks in groupby(rows, itemgetter(0)))
    for file_index, first_record in enumerate(records):
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        )
        temp_path = f"{root}/.{uuid4().hex}.draft"
        record_count = 0
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for record in chain([first_record], records):
                _write_record(record, file)
                record_count += 1
                if (size := file.tell()) >= file_bytes:
                    break
        if filesystem.get_file_info(f"{root}/{filename}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{root}/{filename}")
        yield f"{folder.rstrip('/')}/{filename}", record_count, size


def _write_record(chunks: Iterator[tuple], file: BinaryIO) -> None:
    compressor = zlib.compressobj(level=1, wbits=31)
    hasher = sha1()
    expected_number = 0
    for record_id, chunk_number, data, _, expected_digest, is_last in chunks:
        if chunk_number != expected_number:
            continue
        if chunk_number:
            hasher.update(data)
            if b32encode(hasher.digest()).decode() != expected_digest:
                raise ValueError(
                    f"Chunk {chunk_number} of record {record_id} does not match its digest."
                )
        file.write(compressor.compress(data))
        if is_last:
            file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            return
        expected_number += 1
    raise ValueError(f"Chunk {expected_number} of record {record_id} is missing.")


def _read_files(chunk_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (path,) in rows:
        filesystem, fs_path = _file_system(path)
        with filesystem.open_input_stream(fs_path, compression=None) as file:
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb") if path.endswith(".gz") else file
            )
            yield from _read_records(io.BufferedReader(stream, 1 << 16), chunk_bytes)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    for version_line in iter(partial(stream.readline, MAX_HEADER_BYTES), b""):
        if version_line.isspace():
            continue
        header = version_line + _read_header(stream, MAX_HEADER_BYTES)
        length_match = _CONTENT_LENGTH.search(header)
        id_match = re.search(rb"(?i)\nwarc-record-id:[ \t]*(\S+)", header)
        if not (version_line.startswith(b"WARC/") and length_match and id_match):
            raise ValueError(
                f"This is not the header of a WARC record: {header[:80]!r}"
            )
        http_header = (
            _read_header(stream, min(int(length_match[1]), MAX_HEADER_BYTES))
            if _HTTP_CONTENT_TYPE.search(header)
            else b""
        )
        record_id = id_match[1].decode()
        size = int(length_match[1]) - len(http_header)
        yield record_id, 0, header + http_header, 0, _EMPTY_PAYLOAD_DIGEST, not size
        yield from _payload_chunks(record_id, stream, size, chunk_bytes)


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the first blank line, stopping after at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
