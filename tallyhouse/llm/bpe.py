"""Byte-level BPE encoding in overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenised independently. A chunk may begin mid-word, so
its first pre-tokens may be wrong, but once two scans share a boundary they agree from that point on.
Adjacent chunks derive the same *split point* from their overlap: the last safe boundary that the later chunk finds
in it. The earlier chunk confirms that it has the same boundary, and each chunk encodes the pre-tokens between its
two split points. If a split point is not confirmed, as in a run of letters longer than the overlap, the rest of the
text is re-encoded in a single pass.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, takewhile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts, slice_by_size, map_partition_rows
from tallyhouse.llm.hashing import lengths_to_offsets
from tallyhouse.llm.merges import encode_pieces, build_merge_tables
from tallyhouse.llm.pretokens import splitter

# Pre-tokenisation regex for 50,000-token byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Batch size for encoding short texts. BPE merges run only once per distinct word in a batch.
BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (the token id), and a split pattern that must not use lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file on the driver. Each line contains a base64-encoded token and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{path} is not a byte-level vocabulary: some single bytes have no rank."
            )
        return cls(ranks, pattern)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Tokenise each row's ``text`` and return ``doc_id`` and ``token_ids``. The ids do not depend on chunk size.

    No special tokens are used. Null or empty text yields an empty array. Duplicate rows, and rows with a null or
    non-unique id, each produce an output row. Other columns are ignored. Texts that fit in one chunk are not shuffled.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    tables = documents.sparkSession.sparkContext.broadcast(
        build_merge_tables(vocabulary.ranks)
    )
    encoder = _ChunkEncoder(tables, splitter(vocabulary.pattern), chunk_chars, overlap)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_long = F.octet_length("text") > chunk_chars
    key_schema = "doc_id long, digest binary"
    output_schema = "doc_id long, token_ids array<int>"

    chunks = map_partition_rows(
        texts.filter(is_long),
        encoder.cut,
        f"{key_schema}, number int, is_last boolean, text string",
    )
    chunks = chunks.groupBy(*chunks.columns).count()
    encoded = map_partition_rows(
        chunks,
        encoder.encode_chunks,
        f"{key_schema}, copies long, number int, confirmed boolean, ids binary",
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "confirmed", "ids")))
    reassembled = map_partition_rows(
        encoded.groupBy("doc_id", "digest", "copies").agg(sorted_chunks),
        encoder.stitch,
        output_schema,
    )
    return map_texts(
        texts.filter(~is_long), encoder.encode_whole, output_schema, BATCH_BYTES
    ).union(reassembled)


def with_decoded(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the concatenated bytes of the tokens in ``token_ids``.

    The column is binary because a slice of token ids may end mid-character. It is null if ``token_ids`` is null or
    contains a null or unknown id.
    """
    tokens = pa.array(list(vocabulary.ranks), pa.binary())
    ranks = pa.array(list(vocabulary.ranks.values()), pa.int32())
    tokens_by_id = tokens.take(
        pc.index_in(pa.array(range(pc.max(ranks).as_py() + 2), pa.int32()), ranks)
    )
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(tokens_by_id)

    def decode_slice(token_ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        token_bytes = broadcast_tokens.value.take(
            np.minimum(ids, len(broadcast_tokens.value) - 1)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), token_bytes, mask=token_ids.is_null()
            ),
            b"",
        )

    @F.arrow_udf("binary")
    def decode_tokens(token_ids: pa.Array) -> pa.Array:
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                decode_slice(token_ids[row_slice], lengths[row_slice])
                for row_slice in slice_by_size(lengths)
            ]
        )

    return df.withColumn(
        "decoded", decode_tokens(F.col("token_ids").cast("array<int>"))
    )


class _ChunkEncoder:
    """The executor-side steps of ``encode``."""

    def __init__(
        self,
        tables: Broadcast,
        split: Callable[[str], list[str]],
        chunk_chars: int,
        overlap: int,
    ):
        self.tables, self.split = tables, split
        self.chunk_chars = chunk_chars
        self.overlap = overlap

    def encode_whole(self, batch: pa.RecordBatch) -> dict:
        pretokens = list(map(self.split, batch["text"].to_pylist()))
        ids = encode_pieces(list(chain.from_iterable(pretokens)), self.tables.value)
        offsets = ids.offsets[lengths_to_offsets(np.array(list(map(len, pretokens))))]
        return {
            "doc_id": batch["doc_id"],
            "token_ids": pa.ListArray.from_arrays(offsets, ids.values),
        }

    def cut(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            digest = sha256(text.encode()).digest()
            starts = range(0, max(1, len(text) - self.overlap), self.chunk_chars)
            for index, start in enumerate(starts):
                yield doc_id, digest, index, start == starts[-1], text[
                    start : start + self.chunk_chars + self.overlap
                ]

    def encode_chunks(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, digest, index, is_last, text, copies in rows:
            pretokens = self.split(text)
            boundaries = np.cumsum([0, *map(len, pretokens)])
            start = self._seam(text[: self.overlap]) if index else 0
            end = (
                len(text)
                if is_last
                else self.chunk_chars + self._seam(text[self.chunk_chars :])
            )
            start_index, end_index = np.searchsorted(boundaries, [start, end])
            confirmed = boundaries[start_index] == start and end in (
                boundaries if is_last else boundaries[:-2]
            )
            trimmed_pretokens = (
                pretokens[start_index:end_index]
                if confirmed
                else self.split(text[start:end])
            )
            yield doc_id, digest, copies, index, bool(confirmed), self._packed(
                trimmed_pretokens
            )

    def stitch(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        tokens_by_id = {}
        for doc_id, _, copies, chunks in rows:
            packed = [
                chunk["ids"]
                for chunk in takewhile(lambda chunk: chunk["confirmed"], chunks)
            ]
            if unconfirmed := b"".join(chunk["ids"] for chunk in chunks[len(packed) :]):
                tokens_by_id = tokens_by_id or {
                    rank: token for token, rank in self.tables.value["ranks"].items()
                }
                suffix = b"".join(
                    map(
                        tokens_by_id.get,
                        np.frombuffer(unconfirmed, TOKEN_ID_DTYPE).tolist(),
                    )
                ).decode()
                packed.append(self._packed(self.split(suffix)))
            ids = np.frombuffer(b"".join(packed), "<i4")
            for _ in range(copies):
                yield doc_id, ids

    def _packed(self, pretokens: list[str]) -> bytes:
        return (
            encode_pieces(pretokens, self.tables.value)
            .values.astype(TOKEN_ID_DTYPE)
            .tobytes()
        )

    def _seam(self, overlap_text: str) -> int:
        """Return the split point: the offset before the last two pre-tokens, which later text could still change."""
        return sum(map(len, self.split(overlap_text)[:-2]))
