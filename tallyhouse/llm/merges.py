"""Byte-pair encoding (BPE) merges, vectorized over the distinct pre-tokens of a batch.

Within each pre-token, the adjacent pair with the lowest rank is merged, leftmost first, until no merge is possible.
"""

import heapq

import numpy as np
import pyarrow as pa

from tallyhouse.llm.hashing import RaggedArray, lengths_to_offsets, concat_ranges

# Vectorized merging takes up to one array pass per byte of the longest piece, so pieces longer than this use a heap.
SHORT_PIECE_BYTES = 48

# Sentinel used both as the end-of-piece marker and as the rank of a pair that cannot merge.
_NO_RANK = (1 << 31) - 1


def build_merge_tables(ranks: dict[bytes, int]) -> dict:
    """Build the lookup tables: ``ranks``, plus arrays of each byte's id and of all mergeable id pairs, sorted."""
    pairs = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pair_keys, pair_ranks = np.array(
        [*pairs, (_NO_RANK << 32 | _NO_RANK, _NO_RANK)]
    ).T.copy()
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    tables = {
        "ranks": ranks,
        "byte_ids": byte_ids,
        "pair_keys": pair_keys,
        "pair_ranks": pair_ranks,
    }
    return tables | {
        "byte_pair_ranks": _lookup_pair_ranks(byte_ids[:, None], byte_ids, tables)
    }


def encode_pieces(pieces: list[str], tables: dict) -> RaggedArray:
    """Return the token ids of each piece."""
    dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
    distinct = dict_encoded.dictionary.to_pylist()
    ranks = tables["ranks"]
    use_heap = np.array(
        [piece in ranks or len(piece) > SHORT_PIECE_BYTES for piece in distinct], bool
    )
    vectorized_ids = _merge_vectorized(
        [distinct[i] for i in np.flatnonzero(~use_heap).tolist()], tables
    )
    heap_ids = [
        merge_by_heap(distinct[i], ranks) for i in np.flatnonzero(use_heap).tolist()
    ]
    ids = np.concatenate(
        [
            vectorized_ids.values,
            [token for piece_ids in heap_ids for token in piece_ids],
        ]
    ).astype(np.int32)
    lengths = np.concatenate([vectorized_ids.lengths, list(map(len, heap_ids))]).astype(
        np.int64
    )
    rows = np.argsort(np.argsort(use_heap, kind="stable"))[
        dict_encoded.indices.to_numpy()
    ]
    return RaggedArray(
        ids[concat_ranges(lengths_to_offsets(lengths)[rows], lengths[rows])],
        lengths_to_offsets(lengths[rows]),
    )


def merge_by_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return the token ids of a single piece of any length, using a min-heap of candidate merges."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := ranks.get(piece[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := ranks.get(piece[start : token_end[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, end, token_end[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(token_end) if end]


def _merge_vectorized(pieces: list[bytes], tables: dict) -> RaggedArray:
    """Encode all pieces together, applying the next merge of every piece in each pass."""
    raw = np.frombuffer(b" ".join([*pieces, b""]), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    ids = tables["byte_ids"][raw]
    ranks = tables["byte_pair_ranks"][raw, np.roll(raw, -1)]
    ends = np.cumsum(sizes) - 1
    ids[ends] = ranks[ends] = ranks[ends - 1] = _NO_RANK
    while len(ids):
        best = np.minimum.reduceat(
            ranks << 32 | np.arange(len(ids)), lengths_to_offsets(sizes)[:-1]
        )
        can_merge = best >> 32 != _NO_RANK
        if not len(pos := best[can_merge] & _NO_RANK):
            break
        ids[pos] = ranks[pos]
        ranks[pos - 1], ranks[pos] = _lookup_pair_ranks(
            ids[pos - 1], ids[pos], tables
        ), _lookup_pair_ranks(ids[pos], ids[pos + 2], tables)
        ids = np.delete(ids, pos + 1)
        ranks = np.delete(ranks, pos + 1)
        sizes = sizes - can_merge
    return RaggedArray(ids[ids != _NO_RANK], lengths_to_offsets(sizes - 1))


def _lookup_pair_ranks(left: np.ndarray, right: np.ndarray, tables: dict) -> np.ndarray:
    keys = left << 32 | right
    indices = np.searchsorted(tables["pair_keys"], keys)
    return np.where(
        tables["pair_keys"][indices] == keys, tables["pair_ranks"][indices], _NO_RANK
    )
