"""Vectorized 64-bit hashing of words and word n-grams over batches of texts, using flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Word byte lookup tables: anything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert flat ``indices`` to row indices and positions within those rows."""
        rows = np.searchsorted(self.offsets, indices, "right") - 1
        return rows, indices - self.offsets[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def word_hashes(texts: pa.Array, is_word_byte: np.ndarray) -> RaggedArray:
    """Hash each text's words: the maximal runs of bytes where ``is_word_byte`` is true. Null texts give empty rows."""
    text_bytes = _to_space_terminated_bytes(texts)
    boundaries = np.flatnonzero(
        np.diff(is_word_byte.take(text_bytes.values), prepend=False)
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte chunks, mix each chunk with the remaining byte count, and sum the results.
    uint64_view = np.ndarray(
        len(text_bytes.values), "<u8", np.pad(text_bytes.values, (0, 8)), strides=(1,)
    )
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
    chunks = (
        uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
    )[np.cumsum(chunk_counts) - 1]
    return RaggedArray(
        np.diff(prefix_sums, prepend=np.uint64(0)),
        np.searchsorted(starts, text_bytes.offsets),
    )


def ngram_hashes(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each text's n-grams of ``size`` words. A shorter, non-empty text gives one hash of all its words."""
    lengths = words.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    hashes = padded.copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += padded[shift:]
    counts = np.maximum(lengths + pad_lengths - size + 1, 0)
    return RaggedArray(
        mix64(
            hashes[
                concat_ranges(lengths_to_offsets(lengths + pad_lengths)[:-1], counts)
            ]
        ),
        lengths_to_offsets(counts),
    )


def skipgram_hashes(words: RaggedArray, size: int) -> RaggedArray:
    """Hash n-grams that skip one word before their last. The same words hash identically in ``ngram_hashes``."""
    counts = np.maximum(words.lengths - size, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in (*range(size - 1), size):
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[shift:].take(starts)
    return RaggedArray(mix64(hashes), lengths_to_offsets(counts))


def _to_space_terminated_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes with a trailing space, so words never span text boundaries."""
    empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
    )
