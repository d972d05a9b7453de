"""SuperMinHash signatures (Ertl, "SuperMinHash - A New Minwise Hashing Algorithm", 2017) and LSH band keys."""

import numpy as np

from tallyhouse.llm.hashing import GOLDEN_RATIO_64, RaggedArray, mix64

EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. Slots match with probability equal to the Jaccard similarity.

    Each element generates its own permutation of the slots and gives its j-th slot the candidate value j plus a
    random fraction, in 32-bit fixed point. Each slot keeps its minimum. Since an element ranks low in only a few
    slots, the minima are spread over the elements more evenly than with independent hashes, which halves the
    variance for small sets.

    All sets are processed together in growing batches of ranks. A set is finished once all its slots are filled,
    since later ranks cannot produce a smaller value.
    """
    signatures = np.full((len(sets), size), EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners
    swaps = np.empty((0, len(elements)), np.uint16)
    while len(elements):
        start_rank = len(swaps)
        ranks = np.arange(
            start_rank, min(size, start_rank + 1 + start_rank // 2), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (ranks + 1) * GOLDEN_RATIO_64)
        slots = (ranks + ((hashes & 0xFFFFFFFF) * (size - ranks) >> 32)).astype(
            np.uint16
        )
        swaps = np.vstack([swaps, slots])
        # Undo the earlier Fisher-Yates swaps to find the slot at each sampled position without storing a permutation.
        for prev_rank in reversed(range(len(swaps) - 1)):
            later_slots = slots[max(0, prev_rank + 1 - start_rank) :]
            later_slots[later_slots == swaps[prev_rank]] = prev_rank
        np.minimum.at(
            signatures.reshape(-1),
            (set_indices * size + slots).ravel(),
            (ranks << 32 | hashes >> 32).ravel(),
        )
        active = np.flatnonzero((signatures == EMPTY_SLOT).any(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        swaps = swaps.take(active, axis=1)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal bands, and hash each band together with its index."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for slot_values in np.moveaxis(
        signatures.reshape(len(signatures), num_bands, -1), 2, 0
    ):
        keys = mix64(keys * GOLDEN_RATIO_64 + slot_values)
    return keys.view(np.int64)
