"""One-permutation MinHash signatures with optimal densification (Shrivastava, ICML 2017)."""

import numpy as np

from claimsift.llm.words import GOLDEN_GAMMA, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_signatures(hash_sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Return one MinHash signature of ``num_bins`` values per set of hashes.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    Each hash is assigned to one bin, and each bin keeps its minimum. An empty bin follows its own
    probe sequence, which is the same for all sets, and copies the value of the first bin that was
    non-empty before densification.
    """
    sizes = np.array([len(hashes) for hashes in hash_sets])
    hashes = np.concatenate(hash_sets)
    min_hashes = np.full(len(hash_sets) * num_bins, _EMPTY_BIN)
    row_starts = np.repeat(np.arange(len(hash_sets)) * num_bins, sizes)
    np.minimum.at(min_hashes, row_starts + _bin_index(hashes, num_bins), hashes)

    is_filled = min_hashes != _EMPTY_BIN
    empty_slots = np.flatnonzero(~is_filled & np.repeat(sizes > 0, num_bins))
    empty_bins = empty_slots % num_bins
    probes = np.arange(num_bins, dtype=np.uint64)
    while len(empty_slots):
        probes += GOLDEN_GAMMA
        probed_slots = (
            empty_slots
            + (_bin_index(mix64(probes), num_bins) - np.arange(num_bins))[empty_bins]
        )
        is_hit = is_filled[probed_slots]
        min_hashes[empty_slots[is_hit]] = min_hashes[probed_slots[is_hit]]
        empty_slots = empty_slots[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return min_hashes.reshape(len(hash_sets), num_bins)


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature, together with its band index, to an LSH bucket."""
    buckets = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        buckets = mix64(buckets + values)
    return buckets.view(np.int64)


def _bin_index(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).astype(np.int64) * num_bins) >> 32
