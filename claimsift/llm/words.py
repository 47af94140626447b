"""Tokenize an Arrow batch of texts into words and word shingles, as flat arrays of 64-bit hashes.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. Null texts have no words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 512 * 1024
SLICE_ROWS = 2048

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slices(*columns: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of bounded size. A row larger than ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(sum(map(byte_lengths, columns)))
    start = 0
    while start < len(columns[0]):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def release_memory_after(batches: Iterable) -> Iterator:
    """Yield a task's batches, then release unused Arrow memory to the operating system.

    Workers are reused across tasks and would otherwise retain the peak memory of every stage.
    """
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.RecordBatch]:
    for batch in release_memory_after(batches):
        for row_slice in slices(*(batch[name] for name in text_columns)):
            yield batch[row_slice]


def join_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one space-delimited, space-padded UTF-8 buffer, with their offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return (
        b" ".join([b"", *parts, b""]),
        lengths_to_offsets(byte_lengths(texts) + 1) + 1,
    )


@dataclass(frozen=True)
class Words:
    """The flattened word hashes of a batch of texts. The words of text i start at ``offsets[i]``.

    ``starts`` and ``stops`` are each word's byte offsets within its own UTF-8 encoded text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        joined, text_starts = join_utf8(texts)
        padded = joined.lower() + b" " * 8
        codes = np.frombuffer(padded, np.uint8)
        is_space = (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2]
        offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
        hashes = _hash_byte_ranges(padded, starts, stops - starts)
        return cls(hashes, offsets, starts - base_offsets, stops - base_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at its text's end."""
        padding = width - 1
        positions = ranges(lengths_to_offsets(self.counts + padding)[:-1], self.counts)
        padded = np.zeros(
            len(self.hashes) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[positions] = self.hashes
        combined = np.zeros(len(padded) - padding, np.uint64)
        for step in range(width):
            combined *= GOLDEN_GAMMA
            combined += padded[step : step + len(combined)]
        return mix64(combined[positions])

    def shingle_runs(self, width: int) -> list[np.ndarray]:
        """Return each text's shingles in order. Non-empty texts under ``width`` words have one."""
        shingles = self.shingles(width)
        lengths = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return [
            shingles[i : i + n] for i, n in zip(self.offsets.tolist(), lengths.tolist())
        ]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingles in ascending order."""
        return [distinct(shingles) for shingles in self.shingle_runs(width)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Return whether the Jaccard similarity is at least ``percent``. Empty sets never match."""
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap > 0 and 100 * overlap >= percent * (len(left) + len(right) - overlap)


def _hash_byte_ranges(
    padded: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range as the sum of its 8-byte chunk hashes, salted by remaining length."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(chunks + bytes_left.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_ids] - 1) // 8
    ids = np.repeat(long_ids, extra_chunks)
    offsets = 8 * ranges(np.ones_like(long_ids), extra_chunks)
    np.add.at(hashes, ids, hash_chunks(starts[ids] + offsets, lengths[ids] - offsets))
    return hashes
