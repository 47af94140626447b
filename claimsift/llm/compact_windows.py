"""Compact windows (Peng, Wang and Deng, SIGMOD 2023) and pairwise text alignment.

Here a token is a word shingle, and a run is a token sequence of the minimum passage length. For a
given hash function, each node of the tokens' Cartesian tree represents all runs that lie within its
subtree and contain the node, since they share its token as their min-hash. Only subtrees at least
one run long are kept, so n tokens with a run length of t produce about 2n / t windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from claimsift.llm.words import (
    Words,
    meets_jaccard_threshold,
    to_list_array,
    distinct,
    mix64,
)

WINDOW_SCHEMA = "key array<long>, start array<int>, until array<int>, stop array<int>"

# Break ties by hashed position within the text, which keeps the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for duplicate passage detection.

    Passages have at least ``min_words`` words. A pair is a candidate if ``votes`` of ``hashes``
    min-hashes match, and a duplicate if the Jaccard similarity of its shingles reaches ``percent``.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 75
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.votes <= self.hashes
            and 0 < self.percent <= 100
        ):
            raise ValueError(f"cannot search for passages with {self}")

    @property
    def run_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def missing_tokens(self) -> int:
        """The maximum number of a run's tokens that can be missing from a similar run."""
        return self.run_tokens * (100 - self.percent) // (100 + self.percent)


def find_wide_subtrees(
    values: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Build the Cartesian trees of the sorted, disjoint ranges ``values[left:right]`` level by level.

    Returns three rows (``left``, ``root`` and ``right``) with a column for each subtree of at least
    ``width`` nodes. Values are compared by their upper 32 bits.
    """
    sort_keys = np.append(values & _HIGH_32_MASK, _HIGH_32_MASK)
    range_starts = np.repeat(
        np.append(0, left), np.diff(left, prepend=0, append=len(sort_keys))
    )
    sort_keys |= (np.arange(len(sort_keys)) - range_starts).astype(
        np.uint32
    ) * np.uint32(_HASH_MULTIPLIER)
    bounds = np.column_stack([left, right])
    levels = [np.zeros((0, 3), np.int64)]
    while len(bounds := bounds[bounds[:, 1] - bounds[:, 0] >= width]):
        min_keys = np.minimum.reduceat(sort_keys[: bounds[-1, 1] + 1], bounds.ravel())[
            ::2
        ]
        root = range_starts[bounds[:, 0]] + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        child_bounds = np.column_stack([bounds[:, 0], root, root + 1, bounds[:, 1]])
        levels.append(child_bounds[:, [0, 1, 3]])
        bounds = child_bounds.reshape(-1, 2)
    return np.concatenate(levels).T


def compact_windows(texts: pa.Array, settings: PassageSettings) -> pa.StructArray:
    """Return a ``WINDOW_SCHEMA`` struct per text, with an entry per window of each hash function.

    ``key`` is the min-hash. The window's runs begin in the byte range [``start``, ``until``), and
    the last one ends at ``stop``. For each hash function, every run is in exactly one window.
    """
    words = Words.of(texts)
    width = settings.run_tokens
    tokens = words.shingles(settings.shingle_words)
    ends = words.offsets[1:] - settings.shingle_words + 1
    windows_per_hash = []
    for multiplier in mix64(
        np.arange(1, settings.hashes + 1, dtype=np.uint64)
    ) | np.uint64(1):
        hashes = tokens * multiplier
        left, root, right = find_wide_subtrees(hashes, words.offsets[:-1], ends, width)
        first = np.maximum(left, root - width + 1)
        last = np.minimum(root, right - width)
        windows_per_hash.append(np.stack([hashes[root].view(np.int64), first, last]))
    windows = np.concatenate(windows_per_hash, axis=1)
    key, first, last = windows[:, np.argsort(windows[1], kind="stable")]

    fields = {
        "key": key,
        "start": words.starts[first].astype(np.int32),
        "until": words.starts[last + 1].astype(np.int32),
        "stop": words.stops[last + settings.min_words - 1].astype(np.int32),
    }
    offsets = np.searchsorted(first, words.offsets)
    return pa.StructArray.from_arrays(
        [to_list_array(f, offsets) for f in fields.values()], fields
    )


def rolling_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum each sliding window of ``width`` values. For tokens, this gives each run's fingerprint."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return prefix_sums[width:] - prefix_sums[:-width]


def find_dense_matches(
    is_match: np.ndarray, settings: PassageSettings
) -> list[np.ndarray]:
    """Group matched token positions by span of mostly matching runs, dropping groups under a run long."""
    width = settings.run_tokens
    spans = _merge_runs(
        rolling_sums(~is_match, width) <= settings.missing_tokens, width
    )
    hits_per_span = (
        start + np.flatnonzero(is_match[start:stop]) for start, stop in spans
    )
    return [hits for hits in hits_per_span if hits[-1] + 1 - hits[0] >= width]


def find_repeated_spans(
    query: np.ndarray, source: np.ndarray, settings: PassageSettings
) -> list[tuple[int, int]]:
    """Return the token spans of ``query`` that are verified near-duplicates of a span of ``source``.

    Runs whose tokens mostly occur in the source are merged, trimmed to the matched tokens, and
    compared with the corresponding source span. If that check fails, as it can when the matches are
    scattered across the source, each segment is compared with its own source span, and runs that
    occur in full in the source are always included. The returned spans may overlap.
    """
    width = settings.run_tokens
    percent = settings.percent
    if min(len(query), len(source)) < width:
        return []
    if np.array_equal(query, source):
        return [(0, len(query))]
    sort_order = np.argsort(source, kind="stable")
    source_pos = sort_order[
        np.minimum(np.searchsorted(source[sort_order], query), len(source) - 1)
    ]
    is_match = source[source_pos] == query

    spans = []
    for hits in find_dense_matches(is_match, settings):
        start, stop = int(hits[0]), int(hits[-1]) + 1
        source_span = source[source_pos[hits].min() : source_pos[hits].max() + 1]
        if meets_jaccard_threshold(
            distinct(query[start:stop]), distinct(source_span), percent
        ):
            spans.append((start, stop))
        else:
            spans += _split_into_similar_spans(
                query, source, sort_order, hits, settings
            )
            is_full_match = np.isin(
                rolling_sums(query[start:stop], width), rolling_sums(source, width)
            )
            spans += [
                (start + a, start + b) for a, b in _merge_runs(is_full_match, width)
            ]
    return spans


def _split_into_similar_spans(
    query: np.ndarray,
    source: np.ndarray,
    sort_order: np.ndarray,
    hits: np.ndarray,
    settings: PassageSettings,
) -> list[tuple[int, int]]:
    """Split ``hits`` at the largest gap until each segment is similar or shorter than a run.

    A split can fall inside a similar run, so the remaining hits are then checked run by run.
    """
    width = settings.run_tokens
    source_pos = _align_hits(query, source, sort_order, hits, width)
    gaps = np.abs(np.diff(source_pos) - 1) + np.diff(hits) - 1
    spans, is_uncovered = [], np.ones(len(hits), bool)

    def add_if_similar(first: int, end: int) -> bool:
        start = int(hits[first])
        stop = int(hits[end - 1]) + 1
        source_span = source[
            source_pos[first:end].min() : source_pos[first:end].max() + 1
        ]
        if not meets_jaccard_threshold(
            distinct(query[start:stop]), distinct(source_span), settings.percent
        ):
            return False
        spans.append((start, stop))
        is_uncovered[first:end] = False
        return True

    stack = [(0, len(hits))]
    while stack:
        first, end = stack.pop()
        is_long_enough = hits[end - 1] + 1 - hits[first] >= width
        if is_long_enough and not add_if_similar(first, end):
            split_at = first + 1 + int(gaps[first : end - 1].argmax())
            stack += [(split_at, end), (first, split_at)]

    ends = np.searchsorted(hits, hits + width - 1) + 1
    for first, end in enumerate(ends[ends <= len(hits)].tolist()):
        if is_uncovered[first:end].any():
            add_if_similar(first, end)
    return spans


def _align_hits(
    query: np.ndarray,
    source: np.ndarray,
    sort_order: np.ndarray,
    hits: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each hit's position in ``source``. ``sort_order`` is the argsort of ``source``.

    If a token occurs more than once, prefer the position that directly follows the previous hit,
    and otherwise the one with the most matches among the ``width`` tokens on either side.
    """
    sorted_source = source[sort_order]
    low, high = (
        np.searchsorted(sorted_source, query[hits], side) for side in ("left", "right")
    )
    source_pos = sort_order[low]
    for i in np.flatnonzero(high - low > 1).tolist():
        hit, next_pos = hits[i], source_pos[i - 1] + 1
        if (
            i
            and hits[i - 1] == hit - 1
            and next_pos < len(source)
            and source[next_pos] == query[hit]
        ):
            source_pos[i] = next_pos
            continue
        candidates = sort_order[low[i] : high[i]]
        offsets = np.arange(max(-width, -hit), min(width, len(query) - hit))
        matches = (
            source.take(candidates[:, None] + offsets, mode="clip")
            == query[hit + offsets]
        )
        source_pos[i] = candidates[matches.sum(axis=1).argmax()]
    return source_pos


def _merge_runs(is_run_start: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs, given a mask of their start positions, into spans."""
    starts = np.flatnonzero(is_run_start)
    if not len(starts):
        return []
    groups = np.split(starts, np.flatnonzero(starts[1:] - starts[:-1] > width) + 1)
    return [(int(group[0]), int(group[-1]) + width) for group in groups]
