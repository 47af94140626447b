"""Search unresolved spans for sources that are missed when windows are paired with their origins.

A span is open (unresolved) while an earlier span could add to its repeated passages. Its probes are
tokens chosen so that any such source must contain at least one. The span is compared with a growing
number of the spans that contain those probes, until it is resolved or has been compared with all of
them. A large cluster of duplicates is therefore resolved by its first members, and a frequent line
surrounded by unique text has no probes. Only clusters of spans that fall just below the similarity
threshold need an all-pairs comparison.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from claimsift.llm.compact_windows import (
    PassageSettings,
    find_dense_matches,
    rolling_sums,
)
from claimsift.llm.frames import materialize_lookup, stored
from claimsift.llm.words import (
    Words,
    to_list_array,
    lengths_to_offsets,
    ranges,
    slice_batches,
)
from claimsift.sources.scratch import force_shuffle_join

_FIRST_LANES, _LANE_GROWTH = 4, 16
_SPAN_COLUMNS = ["doc_id", "start", "stop"]
_SOURCE_COLUMNS = ["source_id", "source_start", "source_stop"]


def with_remaining_passages(
    passages: DataFrame,
    spans: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    settings: PassageSettings,
) -> DataFrame:
    """Extend ``passages`` with those ``verify`` finds between materialized spans with excerpts."""
    tokens = _explode_tokens(spans, settings)
    pending = _with_known_tokens(spans, tokens, passages, settings)
    checked_pairs, num_buckets = [], _FIRST_LANES
    while not (pending := stored(_with_probes(pending, passages, settings))).isEmpty():
        pairs = _build_candidate_pairs(
            pending.select(*_SPAN_COLUMNS, inline("probes")), tokens, num_buckets
        )
        for previous_pairs in checked_pairs:
            pairs = pairs.join(
                force_shuffle_join(previous_pairs),
                _SPAN_COLUMNS + _SOURCE_COLUMNS,
                "left_anti",
            )
        checked_pairs.append(stored(pairs))
        passages = passages.unionByName(stored(verify(checked_pairs[-1])))
        pending = pending.filter(array_max("probes.holders") > num_buckets).drop(
            "probes"
        )
        num_buckets *= _LANE_GROWTH
    return passages


def select_probe_positions(
    frequencies: np.ndarray, is_covered: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return probe positions such that any source of an uncovered token must contain a probe.

    ``frequencies`` counts the spans containing each token, and is 0 if no earlier document has it.
    A source lacks at most ``max_missing`` tokens of a run, so it contains one of the
    ``max_missing + 1`` rarest. It also contains one of the tokens not yet covered by a passage.
    Each run uses whichever of these two sets has the lower total frequency.
    """
    run_length = settings.run_tokens
    max_missing = settings.missing_tokens
    is_known = frequencies > 0
    is_probe = np.zeros(len(frequencies), bool)
    is_matchable = np.zeros(len(frequencies), bool)
    for hits in find_dense_matches(is_known, settings):
        is_matchable[hits] = True
    is_pending = is_matchable & ~is_covered
    if is_pending.any():
        pending_cost = rolling_sums(frequencies * is_pending, run_length)
        runs = np.flatnonzero(
            (pending_cost > 0) & (rolling_sums(~is_known, run_length) <= max_missing)
        )
        by_rarity = np.argsort(
            sliding_window_view(frequencies, run_length)[runs], axis=1, kind="stable"
        )
        rarest = runs[:, None] + by_rarity[:, : max_missing + 1]
        use_rarest = frequencies[rarest].sum(axis=1) < pending_cost[runs]
        other_runs = runs[~use_rarest]
        is_probe[ranges(other_runs, np.full(len(other_runs), run_length))] = True
        is_probe &= is_pending
        is_probe[rarest[use_rarest]] = True
    return np.flatnonzero(is_probe & is_known)


def _explode_tokens(spans: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return one row per span and distinct ``token``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "excerpt"):
            shingle_sets = Words.of(batch["excerpt"]).shingle_sets(
                settings.shingle_words
            )
            rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
            tokens = pa.array(np.concatenate(shingle_sets).view(np.int64))
            yield batch.select(_SPAN_COLUMNS).take(rows).append_column("token", tokens)

    schema = spans.selectExpr(*_SPAN_COLUMNS, "bigint(null) AS token").schema
    return spans.select(*_SPAN_COLUMNS, "excerpt").mapInArrow(tokenize_batches, schema)


def _with_overlapping_passages(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``cuts`` column listing the passages that overlap each span."""
    passages_by_doc = passages.groupBy("doc_id").agg(
        collect_set(struct("start", "stop")).alias("cuts")
    )
    overlapping = F.filter(
        "cuts",
        lambda passage: (passage.start < col("stop")) & (passage.stop > col("start")),
    )
    joined = spans.join(force_shuffle_join(passages_by_doc), "doc_id", "left")
    return joined.withColumn("cuts", coalesce(overlapping, array()))


def _with_known_tokens(
    spans: DataFrame, tokens: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return spans not fully covered by a passage, with tokens ``known`` from earlier documents."""
    token_stats = tokens.groupBy("token").agg(
        F.min("doc_id").alias("earliest"), count("*").alias("holders")
    )
    shared_tokens = force_shuffle_join(stored(token_stats.filter("holders > 1")))
    is_covered = expr("exists(cuts, cut -> cut.start <= start AND cut.stop >= stop)")
    uncovered = stored(
        _with_overlapping_passages(spans, passages).filter(~is_covered).drop("cuts")
    )
    known_tokens = (
        _explode_tokens(uncovered, settings)
        .join(shared_tokens, "token")
        .filter("earliest < doc_id")
    )
    token_list = collect_list(struct("token", "holders")).alias("known")
    return uncovered.join(
        force_shuffle_join(known_tokens.groupBy(*_SPAN_COLUMNS).agg(token_list)),
        _SPAN_COLUMNS,
    )


def _with_probes(
    spans: DataFrame, passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the unresolved spans, with ``probes`` selected from their known tokens."""

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "excerpt"):
            words, known = Words.of(batch["excerpt"]), batch["known"].flatten()
            offsets = lengths_to_offsets(batch["known"].value_lengths().to_numpy())
            known_tokens, counts = (
                known.field(name).to_numpy() for name in ("token", "holders")
            )
            span_starts = batch["start"].to_pylist()
            overlapping = batch["cuts"].to_pylist()
            probe_indices = []
            for row, tokens in enumerate(words.shingle_runs(settings.shingle_words)):
                word_starts = (
                    span_starts[row]
                    + words.starts[words.offsets[row] : words.offsets[row + 1]]
                )
                is_retained = np.ones(len(word_starts), bool)
                for passage in overlapping[row]:
                    is_retained[
                        slice(
                            *np.searchsorted(
                                word_starts, [passage["start"], passage["stop"]]
                            )
                        )
                    ] = False
                is_covered = rolling_sums(is_retained, settings.shingle_words) == 0

                tokens = tokens.view(np.int64)
                order = offsets[row] + np.argsort(
                    known_tokens[offsets[row] : offsets[row + 1]]
                )
                indices = order[
                    np.minimum(
                        np.searchsorted(known_tokens[order], tokens), len(order) - 1
                    )
                ]
                frequencies = counts[indices] * (known_tokens[indices] == tokens)
                probe_indices.append(
                    np.unique(
                        indices[
                            select_probe_positions(frequencies, is_covered, settings)
                        ]
                    )
                )
            sizes = np.array(list(map(len, probe_indices)))
            probes = to_list_array(
                known.take(np.concatenate(probe_indices)), lengths_to_offsets(sizes)
            )
            with_probes = batch.append_column(
                "probes", probes.cast(batch["known"].type)
            )
            yield with_probes.drop_columns("cuts").filter(sizes > 0)

    schema = spans.withColumn("probes", col("known")).schema
    return _with_overlapping_passages(spans, passages).mapInArrow(select_probes, schema)


def _build_candidate_pairs(
    probes: DataFrame, tokens: DataFrame, num_buckets: int
) -> DataFrame:
    """Pair each span with the spans of earlier documents that contain its probes.

    If more than ``num_buckets`` spans contain a token, they are hashed into that many buckets and
    only the earliest span in each bucket is used.
    """
    postings = tokens.join(
        materialize_lookup(probes.select("token", "holders").distinct()), "token"
    )
    source = struct(
        *(
            col(span_col).alias(source_col)
            for span_col, source_col in zip(_SPAN_COLUMNS, _SOURCE_COLUMNS)
        )
    )
    bucket = pmod(xxhash64("doc_id"), lit(num_buckets))
    bucketed = postings.groupBy(
        "token", bucket, when(col("holders") <= num_buckets, source)
    )
    sources = stored(
        bucketed.agg(F.min(source).alias("source")).select("token", "source.*")
    )
    pairs = probes.join(force_shuffle_join(sources), "token").filter(
        "source_id < doc_id"
    )
    return pairs.select(*_SPAN_COLUMNS, *_SOURCE_COLUMNS).distinct()
