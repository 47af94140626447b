"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Each compact window is paired with the origin of its MinHash key: the window with that key in the
earliest document. A passage that occurs in a million documents therefore produces a million pairs.
An interval join per document pair finds the spans where windows from enough hash functions overlap,
and these candidates are verified against the texts.

A document that quotes only part of a passage can be the origin of its MinHash keys, which prevents
the full copies from being paired. Spans where this may have happened are compared with each other
using the same similarity test (see ``open_stretches``). As a result, no run of the minimum passage
length remains intact in two documents. Near duplicates are detected with a probability that
increases with their similarity and length, regardless of which other documents quote them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    inline,
    length,
    lit,
    min_by,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from claimsift.llm.compact_windows import (
    WINDOW_SCHEMA,
    PassageSettings,
    compact_windows,
    find_repeated_spans,
)
from claimsift.llm.frames import (
    let,
    materialize_lookup,
    map_bytes,
    stored,
    unique_column_name,
    with_struct_fields,
)
from claimsift.llm.open_stretches import with_remaining_passages
from claimsift.llm.words import Words, slice_batches
from claimsift.sources.scratch import force_shuffle_join

DEFAULT_SETTINGS = PassageSettings()

_PASSAGES_TYPE = "array<struct<start: long, stop: long, source_id: long>>"


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``passages`` and ``removed_chars`` columns.

    Passages are detected by ``find_repeated_passages``. All rows are kept, as is the whitespace
    around each passage. A null text remains null. Other columns are preserved unless they share a
    name with an added column.
    """
    join_key = unique_column_name(docs, "owner")
    spans_col = unique_column_name(docs, "spans")
    sorted_spans = sort_array(collect_list(struct("start", "stop", "source_id")))
    passages = find_repeated_passages(docs, settings)
    passages_by_doc = passages.groupBy(col("doc_id").alias(join_key)).agg(
        sorted_spans.alias(spans_col)
    )
    joined = docs.join(
        materialize_lookup(passages_by_doc), col("doc_id") == col(join_key), "left"
    )

    def build_result(cleaned_text: Column) -> Column:
        removed_chars = zeroifnull(length("text") - length(cleaned_text)).cast("long")
        return struct(
            cleaned_text.alias("text"),
            coalesce(spans_col, array().cast(_PASSAGES_TYPE)).alias("passages"),
            removed_chars.alias("removed_chars"),
        )

    text = col("text")
    cleaned_text = when(col(spans_col).isNull(), text).otherwise(
        _remove_passages(text, col(spans_col))
    )
    return with_struct_fields(joined, let(cleaned_text, build_result)).drop(
        join_key, spans_col
    )


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``stop`` and ``source_id`` for each repeated passage.

    ``start`` and ``stop`` are UTF-8 byte offsets. The source is a document with a smaller id;
    overlapping passages are merged and take the smallest source id. Full texts are searched, and
    repeats within one document are ignored. Null, empty and short texts have no passages. Rows with
    the same id and text count once. Rows whose id is null or maps to multiple distinct texts cannot
    be ordered and are excluded. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    matches = stored(_match_windows(texts, settings))
    verify = partial(_verify_candidates, texts=texts, settings=settings)
    verified = stored(verify(_find_candidates(matches, settings.votes)))
    unresolved = stored(
        _with_excerpts(_find_unresolved_spans(matches, settings), texts)
    )
    return _merge_overlapping_passages(
        with_remaining_passages(verified, unresolved, verify, settings)
    )


def _match_windows(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the windows whose key occurs in multiple documents, joined with that key's origin."""

    def compute_windows(batch: pa.Array) -> pa.Array:
        return compact_windows(batch, settings)

    hashed = texts.withColumn("text_hash", xxhash64("text"))
    window_arrays = map_bytes("text", compute_windows, WINDOW_SCHEMA)
    windows_by_text = stored(with_struct_fields(hashed, window_arrays).drop("text"))
    has_conflict = (F.min("text_hash") != F.max("text_hash")).alias("differs")
    ambiguous_ids = materialize_lookup(
        windows_by_text.groupBy("doc_id").agg(has_conflict).filter("differs")
    )
    windows = windows_by_text.join(ambiguous_ids, "doc_id", "left_anti").select(
        "doc_id", inline(arrays_zip("key", "start", "until", "stop"))
    )

    # Pack both offsets into one long so that this aggregation, the largest, stays hash-based.
    packed_offsets = shiftleft(col("start").cast("long"), 32) + col("stop")
    key_stats = windows.groupBy("key").agg(
        F.min("doc_id").alias("source_id"),
        min_by(packed_offsets, "doc_id").alias("origin"),
        F.max("doc_id").alias("latest"),
        (count("*") > 2).alias("is_crowded"),
    )
    origins = stored(key_stats.filter("source_id < latest").drop("latest"))
    return windows.join(force_shuffle_join(origins), "key").distinct().drop("key")


def _sweep_intervals(
    intervals: DataFrame, *partition_cols: str
) -> tuple[DataFrame, WindowSpec]:
    """Return sweep-line events and the window spec that orders them.

    Each interval emits an event ``at`` its ``start`` and its ``until``. ``depth`` is the total
    weight of the intervals open after that event.
    """
    endpoints = array(
        struct(col("start").alias("at"), col("weight").alias("step")),
        struct(col("until").alias("at"), (-col("weight")).alias("step")),
    )
    window_spec = Window.partitionBy(*partition_cols).orderBy("at", desc("step"))
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    events = intervals.select("*", inline(endpoints)).withColumn(
        "depth", F.sum("step").over(cumulative_window)
    )
    return events, window_spec


def _find_candidates(matches: DataFrame, min_votes: int) -> DataFrame:
    """Return contiguous spans of windows matched to one source, with peak overlap >= ``min_votes``."""
    intervals = matches.filter("doc_id != source_id").withColumn("weight", lit(1))
    events, window_spec = _sweep_intervals(intervals, "doc_id", "source_id")
    is_span_start = col("depth") == col("step")
    span_id = count_if(is_span_start).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    events_by_span = events.withColumn("stretch", span_id).groupBy(
        "doc_id", "source_id", "stretch"
    )
    return events_by_span.agg(
        F.max("depth").alias("votes"),
        F.min("at").alias("start"),
        F.max("stop").alias("stop"),
        F.min(shiftright("origin", 32)).cast("int").alias("source_start"),
        F.max(col("origin").bitwiseAND(2**32 - 1)).cast("int").alias("source_stop"),
    ).filter(col("votes") >= min_votes)


def _with_excerpts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the bytes from ``start`` to ``stop`` of document ``doc_id`` as ``excerpt``."""
    encoded = texts.select("doc_id", col("text").cast("binary").alias("bytes"))
    excerpt = col("bytes").substr(col("start") + 1, col("stop") - col("start"))
    return (
        encoded.join(materialize_lookup(spans), "doc_id")
        .withColumn("excerpt", excerpt)
        .drop("bytes")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Compare each candidate's text with its source and return the repeated passages."""
    spans = candidates.selectExpr(
        "struct(doc_id, source_id, start, source_start) AS pair",
        "stack(2, true, doc_id, start, stop, false, source_id, source_start, source_stop)"
        " AS (is_own, doc_id, start, stop)",
    )
    side_filters = (("own", col("is_own")), ("source", ~col("is_own")))
    excerpts = [
        first(when(condition, col("excerpt")), True).alias(name)
        for name, condition in side_filters
    ]
    pairs = _with_excerpts(spans, texts).groupBy("pair").agg(*excerpts)
    columns = ["doc_id", "source_id", "start", "stop"]

    def align_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "own", "source"):
            doc_words, source_words = Words.of(batch["own"]), Words.of(batch["source"])
            token_pairs = zip(
                *(
                    words.shingle_runs(settings.shingle_words)
                    for words in (doc_words, source_words)
                )
            )
            repeated_spans = [
                (row, *span)
                for row, token_pair in enumerate(token_pairs)
                for span in find_repeated_spans(*token_pair, settings)
            ]
            rows, token_starts, token_stops = (
                np.array(repeated_spans, np.int64).reshape(-1, 3).T
            )
            token_starts = token_starts + doc_words.offsets[rows]
            token_stops = token_stops + doc_words.offsets[rows]
            byte_offsets = (
                doc_words.starts[token_starts],
                doc_words.stops[token_stops + settings.shingle_words - 2],
            )
            doc_id, source_id, excerpt_start = (
                batch[name].to_numpy()[rows] for name in columns[:3]
            )
            yield pa.record_batch(
                [
                    doc_id,
                    source_id,
                    *(excerpt_start + offset for offset in byte_offsets),
                ],
                columns,
            )

    schema = ", ".join(f"{name} long" for name in columns)
    return pairs.select("pair.*", "own", "source").mapInArrow(align_excerpts, schema)


def _find_unresolved_spans(matches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return contiguous spans of shared windows where a run may have an unpaired copy or source.

    Such runs match under ``votes`` hash functions. A vote can only be missed if one of those keys
    also occurs in a third window. Runs inside a detected passage are included, since they can be
    the source of other passages.
    """
    events, window_spec = _sweep_intervals(
        matches.withColumn("weight", lit(1)), "doc_id"
    )
    cumulative_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    running_counts = {
        "stretch": count_if(col("depth") == col("step")).over(cumulative_window),
        "crowded": F.sum(col("step") * col("is_crowded").cast("int")).over(
            cumulative_window
        ),
    }
    is_unresolved = (col("depth") >= settings.votes) & (col("crowded") > 0)
    events_by_span = events.withColumns(running_counts).groupBy("doc_id", "stretch")
    spans = events_by_span.agg(
        F.min("at").alias("start"),
        F.max("stop").alias("stop"),
        bool_or(is_unresolved).alias("is_doubtful"),
    )
    return spans.filter("is_doubtful").select("doc_id", "start", "stop")


def _merge_overlapping_passages(passages: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = passages.distinct().withColumn(
        "is_apart", col("start") > prev_max_stop
    )
    with_group_ids = with_gap_flags.withColumn(
        "number", count_if("is_apart").over(window_spec)
    )
    merged = with_group_ids.groupBy("doc_id", "number").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        F.min("source_id").alias("source_id"),
    )
    return merged.drop("number")


def _remove_passages(text: Column, passages: Column) -> Column:
    def concat_remaining_segments(encoded: Column) -> Column:
        starts = array_prepend(passages["stop"].cast("array<int>"), 0)
        stops = array_append(passages["start"].cast("array<int>"), length(encoded))
        segments = zip_with(
            starts,
            stops,
            lambda start, stop: encoded.substr(start + 1, stop - start).cast("string"),
        )
        return array_join(segments, "")

    return let(text.cast("binary"), concat_remaining_segments)
