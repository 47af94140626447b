"""Group near-duplicate documents using one-permutation MinHash LSH and star-graph candidate pairs.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further cost. Within each LSH bucket, every node's full shingle set is compared with that of one hub
node: n - 1 comparisons for n nodes. Two nodes can be similar to each other but not to their hub, so
buckets that still span multiple connected components are resolved with additional hubs. Bucket size
is not capped, and the groups are exactly those formed by all similar pairs that share a bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from claimsift.functions.vectors import to_vectors
from claimsift.llm import minhash
from claimsift.llm.components import connected_components, relabel_nodes
from claimsift.llm.frames import (
    materialize_lookup,
    map_bytes,
    stored,
    with_struct_fields,
)
from claimsift.llm.open_buckets import SHINGLES_PER_BLOCK, find_remaining_edges
from claimsift.llm.words import Words, to_list_array, lengths_to_offsets
from claimsift.sources.scratch import broadcast_if_small, force_shuffle_join


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for matching documents whose word-shingle Jaccard similarity reaches ``percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults, this false negative rate is about 2 in a million at the threshold and drops
    sharply above it.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    shingles_per_block: int = SHINGLES_PER_BLOCK

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError(f"cannot search for near duplicates with {self}")


DEFAULT_SETTINGS = NearDuplicateSettings()


def group_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Full
    texts are compared. A text shorter than one shingle is treated as a single shingle; a text that
    is null or has no words matches nothing. The similarity threshold is inclusive. Duplicate rows
    each get the same result. Rows with a null id are matched too, but null is never the id of a
    component that has a non-null id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _assign_components(docs, settings).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, unchanged, with exact copies deduplicated."""
    row_counts = (
        _assign_components(docs, settings)
        .groupBy("row", "kept")
        .agg(count("*").alias("copies"))
    )
    duplicates = stored(row_counts.filter(~col("kept") | (col("copies") > 1)))
    keyed_docs = docs.select(_row_key().alias("row"), struct("*").alias("doc"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicates.select("row")), "row", "left_anti"
    )
    repeated_keys = duplicates.filter("kept").select("row")
    if repeated_keys.isEmpty():
        return unique_docs.select("doc.*")
    repeated_docs = keyed_docs.join(
        broadcast_if_small(repeated_keys), "row", "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["row"])).select("doc.*")


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _assign_components(docs: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    texts = docs.select(_row_key().alias("row"), "text")
    sketches = stored(with_struct_fields(texts, _sketch(settings)).drop("text"))
    distinct_sets = sketches.filter("n_shingles > 0").groupBy("set_key")
    nodes = stored(
        distinct_sets.agg(
            F.min("row.doc_id").alias("doc_id"),
            F.min("row").alias("row"),
            first("buckets").alias("buckets"),
        ).withColumn("node", monotonically_increasing_id())
    )

    star_edges = stored(_build_star_edges(nodes))
    shingle_sets = stored(
        _candidate_shingle_sets(texts, nodes, star_edges, settings.shingle_words)
    )
    star_labels = connected_components(
        _verify_candidate_pairs(star_edges, shingle_sets, settings.percent)
    )
    remaining_edges = find_remaining_edges(
        star_edges,
        star_labels,
        shingle_sets,
        settings.percent,
        settings.shingles_per_block,
    )
    labels = connected_components(
        star_labels.selectExpr("node AS a", "component AS b").union(remaining_edges)
    )

    members = nodes.selectExpr("set_key", "doc_id", "node AS component")
    members = stored(relabel_nodes(members, labels, "component"))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    set_components = members.join(
        force_shuffle_join(stored(component_ids)), "component"
    ).drop("doc_id")
    rows = sketches.join(force_shuffle_join(set_components), "set_key", "left")
    component_id = coalesce("component_id", "row.doc_id")
    is_kept = component_id.eqNullSafe(col("row.doc_id"))
    return rows.select(
        "row", "n_shingles", component_id.alias("component_id"), is_kept.alias("kept")
    )


def _sketch(settings: NearDuplicateSettings) -> Column:
    def sketch_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = Words.of(texts).shingle_sets(settings.shingle_words)
        signatures = minhash.compute_signatures(
            shingle_sets, settings.bands * settings.band_rows
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_key": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": to_vectors(minhash.band_buckets(signatures, settings.bands)),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    schema = "n_shingles long, set_key binary, buckets array<long>"
    return map_bytes("text", sketch_shingles, schema)


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with its ``bucket``'s ``hub``: the lowest doc id, likely the original."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("age")
    members = nodes.select("node", sort_key, explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        min_by("node", "age").alias("hub"), count("*").alias("size")
    )
    hubs = materialize_lookup(buckets.filter("size > 1").drop("size"))
    return (
        members.join(hubs, "bucket")
        .filter("node != hub")
        .select("bucket", "hub", "node")
    )


def _candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, star_edges: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` only for nodes in a candidate pair, usually a small fraction of all."""

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        shingle_sets = Words.of(batch).shingle_sets(shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64), lengths_to_offsets(sizes)
        )

    candidate_nodes = star_edges.select(
        explode(array("hub", "node")).alias("node")
    ).distinct()
    candidate_keys = nodes.select("node", "row").join(
        force_shuffle_join(candidate_nodes), "node", "left_semi"
    )
    candidate_texts = texts.join(materialize_lookup(candidate_keys), "row")
    shingle_sets = candidate_texts.select(
        "node", map_bytes("text", compute_shingle_sets, "array<long>").alias("shingles")
    )
    return shingle_sets.dropDuplicates(["node"])


def _verify_candidate_pairs(
    star_edges: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    pairs = star_edges.selectExpr("hub AS a", "node AS b").distinct()
    for endpoint in ("b", "a"):
        endpoint_sets = shingle_sets.selectExpr(
            f"node AS {endpoint}", f"shingles AS set_{endpoint}"
        )
        pairs = pairs.join(force_shuffle_join(endpoint_sets), endpoint)
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    total_size = size("set_a").cast("long") + size("set_b")
    return pairs.filter(
        (100 + threshold_percent) * intersection_size >= threshold_percent * total_size
    )
