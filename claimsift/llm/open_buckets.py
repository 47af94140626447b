"""Find the edges that the initial hub comparisons miss: those between non-hub nodes of a bucket.

A bucket is open (unresolved) while its non-hub nodes span multiple components. Open buckets are
grouped by their hub's component (the ``circle`` column), so a shingle set is shuffled once per group
rather than once per band. Each group is split into blocks of bounded size, and each task compares
one pair of blocks (a tile). Blocks from the hubs' own component, where large clusters of near
duplicates end up, are never compared with each other.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from claimsift.llm.components import relabel_nodes
from claimsift.llm.frames import stored
from claimsift.llm.words import distinct, lengths_to_offsets, ranges
from claimsift.sources.scratch import force_shuffle_join

SHINGLES_PER_BLOCK = 1_000_000
# Task cost is quadratic in the node count. Small sets therefore count as _LEAST_LOAD shingles, and
# a side with more than _HANDFUL nodes is split into up to _WAYS blocks even if it would fit in one.
_LEAST_LOAD = 500
_HANDFUL, _WAYS = 64, 12


def find_remaining_edges(
    star_edges: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    threshold_percent: int,
    shingles_per_block: int,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all components with similar nodes in a shared bucket."""
    labelled_nodes = star_edges.selectExpr(
        "bucket", "node", "node AS component", "hub AS circle"
    )
    labelled_nodes = stored(
        relabel_nodes(
            relabel_nodes(labelled_nodes, labels, "component"), labels, "circle"
        )
    )
    is_open = (F.min("component") != F.max("component")).alias("is_open")
    open_buckets = stored(
        labelled_nodes.groupBy("bucket").agg(is_open).filter("is_open")
    )
    members = stored(
        labelled_nodes.join(force_shuffle_join(open_buckets), "bucket", "left_semi")
        .groupBy("circle", "node", "component")
        .agg(collect_list("bucket").alias("buckets"))
        .join(force_shuffle_join(shingle_sets), "node")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, threshold_percent)

    tiles = _replicate_to_tiles(
        stored(_prune_unmatchable_nodes(members, threshold_percent)), shingles_per_block
    )
    return tiles.groupBy("circle", "low", "high").applyInArrow(
        find_edges, "a long, b long"
    )


def _prune_unmatchable_nodes(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop nodes with too many unshared shingles to reach the threshold with any other node.

    This empties the large buckets caused by a passage that many documents quote.
    """
    nodes_by_shingle = members.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    node_bounds = nodes_by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unshared_counts = (
        node_bounds.filter("node = last").groupBy("node").agg(count("*").alias("own"))
    )
    size = F.size("shingles").cast("long")
    with_counts = members.join(
        force_shuffle_join(stored(unshared_counts)), "node", "left"
    )
    return with_counts.filter(
        100 * (size - zeroifnull("own")) >= threshold_percent * size
    ).drop("own")


def _replicate_to_tiles(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Replicate each member to the block pairs (``low``, ``high``) that include its ``block``.

    Blocks of external nodes, those outside the hubs' component, are numbered first.
    """
    is_external = col("component") != col("circle")
    load = greatest(
        F.size("shingles"), lit(min(_LEAST_LOAD, shingles_per_block // _HANDFUL))
    )

    def count_blocks(condition: Column) -> Column:
        min_blocks = F.sum(when(condition, load)) / shingles_per_block
        return ceil(
            greatest(min_blocks, least(count_if(condition) / _HANDFUL, lit(_WAYS)))
        )

    block_counts = (
        count_blocks(is_external).alias("outside"),
        count_blocks(~is_external).alias("inside"),
    )
    with_counts = members.join(
        force_shuffle_join(stored(members.groupBy("circle").agg(*block_counts))),
        "circle",
    )

    num_external = col("outside")
    num_internal = col("inside")
    node_hash = xxhash64("node")
    block = when(is_external, pmod(node_hash, num_external)).otherwise(
        num_external + pmod(node_hash, num_internal)
    )
    paired_blocks = sequence(
        lit(0), num_external + when(is_external, num_internal).otherwise(0) - 1
    )
    other_block = explode(paired_blocks).alias("other")
    replicated = with_counts.select(*members.columns, block.alias("block"), other_block)
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_keys).drop("other")


def _find_tile_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    """Compare each low-block node with the high-block nodes in its buckets not yet connected to it."""
    nodes = tile["node"].to_numpy()
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy().copy()
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    in_hub = np.zeros(len(encoded.dictionary), bool)

    buckets = tile["buckets"].to_pylist()
    row_lists = defaultdict(list)
    for row in np.flatnonzero(block == tile["high"][0].as_py()).tolist():
        for bucket in buckets[row]:
            row_lists[bucket].append(row)
    rows_by_bucket = {bucket: np.array(rows) for bucket, rows in row_lists.items()}

    edges = []
    for hub in np.flatnonzero(block == tile["low"][0].as_py()).tolist():
        candidates = distinct(
            np.concatenate(
                [rows_by_bucket.get(bucket, [hub]) for bucket in buckets[hub]]
            )
        )
        candidates = candidates[component[candidates] != component[hub]]
        if not len(candidates):
            continue
        hub_shingles = shingles[offsets[hub] : offsets[hub + 1]]
        in_hub[hub_shingles] = True
        hits = in_hub[shingles[ranges(offsets[candidates], sizes[candidates])]]
        in_hub[hub_shingles] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            (100 + threshold_percent) * intersection_sizes
            >= threshold_percent * (sizes[candidates] + sizes[hub])
        ]
        if len(matches):
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            edges += [(nodes[hub], node) for node in nodes[matches[first_indices]]]
            component[np.isin(component, matched_components)] = component[hub]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
