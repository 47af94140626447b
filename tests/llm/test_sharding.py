"""Tests for Hilbert curve indexing, shard assignment and data skipping."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsift.llm import jobs, sharding
from claimsift.sources.outputs import OutputFolder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    read_document_texts,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(rows: list, num_shards: int) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve for row in rows] == sorted(row.curve for row in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "exp(id % 64) AS skewed", "lpad(id div 64, 2, '0') AS name"
    )
    outputs = OutputFolder(spark, str(tmp_path))
    assert_balanced_contiguous_shards(
        sharding.write_shards(grid_df, outputs, ["skewed", "name"], 16).collect(), 16
    )

    numeric_bounds = {"skewed": (0, 100)}
    name_bounds = {"name": ("20", "23")}
    range_filters = [numeric_bounds, name_bounds, numeric_bounds | name_bounds]
    assert [
        len(sharding.find_overlapping_shards(outputs, bounds))
        for bounds in range_filters
    ] == [4, 4, 1]
    assert [
        sharding.read_within_bounds(outputs, bounds).count() for bounds in range_filters
    ] == [5 * 64, 4 * 64, 5 * 4]


def test_each_file_holds_a_contiguous_curve_range(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = session.range(5000).selectExpr(
        "id AS doc_id", "id % 7 AS a", "id % 11 AS b"
    )
    written_df = sharding.write_shards(
        input_df, OutputFolder(session, str(tmp_path)), ["a", "b"], 3
    )
    is_contiguous = F.max("slot") - F.min("slot") + 1 == F.count("*")
    file_rows = written_df.groupBy("_metadata.file_path").agg(is_contiguous).collect()
    assert len(file_rows) > 3 and all(row[1] for row in file_rows)


def test_shards_are_balanced_despite_skew_nulls_and_duplicate_rows(spark):
    rows = [(n, "same", "en", "hot", 4) for n in range(5000)] + [(None,) * 5] * 700
    rows += [(1, "x" * 2_000_000, "de", None, 2_000_000), (2, "", None, "cold", 0)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "shard", "place", "row", "_slice"
    )
    assigned_rows = sharding.assign_shards(docs_df, jobs.SHARD_DIMENSIONS, 24).collect()
    assert_balanced_contiguous_shards(assigned_rows, 24)
    assert Counter(row[:5] for row in assigned_rows) == Counter(rows)
    assert all(
        row[name] == name
        for row in assigned_rows
        for name in ("place", "row", "odd.name")
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    docs_df = create_df(
        spark, [(n, "a", "en", "s", 1) for n in range(count)], DOCUMENT_SCHEMA
    )
    written_rows = sharding.write_shards(
        docs_df, OutputFolder(spark), jobs.SHARD_DIMENSIONS, 24
    ).collect()
    assert len(written_rows) == count
    assert_balanced_contiguous_shards(written_rows, 24)


def test_job_writes_every_text_unchanged(spark, medium_dir):
    rows = jobs.document_shards(spark, medium_dir).collect()
    assert_balanced_contiguous_shards(rows, 24)
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_document_texts(medium_dir).items()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
