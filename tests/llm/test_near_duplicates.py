"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from claimsift.llm import jobs, minhash
from claimsift.llm.components import connected_components
from claimsift.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from claimsift.llm.open_buckets import find_remaining_edges
from tests.llm.corpus import (
    find_connected_components,
    documents,
    replace_words,
    create_df,
    find_near_duplicate_groups,
    generate_random_text,
    get_shingles,
    read_document_texts,
    with_conflicting_columns,
)


def assert_exact_groups(rows: list, texts: dict) -> None:
    groups = find_near_duplicate_groups(texts)
    expected = [
        (n, len(get_shingles(texts[n])), groups[n], groups[n] == n)
        for n in sorted(texts)
    ]
    assert sorted(rows) == expected


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_bin_and_band_collision_rates_match_jaccard_similarity(union):
    """Small sets leave most bins empty, so this also covers densification."""
    hashes = np.random.default_rng(union).integers(0, 2**64, (400, union), np.uint64)
    full_signatures, subset_signatures = (
        minhash.compute_signatures(list(hashes[:, :n]), 240)
        for n in (union, union * 3 // 4)
    )
    assert all(
        np.isin(signature, set_hashes).all()
        for signature, set_hashes in zip(full_signatures, hashes, strict=True)
    )
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.01
    )
    shared_bands = minhash.band_buckets(full_signatures, 48) == minhash.band_buckets(
        subset_signatures, 48
    )
    assert shared_bands.mean() == pytest.approx(0.75**5, abs=0.02)
    assert shared_bands.any(axis=1).all()


@pytest.mark.parametrize("links_per_task", [40, 10**6])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = Random(0)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1300)]
    edges += [(rng.randint(-900, -1), rng.randint(-900, -1)) for _ in range(400)]
    labels = connected_components(
        create_df(spark, edges, "a long, b long"), links_per_task
    ).collect()
    nodes = {node for edge in edges for node in edge}
    expected = find_connected_components(nodes, edges)
    assert sorted(row.node for row in labels) == sorted(nodes)
    assert all(expected[node] == expected[component] for node, component in labels)
    assert len({row.component for row in labels}) == len(set(expected.values()))


@pytest.mark.parametrize("shingles_per_block", [25, 10**6])
def test_connects_similar_bucket_members_that_do_not_match_the_hub(
    spark, shingles_per_block
):
    rng = Random(0)
    shingle_sets = {node: set(rng.sample(range(16), 10)) for node in range(1, 41)}
    known_edges = [(0, 1), (0, 2), (0, 3), (0, 4), (7, 8)]
    new_edges = find_remaining_edges(
        create_df(
            spark,
            [(5, 0, node) for node in shingle_sets],
            "bucket long, hub long, node long",
        ),
        create_df(
            spark,
            [(node, root) for root, node in known_edges],
            "node long, component long",
        ),
        create_df(
            spark,
            [(n, list(shingles)) for n, shingles in shingle_sets.items()],
            "node long, shingles array<long>",
        ),
        75,
        shingles_per_block,
    ).collect()
    similar_pairs = {
        (a, b)
        for a in shingle_sets
        for b in shingle_sets
        if len(shingle_sets[a] & shingle_sets[b]) >= 9
    }
    assert new_edges and set(map(tuple, new_edges)) <= similar_pairs
    assert find_connected_components(
        range(41), [*known_edges, *new_edges]
    ) == find_connected_components(range(41), [*known_edges, *similar_pairs])


def test_groups_many_near_threshold_duplicates_exactly(spark, no_broadcasts):
    rng = Random(0)
    original = generate_random_text("original", 100)
    passage = generate_random_text("passage", 60)
    texts = [
        replace_words(original, *rng.sample(range(100), rng.randint(2, 3)))
        for _ in range(250)
    ]
    texts += [
        f"{passage} {generate_random_text(n, rng.randint(5, 30))}" for n in range(100)
    ]
    texts += [generate_random_text("copy", 30)] * 200 + [
        generate_random_text("tie", num_words) for num_words in (13, 16)
    ]
    texts += [
        " ".join(generate_random_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 12)
    ]
    rng.shuffle(texts)
    settings = NearDuplicateSettings(shingles_per_block=3000)
    rows = group_near_duplicates(documents(spark, enumerate(texts)), settings).collect()
    assert_exact_groups(rows, dict(enumerate(texts)))


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_random_text("long", 120_000)
    texts = [
        None,
        None,
        "",
        "",
        " \n",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b",
        "b a",
        "a " * 9,
        "a " * 5,
    ]
    texts += [
        long_text,
        generate_random_text("start", 5_000) + long_text,
        long_text[:20_000],
    ]
    texts = dict(enumerate(texts, -3))
    assert_exact_groups(
        group_near_duplicates(documents(spark, texts.items())).collect(), texts
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_random_text(1, 80)
    other_text = generate_random_text(2, 80)
    rows = [
        (4, text),
        (4, text),
        (None, text),
        (9, replace_words(text, 3)),
        (9, other_text),
        (None, "alone"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "doc", "kept", "node", "copies"
    )
    grouped_rows = group_near_duplicates(docs_df).collect()
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in grouped_rows
    ) == {
        (4, 4, True): 2,
        (None, 4, False): 1,
        (9, 4, False): 1,
        (9, 9, True): 1,
        (None, None, True): 1,
    }
    input_rows = docs_df.collect()
    assert Counter(drop_near_duplicates(docs_df).collect()) == Counter(
        [input_rows[0], *input_rows[4:]]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_groups(spark, medium_dir):
    rows = jobs.near_duplicate_groups(spark, medium_dir).collect()
    assert_exact_groups(rows, read_document_texts(medium_dir))
