"""Test the containment search against a brute-force comparison of all document-item pairs."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pytest

from claimsift.llm import frames, jobs, jobs_sql
from claimsift.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from claimsift.sources import scratch
from tests.llm.corpus import (
    documents,
    replace_words,
    create_df,
    get_physical_plan,
    generate_random_text,
    get_ngrams,
    read_table_rows,
    read_document_texts,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def find_leaks_brute_force(texts: dict, items: dict) -> set[tuple]:
    def get_shingles(text: str | None, width: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(get_ngrams(words, min(width, len(words)))) if words else set()

    shingles_by_item = {
        item_id: get_shingles(text, 5) for item_id, text in items.items()
    }
    return {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, text in texts.items()
        for doc_shingles in [
            set().union(*(get_shingles(text, width) for width in range(1, 6)))
        ]
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and 4 * len(item_shingles & doc_shingles) >= 3 * len(item_shingles)
    }


@pytest.mark.parametrize(("votes", "broadcast_bytes"), [(1, 2**26), (3, -1)])
def test_finds_all_leaks_across_item_sizes_and_near_threshold(
    spark, monkeypatch, votes, broadcast_bytes
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(0)
    template = generate_random_text("template", 12)
    items = {
        size: generate_random_text(size, size)
        for size in (4, 5, 6, 8, 12, 20, 21, 36, 37, 68, 140, 300)
    }
    items |= {
        1000 + n: f"{template} {generate_random_text(('asked', n), 3 * n)}"
        for n in range(8)
    }
    texts = {}
    for doc_id in range(400):
        words = rng.choice(list(items.values())).split()
        excerpt = " ".join(words[rng.randint(0, len(words) // 3) :])
        excerpt = replace_words(
            excerpt, *rng.sample(range(len(words)), rng.randint(0, 1))
        )
        texts[doc_id] = (
            f"{generate_random_text(('before', doc_id), rng.choice([0, 9, 900]))} {excerpt}"
        )

    docs = documents(spark, texts.items())
    benchmark = create_df(spark, items.items(), ITEM_SCHEMA)
    leaks = find_leaks(docs, benchmark, LeakSettings(votes=votes)).collect()
    assert sorted(row[:4] for row in leaks) == sorted(
        find_leaks_brute_force(texts, items)
    )
    assert min(row.containment for row in leaks) == 0.75


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    item = generate_random_text("item", 14, "abcdefé")
    reformatted_item = item.upper().replace(" ", ",\n")
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (5, "clean"),
        (5, "clean"),
        (7, "b a"),
    ]
    contaminated_rows = [
        (3, f"{generate_random_text(0, 150_000)} ({reformatted_item})"),
        (None, item),
        (5, item),
        (5, item),
    ]
    contaminated_rows += [(6, "a b")]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows),
        "leaked",
        "doc",
        "item_id",
        "hash",
        "size",
    )
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "a b")]
    benchmark = with_conflicting_columns(
        create_df(spark, items, ITEM_SCHEMA), "doc_id", "item"
    )

    leaks = find_leaks(docs, benchmark).orderBy("doc_id").collect()
    assert leaks == [(doc_id, None, 10, 10, 1.0) for doc_id in (None, 3, 5)] + [
        (6, 3, 1, 1, 1.0)
    ]
    assert drop_contaminated(docs, benchmark).collect() == docs.take(len(clean_rows))


def test_items_shorter_than_a_shingle_require_full_match(spark):
    items = {size: generate_random_text(("short", size), size) for size in range(1, 7)}
    texts = {
        n: f"{generate_random_text(n, 20)} {item}, {generate_random_text(-n, 20)}"
        for n, item in items.items()
    }
    texts |= {10 + n: item for n, item in items.items()}
    texts |= {20 + n: replace_words(item, n - 1) for n, item in items.items()}
    expected = sorted(find_leaks_brute_force(texts, items))
    assert [row[:2] for row in expected] == [
        (base + n, n) for base in (0, 10) for n in items
    ]

    leaks_df = find_leaks(
        documents(spark, texts.items()), create_df(spark, items.items(), ITEM_SCHEMA)
    )
    assert sorted(row[:4] for row in leaks_df.collect()) == expected
    with duckdb.connect() as conn:
        conn.register(
            "documents", pa.table({"doc_id": [*texts], "text": [*texts.values()]})
        )
        conn.register(
            "benchmark", pa.table({"item_id": [*items], "text": [*items.values()]})
        )
        assert (
            sorted(row[:4] for row in conn.sql(jobs_sql.BENCHMARK_LEAKS).fetchall())
            == expected
        )


def test_handles_empty_input(spark):
    docs = documents(spark, [(1, generate_random_text(0, 9))])
    benchmark = create_df(spark, [(1, generate_random_text(0, 9))], ITEM_SCHEMA)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_job_finds_all_leaks_without_python_udfs_or_cross_joins(
    spark, medium_dir, monkeypatch
):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return scratch.materialize(df)

    monkeypatch.setattr(frames, "materialize", record_plan_and_materialize)
    result = jobs.benchmark_leaks(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )
    items = {
        row["item_id"]: row["text"] for row in read_table_rows(medium_dir, "benchmark")
    }
    expected = find_leaks_brute_force(read_document_texts(medium_dir), items)
    assert expected and {row[:4] for row in result.collect()} == expected
