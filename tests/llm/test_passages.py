"""Tests for repeated passage removal, and for compact windows against a naive sliding window."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from claimsift.llm import jobs
from claimsift.llm.compact_windows import (
    PassageSettings,
    compact_windows,
    find_repeated_spans,
    find_wide_subtrees,
)
from claimsift.llm.passages import remove_repeated_passages
from claimsift.llm.words import Words
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_random_text,
    get_ngrams,
    get_shingles,
    read_document_texts,
    with_conflicting_columns,
    split_words,
)


def assert_only_repeated_passages_removed(rows: list, texts: dict) -> None:
    """Assert that no 50-gram remains in two documents and each removed span repeats earlier text."""
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    retained_ngrams, seen_shingles = set(), set()
    for row in sorted(rows, key=lambda row: row.doc_id):
        text_bytes = texts[row.doc_id].encode()
        bounds = [
            0,
            *(offset for passage in row.passages for offset in passage[:2]),
            len(text_bytes),
        ]
        segments = [
            text_bytes[start:stop].decode() for start, stop in zip(bounds, bounds[1:])
        ]
        assert (row.text, row.removed_chars) == (
            "".join(segments[::2]),
            len("".join(segments[1::2])),
        )
        for removed_text, passage in zip(segments[1::2], row.passages, strict=True):
            assert (
                len(split_words(removed_text)) >= 50 and passage.source_id < row.doc_id
            )
            assert len(get_shingles(removed_text) & seen_shingles) >= 0.75 * len(
                get_shingles(removed_text)
            )
        doc_ngrams = {
            hash(ngram)
            for segment in segments[::2]
            for ngram in get_ngrams(split_words(segment), 50)
        }
        assert not doc_ngrams & retained_ngrams, row.doc_id
        retained_ngrams |= doc_ngrams
        seen_shingles |= get_shingles(texts[row.doc_id])


def cut_texts(spark, texts: list[str]) -> list[str]:
    rows = (
        remove_repeated_passages(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert_only_repeated_passages_removed(rows, dict(enumerate(texts)))
    return [row.text for row in rows]


def test_wide_subtrees_match_recursive_cartesian_tree():
    values = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)

    def find_subtrees(left: int, right: int) -> list[tuple]:
        if right - left < 7:
            return []
        root = left + int(values[left:right].argmin())
        return [
            (left, root, right),
            *find_subtrees(left, root),
            *find_subtrees(root + 1, right),
        ]

    actual = find_wide_subtrees(
        values, np.array([0, 500, 510]), np.array([490, 503, 900]), 7
    )
    assert sorted(map(tuple, actual.T.tolist())) == sorted(
        find_subtrees(0, 490) + find_subtrees(510, 900)
    )


def test_each_ngram_is_in_one_window_per_hash_function_even_in_repetitive_text():
    texts = [" ".join(f"{n:05}" for n in range(5000)), "again " * 200_000]
    for text, windows in zip(
        texts, compact_windows(pa.array(texts), PassageSettings()).to_pylist()
    ):
        num_ngrams = len(text.split()) - 49
        coverage_deltas = np.zeros(len(text))
        np.add.at(coverage_deltas, windows["start"], 1)
        np.add.at(coverage_deltas, windows["until"], -1)
        assert Counter(np.cumsum(coverage_deltas)[::6]) == {4: num_ngrams, 0: 49}
        assert len(windows["key"]) < 4 * 2.5 * num_ngrams / 46


def test_windows_are_independent_of_batching():
    texts = [
        generate_random_text(0, 77),
        None,
        "few words",
        f"{generate_random_text(1, 9)} " * 40,
    ]
    batch_windows = compact_windows(pa.array(texts), PassageSettings()).to_pylist()
    assert (
        batch_windows[3:]
        == compact_windows(pa.array(texts[3:]), PassageSettings()).to_pylist()
    )


def test_removes_fifty_word_passages_exactly_and_keeps_shorter_ones(spark):
    passage = generate_random_text("fifty", 50, "abcdef")
    short_passage = generate_random_text("fewer", 49)
    texts = [
        f"{generate_random_text((n, 0), 70)} {passage}\n{generate_random_text((n, 1), 9)} {short_passage} {generate_random_text((n, 2), 70)}"
        for n in range(40)
    ]
    self_repeating_text = (
        f"{generate_random_text('own', 60)} {generate_random_text('own', 60)}"
    )
    actual = cut_texts(
        spark, [*texts, passage.upper().replace(" ", "\n\t"), self_repeating_text]
    )
    assert actual == [
        texts[0],
        *(text.replace(passage, "") for text in texts[1:]),
        "",
        self_repeating_text,
    ]


def test_removes_near_duplicate_passages_including_edited_words(spark):
    passages = [generate_random_text(("passage", n), 130) for n in range(40)]
    edited_passages = [
        replace_words(passage, 40, 85).replace("edit85", "two words")
        for passage in passages
    ]
    actual = cut_texts(
        spark,
        passages
        + [f"start{n} {text} end{n}" for n, text in enumerate(edited_passages)],
    )
    assert actual[:40] == passages
    assert sum(text == f"start{n}  end{n}" for n, text in enumerate(actual[40:])) >= 38


def test_earlier_partial_quotes_do_not_mask_duplicate_passages(spark):
    words = generate_random_text("passage", 50).split()
    snippets = [
        " ".join(words[:35]),
        " ".join(words[15:]),
        " ".join(words),
        " ".join(words),
    ]
    texts = [
        f"{generate_random_text((n, 0), 60)} {snippet} {generate_random_text((n, 1), 60)}"
        for n, snippet in enumerate(snippets)
    ]
    assert cut_texts(spark, texts) == [*texts[:3], texts[3].replace(snippets[3], "")]


def test_near_duplicates_after_partial_quotes_and_older_versions_match_brute_force(
    spark,
):
    snippets = []
    for n in range(12):
        passage = generate_random_text(("quoted", n), 80)
        words = passage.split()
        snippets += [" ".join(words[:42]), " ".join(words[-42:])] * (1 if n else 40)
        snippets += [passage, replace_words(passage, 40)]
    for n in range(6):
        passage = generate_random_text(("revised", n), 80)
        snippets += [
            replace_words(passage, 15, 32, 48, 65),
            passage,
            replace_words(passage, 40),
        ]
    texts = [
        f"{generate_random_text((n, 0), 30)} {snippet} {generate_random_text((n, 1), 30)}"
        for n, snippet in enumerate(snippets)
    ]

    shingle_sets = [get_shingles(snippet) for snippet in snippets]
    duplicate_flags = [
        len(shingles) >= 46
        and any(
            4 * len(shingles & other) >= 3 * len(shingles | other)
            for other in shingle_sets[:n]
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    assert sum(duplicate_flags) == 18
    assert cut_texts(spark, texts) == [
        text.replace(snippet, "") if is_duplicate else text
        for text, snippet, is_duplicate in zip(texts, snippets, duplicate_flags)
    ]


def test_removes_edited_excerpt_that_skips_part_of_its_source(spark):
    sources, excerpts = [], []
    for gap in (20, 21, 25, 40, 100, 400):
        first = generate_random_text(("first", gap), 80)
        second = generate_random_text(("second", gap), 80)
        sources.append(
            f"{first} {generate_random_text(('skipped', gap), gap)} {second}"
        )
        excerpts.append(f"{replace_words(first, 40)} {replace_words(second, 40)}")
    actual = cut_texts(spark, sources + excerpts)
    assert [text.strip() for text in actual] == sources + [""] * len(excerpts)


def test_verifies_spans_regardless_of_position_in_source():
    def get_retained_word_indices(text: str, source: str) -> set[int]:
        tokens = Words.of(pa.array([text, source])).shingle_runs(5)
        spans = find_repeated_spans(*tokens, PassageSettings())
        return set(range(len(text.split()))).difference(
            *(range(start, stop + 4) for start, stop in spans)
        )

    first = generate_random_text("first", 80)
    second = generate_random_text("second", 80)
    filler = generate_random_text("other", 200)
    edited_text = f"{replace_words(first, 40)} {replace_words(second, 40)}"
    words = first.split()
    assert not get_retained_word_indices(edited_text, f"{first} {filler} {second}")
    assert not get_retained_word_indices(edited_text, f"{second} {filler} {first}")
    assert not get_retained_word_indices(
        edited_text, " ".join([*words[:30], filler, first, second])
    )
    rewritten_text = (
        f"{replace_words(first, 15, 32, 48, 65, 78)} {replace_words(second, 40)}"
    )
    assert get_retained_word_indices(
        rewritten_text, f"{first} {filler} {second}"
    ) == set(range(80))


def test_handles_random_combinations_of_shared_snippets_and_very_long_texts(
    spark, no_broadcasts
):
    rng = Random(0)
    snippets = [
        generate_random_text(n, rng.choice([3, 10, 25, 45, 60])) for n in range(25)
    ]
    snippets += ["la " * 70, "a b c " * 30]
    texts = [" ".join(rng.choices(snippets, k=rng.randint(1, 9))) for _ in range(300)]
    texts += [
        f"{generate_random_text(('long', n), 60_000)} {generate_random_text('ending', 55)}"
        for n in range(2)
    ]
    assert (
        cut_texts(spark, texts)[-1] == generate_random_text(("long", 1), 60_000) + " "
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    text = generate_random_text(0, 80)
    rows = [
        (None, text),
        (-5, text),
        (-5, "other"),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
    ]
    rows += [(3, None), (4, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "owner", "spans", "start", "passages", "fields"
    )
    result_rows = remove_repeated_passages(docs_df).collect()
    assert Counter(
        (row.doc_id, row.text, row.removed_chars) for row in result_rows
    ) == Counter(
        (doc_id, "", len(text)) if doc_id == 2 else (doc_id, input_text, 0)
        for doc_id, input_text in rows
    )
    assert {(row.owner, row.spans, row.start) for row in result_rows} == {
        ("owner", "spans", "start")
    }
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_job_removes_all_and_only_repeated_passages(spark, medium_dir):
    rows = jobs.repeated_passages(spark, medium_dir).collect()
    assert_only_repeated_passages_removed(rows, read_document_texts(medium_dir))
