"""Tests for quality rules against counts computed in plain Python."""

import re
from collections import Counter
from random import Random

import pytest

from claimsift.llm import jobs
from claimsift.llm.quality import QualityRule, evaluate_quality
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_random_text,
    get_ngrams,
    read_table_rows,
    read_document_texts,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = get_ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentence(seed: object, num_words: int) -> str:
    return "the of and to " + generate_random_text(seed, num_words - 4)


def test_counts_are_exact_for_edge_case_and_very_long_texts(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab😀# \n\r\t\xa0", k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    texts = [None, "", " \n\n ", "a a a", "a a a a", "x\nx\r\nx\n \n ", *random_texts]
    texts += ["a " * 150_000, generate_random_text(0, 100_000)]
    result_df = evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert result_df.select(*COUNT_COLUMNS).collect() == [
        compute_expected_counts(text) for text in texts
    ]
    assert result_df.filter("kept").count() == 0


def test_reports_each_failed_rule_and_treats_bounds_as_inclusive(spark):
    lines = [generate_sentence(n, 12)[4:] for n in range(9)]
    cases = {
        (): generate_sentence(0, 50),
        ("too_short",): generate_sentence(0, 49),
        ("repeated_phrases",): generate_sentence(0, 30)
        + " "
        + generate_sentence(0, 30),
        ("symbols",): generate_sentence(0, 60) + "#" * 7,
        ("word_length",): generate_sentence(0, 60) + "x" * 600,
        ("few_stop_words",): generate_random_text(0, 60),
        ("repeated_lines",): "one\n" + generate_sentence(0, 60) + "\none",
        ("bullet_lines",): "\n".join(f" • {line}" for line in lines),
        ("ellipsis_lines",): "\n".join(f"{line}...\r" for line in lines),
    }
    result_rows = (
        evaluate_quality(documents(spark, enumerate(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(tuple(row.failed_rules), row.kept) for row in result_rows] == [
        (failed_rules, not failed_rules) for failed_rules in cases
    ]


def test_accepts_custom_rules_and_rejects_unknown_metrics(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c")])
    assert (
        evaluate_quality(docs_df, [("long", "n_words", None, 2)])
        .filter("kept")
        .first()
        .doc_id
        == 1
    )
    assert evaluate_quality(docs_df, []).filter("kept").count() == 2
    with pytest.raises(ValueError, match="charm"):
        evaluate_quality(docs_df, [QualityRule("dull", "charm", at_least=1)])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a b")] * 2), "n_words", "kept", "fields"
    )
    first, second = evaluate_quality(docs_df).collect()
    assert first == second
    assert (first.n_words, first.kept) == (2, False)
    assert (first.fields, first["odd.name"]) == ("fields", "odd.name")
    assert evaluate_quality(docs_df.limit(0)).count() == 0


def test_job_is_a_native_projection_and_agrees_with_labels(spark, medium_dir):
    result_df = jobs.quality_verdicts(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow|Generate", get_physical_plan(result_df))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    texts = read_document_texts(medium_dir)
    for doc_id, text in texts.items():
        num_words, *_, num_repeated_words = counts = compute_expected_counts(text)
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            num_words < 50 or 2 * num_repeated_words > num_words,
        )

    labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if not rows_by_id[row["doc_id"]].base_failed
    ]
    num_correct = sum(
        rows_by_id[row["doc_id"]].kept == row["quality"] for row in labels
    )
    assert num_correct >= 0.9 * len(labels)
