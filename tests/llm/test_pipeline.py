"""End-to-end tests for the corpus pipeline, where each stage processes the previous one's output."""

import pyarrow.parquet as pq

import corpus_pipeline
from claimsift.llm import jobs
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_words,
    create_df,
    generate_random_text,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "row",
    "score",
    "lang_pred",
    "kept",
    "passages",
    "removed_chars",
    "leaked",
    "token_ids",
)


def run_pipeline_on_rows(
    spark, data_dir, rows: list[tuple], benchmark_rows: list[tuple]
) -> list[list[dict]]:
    document_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, document_rows, DOCUMENT_SCHEMA), *CONFLICTING_COLUMNS
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_df(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))

    result_df = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    decoded_rows = jobs.load_codec(spark).decode(result_df).collect()
    assert all(
        row.decoded == row.text and row.n_tokens == len(row.token_ids)
        for row in decoded_rows
    )
    tables = [
        pq.read_table(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(table.column_names == docs_df.columns for table in tables[:-1])
    return [table.to_pylist() for table in tables]


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    original = generate_random_text("original", 200)
    passage = generate_random_text("passage", 60)
    benchmark_text = generate_random_text("item", 20)
    clean_rows = [(n, generate_random_text(n, 120), "en") for n in range(20)]
    clean_rows += [
        (None, generate_random_text("no id", 90), "en"),
        (20, generate_random_text("long", 80_000), None),
        (21, original, "en"),
    ]
    cases = {
        30: None,
        31: "",
        32: "12 34",
        40: original,
        41: replace_words(original, 50),
        50: f"{generate_random_text(50, 100)} {passage}",
        51: f"{passage} {generate_random_text(51, 100)}",
        52: passage,
        60: f"{generate_random_text(60, 100)} {benchmark_text}",
    }
    rows = [
        *clean_rows,
        clean_rows[0],
        *((doc_id, text, "en") for doc_id, text in cases.items()),
    ]
    stage_outputs = run_pipeline_on_rows(
        spark, tmp_path, rows, [(1, benchmark_text), (2, None)]
    )

    ids_by_stage = [
        {row[0] for row in rows},
        *({row["doc_id"] for row in output} for output in stage_outputs),
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{30, 31, 32}, {40, 41}, {52}, {60}, set()]
    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {
        50: cases[50],
        51: f" {generate_random_text(51, 100)}",
    }
    assert len(stage_outputs[-1]) == len(expected)
    assert {row["doc_id"]: row["text"] for row in stage_outputs[-1]} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])
    assert all(
        row[name] == name for row in stage_outputs[-2] for name in CONFLICTING_COLUMNS
    )


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, [], []) == [[]] * 5
