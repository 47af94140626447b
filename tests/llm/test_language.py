"""Test language identification for held-out accuracy and edge-case handling."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from claimsift.llm import jobs
from claimsift.llm.language import LanguageModel, fit_svm, filter_by_language
from tests.llm.corpus import (
    documents,
    create_df,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic languages. Languages in the same family share most of their alphabet.
ALPHABETS = {
    "en": "aeiostnh",
    "de": "aeiostnz",
    "nl": "aeiostnj",
    "ru": "аеиостнр",
    "zz": "uykwqxvb",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_random_text((lang, n), 40, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for n in range(40)
    ]
    return create_df(
        spark,
        [*rows, (None, "text"), ("xx", None), ("xx", "123")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return LanguageModel.fit(labelled)


def test_svm_finds_maximum_margin():
    vectors = [
        (np.array([0, 1]), np.array(values, np.float32))
        for values in ([0.6, 0.8], [0.8, 0.6])
    ]
    weights = fit_svm(vectors, [1, -1], cost=100, tolerance=1e-6, max_epochs=2000)
    np.testing.assert_allclose(weights[:2], [-5, 5], atol=1e-2)


def test_classifies_by_family_then_one_vs_one(spark, model):
    assert model.families == (("de", "en", "nl"), ("ru",), ("zz",))
    assert len(model.machines) == 3 + 3
    rows = [
        (lang, generate_random_text(("new", n), 30, alphabet).upper())
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    predictions = model.identify(
        create_df(spark, rows, "lang string, text string")
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        None,
        "",
        "h",
        " 12 + 3! ",
        "z",
        "j a",
        generate_random_text(0, 300, "аеиостнр")
        + generate_random_text(0, 90_000, "aeiostnz"),
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        model.predict(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert [batch_predictions[i] for i in (0, 1, 3)] == [
        {"lang_pred": "und", "score": 0.0}
    ] * 3
    assert batch_predictions[-1]["lang_pred"] == "de"


def test_fit_is_invariant_to_partitioning_and_duplicates(labelled, model):
    refitted_model = LanguageModel.fit(labelled.union(labelled).repartition(7))
    np.testing.assert_array_equal(refitted_model.machines, model.machines)


def test_filter_returns_matching_rows_unchanged(spark, model):
    german = generate_random_text(1, 50, ALPHABETS["de"])
    russian = generate_random_text(1, 50, ALPHABETS["ru"])
    rows = [
        (None, german),
        (None, german),
        (2, russian),
        (3, None),
        (4, "42"),
        (5, "漢字" * 30),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "lang_pred", "row", "fields"
    )
    assert filter_by_language(docs, model).collect() == docs.take(3)
    assert filter_by_language(docs, model, languages=["de"]).collect() == docs.take(2)
    assert model.identify(docs).first().lang_pred == "de"
    assert model.identify(docs.limit(0)).count() == 0


def test_handles_single_language_and_empty_training_data(spark, labelled):
    docs = documents(spark, [(1, "word"), (2, None)])
    monolingual_model = LanguageModel.fit(labelled.filter("lang = 'zz'"))
    assert monolingual_model.identify(docs).first()[2:] == ("zz", 1.0)
    empty_model = LanguageModel.fit(labelled.limit(0))
    assert empty_model.identify(docs).first()[2:] == ("und", 0.0)
    assert filter_by_language(docs, empty_model).collect() == [(1, "word")]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = jobs.read_table(spark, medium_dir, "documents")
    masked_df = docs.withColumn(
        "lang", when(is_held_out, "secret").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))

    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = jobs.document_languages(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
