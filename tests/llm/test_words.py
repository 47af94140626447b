"""Tests for the word hashing, slicing and sampling helpers shared by several operators."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import words
from claimsift.llm.frames import bounded_sample, stored
from tests.llm.corpus import create_df, get_shingles, split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x00\x1c\xa0", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_and_shingle_hashes_match_iff_values_are_equal(texts):
    tokenized = words.Words.of(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_words(text)]
    assert len(set(zip(expected_words, tokenized.hashes, strict=True))) == len(
        set(expected_words)
    )
    assert len(set(tokenized.hashes)) == len(set(expected_words))

    shingle_sets = tokenized.shingle_sets(5)
    expected_sets = [get_shingles(text) for text in texts]
    assert list(map(len, shingle_sets)) == list(map(len, expected_sets))
    assert len(set().union(*shingle_sets)) == len(set().union(*expected_sets))
    for text, start_index, end_index in zip(
        texts, tokenized.offsets, tokenized.offsets[1:]
    ):
        spans = zip(
            tokenized.starts[start_index:end_index],
            tokenized.stops[start_index:end_index],
            strict=True,
        )
        assert [
            text.encode().lower()[start:stop] for start, stop in spans
        ] == split_words(text)


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(words.Words.of(pa.array(variants)).hashes)) == 100


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(
        ["a", None, "b" * (words.SLICE_BYTES + 1), *[""] * (words.SLICE_ROWS + 1)]
    )
    assert [len(texts[row_slice]) for row_slice in words.slices(texts)] == [
        2,
        1,
        words.SLICE_ROWS,
        1,
    ]


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    rows = (
        [("many", n) for n in range(2000)]
        + [("many", 7)] * 2000
        + [(None, 1), (None, 2)]
    )
    df = create_df(spark, rows, "kind string, value long")
    samples = [
        bounded_sample(df.repartition(n), 50, ["kind"]).collect() for n in (1, 5)
    ]
    assert len(samples[0]) == len(set(samples[0])) == 52
    assert set(samples[0]) == set(samples[1])


def test_stored_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    counts_df = stored(
        spark.range(100).selectExpr("id % 3 AS key").groupBy("key").count()
    )
    assert (
        sorted(counts_df.collect())
        == sorted(counts_df.collect())
        == [(0, 34), (1, 33), (2, 33)]
    )
    assert spark.conf.get(config_key) == original_value
