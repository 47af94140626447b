"""Test the token automaton against reference BPE merges, and the codec against ``tokenizers``."""

import os
import sys
from hashlib import sha256
from itertools import batched, product
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimsift.llm import jobs, token_automaton
from claimsift.llm.bpe import BytePairCodec
from claimsift.llm.token_automaton import TokenAutomaton
from claimsift.llm.words import lengths_to_offsets
from tests.llm.corpus import (
    documents,
    create_df,
    get_physical_plan,
    generate_random_text,
    read_document_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return jobs.load_codec(spark)


def apply_reference_merges(
    word: bytes, merges: list[tuple[bytes, bytes]]
) -> list[bytes]:
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        i = 0
        while i < len(tokens) - 1:
            if (tokens[i], tokens[i + 1]) == pair:
                tokens[i : i + 2] = [b"".join(pair)]
            i += 1
    return tokens


def assert_matches_reference_tokenizer(spark, codec, tokenizer, texts):
    actual = codec.decode(codec.encode(documents(spark, enumerate(texts)))).toArrow()
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for row, encoding in zip(
        actual.sort_by("doc_id").to_pylist(), expected, strict=True
    ):
        assert row["token_ids"] == encoding.ids, ascii(row["text"])[:200]
        assert row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("seed", range(25))
def test_automaton_matches_reference_merges(seed, monkeypatch):
    monkeypatch.setattr(token_automaton, "_LOCKSTEP_BYTES", 8)
    rng = Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < seed % 13:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton.compile(merges)
    vocabulary = automaton.spellings

    for sequence in product(tokens, repeat=3):
        is_canonical = list(sequence) == apply_reference_merges(
            b"".join(sequence), merges
        )
        assert (
            automaton.accepts([vocabulary.index(token) for token in sequence])
            == is_canonical
        )
    words = [bytes(word) for size in range(10) for word in product(b"ab", repeat=size)]
    byte_values = np.frombuffer(b"".join(words), np.uint8)
    offsets = lengths_to_offsets(list(map(len, words)))
    labels, offsets = automaton.encode(byte_values, offsets)
    for word, word_labels in zip(words, np.split(labels, offsets[1:-1]), strict=True):
        assert [vocabulary[label] for label in word_labels] == apply_reference_merges(
            word, merges
        )


def test_edge_case_and_very_long_texts_match_reference(spark, codec, library):
    rng = Random(0)
    fragments = [*"ab1'sé😀.—e \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u200b"]
    fragments += ["  ", "'ll", "'r", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        None,
        "",
        " ",
        "a" * 200_001,
        " " * 50_000 + "x",
        "=" * 9_999,
        generate_random_text(0, 100_000),
    ]
    assert_matches_reference_tokenizer(
        spark,
        codec,
        library,
        [*texts, generate_random_text(1, 20_000).replace(" ", "")],
    )


def test_shuffled_vocabulary_matches_reference(spark, codec, library):
    ids = list(range(library.get_vocab_size()))
    Random(0).shuffle(ids)
    texts = [
        library.decode(batch, skip_special_tokens=False) for batch in batched(ids, 50)
    ]
    assert_matches_reference_tokenizer(
        spark, codec, library, texts + [t.replace(" ", "") for t in texts]
    )


def test_character_classes_match_reference(spark, codec, library):
    """A contraction remains a single token only after a letter, digit or whitespace."""
    code_points = [cp for cp in range(sys.maxunicode // 4) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in batch) for batch in batched(code_points, 256)
    ]
    assert_matches_reference_tokenizer(spark, codec, library, texts)


def test_decode_tolerates_invalid_token_ids(spark, codec, library):
    partial_char_ids = library.encode("😀").ids[:1]
    rows = [(0, partial_char_ids), (1, None), (2, [64, None, -5, 10**9, 65])]
    decoded_df = codec.decode(
        create_df(spark, rows, "n long, token_ids array<int>")
    ).orderBy("n")
    assert [row.decoded for row in decoded_df.collect()] == [
        library.decode(partial_char_ids),
        "",
        "ab",
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, codec):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a"), (None, "a")]), "token_ids", "decoded"
    )
    assert (
        codec.decode(codec.encode(docs)).collect()
        == [(None, "a", [64], "a", "odd.name")] * 2
    )
    assert codec.decode(codec.encode(docs.limit(0))).collect() == []
    null_text_df = documents(spark, [(1, None)])
    assert codec.decode(codec.encode(null_text_df)).collect() == [(1, None, [], "")]


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton.compile([(b"ab", b"c"), (b"a", b"b")])


def test_round_trip_job_digests_match_reference(spark, medium_dir, library):
    def compute_digests(text: str) -> tuple[int, str, str]:
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    result = jobs.token_round_trip(spark, medium_dir)
    assert get_physical_plan(result).count("EvalPython") == 1
    actual = {row.doc_id: row[1:] for row in result.collect()}
    assert actual == {
        doc_id: compute_digests(text)
        for doc_id, text in read_document_texts(medium_dir).items()
    }
