"""Byte-level BPE encoding and decoding using a compiled token automaton."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from claimsift.llm.token_automaton import TokenAutomaton
from claimsift.llm.word_splitting import split_words
from claimsift.llm.words import (
    to_list_array,
    lengths_to_offsets,
    release_memory_after,
    slices,
)

# Bytes that map to their own code point in a vocabulary file. The rest are mapped from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The automaton is broadcast to every executor and takes about 300 bytes per merge.
MAX_MERGES = 500_000
# Each distinct word is encoded once per slice, so larger slices than usual are more efficient.
_SLICE_BYTES = 1536 * 1024


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer whose automaton and arc labels (token bytes) are broadcast to the executors."""

    encoding_tables: Broadcast
    labels_by_id: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load and compile a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_decoder = dict(enumerate(non_printable, 0x100))

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        automaton = TokenAutomaton.compile(
            [(to_bytes(a), to_bytes(b)) for a, b in merges]
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            to_bytes(token): i
            for token, i in model["vocab"].items()
            if token not in added_tokens
        }
        token_ids = np.array([vocab[label] for label in automaton.spellings], np.int32)

        special_tokens = {token.encode(): i for token, i in added_tokens.items()}
        labels = {i: label for label, i in [*vocab.items(), *special_tokens.items()]}
        return cls(
            spark.sparkContext.broadcast((vars(automaton), token_ids, special_tokens)),
            spark.sparkContext.broadcast(
                [labels.get(i, b"") for i in range(max(labels) + 2)]
            ),
        )

    def encode(self, docs: DataFrame, output_col: str = "token_ids") -> DataFrame:
        """Tokenize ``text`` without truncation, adding or replacing ``output_col`` with the ids.

        Null or empty text yields no tokens. Special tokens are not added, but any that appear in
        the text map to their ids. Rows are encoded independently, and other columns are unchanged.
        """

        @arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from self._encoded(batches)

        return docs.withColumn(output_col, encode_tokens(make_valid_utf8("text")))

    def decode(
        self, docs: DataFrame, ids_col: str = "token_ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Decode the token ids in ``ids_col``, adding or replacing ``output_col`` with the text.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @arrow_udf("string")
        def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = pa.array(self.labels_by_id.value, pa.binary())
            for id_lists in batches:
                yield _decode_ids(id_lists, labels)

        return docs.withColumn(output_col, decode_tokens(ids_col))

    def round_trip(self, docs: DataFrame, output_col: str = "round_trip") -> DataFrame:
        """Encode and then decode ``text``, adding a struct of ``token_ids`` and ``decoded``.

        Both steps run in one UDF to avoid sending the ids, which are larger than the text, to a
        second Python worker.
        """

        @arrow_udf("token_ids array<int>, decoded string")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = pa.array(self.labels_by_id.value, pa.binary())
            for id_lists in self._encoded(batches):
                arrays = [id_lists, _decode_ids(id_lists, labels)]
                yield pa.StructArray.from_arrays(arrays, ["token_ids", "decoded"])

        return docs.withColumn(output_col, encode_and_decode(make_valid_utf8("text")))

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields, token_ids, special_tokens = self.encoding_tables.value
        for texts in release_memory_after(batches):
            for row_slice in slices(texts, max_bytes=_SLICE_BYTES):
                yield _encode_texts(
                    texts[row_slice],
                    TokenAutomaton(**fields),
                    token_ids,
                    special_tokens,
                )


def _encode_texts(
    texts: pa.Array,
    automaton: TokenAutomaton,
    token_ids: np.ndarray,
    special_tokens: Mapping[bytes, int],
) -> pa.Array:
    words, text_offsets = split_words(texts, special_tokens)
    dict_encoded = words.dictionary_encode()
    unique_words = dict_encoded.dictionary
    offsets = lengths_to_offsets(pc.binary_length(unique_words).to_numpy())
    labels, offsets = automaton.encode(
        np.frombuffer(unique_words.buffers()[2], np.uint8), offsets
    )

    special_ids = pa.array([[i] for i in special_tokens.values()], pa.list_(pa.int32()))
    encodings = pa.concat_arrays(
        [special_ids, to_list_array(token_ids[labels], offsets)]
    )
    special_indices = pc.index_in(
        unique_words, pa.array(special_tokens.keys(), unique_words.type)
    )
    indices = pc.coalesce(
        special_indices, np.arange(len(special_tokens), len(encodings), dtype=np.int32)
    )
    ids_per_word = encodings.take(indices.take(dict_encoded.indices))
    return to_list_array(
        ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
    )


def _decode_ids(id_lists: pa.Array, labels: pa.Array) -> pa.Array:
    """Decode id lists to strings. The last of ``labels`` is empty, for null and out-of-range ids."""
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    label_indices = np.clip(flat_ids, -1, len(labels) - 1) % len(labels)
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    byte_strings = pc.binary_join(
        to_list_array(labels.take(label_indices), offsets), b""
    ).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported or len(model["merges"]) > MAX_MERGES:
        raise ValueError(
            f"only plain byte-level BPE with up to {MAX_MERGES} merges is supported"
        )
