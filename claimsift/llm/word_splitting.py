r"""Pre-tokenize a batch of texts into the words within which byte-level BPE applies merges.

Word boundaries match the regex below, but are computed with vectorized operations over all bytes:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from claimsift.llm.words import byte_lengths, lengths_to_offsets, ranges

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# One sample per character class: letter, digit, other. Whitespace takes the next class index.
_CLASS_REPRESENTATIVES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_REPRESENTATIVES)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 words of all texts as a flat array, and each text's offset into it.

    Each special token is kept as one word, and the text on either side is split independently.
    """
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b"".join(encoded_texts)
    text_offsets = lengths_to_offsets(byte_lengths(texts))
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, reverse=True))) or b"(?!)"
    )
    special_spans = [
        (offset + match.start(), offset + match.end())
        for offset, text in zip(text_offsets.tolist(), encoded_texts)
        for match in pattern.finditer(text)
    ]
    starts, stops = np.array(special_spans, np.int64).reshape(-1, 2).T

    is_segment_edge = np.zeros(len(data) + 1, bool)
    is_segment_edge[np.concatenate([text_offsets, starts, stops])] = True
    is_boundary = _find_word_boundaries(np.frombuffer(data, np.uint8), is_segment_edge)
    is_boundary[ranges(starts + 1, stops - starts - 1)] = False
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)


def _find_word_boundaries(codes: np.ndarray, is_segment_edge: np.ndarray) -> np.ndarray:
    """Return a word boundary mask with one entry before each byte and one after the last."""
    classes = _classify_bytes(codes)
    is_boundary = is_segment_edge.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    last_ws = np.flatnonzero(
        (classes == _WHITESPACE_CLASS) & is_boundary[1:] & ~is_segment_edge[1:]
    )
    is_boundary[last_ws[codes[last_ws] == 0x20] + 1] = False
    while (is_continuation := codes[last_ws] & 0xC0 == 0x80).any():
        last_ws -= is_continuation
    is_boundary[last_ws] = True

    apostrophes = np.flatnonzero((codes == ord("'")) & is_boundary[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, code in enumerate(contraction[1:], 1):
            starts = starts[~is_segment_edge[starts + offset]]
            starts = starts[codes[starts + offset] == code]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return is_boundary


def _classify_bytes(codes: np.ndarray) -> np.ndarray:
    """Return the character class of each byte.

    Unicode tables differ on recently added characters, so classes are derived from the
    ``tokenizers`` library itself.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(code_point: int) -> int:
        return [
            *(len(split(char + chr(code_point))) for char in _CLASS_REPRESENTATIVES),
            1,
        ].index(1)

    classes = np.array([*map(classify, range(0x80)), *[0] * 0x80], np.uint8)[codes]
    non_ascii = np.flatnonzero(codes >= 0x80)
    code_points = np.frombuffer(
        codes[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    byte_counts = 2 + (code_points > 0x7FF).astype(int) + (code_points > 0xFFFF)
    classes[non_ascii] = np.array(list(map(classify, distinct.tolist())))[
        inverse
    ].repeat(byte_counts)
    return classes
