"""Allow or block URLs by glob rules, all matched at once by a multiword Shift-And automaton."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from claimsift.llm.frames import map_texts, with_struct_fields
from claimsift.llm.words import lengths_to_offsets

ALLOW, BLOCK = "allow", "block"

_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\\?.", re.DOTALL)
_ONE, _TOP = np.uint64(1), np.uint64(63)
# Memory budget for automaton state per batch, in 64-bit words. More rules mean smaller URL batches.
_STATE_WORDS = 2**18


class UrlRule(NamedTuple):
    """An allow or block rule for URLs whose canonical form (host + path) matches any of its globs.

    ``**`` matches any sequence of characters, ``*`` any sequence without a slash, and ``?`` any
    single character except a slash. A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a host and all its subdomains, matching paths that start with ``path``."""
    escaped = re.sub(r"[*?\\]", r"\\\g<0>", host.lower() + path)
    return UrlRule(host + path, verdict, (f"{escaped}**", f"*.{escaped}**"))


def sort_by_specificity(rules: Sequence[UrlRule]) -> list[UrlRule]:
    """Sort site rules so that the most specific one takes precedence."""
    return sorted(rules, key=lambda rule: -len(rule.name))


def host_word_rule(name: str, *words: str) -> UrlRule:
    """Build a rule that blocks hosts with any of ``words`` as a non-final segment.

    Segments are delimited by dots or hyphens.
    """
    affixes = [(left, right) for left in ("", "*.", "*-") for right in (".**", "-**")]
    return UrlRule(
        name, BLOCK, tuple(left + w + right for w in words for left, right in affixes)
    )


ABUSE_RULES = (
    host_word_rule("gambling", "casino", "poker"),
    host_word_rule("adult content", "adult", "porn", "xxx"),
    host_word_rule("advertising", "ads", "spam"),
    UrlRule("programs", BLOCK, ("*/**.exe", "*/**.apk", "*/**.msi")),
)


@dataclass(frozen=True, eq=False)
class GlobAutomaton:
    """A Shift-And matcher that packs all globs into one bit vector of one or more 64-bit words.

    Each glob has a start bit and one bit per character it consumes; a star adds a self-loop to the
    preceding bit. ``advance`` and ``stay`` hold one mask per character of ``alphabet``, followed
    by a fallback mask for all other characters.
    """

    alphabet: np.ndarray
    start: np.ndarray
    advance: np.ndarray
    stay: np.ndarray
    final_bits: np.ndarray

    @classmethod
    def compile(cls, globs: Sequence[str]) -> Self:
        alphabet = sorted({"/", *"".join(globs)})
        literal_masks = dict.fromkeys(alphabet, 0)
        start_mask = any_char_mask = star_mask = globstar_mask = 0
        bit, final_bits = -1, []
        for glob in globs:
            bit += 1
            start_mask |= 1 << bit
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token == "*":
                    star_mask |= 1 << bit
                elif token.startswith("**"):
                    globstar_mask |= 1 << bit
                elif token == "?":
                    bit += 1
                    any_char_mask |= 1 << bit
                else:
                    bit += 1
                    literal_masks[token[-1]] |= 1 << bit
            final_bits.append(bit)

        def pack_masks(*masks: int) -> np.ndarray:
            size = 8 * (max(bit, 0) // 64 + 1)
            return np.array(
                [np.frombuffer(mask.to_bytes(size, "little"), "<u8") for mask in masks]
            )

        advance = [
            literal_masks[c] | (0 if c == "/" else any_char_mask) for c in alphabet
        ]
        stay = [globstar_mask | (0 if c == "/" else star_mask) for c in alphabet]
        return cls(
            alphabet=np.array([ord(c) for c in alphabet], np.uint32),
            start=pack_masks(start_mask),
            advance=pack_masks(*advance, any_char_mask),
            stay=pack_masks(*stay, globstar_mask | star_mask),
            final_bits=np.array(final_bits, np.uint64),
        )

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix of whether each text (row) fully matches each glob (column)."""
        lengths = np.array([len(text) for text in texts], np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = np.searchsorted(self.alphabet, code_points)
        symbols[~np.isin(code_points, self.alphabet)] = len(self.alphabet)

        # Sort by descending length so that the active texts are always the leading rows.
        order = np.argsort(-lengths)
        offsets = lengths_to_offsets(lengths)[order]
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        states = np.repeat(self.start, len(texts), axis=0)
        for pos, count in enumerate(active_counts):
            state = states[:count]
            symbol = symbols[offsets[:count] + pos]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP
            state &= self.stay[symbol]
            state |= shifted & self.advance[symbol]
        matched = states[:, self.final_bits // 64] >> self.final_bits % 64 & _ONE
        return matched.astype(bool)[np.argsort(order)]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if there is no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the first matching ``rule`` and its ``verdict``.

    If no rule matches, the rule is null and the verdict is ``default``. A null or empty URL is
    matched as an empty host and path; long URLs are not truncated. Rows are evaluated
    independently, so duplicates get the same result. Input columns are preserved unless an added
    column has the same name.
    """
    verdicts = [*(rule.verdict for rule in rules for _ in rule.globs), default]
    names = [*(rule.name for rule in rules for _ in rule.globs), None]
    if unknown := set(verdicts) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict must be {ALLOW!r} or {BLOCK!r}, got {sorted(unknown)}"
        )
    automaton = GlobAutomaton.compile(
        [*(glob for rule in rules for glob in rule.globs), "**"]
    )
    outcomes = pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(verdicts)], ["rule", "verdict"]
    )

    def match_first_rule(urls: pa.Array) -> pa.Array:
        batches = batched(urls.to_pylist(), _STATE_WORDS // automaton.start.size + 1)
        return outcomes.take(
            np.concatenate([automaton.matches(b).argmax(axis=1) for b in batches])
        )

    host, path = parse_host_and_path(col("url"))
    result = map_texts(
        concat("host", "path"), match_first_rule, "rule string, verdict string"
    )
    return with_struct_fields(pages.withColumns({"host": host, "path": path}), result)
