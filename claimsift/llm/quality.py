"""Quality rules defined as thresholds and compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimsift.llm.frames import let, with_struct_fields

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to in is that it was for with as be by have this are from".split(),
    *"der die das und ist nicht von zu mit den ein eine auf sich des im".split(),
    *"le la les de et un une du est que qui dans pour pas sur au".split(),
    *"el los las y en del se por con una su para es al lo como".split(),
)

# Ratios available to rules, as (numerator, denominator) counts. A zero denominator gives 0.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNT_METRICS = frozenset(count for pair in RATIO_METRICS.values() for count in pair)


class QualityRule(NamedTuple):
    """Inclusive bounds on ``measure``, a metric from ``COUNT_METRICS`` or ``RATIO_METRICS``."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_phrases", "repeat_word_ratio", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "mean_word_length", at_least=3, at_most=10),
    QualityRule("symbols", "symbol_ratio", at_most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", at_least=0.04),
    QualityRule("repeated_lines", "dup_line_ratio", at_most=0.3),
    QualityRule("bullet_lines", "bullet_line_ratio", at_most=0.9),
    QualityRule("ellipsis_lines", "ellipsis_line_ratio", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Iterable[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_counts`` metrics, the ``failed_rules`` names and a ``kept`` flag.

    Each row is evaluated independently on its full ``text``, so duplicate rows get the same result
    and no shuffle is needed. Null text is treated as empty, with all counts and ratios 0. Bounds
    are inclusive. Input columns are preserved unless an added column has the same name.
    """
    rule_list = [QualityRule(*rule) for rule in rules]
    if (
        unknown := {rule.measure for rule in rule_list}
        - COUNT_METRICS
        - RATIO_METRICS.keys()
    ):
        raise ValueError(f"unknown quality measures: {sorted(unknown)}")

    def apply_rules(counts: Column) -> Column:
        names = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rule_list)
        )
        failed = array_compact(names.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        docs, let(text_counts(col("text"), stop_words), apply_rules)
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of ``COUNT_METRICS``, splitting on ASCII whitespace and skipping blank lines.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text.
    """
    text = coalesce(text, lit(""))
    all_words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
    all_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(*stop_words))),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIO_METRICS:
        numerator, denominator = RATIO_METRICS[rule.measure]
        value = coalesce(try_divide(counts[numerator], counts[denominator]), lit(0.0))
    else:
        value = counts[rule.measure]
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin("-", "*", "•", "‣", "◦")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by hash to find candidates and by text to verify."""
    num_ngrams = size(words) - _REPEAT_NGRAM_SIZE + 1

    def positions(start: Column) -> list[Column]:
        return [start, *(start + offset for offset in range(1, _REPEAT_NGRAM_SIZE))]

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, position) for position in positions(start)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start.cast("long"))

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    hashed = transform(sequence(lit(0), num_ngrams - 1), pack_hash_and_start)
    candidates = _filter_duplicate_keys(hashed, lambda packed: shiftright(packed, 32))
    repeats = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda x: x["run"]
    )
    covered = flatten(transform(repeats, lambda x: array(*positions(x["start"]))))
    return when(num_ngrams > 1, size(array_distinct(covered))).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose key occurs more than once. Sorting must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)
