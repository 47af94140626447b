"""Tests for URL filtering rules, and for the glob automaton against regular expressions."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsift.llm import jobs
from claimsift.llm.url_filter import (
    ABUSE_RULES,
    BLOCK,
    GlobAutomaton,
    apply_url_rules,
    sort_by_specificity,
    site_rule,
)
from tests.llm.corpus import create_df, read_table_rows, with_conflicting_columns


def matches_glob(glob: str, text: str) -> bool:
    def translate_token(token: re.Match) -> str:
        if token[0].startswith("**"):
            return ".*"
        return {"*": "[^/]*", "?": "[^/]"}.get(token[0], re.escape(token[0][-1]))

    return bool(re.fullmatch(re.sub(r"\*+|\\?.", translate_token, glob), text))


@given(
    st.lists(st.text("ab/é*?\\", max_size=7), min_size=25, max_size=60),
    st.lists(st.text("ab/é*😀", max_size=8), max_size=20),
)
@settings(deadline=None, database=None)
def test_glob_automaton_agrees_with_regex_matching(globs, texts):
    actual = GlobAutomaton.compile(globs).matches(texts)
    assert actual.tolist() == [
        [matches_glob(glob, text) for glob in globs] for text in texts
    ]


def test_glob_can_span_multiple_bitmask_words():
    automaton = GlobAutomaton.compile(["a" * 63 + "*" + "b" * 100])
    assert automaton.start.shape == (1, 3)
    texts = ["a" * 63 + gap + "b" * 100 for gap in ("", "xyz", "x/z")]
    assert automaton.matches(texts).ravel().tolist() == [True, True, False]


def test_site_rules_match_subdomains_and_prefer_longest_match(spark):
    cases = {
        "https://WWW.Example.NET/en/1?q=/de/#x": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "http://internet/a.net/": ("internet", "/a.net/", None, "allow"),
        "://É.example.com/de/\n*": (
            "É.example.com",
            "/de/\n*",
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://m.casino-x.example.com/": (
            "m.casino-x.example.com",
            "/",
            "gambling",
            "block",
        ),
        "http://roads.example.com/ads.1": (
            "roads.example.com",
            "/ads.1",
            None,
            "allow",
        ),
    }
    host = "a." * 10_000 + "org"
    cases[f"http://{host}/fr/"] = (host, "/fr/", "org/fr/", "allow")
    pages_df = create_df(spark, [(url,) for url in cases], "url string")
    result_df = apply_url_rules(
        pages_df, [*sort_by_specificity(jobs.SITE_RULES), *ABUSE_RULES]
    )
    assert {row.url: row[1:] for row in result_df.collect()} == cases


def test_handles_thousands_of_rules(spark):
    rules = [site_rule(BLOCK, f"site{n}.example") for n in range(0, 4000, 2)]
    pages_df = spark.range(900).selectExpr(
        "id", "concat('http://www.site', id, '.example/') AS url"
    )
    actual = {
        row.id: row.rule
        for row in apply_url_rules(pages_df.coalesce(1), rules).collect()
    }
    assert actual == {n: None if n % 2 else f"site{n}.example/" for n in range(900)}


def test_handles_duplicate_rows_conflicting_columns_no_rules_and_empty_input(spark):
    rows = [("http://a/*",), ("http://a/*",), ("http://a/b",)]
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "url string"), "host", "verdict", "fields"
    )
    result_rows = apply_url_rules(pages_df, [site_rule(BLOCK, "A", "/*")]).collect()
    assert [row.verdict for row in result_rows] == ["block", "block", "allow"]
    assert {(row.host, row.fields) for row in result_rows} == {("a", "fields")}
    assert {row.verdict for row in apply_url_rules(pages_df, [], BLOCK).collect()} == {
        "block"
    }
    assert apply_url_rules(pages_df.limit(0), ABUSE_RULES).count() == 0
    with pytest.raises(ValueError, match="maybe"):
        apply_url_rules(pages_df, [], "maybe")


def test_job_assigns_expected_verdict_to_every_page(spark, medium_dir):
    rows = jobs.url_verdicts(spark, medium_dir).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "pages"))
    for row in rows:
        matching_rules = [
            rule
            for rule in jobs.SITE_RULES
            for host, path in [rule.name.split("/", 1)]
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(f"/{path}")
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        fallback = (None, "block" if row.abuse else "allow")
        assert (row.rule, row.verdict) == (
            longest_match[:2] if longest_match else fallback
        )
