"""Test HTML block parsing, the CRF against brute force, and text extraction on unseen layouts."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from claimsift.llm import jobs
from claimsift.llm.chain_crf import ChainCrf
from claimsift.llm.html_blocks import parse_page
from claimsift.llm.html_extraction import (
    extract_main_text,
    label_by_landmarks,
    train_extractor,
)
from tests.llm.corpus import (
    create_df,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.sites import MARKUP_STYLES, generate_random_page

PARAGRAPHS = [f"{generate_random_text(n, 40)}." for n in range(3)]
ARTICLE_HTML = (
    f"<p>{PARAGRAPHS[0]}</p><h2>Part two</h2><p>{PARAGRAPHS[1]}</p>{{inset}}"
    f"<ul><li>One point</li><li>Another</li></ul><blockquote><p>{PARAGRAPHS[2]}</p></blockquote>"
)
ARTICLE_TEXT = "\n\n".join(
    [
        "Title",
        PARAGRAPHS[0],
        "Part two",
        PARAGRAPHS[1],
        "One point",
        "Another",
        PARAGRAPHS[2],
    ]
)
MENU_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul>'
ASIDE_HTML = f"<p>{generate_random_text('aside', 25)}.</p>"
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1>{MENU_HTML}</header>"
        "<main><article><header><h1>Title</h1><p>By A</p></header>"
        + ARTICLE_HTML.format(
            inset=f"<aside><h1>Also</h1>{ASIDE_HTML}</aside><form>{ASIDE_HTML}<button>Go</form>"
        )
        + f'<section id="comments"><article>{ASIDE_HTML * 9}</article></section></article></main>'
        + f"<footer>{ASIDE_HTML}</footer>"
    ),
    "classes": (
        f'<form><div class="page sidebar-left"><div id="cookieNotice">{ASIDE_HTML}</div>'
        f'<div class="main-menu">{MENU_HTML}</div><div class="post has-comments"><h1>Title</h1>'
        + ARTICLE_HTML.format(
            inset=f'<div class="ad-slot">{ASIDE_HTML}</div><p hidden>Unseen</p>'
        )
        + f'</div><div class="comment-list"><div class="content">{ASIDE_HTML}</div></div></div></form>'
    ),
    "bare": (
        f"<div>{MENU_HTML}</div><div><div><h1>Title</h1>{ARTICLE_HTML.format(inset='')}</div>"
        f"<div><h3>More</h3>{ASIDE_HTML}{MENU_HTML}</div></div><div>&copy; Somebody</div>"
    ),
    "wrapped": (
        f'<form><div>{MENU_HTML}</div><h1>Title</h1><div class="share">{MENU_HTML}</div><div id="story">'
        + ARTICLE_HTML.format(
            inset='<p><span class="ad"><span>Buy</span> now</span></p>'
        )
        + f"</div><div>{ASIDE_HTML}</div></form>"
    ),
    "sections": (
        f"<section>{MENU_HTML}{ASIDE_HTML}</section><section><h1>Title</h1><section>"
        + ARTICLE_HTML.format(inset="</section><section>").replace("p>", "div>")
        + f"</section></section><section><h3>More</h3>{ASIDE_HTML}</section>"
    ),
    "teaser": (
        "<div><h1>Title</h1>"
        + ARTICLE_HTML.format(inset="").replace("<p>", '<p class="story-text">')
        + f"</div><div><article><h3>Next</h3>{ASIDE_HTML}</article></div>"
    ),
    "flat": f"{MENU_HTML}<h1>Title</h1>{ARTICLE_HTML.format(inset='')}{MENU_HTML}<div>&copy; Somebody</div>",
    "table": (
        f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ARTICLE_HTML.format(inset='')}<td>{ASIDE_HTML}"
        "<tr><td>&copy; Somebody</table>"
    ),
}


@pytest.fixture(scope="module")
def model(spark, small_dir) -> ChainCrf:
    return train_extractor(
        label_by_landmarks(jobs.read_table(spark, small_dir, "pages"))
    )


def extract_texts(spark, model: ChainCrf, pages: list[str | None]) -> list[str]:
    pages_df = create_df(spark, enumerate(pages), "page_id long, html string")
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a<b>b</b>\n c<br>d<p> &amp;lt; &#233;&nbsp;1 < 2</p>tail",
            ["ab c d", "&lt; é 1 < 2", "tail"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT><style>p{}</style><!-- <p>x -->a',
            ["a"],
        ),
        (
            '<p title="a>b" class=\'x\'>c<svg><text>d</text></svg>e<p style="display: none">f',
            ["ce"],
        ),
        (
            "<div><select><option>a</div>b</span></div><hr>c<!-- never closed <p>d",
            ["b", "c"],
        ),
        pytest.param("&#" + "9" * 5000, ["\ufffd"], id="huge reference"),
    ],
)
def test_parse_page_extracts_visible_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


def test_crf_loss_gradient_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    has_transition = ~np.isin(np.arange(10), [0, 1, 7])
    parameters = rng.normal(size=4) + [0, 0, 0, 1]
    features = rng.normal(size=(10, 3))
    labels = rng.integers(0, 2, 10)
    chains = list(
        zip(np.split(features, [1, 7]), np.split(labels, [1, 7]), strict=True)
    )

    def score_path(params: np.ndarray, chain: np.ndarray, path) -> float:
        return chain @ params[:3] @ path + params[3] * sum(
            a == b for a, b in pairwise(path)
        )

    def score_all_paths(params: np.ndarray, chain: np.ndarray) -> dict[tuple, float]:
        return {
            path: score_path(params, chain, path)
            for path in product((0, 1), repeat=len(chain))
        }

    def compute_loss(params: np.ndarray) -> float:
        log_normalizers = [
            np.logaddexp.reduce(list(score_all_paths(params, x).values()))
            for x, _ in chains
        ]
        return sum(log_normalizers) - sum(score_path(params, x, y) for x, y in chains)

    crf = ChainCrf(parameters[:3], parameters[3])
    loss, gradient = crf.loss_and_gradient(features, labels, has_transition)
    assert loss == pytest.approx(compute_loss(parameters))
    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)
    best_paths = [
        max(scores := score_all_paths(parameters, chain), key=scores.get)
        for chain, _ in chains
    ]
    assert tuple(crf.viterbi(features @ crf.weights, has_transition)) == sum(
        best_paths, ()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, model, layout):
    assert extract_texts(spark, model, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


@pytest.mark.parametrize("style", MARKUP_STYLES)
def test_held_out_accuracy_on_random_layouts(spark, model, style):
    pages, articles = zip(
        *(generate_random_page(seed, style) for seed in range(1000, 1200)), strict=True
    )
    texts = extract_texts(spark, model, pages)
    assert (
        np.mean(
            [text.split("\n\n") == expected for text, expected in zip(texts, articles)]
        )
        >= 0.98
    )


def test_training_labels_determine_extracted_content(spark):
    def make_labelled_page(n: int) -> tuple[str, str]:
        main_text = generate_random_text(n, 5)
        return (
            f'<div><p>{generate_random_text(-n, 60)}</p></div><div><a href="/">{main_text}</a></div>',
            main_text,
        )

    labelled_df = create_df(
        spark,
        [*map(make_labelled_page, range(1, 30)), (None, "a"), ("", "")],
        "html string, main_text string",
    )
    assert extract_texts(
        spark, train_extractor(labelled_df), [make_labelled_page(99)[0]]
    ) == [make_labelled_page(99)[1]]


def test_handles_edge_case_deeply_nested_and_very_long_pages(spark, model):
    paragraphs = [generate_random_text(n, 8) for n in range(20_000)]
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "<a " * 100_000,
        "<div>" * 50_000 + "<article><p>Deep.",
    ]
    pages.append("<article><p>" + "<p>".join(paragraphs))
    assert extract_texts(spark, model, pages) == [
        "",
        "",
        "",
        "",
        "Deep.",
        "\n\n".join(paragraphs),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [(None, LAYOUTS["semantic"])] * 2
    pages = with_conflicting_columns(
        create_df(spark, rows, "url string, html string"), "text", "main_text", "row"
    )
    baseline_model = train_extractor(label_by_landmarks(pages.limit(0)))
    actual = extract_main_text(pages, baseline_model).collect()
    assert [(row.text, row.main_text) for row in actual] == [
        (ARTICLE_TEXT, "main_text")
    ] * 2
    assert extract_main_text(pages.limit(0), baseline_model).count() == 0


def test_job_extracts_every_article(spark, medium_dir, model):
    def extract_reference_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_table_rows(medium_dir, "pages")
    texts = [extract_reference_text(page["html"]) for page in pages]
    expected = [
        (p["page_id"], p["url"], text, len(text))
        for p, text in zip(pages, texts, strict=True)
    ]
    assert sorted(jobs.main_texts(spark, medium_dir).collect()) == sorted(expected)
    assert extract_texts(spark, model, [page["html"] for page in pages]) == texts
