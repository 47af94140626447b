"""Generate synthetic HTML pages with random layouts, along with their expected article blocks."""

from random import Random

from tests.llm.corpus import generate_random_text

# Maps each page section to its semantic tag and a typical CSS class.
_PAGE_SECTIONS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "main-menu"),
    "notice": ("dialog", "cookie-banner"),
    "article": ("article", "post"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}
MARKUP_STYLES = ("semantic", "classes", "meaningless")


def generate_random_page(seed: int, style: str) -> tuple[str, list[str]]:
    rng = Random(seed)

    def random_words(min_words: int, max_words: int) -> str:
        return generate_random_text(rng.random(), rng.randint(min_words, max_words))

    def render_section(name: str, inner_html: str, probability: float = 0.7) -> str:
        tag, css_class = _PAGE_SECTIONS[name]
        if style != "semantic":
            tag = f'div class="{css_class if style == "classes" else f"c{rng.randrange(99)}"}"'
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if rng.random() < probability
            else ""
        )

    def render_links() -> str:
        items = (
            f'<li><a href="/">{random_words(1, 6)}</a>'
            for _ in range(rng.randint(2, 9))
        )
        return f"<ul>{''.join(items)}</ul>"

    paragraph_tag = rng.choice(["p", "p", "div"])
    blocks = [random_words(2, 9)]
    article_html = f"<h1>{blocks[0]}</h1>"
    for block_index in range(rng.randint(3, 14)):
        tag = rng.choice(
            [paragraph_tag] * 5 + ["h2", "li", "blockquote", "pre"][: 4 * block_index]
        )
        blocks.append(
            random_words(2, 8) if tag in ("h2", "li") else f"{random_words(15, 90)}."
        )
        article_html += (
            f"<ul><li>{blocks[-1]}</ul>"
            if tag == "li"
            else f"<{tag}>{blocks[-1]}</{tag}>"
        )
        if style != "meaningless":
            article_html += render_section(
                "advert",
                rng.choice([render_links(), f"<p>{random_words(5, 40)}.</p>"]),
                0.1,
            )

    comment_items = (
        f"<div><b>{random_words(1, 2)}</b><p>{random_words(5, 70)}.</p></div>"
        for _ in range(seed % 6)
    )
    comments = render_section(
        "comments",
        f"<h3>Comments</h3>{''.join(comment_items)}<form><p>Reply</p></form>",
    )
    sidebar = render_section(
        "sidebar",
        f"<h3>{random_words(1, 3)}</h3><p>{random_words(5, 50)}.</p>{render_links()}",
    )
    columns = [render_section("article", article_html, 1) + comments, sidebar]
    rng.shuffle(columns)
    top = render_section("notice", f"<p>{random_words(9, 30)}.</p>") + render_section(
        "header", random_words(1, 4) + render_links()
    )
    middle = rng.choice(["%s", "<div>%s</div>"]) % "".join(columns)
    bottom = render_section("advert", random_words(5, 20)) + render_section(
        "footer", f"<p>&copy; {random_words(3, 30)}</p>{render_links()}"
    )
    return (
        f"<html><body>{top}{render_section('menu', render_links(), 1)}{middle}{bottom}",
        blocks,
    )
