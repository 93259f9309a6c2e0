import pytest

from panelcast.llm.html_text import extract_main_text
from tests.llm.made_up import collect_by_id, add_conflicting_columns

PAGES_SCHEMA = "page_id string, html string"
# All pages in this module are synthetic.
LONG_PARAGRAPH = (
    "It was the first time that the river had frozen, and all of the town went out to see it. "
    * 2
    + "So did we."
)
KEYWORDS = "cheap watches luxury replica discount outlet premium quality worldwide shipping bargain"
NAV_LINKS_HTML = '<div><a href="/">Home</a> <a href="/n">News</a></div>'
CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": (NAV_LINKS_HTML, ""),
    "short block between good ones": (
        f"<p>{LONG_PARAGRAPH}<p>Aha<p>{LONG_PARAGRAPH}",
        f"{LONG_PARAGRAPH}\nAha\n{LONG_PARAGRAPH}",
    ),
    "short block between bad ones": (
        f"{NAV_LINKS_HTML}<p>Sign in.</p>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}</p>",
        LONG_PARAGRAPH,
    ),
    "borders": (
        f"{NAV_LINKS_HTML}<h1>Ice</h1><p>{LONG_PARAGRAPH}</p><p>The end.</p><p>Share this</p>{NAV_LINKS_HTML}",
        f"Ice\n{LONG_PARAGRAPH}\nThe end.",
    ),
    "no stop words": (f"<p>{KEYWORDS}</p><p>{LONG_PARAGRAPH}</p>", LONG_PARAGRAPH),
    "no stop words in an article": (
        f"<article><p>{KEYWORDS}</p></article><p>{LONG_PARAGRAPH}</p>",
        KEYWORDS,
    ),
    "links in an article": (
        f"<article><h1>Ice</h1><p>{LONG_PARAGRAPH}</p>{NAV_LINKS_HTML}<p>More</p>{NAV_LINKS_HTML}</article>",
        f"Ice\n{LONG_PARAGRAPH}",
    ),
    "furniture": (
        f"<header>{LONG_PARAGRAPH}</header><div class='with-sidebar'><main><p>{LONG_PARAGRAPH}<div class='top-ad'>{LONG_PARAGRAPH}</div><form>{LONG_PARAGRAPH}"
        f"</form><p hidden>{LONG_PARAGRAPH}<p>Fin<section id=comments><article>{LONG_PARAGRAPH}</article></section></main></div>",
        f"{LONG_PARAGRAPH}\nFin",
    ),
    "a post's topic": (
        "<article class='post category-social'>News<p class=social>Like</article>",
        "News",
    ),
    "references and spacing": (
        "<article><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600; <b>bo</b>ld<br>1 < 2 &amp;amp;</p></article>",
        "a&b <p> é😀 bold 1 < 2 &amp;",
    ),
    "scripts and comments": (
        '<TITLE>t</TITLE><article><script>"</p><p>x"</script><!-- <p>y --><p title="a>b">Kept</p><style>p{}</style>',
        "Kept",
    ),
    "broken": (
        "</div></p><article><p>Open <i>tags<p>and a cut <a href='",
        "Open tags\nand a cut",
    ),
    "huge reference": ("<article>&#" + "9" * 5000 + ";", "�"),
    "deep and long": (
        "<article>" + "<div><b>x</i>" * 30_000 + "<a " * 30_000,
        "\n".join("x" * 30_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(frame):
    return collect_by_id(
        extract_main_text(
            frame(PAGES_SCHEMA, [(name, html) for name, (html, _) in CASES.items()])
        ),
        "page_id",
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert (extracted[name].text, extracted[name].n_chars) == (
        CASES[name][1],
        len(CASES[name][1]),
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_tables(frame):
    pages = add_conflicting_columns(
        frame(PAGES_SCHEMA, [(None, LONG_PARAGRAPH)] * 2), "text", "n_chars"
    )
    assert [(row.text, row.n_chars) for row in extract_main_text(pages).collect()] == [
        (LONG_PARAGRAPH, len(LONG_PARAGRAPH))
    ] * 2
    assert extract_main_text(pages.limit(0)).collect() == []
