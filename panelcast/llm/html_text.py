"""Extract the main text from web pages, removing boilerplate with a two-pass block classifier."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from panelcast.llm.words import add_text_metrics

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we were
    which will with you
    als auch auf aus bei das dem den der des die ein eine er es für hat im ist mit nach nicht
    sich sie sind und von wird zu
    au avec ce dans de du elle en est et il la le les mais ne ou par pas pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y
    """.split())

# HTML tags grouped by their role in the page layout.
_UNRENDERED_TAGS = "iframe noscript script style template textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg video".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    """.split())

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(_UNRENDERED_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*>?
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。]["'”’»)]?\Z""")
# Python's int conversion rejects thousands of digits, and eight digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class BlockRules:
    """Block classification thresholds for ``extract_main_text``. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS


class _Region(Enum):
    """The page region of a block, inferred from its enclosing markup. ``FURNITURE`` means boilerplate or hidden."""

    UNMARKED = auto()
    ARTICLE = auto()
    FURNITURE = auto()


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    AMBIGUOUS = auto()


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: _Region
    in_link: bool


class _Block(NamedTuple):
    text: str
    link_density: float
    is_heading: bool
    in_article: bool


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, one block per line, and its length ``n_chars``.

    Scripts, hidden elements and anything marked up as a menu, footer, advert, form or comment are skipped. The first
    pass classifies each remaining block by link density, length and stop-word density. The second resolves uncertain
    blocks from their nearest good or bad neighbours. If a page marks up its article, only blocks inside it are
    candidates, its boundaries count as good neighbours, and low stop-word density alone never rejects a block, which
    preserves tables and text in other languages.

    Null or empty HTML, or a page without prose, gives an empty string. Malformed markup of any length is parsed in
    full, in linear time. Rows are processed independently, including duplicates. Other columns pass through, unless
    their names collide with an output column.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {
            "text": [
                _extract_page_text(page_html, rules)
                for page_html in html_batch.to_pylist()
            ]
        }

    extracted = add_text_metrics(
        pages, "html", pa.schema([("text", pa.string())]), extract_batch
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_page_text(page_html: str, rules: BlockRules) -> str:
    blocks = _BlockParser().read(page_html)
    article_texts = _select_good_blocks(
        [block for block in blocks if block.in_article], _Label.GOOD, rules
    )
    return "\n".join(article_texts or _select_good_blocks(blocks, _Label.BAD, rules))


def _select_good_blocks(
    blocks: list[_Block], boundary: _Label, rules: BlockRules
) -> list[str]:
    labels = [_classify_block(block, rules) for block in blocks]
    if _Label.GOOD not in labels:
        labels = [_Label.GOOD if label is _Label.LIKELY else label for label in labels]
    preceding = _forward_fill_labels(labels, boundary)
    following = _forward_fill_labels(reversed(labels), boundary)[::-1]
    return [
        block.text
        for block, *context in zip(blocks, labels, preceding, following)
        if _is_good(block, *context)
    ]


def _classify_block(block: _Block, rules: BlockRules) -> _Label:
    if block.link_density > rules.max_link_density:
        return _Label.BAD
    if len(block.text) < rules.short_length:
        return (
            _Label.BAD
            if "©" in block.text and not block.in_article
            else _Label.AMBIGUOUS
        )
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return _Label.GOOD
    if stop_density >= rules.low_stop_density:
        return _Label.GOOD if block.in_article else _Label.LIKELY
    return _Label.AMBIGUOUS if block.in_article or block.is_heading else _Label.BAD


def _forward_fill_labels(labels: Iterable[_Label], fill_label: _Label) -> list[_Label]:
    return [
        fill_label := label if label in (_Label.GOOD, _Label.BAD) else fill_label
        for label in labels
    ]


def _is_good(
    block: _Block, label: _Label, prev_label: _Label, next_label: _Label
) -> bool:
    """Return whether to keep a block. At the boundary of good text, keep prose and any heading that precedes it."""
    if prev_label is next_label:
        return prev_label is _Label.GOOD
    if block.in_article or label is _Label.LIKELY:
        return True
    return (
        next_label is _Label.GOOD
        if block.is_heading
        else bool(_SENTENCE_END_PATTERN.search(block.text))
    )


class _BlockParser:
    """Splits an HTML page into text blocks, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        self._blocks: list[_Block] = []
        self._open = [_Element("", "", _Region.UNMARKED, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def read(self, page_html: str) -> list[_Block]:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(page_html):
            self._add_text(page_html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"])
        self._add_text(page_html[position:])
        self._finish_block()
        return self._blocks

    def _add_text(self, text: str) -> None:
        if text and self._open[-1].region is not _Region.FURNITURE:
            self._pieces.append(
                (
                    html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)),
                    self._open[-1],
                )
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag in _BLOCK_TAGS:
            self._finish_block()
            while (
                unclosed := self._open[-1].block_tag
            ) == "p" or unclosed in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(unclosed)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        parent = self._open[-1]
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(
            _Element(
                tag,
                block_tag,
                _classify_region(tag, attributes, parent.region),
                in_link,
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _finish_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(" ".join(fragment.split()))
                for fragment, element in fragments
                if element.in_link
            )
            in_article = any(
                element.region is _Region.ARTICLE for _, element in fragments
            )
            self._blocks.append(
                _Block(
                    text,
                    link_chars / len(text),
                    self._open[-1].block_tag in _HEADING_TAGS,
                    in_article,
                )
            )


def _classify_region(tag: str, attributes: str, parent_region: _Region) -> _Region:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if tag in ("html", "body"):
        return parent_region
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    ):
        return _Region.FURNITURE
    if (
        tag == "main"
        or values.get("role") == "main"
        or values.get("itemprop") == "articlebody"
    ):
        return _Region.ARTICLE
    tokens = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    # Ignore modifier and taxonomy classes: "with-sidebar" is not a sidebar, and "category-social" is not a share bar.
    filtered_tokens = (
        token
        for token in tokens
        if not token.startswith(("category-", "has-", "no-", "tag-", "with-"))
    )
    names = {word for token in filtered_tokens for word in re.split("[-_]", token)}
    is_page_header = (
        tag == "header" or "header" in names
    ) and parent_region is not _Region.ARTICLE
    if (
        parent_region is _Region.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or names & _BOILERPLATE_NAMES
        or is_page_header
    ):
        return _Region.FURNITURE
    return _Region.ARTICLE if tag == "article" else parent_region
