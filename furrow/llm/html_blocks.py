"""Parse a web page into text blocks with features for classifying main content versus boilerplate.

The features are the word count and link density of a block and its two neighbours (Kohlschütter et al.,
"Boilerplate Detection using Shallow Text Features", 2010), plus a few flags derived from the surrounding markup.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements, inline elements, and elements whose content is not rendered as text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike
    strong sub sup time tt u var wbr""".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that contain prose, and elements implicitly closed by a sibling with the same tag.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody th thead tr ul".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr legal login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_MAIN_CONTENT_BOOST = 8
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe the page's features or topic rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|with|no)-\S*")
# HTMLParser fails on marked sections and on numeric character references with thousands of digits. Browsers treat
# the former as a comment and the latter as an invalid character.
_HTML_REPAIRS = {
    re.compile(r"<!\["): "<! [",
    re.compile(r"&#0+(?=\d)"): "&#",
    re.compile(r"&#\d{8,};?"): "�",
}


class BlockFeatures(NamedTuple):
    """Classifier features for a text block. `story` refers to the element most likely to contain the main content."""

    words: float
    link_density: float
    words_before: float
    link_density_before: float
    words_after: float
    link_density_after: float
    is_prose: float
    is_headline: float
    in_furniture: float
    in_story: float
    story_is_page: float


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    is_furniture: bool = False
    is_unseen: bool = False
    in_link: bool = False
    in_margin: bool = False
    in_furniture: bool = False
    in_story: bool = False
    holds_main: bool = False
    holds_headline: bool = False
    article: "_Element | None" = None
    container: "_Element | None" = None
    words: float = 0
    story_words: float = 0


@dataclass(slots=True)
class _Block:
    holder: _Element
    parts: list[str] = field(default_factory=list)
    linked_characters: int = 0
    text: str = ""

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def link_density(self) -> float:
        return self.linked_characters / (len(self.text) - self.text.count(" "))


def flatten_page(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return each block's text and features in page order, with HTML entities decoded and whitespace collapsed."""
    for pattern, replacement in _HTML_REPAIRS.items():
        html = pattern.sub(replacement, html)
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    elements, blocks = parser.elements, parser.blocks
    _count_words(elements, blocks)
    headline = _find_headline(blocks)
    _mark_boilerplate(elements, headline)
    if headline and headline.in_furniture and not headline.article:
        headline = None
    main = _mark_main_content(elements, blocks, headline)
    stats = [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    flattened = []
    for block, before, current, after in zip(
        blocks, stats, stats[1:], stats[2:], strict=False
    ):
        parent = block.holder
        markup = (
            parent.tag in PROSE_TAGS,
            parent is headline,
            parent.in_furniture,
            parent.in_story,
            not main.parent,
        )
        flattened.append(
            (
                block.text,
                BlockFeatures(*map(float, (*current, *before, *after, *markup))),
            )
        )
    return flattened


class _BlockParser(HTMLParser):
    """Collect elements in pre-order and split visible text into blocks at line-breaking tags."""

    def __init__(self) -> None:
        super().__init__()
        root = _Element("body")
        root.container = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_holders = [root]
        self._n_open = Counter()
        self._block = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in NON_CONTENT_TAGS
            and not self._open[-1].is_unseen
        ):
            self._end_block()
            enclosing_tag = self._open_holders[-1].tag
            if tag != "br" and (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in OPTIONAL_END_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in NON_CONTENT_TAGS
            and not self._open[-1].is_unseen
        ):
            self._end_block()
        remaining = self._n_open[tag] - 1
        while self._n_open[tag] > remaining >= 0:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed is self._open_holders[-1]:
                self._open_holders.pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_unseen:
            return
        self._block = self._block or _Block(self._open_holders[-1])
        self._block.parts.append(data)
        if self._open[-1].in_link:
            self._block.linked_characters += sum(map(len, data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        is_inline = tag in INLINE_TAGS
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element = _Element(
            tag,
            parent,
            is_furniture=tag in BOILERPLATE_TAGS
            or not is_inline
            and _has_boilerplate_name(attributes),
            is_unseen=parent.is_unseen or tag in NON_CONTENT_TAGS or is_hidden,
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            in_margin=parent.in_margin or tag in ("aside", "footer", "nav"),
            holds_main=tag == "main",
        )
        element.article = element if tag in ("article", "main") else parent.article
        element.container = (
            parent.container if is_inline or tag in PROSE_TAGS else element
        )
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if not is_inline:
            self._open_holders.append(element)

    def _end_block(self) -> None:
        if self._block:
            self._block.text = " ".join("".join(self._block.parts).split())
            if self._block.text:
                self.blocks.append(self._block)
            self._block = None


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(
        attributes[name] or "" for name in ("class", "id", "role") if name in attributes
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        map(
            str.lower,
            _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        )
    )


def _count_words(elements: list[_Element], blocks: list[_Block]) -> None:
    """Set each element's count of non-link words, including those of its descendants."""
    for block in blocks:
        block.holder.words += block.words * (1 - block.link_density)
    for element in reversed(elements[1:]):
        element.parent.words += element.words


def _find_headline(blocks: list[_Block]) -> _Element | None:
    """Return the longest article's first `<h1>`, or else the page's last one, since the site name comes earlier."""
    headings = [
        block.holder
        for block in blocks
        if block.holder.tag == "h1" and not block.holder.in_margin
    ]
    article_headings = (heading for heading in headings if heading.article)
    return max(
        article_headings,
        key=lambda heading: heading.article.words,
        default=headings[-1] if headings else None,
    )


def _mark_boilerplate(elements: list[_Element], headline: _Element | None) -> None:
    """Flag boilerplate subtrees, exempting wrappers of the main element or of the headline and most of the text."""
    for element in reversed(elements[1:]):
        element.holds_headline |= element is headline
        element.parent.holds_main |= (
            element.holds_main or element.tag == "article" and element.holds_headline
        )
        element.parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        has_most_text = (
            element.holds_headline
            and element.tag != "header"
            and 2 * element.words > elements[0].words
        )
        is_wrapper = element.holds_main or has_most_text
        element.in_furniture = (
            element.parent.in_furniture or element.is_furniture and not is_wrapper
        )


def _mark_main_content(
    elements: list[_Element], blocks: list[_Block], headline: _Element | None
) -> _Element:
    """Flag and return the main content: the headline's article, or else the element with most direct non-link words.

    Word counts are boosted for `<article>` elements and for the headline's container.
    """
    for block in blocks:
        if not block.holder.in_furniture:
            container = block.holder.container
            n_words = block.words * (1 - block.link_density)
            container.story_words += n_words
            if container.parent and container.tag != "article":
                container.parent.container.story_words += n_words / 2

    def score_element(element: _Element) -> float:
        has_headline = headline is not None and element is headline.container
        return element.story_words * _MAIN_CONTENT_BOOST ** (
            has_headline + (element.tag == "article")
        )

    headline_articles = [
        element
        for element in elements
        if element.tag == "article" and element.holds_headline
    ]
    main = (
        headline_articles[-1] if headline_articles else max(elements, key=score_element)
    )
    for element in elements:
        element.in_story = (
            element is main or element.parent is not None and element.parent.in_story
        )
    return main
