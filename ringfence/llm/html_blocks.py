"""Split a web page into text blocks annotated with markup metadata. Malformed HTML never raises an error."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

ARTICLE, FURNITURE = "article", "furniture"

# HTML tags grouped by their effect on text extraction: block-level, void (no content), raw text (content is not
# markup), and ignored (content is not readable text).
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
# Open elements that each start tag implicitly closes. Every block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Words in a tag, role, class or id that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer "
    "form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Words that mark a header as part of the article, and prefixes of modifier classes, which do not identify a region.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits are already outside the Unicode range, and thousands would exceed Python's int conversion limit.
_LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block element nested ``depth`` blocks deep. Its ``region`` is ``ARTICLE``, ``FURNITURE`` (boilerplate) or None.

    ``by_name`` is true if only its class or id marks it as boilerplate. ``weight`` counts the non-link characters it
    contains, and ``article`` is the nearest enclosing ``<article>`` element.
    """

    tag: str
    classes: str
    parent: Element | None
    depth: int
    region: str | None
    holds_article: bool = False
    holds_title: bool = False
    by_name: bool = False
    weight: int = 0
    article: Element | None = None


class Block(NamedTuple):
    """Text in ``element`` that renders as one paragraph.

    ``shared_depth`` is the nesting depth shared with the previous block. ``link_density`` is the fraction of visible
    characters inside links and inline boilerplate.
    """

    text: str
    link_density: float
    element: Element
    shared_depth: int


def extract_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks of ``html`` in document order, with entities decoded and whitespace collapsed.

    A block ends where a block element starts or ends, and at two consecutive ``<br>`` tags.
    """
    parser = _PageParser()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    for text, is_end_tag, tag, attributes in _tokenize_html(
        _LONG_CHARREF_PATTERN.sub(r"&#\1", html)
    ):
        if text:
            parser.add_text(unescape(text))
        if tag and tag not in _DOCUMENT_TAGS:
            if is_end_tag and tag != "br":
                parser.close(tag)
            else:
                parser.open(tag, attributes)
    return parser.finish()


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text run and the next tag. Comments have an empty tag."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        text = html[position : markup.start()]
        position = markup.end()
        closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_TAGS and not closing_slash and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
        yield text, bool(closing_slash), (
            "" if tag in _RAW_TEXT_TAGS else tag
        ), attributes
    yield html[position:], False, "", ""


class _OpenElement(NamedTuple):
    """A parser stack entry: an open tag, the block element owning its text, and whether that is a link or hidden."""

    tag: str
    element: Element
    is_link: bool
    is_hidden: bool


class _TagInfo(NamedTuple):
    """Element properties parsed from a start tag. ``within_page`` is true for same-page anchor links."""

    classes: str
    region: str | None
    by_name: bool
    is_main: bool
    hides: bool
    within_page: bool


class _PageParser:
    """Accumulates a page's text blocks while tracking the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self.stack = [_OpenElement("", Element("", "", None, 0, None), False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_characters = self.shared_depth = 0
        self.after_break = self.past_title = False

    def add_text(self, text: str) -> None:
        _, _, is_link, is_hidden = self.stack[-1]
        if not is_hidden:
            self.pieces.append(text)
            self.after_break &= text.isspace()
            if is_link:
                self.link_characters += sum(map(len, text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self.after_break:
                self._end_block()
            self.pieces.append(" ")
            self.after_break = True
        elif self._is_block(tag):
            self._end_block()
            while (
                current_tag := self.stack[-1].element.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        elif tag == "a" == self.stack[-1].tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and attributes.endswith("/")
        ):
            self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if self._is_block(tag) and (tag == "p" or self.open_tags[tag]):
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
        self.shared_depth = min(self.shared_depth, self.stack[-1].element.depth)

    def finish(self) -> list[Block]:
        """Propagate regions from parents to children and return the blocks.

        Descendants of boilerplate are also boilerplate, but an element that wraps the article does not count as such.
        """
        self._end_block()
        self._release_wrappers()
        for element in reversed(self.elements):
            element.holds_article |= element.region == ARTICLE and element.holds_title
            element.parent.holds_article |= element.holds_article
            element.parent.holds_title |= element.holds_title
        for element in self.elements:
            parent_region = element.parent.region
            is_wrapper = (
                element.holds_article
                or element.holds_title
                and (element.tag == "form" or parent_region == ARTICLE)
            )
            if (
                element.region is None
                or parent_region == FURNITURE
                or (element.region == FURNITURE and is_wrapper)
            ):
                element.region = parent_region
            element.article = (
                element if element.tag == "article" else element.parent.article
            )
        return self.blocks

    def _release_wrappers(self) -> None:
        """Clear name-based boilerplate labels from elements containing the top heading and most of the text.

        On such an element, a name like ``sidebar-left`` only describes the page layout.
        """
        for element in reversed(self.elements):
            element.parent.weight += element.weight
        root = self.stack[0].element
        reachable, headings = {root}, []
        for element in self.elements:
            may_be_wrapper = element.by_name and 2 * element.weight > root.weight
            if element.parent in reachable and (
                element.region != FURNITURE or may_be_wrapper
            ):
                reachable.add(element)
                if element.tag in HEADING_TAGS:
                    headings.append(element)
        element = min(headings, key=lambda heading: heading.tag, default=root)
        while element is not root:
            if element.region == FURNITURE:
                element.region = ARTICLE if element.tag == "article" else None
            element = element.parent

    def _is_block(self, tag: str) -> bool:
        """Return whether ``tag`` is a block boundary. Tags inside ignored elements (button, svg, etc.) never are."""
        return tag in _BLOCK_TAGS and not (
            self.stack[-1].is_hidden
            and any(self.open_tags[name] for name in _IGNORED_TAGS)
        )

    def _push(self, tag: str, attributes: str) -> None:
        _, element, is_link, is_hidden = self.stack[-1]
        in_article = self.open_tags["article"] > 0 or not _ARTICLE_NAMES.isdisjoint(
            element.classes.split()
        )
        classes, region, by_name, is_main, hides_content, is_anchor_link = _parse_tag(
            tag, attributes, in_article
        )
        if self._is_block(tag):
            is_title = tag == "h1" and not self.past_title
            self.past_title |= (
                is_title and self.open_tags["article"] + self.open_tags["main"] > 0
            )
            element = Element(
                tag,
                classes,
                element,
                element.depth + 1,
                region,
                is_main,
                is_title,
                by_name,
            )
            self.elements.append(element)
        elif region == FURNITURE:
            # In code, classes such as "comment" are only syntax highlighting, and a heading may link to itself.
            is_highlighting = (
                by_name and self.open_tags["pre"] + self.open_tags["code"] > 0
            )
            is_link |= not (
                is_highlighting or (is_anchor_link and element.tag in HEADING_TAGS)
            )
        self.stack.append(
            _OpenElement(tag, element, is_link, is_hidden or hides_content)
        )
        self.open_tags[tag] += 1

    def _end_block(self) -> None:
        if words := "".join(self.pieces).split():
            text = " ".join(words)
            element = self.stack[-1].element
            visible_chars = len(text) - len(words) + 1
            self.blocks.append(
                Block(
                    text,
                    self.link_characters / visible_chars,
                    element,
                    self.shared_depth,
                )
            )
            element.weight += visible_chars - self.link_characters
            self.shared_depth = element.depth
        self.pieces, self.link_characters, self.after_break = [], 0, False


def _parse_tag(tag: str, attributes: str, in_article: bool) -> _TagInfo:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = values.get("class", "")
    role = values.get("role", "").lower()
    is_main = "main" in (tag, role) or values.get("itemprop") == "articleBody"
    # Ignore heading ids: they repeat the heading text, so they may contain boilerplate words by chance.
    names = ("" if tag in HEADING_TAGS else values.get("id", ""), *classes.split())
    by_semantics = "href" in values or any(
        _is_boilerplate_name(name, in_article) for name in (tag, role) if name
    )
    by_name = not by_semantics and any(
        _is_boilerplate_name(name, in_article) for name in names if name
    )
    if not is_main and (by_semantics or by_name):
        region = FURNITURE
    else:
        region = ARTICLE if is_main or "article" in (tag, role) else None
    hides_content = (
        tag in _IGNORED_TAGS
        or "hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    )
    return _TagInfo(
        classes,
        region,
        by_name,
        is_main,
        hides_content,
        values.get("href", "").startswith("#"),
    )


def _is_boilerplate_name(name: str, in_article: bool) -> bool:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    if in_article or not words.isdisjoint(_ARTICLE_NAMES):
        words.discard("header")
    return not words.isdisjoint(_BOILERPLATE_NAMES) and not name.startswith(
        _MODIFIER_PREFIXES
    )
