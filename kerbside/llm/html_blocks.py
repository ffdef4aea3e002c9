"""Segment an HTML page into text blocks with features derived from the markup.

Runs in time linear in the page size, even for deeply nested or malformed markup.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from kerbside.shipping import register_module_by_value

register_module_by_value(__name__)

# HTML element categories: inline, void (no content), raw text (no markup) and ignored (not shown).
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# The open elements that each start tag implicitly closes, where HTML makes end tags optional.
_TERMS, _CELLS = {"dd", "dt"}, {"td", "th"}
IMPLIED_END_TAGS = dict(
    li={"li"}, dd=_TERMS, dt=_TERMS, td=_CELLS, th=_CELLS, tr={"tr", *_CELLS}
)

# Tags, roles and class or id keywords that identify page sections.
ARTICLE_MARKERS = set("article articlebody content entry main post story".split())
HEADER_MARKERS = set("head header masthead topbar".split())
BOILERPLATE_MARKERS = set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "foot footer form gdpr login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply responses search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as has-sidebar or tag-social do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
# Python rejects integer strings with thousands of digits, and eight already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A run of text between block-level tags.

    Attributes:
        link_chars: number of non-whitespace characters inside links.
        bond: cohesion with the previous block: twice the depth of their lowest common ancestor,
            plus one if the previous block has the same tag or is a heading.
        kinship: depth of the lowest common ancestor of this block and the page's headline.
    """

    text: str
    link_chars: int
    in_article: bool
    in_furniture: bool
    is_headline: bool
    bond: int
    kinship: int


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    names: str = ""
    is_link: bool = False
    is_hidden: bool = False
    chars: int = 0
    has_headline: bool = False
    in_article: bool = False
    in_furniture: bool = False
    kinship: int = 0


class _Page:
    """A parsed page: its ``elements`` in pre-order, and its text ``runs`` with their elements."""

    def __init__(self, source: str):
        self.elements = [_Element("")]
        self.runs: list[tuple[_Element, str, int, int]] = []
        self._open = [self.elements[0]]
        self._boxes = [self.elements[0]]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._shared_depth = 0
        self._after_break = False
        pos = 0
        while match := _MARKUP.search(source, pos):
            self._add_text(source[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS and not match[3].endswith("/"):
                pos = _RAW_TEXT_END[tag].search(source, pos).start()
            elif tag == "br":
                self._break_line()
            elif tag:
                self._start(tag, match[3].lower())
        self._add_text(source[pos:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        if not text or self._open[-1].is_hidden:
            return
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if self._open[-1].is_link:
            self._link_chars += sum(map(len, text.split()))

    def _break_line(self) -> None:
        """Treat one line break as whitespace and two consecutive ones as a paragraph break."""
        if self._after_break:
            self._end_run()
        self._pieces.append(" ")
        self._after_break = True

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.runs.append(
                (self._boxes[-1], text, self._link_chars, self._shared_depth)
            )
            self._shared_depth = self._boxes[-1].depth
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a" and self._open[-1].tag == "a":
            self._close("a")
        is_block = tag not in INLINE_TAGS and tag not in IGNORED_TAGS
        if is_block and not any(map(self._open_tags.get, IGNORED_TAGS)):
            self._end_run()
            self._close("p")
            while self._boxes[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._boxes[-1].tag)
        if tag in VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        attrs = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)}
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        # Heading ids are usually generated from the heading text, so they can contain any word.
        marker_attrs = (
            ("class",) if tag in HEADING_TAGS else ("class", "id", "role", "itemprop")
        )
        element = _Element(
            tag,
            self._boxes[-1],
            len(self._boxes),
            " ".join(filter(None, map(attrs.get, marker_attrs))),
            self._open[-1].is_link or (tag == "a" and "href" in attrs),
            self._open[-1].is_hidden or is_hidden or tag in IGNORED_TAGS,
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block and not element.is_hidden:
            self._boxes.append(element)
            self.elements.append(element)

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with its unclosed descendants."""
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._boxes[-1]:
                self._end_run()
                self._shared_depth = min(
                    self._shared_depth, self._boxes.pop().depth - 1
                )
            if element.tag == tag:
                return


def _propagate_markers(elements: list[_Element]) -> None:
    """Propagate article and boilerplate flags to descendants.

    An element containing a headline and most of the page's text is not treated as boilerplate.
    """
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_headline |= element.has_headline or element.tag in (
            "h1",
            "main",
        )
    for element in elements[1:]:
        parent = element.parent
        markers = {
            element.tag,
            *re.findall("[a-z]+", _MODIFIER_CLASS.sub("", element.names)),
        }
        if element.tag in ("html", "head", "body"):
            markers = set()
        element.in_article = parent.in_article or bool(markers & ARTICLE_MARKERS)
        is_boilerplate = markers & BOILERPLATE_MARKERS or (
            markers & HEADER_MARKERS and not element.in_article
        )
        is_wrapper = element.has_headline and 2 * element.chars > elements[0].chars
        element.in_furniture = parent.in_furniture or bool(
            is_boilerplate and not is_wrapper
        )


def _trace_headline_ancestry(
    elements: list[_Element], headline: _Element | None
) -> None:
    """Set each element's ``kinship`` to the depth of its lowest common ancestor with the headline.

    Siblings with the same tag and names count as one element, since an article may span several.
    If the headline is inside an ``article`` element, nothing outside it is part of the article.
    """
    ancestors = {}
    while headline:
        ancestors[headline.depth], headline = headline, headline.parent
    article_depth = max(
        (depth for depth in ancestors if ancestors[depth].tag == "article"), default=0
    )
    for element in elements[1:]:
        ancestor = (
            ancestors.get(element.depth)
            if element.parent.kinship == element.depth - 1
            else None
        )
        matches_ancestor = ancestor and (ancestor.tag, ancestor.names) == (
            element.tag,
            element.names,
        )
        is_equivalent = matches_ancestor and (
            element is ancestor or element.names or element.tag == "section"
        )
        element.kinship = element.depth if is_equivalent else element.parent.kinship
        element.in_article &= element.kinship >= article_depth


def extract_blocks(source: str) -> list[Block]:
    """Extract a page's visible blocks in order, decoding entities and normalising whitespace."""
    page = _Page(source)
    for element, text, link_chars, _ in page.runs:
        element.chars += len(text) - link_chars
    _propagate_markers(page.elements)
    titles = [
        run[0] for run in page.runs if run[0].tag == "h1" and not run[0].in_furniture
    ]
    headline = max(
        titles, key=lambda title: (title.in_article, title.chars), default=None
    )
    _trace_headline_ancestry(page.elements, headline)
    blocks, prev_tag = [], ""
    for element, text, link_chars, shared_depth in page.runs:
        cohesion = 2 * shared_depth + (
            prev_tag == element.tag or prev_tag in HEADING_TAGS
        )
        flags = (element.in_article, element.in_furniture, element is headline)
        blocks.append(Block(text, link_chars, *flags, cohesion, element.kinship))
        prev_tag = element.tag
    return blocks
