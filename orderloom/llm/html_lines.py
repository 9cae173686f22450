"""Convert HTML to lines: one line per text block, plus blank lines that represent layout boundaries.

Lines are derived from the document structure, so line wrapping in the source has no effect. Each layout element
boundary emits a few blank lines, and each ``<br>`` that terminates no text emits one. Nested wrappers around the same
text share their boundaries. Parsing runs in linear time and tolerates unclosed, unmatched and truncated tags.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript noframes iframe".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary td th".split()
)
_CONTAINER_TAGS = frozenset("center div footer form header section".split())
_LAYOUT_TAGS = _CONTAINER_TAGS | {"article", "main", "td"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS
    | _LAYOUT_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("dl ol table tbody tfoot thead tr ul".split())
)
_BLOCK_TAGS |= frozenset(
    "body br details fieldset figure hgroup hr html legend".split()
)
# Maps a start tag to the open elements it implicitly closes when they are the innermost block.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words found in class names and ids: clear boilerplate indicators, ambiguous words that could also be
# the topic of an article section, and filler words that carry no signal on their own.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement breadcrumb breadcrumbs comment commentlist comments
    disqus footer masthead nav navbar pagination replies sidebar toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner consent cookie cookies copyright dialog gdpr menu modal navigation newsletter notice
    popup promo related reply share sharing signup social sponsor sponsored subscribe widget""".split()
)
_FILLER_WORDS = frozenset(
    """area article articles bar block blog body bottom box buttons container content entry global icons inline inner
    item left links list main page panel post posts primary reader right section site slot stories text thread top
    unit user wrap wrapper""".split()
)

_BLANKS_PER_CONTAINER_BOUNDARY = 3
_BLANKS_PER_REGION_BOUNDARY = 8
# Per-character weight for a container that holds only one bare line of text or has an ambiguous class name or id.
_LOW_CONFIDENCE_WEIGHT = 1 / 3
# An ambiguous class name or id never excludes an element with at least this many characters.
_PROSE_CHARS = 160

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_CHARACTER = re.compile(r"\w")
_SENTENCE_END = re.compile(r"[.!?。]\s*+\Z")
_MENU_SEPARATOR = re.compile("[|·•»›]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    """The text of one block (empty for a blank line) and its weighted ``length``.

    ``is_doubtful`` marks link-only text or likely boilerplate, which gets reduced or zero weight.
    ``is_prose`` marks paragraph-like elements and article content. ``heading`` is the enclosing heading tag, if any.
    """

    text: str = ""
    length: int = 0
    is_prose: bool = False
    is_doubtful: bool = False
    heading: str | None = None


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with state inherited from its ancestors and statistics aggregated over its descendants.

    ``link`` is an identity token shared by all elements in the same link. ``edge`` is the number of blank lines needed
    on each side, and ``shared_edge`` is the number already emitted by ancestors that wrap exactly the same text.
    """

    tag: str
    parent: _Element | None = field(default=None, repr=False)
    classes: str = ""
    block: str = ""
    trust: float = 1
    is_hidden: bool = False
    in_main: bool = False
    in_article: bool = False
    in_chapter: bool = False
    is_header: bool = False
    link: object = None
    heading: str | None = None
    holds_title: bool = False
    has_paragraphs: bool = False
    chars: int = 0
    blocks: int = 0
    edge: int = 0
    shared_edge: int = 0
    is_prose: bool = False
    is_label: bool = False


def _name_confidence(name: str) -> float:
    """Score a class name or id from 0 for boilerplate (``cookie-notice``) to 1 for content (``social-history``)."""
    words = {word.lower() for word in _NAME_WORD.findall(name)} - _FILLER_WORDS
    if not words or not words <= _BOILERPLATE_WORDS | _AMBIGUOUS_WORDS:
        return 1
    return _LOW_CONFIDENCE_WEIGHT if name.lower() in _AMBIGUOUS_WORDS else 0


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Check class names and ids on block elements only. Skip headings, whose ids are generated from their text.
    check_names = attrs and tag in _BLOCK_TAGS and tag not in _HEADING_TAGS
    names = (
        [*attrs.get("class", "").split(), attrs.get("id", "")] if check_names else []
    )
    is_header = tag == "header" or any(
        re.fullmatch(r"(?i)(site|page)?[-_]?header", name) for name in names
    )
    # A footer inside a quotation is an attribution, not boilerplate. A nested article is treated as a comment.
    is_boilerplate = tag in _BOILERPLATE_TAGS and not (
        tag == "footer" and parent.block in ("blockquote", "figure")
    )
    is_boilerplate |= (
        tag == "form"
        or (tag == "article" and parent.in_article)
        or attrs.get("role") in _BOILERPLATE_ROLES
    )
    is_hidden = (
        "hidden" in attrs or attrs.get("aria-hidden") == "true" or tag in _NON_TEXT_TAGS
    )
    return _Element(
        tag,
        parent,
        classes=attrs.get("class", ""),
        block=tag if tag in _BLOCK_TAGS else parent.block,
        trust=0 if is_boilerplate else min(map(_name_confidence, names), default=1),
        is_hidden=parent.is_hidden
        or is_hidden
        or bool(_HIDDEN_STYLE.search(attrs.get("style", ""))),
        in_main=parent.in_main or tag == "main" or attrs.get("role") == "main",
        in_article=parent.in_article or tag == "article",
        is_header=is_header and not (parent.in_article or parent.in_main),
        link=object() if tag == "a" and "href" in attrs else parent.link,
        heading=tag if tag in _HEADING_TAGS else parent.heading,
        holds_title=tag in ("h1", "main"),
    )


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag, then any trailing text."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        tag = (markup[2] or "").lower()
        yield html[pos : markup.start()], bool(markup[1]), (
            "" if tag in _RAW_TEXT_TAGS else tag
        ), markup[3]
        pos = markup.end()
        if tag in _RAW_TEXT_TAGS and not markup[1] and not markup[3].endswith("/"):
            pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
    yield html[pos:], False, "", ""


class _ParsedPage:
    """A page's elements and ordered parse events: ``(element, text)``, or ``(element, None)`` at a block boundary."""

    def __init__(self, html: str):
        self.elements = [_Element("", None)]
        self.events: list[tuple[_Element, str | None]] = []
        self._open, self._open_blocks = list(self.elements), list(self.elements)
        self._open_tags: Counter[str] = Counter()
        for text, is_end_tag, tag, attributes in _tokens(html):
            if text and not self._open[-1].is_hidden:
                self.events.append((self._open[-1], text))
                self._open[-1].chars += len(text.strip())
            if (
                tag in _VOID_TAGS
                or tag in ("", "html", "head", "body")
                or (is_end_tag and not self._open_tags[tag])
            ):
                if tag in _BLOCK_TAGS:
                    self._break(tag)
            elif is_end_tag:
                self._close(tag)
            else:
                self._start(tag, attributes)
        self.events.append((self.elements[0], None))

    def _break(self, tag: str) -> None:
        """End the current line. An ``<hr>`` outside all blocks counts as two container boundaries."""
        parent = self._open[-1]
        boundary_blanks = (
            2 * _BLANKS_PER_CONTAINER_BOUNDARY
            if tag == "hr" and len(self._open_blocks) == 1
            else 0
        )
        self.events.append(
            (
                _Element(
                    tag, parent, in_article=parent.in_article, edge=boundary_blanks
                ),
                None,
            )
        )
        parent.blocks += 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a" and self._open_tags["a"]:
            self._close("a")
        while tag in _BLOCK_TAGS and self._open_blocks[-1].tag in (
            "p",
            *_IMPLICITLY_CLOSED_BY.get(tag, ()),
        ):
            self._close(self._open_blocks[-1].tag)
        element = _open_element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
            self.events.append((element, None))
        elif attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            self._close(tag)

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self.events.append((self._open_blocks.pop(), None))
            if element.tag == tag:
                return


def _aggregate_subtree_stats(elements: list[_Element]) -> None:
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
        element.parent.has_paragraphs |= element.tag == "p"
        element.parent.blocks += max(
            element.blocks, element.tag in _BLOCK_TAGS and element.chars > 0
        )


def _element_confidence(element: _Element, root: _Element) -> float:
    """Return the content confidence. A form or title wrapper with most of the page's text is never boilerplate."""
    if (
        element.holds_title or element.tag == "form"
    ) and 2 * element.chars > root.chars:
        return 1
    # A header is page-level boilerplate unless its parent is a section or a paragraph container smaller than the page.
    parent = element.parent
    if (
        element.is_header
        and parent.tag != "section"
        and not (parent.has_paragraphs and parent.chars < root.chars)
    ):
        return 0
    if element.trust != _LOW_CONFIDENCE_WEIGHT:
        return element.trust
    return (
        1
        if element.tag == "section"
        else _LOW_CONFIDENCE_WEIGHT * (element.chars >= _PROSE_CHARS)
    )


def _default_boundary_blanks(element: _Element) -> int:
    """Return the number of blank lines per boundary. Layout elements inside declared content regions emit fewer."""
    if element.parent.in_article:
        return 0
    if (
        element.in_article
        or element.in_main != element.parent.in_main
        or (element.tag == "td" and element.blocks > 1)
    ):
        return _BLANKS_PER_REGION_BOUNDARY
    if element.tag not in _CONTAINER_TAGS or element.parent.in_chapter:
        return 0
    return 1 if element.in_main else _BLANKS_PER_CONTAINER_BOUNDARY


def _group_similar_siblings(elements: Iterable[_Element]) -> list[list[_Element]]:
    """Group elements by parent and class attribute, and return the groups with at least two members."""
    groups = defaultdict(list)
    for element in elements:
        groups[element.parent, element.classes].append(element)
    return [group for group in groups.values() if len(group) > 1]


def _find_paragraph_containers(
    root: _Element, elements: list[_Element]
) -> set[_Element]:
    """Find similar single-line containers that hold most of their parent's text and so act as paragraphs.

    If the parent contains the title, the line may be a nested block. Elsewhere that structure indicates comments.
    """

    def is_single_line(node: _Element) -> bool:
        return node.blocks <= (
            node.parent.holds_title and node.parent.chars < root.chars
        )

    layout_parents = {
        element.parent
        for element in elements
        if element.tag in _LAYOUT_TAGS and not is_single_line(element)
    }
    containers = (
        node
        for node in elements
        if node.tag in _CONTAINER_TAGS and node.parent not in layout_parents
    )
    groups = (
        group
        for group in _group_similar_siblings(containers)
        if 2 * sum(node.chars for node in group) > group[0].parent.chars
    )
    return set().union(*groups)


def _compute_layout(elements: list[_Element]) -> None:
    """Set each element's confidence, prose flag and number of boundary blank lines in place."""
    root, *descendants = elements
    paragraphs = _find_paragraph_containers(root, descendants)
    sibling_sections = set().union(
        *_group_similar_siblings(
            element for element in descendants if element.tag == "section"
        )
    )
    for element in descendants:
        parent = element.parent
        tag = element.tag
        confidence = _element_confidence(element, root)
        if is_paragraph := element in paragraphs or (
            tag in _CONTAINER_TAGS and parent in paragraphs
        ):
            paragraphs.add(element)
        element.trust = min(parent.trust, confidence)
        element.in_chapter = parent.in_chapter or element in sibling_sections
        if element.chars == parent.chars:
            element.shared_edge = max(
                parent.shared_edge, parent.edge if parent.tag in _BLOCK_TAGS else 0
            )
        if element.chars:
            element.edge = (
                _BLANKS_PER_CONTAINER_BOUNDARY
                if confidence < 1
                else 0 if is_paragraph else _default_boundary_blanks(element)
            )
        element.is_label = (
            element.edge > 1 and not element.blocks
            if tag in _BLOCK_TAGS
            else parent.is_label
        )
        element.is_prose = (
            element.in_article or is_paragraph or (not element.edge and parent.is_prose)
        )
        element.is_prose |= (
            tag in _PARAGRAPH_TAGS and element.edge < _BLANKS_PER_REGION_BOUNDARY
        )


def _is_row_of_links(fragments: list[tuple[_Element, str]]) -> bool:
    """Return whether the fragments contain at least three links (two with a separator) and do not form a sentence."""
    links = {node.link for node, _ in fragments if node.link}
    non_link_text = "".join(text for node, text in fragments if not node.link)
    return len(links) >= (
        2 if _MENU_SEPARATOR.search(non_link_text) else 3
    ) and not _SENTENCE_END.search(non_link_text)


def _block_lines(fragments: list[tuple[_Element, str]]) -> list[Line]:
    """Build the line for a block's text, if any. A row of links is padded with blank lines like a container."""
    if not (text := " ".join("".join(fragment for _, fragment in fragments).split())):
        return []
    element = max(fragments, key=lambda pair: len(pair[1].strip()))[0]
    link_texts = [fragment for node, fragment in fragments if node.link]
    is_link_dense = link_texts and sum(
        map(str.isalnum, "".join(link_texts))
    ) >= 0.8 * sum(map(str.isalnum, text))
    is_menu = is_link_dense and _is_row_of_links(fragments)
    confidence = (
        0
        if is_menu or (is_link_dense and not element.heading and element.block != "p")
        else element.trust
    )
    weight = min(
        confidence,
        _LOW_CONFIDENCE_WEIGHT if element.is_label and not element.is_prose else 1,
    )
    length = math.ceil(weight * (len(text) if _WORD_CHARACTER.search(text) else 1))
    padding = _blank_lines(element, _BLANKS_PER_CONTAINER_BOUNDARY if is_menu else 0)
    is_prose = element.in_article or (element.is_prose and confidence == 1)
    return [
        *padding,
        Line(text, length, is_prose, confidence < 1, element.heading),
        *padding,
    ]


def _blank_lines(container: _Element, count: int) -> list[Line]:
    return [Line(is_prose=container.in_article)] * count if count else []


def _truncate_numeric_references(text: str) -> str:
    """Truncate decimal references to eight digits (already beyond Unicode), since ``unescape`` rejects huge ones."""
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text


def strip_markup(html: str) -> list[Line]:
    """Return all visible text, including menus and adverts, as lines in document order."""
    page = _ParsedPage(html)
    _aggregate_subtree_stats(page.elements)
    _compute_layout(page.elements)
    lines, fragments = [], []
    for element, text in page.events:
        if text is not None:
            fragments.append((element, unescape(_truncate_numeric_references(text))))
            continue
        lines += _block_lines(fragments) or _blank_lines(element, element.tag == "br")
        lines += _blank_lines(
            element.parent, max(element.edge - element.shared_edge, 0)
        )
        fragments = []
    return lines
