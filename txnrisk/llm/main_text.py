"""Extract the main text of web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and scores propagate to ancestors with decreasing weight. Each
container's score is reduced in proportion to its link density. The top-scoring container is selected, along with
siblings that score well or look like prose. Boilerplate, detected by tag, role, class or heading, is excluded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, make_valid_utf8

from txnrisk.llm.corpus import text_or_empty
from txnrisk.session import ship_package

# Fraction of a paragraph's score propagated to its parent, its grandparent and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MIN_PROSE_CHARS = 80
MAX_PROSE_LINK_DENSITY = 0.25
MIN_MENU_LINK_DENSITY = 0.75

# HTML tags grouped by layout behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd caption figcaption summary address legend".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center blockquote figure details ul ol dl table thead tbody tfoot tr td th "
    "hgroup fieldset hr nav menu header footer aside form dialog".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": PARAGRAPH_TAGS | CONTAINER_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}
# Tags whose content is never rendered as text, then the tags, roles and class or id keywords that mark boilerplate.
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object select textarea button".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search dialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Affixes that combine with boilerplate keywords in compound names such as "topnav" and "commentlist".
NAME_PREFIXES = "top bottom left right main site page sub user".split()
NAME_SUFFIXES = (
    "area bar block box form links list section slot unit wrap wrapper".split()
)
BOILERPLATE_NAMES = frozenset(
    map("".join, product(["", *NAME_PREFIXES], BOILERPLATE_WORDS, ["", *NAME_SUFFIXES]))
)
# A container that starts with one of these headings is treated as boilerplate.
BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*+(?:(?:readers?'? |user )?comments|kommentare|commentaires|comentarios|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement)[\W\d]*+",
    re.IGNORECASE,
)
CONTENT_WORDS = frozenset("article content entry main post story".split())

# Matches a comment, tag or declaration. Unterminated markup extends to the end of the page to avoid rescanning text.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S+")
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``chars`` and ``link_chars`` are character counts for its entire subtree."""

    tag: str
    parent: Element | None
    furniture: bool = False
    marked_as_content: bool = False
    has_title: bool = False
    ends_sentence: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    children: list[Element] = field(default_factory=list)

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def is_link_list(self) -> bool:
        has_prose = (
            self.chars - self.link_chars >= MIN_PROSE_CHARS
            or self.link_density < MIN_MENU_LINK_DENSITY
        )
        return self.tag in ("ul", "ol", "div", "section") and not has_prose

    @property
    def score(self) -> float:
        return (
            (self.points + CONTENT_BONUS * self.marked_as_content)
            * (1 - self.link_density)
            if self.points
            else 0.0
        )


@dataclass(slots=True)
class TextBlock:
    """A run of text between two block boundaries."""

    element: Element
    text: str
    link_chars: int


class PageTree:
    """A page's elements and text blocks in document order. Unclosed and stray tags get browser-like error recovery."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("html", None)]
        self.blocks = []
        # Stack of open tags: (tag, enclosing block element, whether its text is ignored, whether it is in a link).
        self._open = [("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._read(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        self._end_block()

    def _read(self, html: str) -> None:
        """Parse the HTML in linear time; the standard library's parser is quadratic on unterminated tags."""
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["closes"]:
                self._end_tag(tag)
            elif tag:
                self._start_tag(tag, _parse_attributes(markup["attributes"]))
                if _SELF_CLOSING.fullmatch(markup["attributes"][-2:]):
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_ENDS:
                    pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._text(html[pos:])

    def _start_tag(self, tag: str, attrs: dict[str, str]) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS
        while (
            is_block
            and not self._open[-1][2]
            and tag in IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ())
        ):
            self._end_tag(self._open[-1][1].tag)
        _, element, is_ignored, in_link = self._open[-1]
        if is_block and not is_ignored:
            self._end_block()
        if tag in VOID_TAGS:
            self._text(" " if tag == "br" else "")
            return
        is_hidden, is_boilerplate, is_content = _marks(tag, attrs)
        if is_block and not is_ignored:
            is_title = tag in ("h1", "main") and not is_hidden
            # By HTML convention, a nested <article> is a user comment.
            is_comment = tag == "article" and self._open_tags[tag] > 0
            element = Element(
                tag,
                element,
                is_hidden or is_boilerplate or is_comment,
                is_content,
                is_title,
            )
            element.parent.children.append(element)
            self.elements.append(element)
        else:
            is_ignored = (
                is_ignored
                or is_hidden
                or is_boilerplate
                and not (self._open_tags["pre"] or self._open_tags["code"])
            )
        self._open.append(
            (tag, element, is_ignored, in_link or tag == "a" and "href" in attrs)
        )
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _text(self, raw_text: str) -> None:
        _, _, is_ignored, in_link = self._open[-1]
        if raw_text and not is_ignored:
            self._pieces.append(unescape(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) * in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def extract_article_blocks(html: str) -> list[str]:
    """Return the text blocks of the top-scoring container and its qualifying siblings, in document order."""
    tree = PageTree(html)
    blocks = _remove_boilerplate(tree)
    _compute_subtree_stats(tree.elements, blocks)
    for block in blocks:
        block.element.ends_sentence = block.text.endswith((".", "!", "?", "。"))
        block_score = (
            1
            + block.text.count(",")
            + block.text.count("，")
            + min(len(block.text) / 100, 3)
        )
        for weight, ancestor in zip(
            ANCESTOR_WEIGHTS, _ancestor_containers(block.element), strict=False
        ):
            ancestor.points += weight * block_score
    for element in reversed(tree.elements[1:]):
        if element.parent.chars == element.chars:
            element.parent.points = max(element.parent.points, element.points)
    best = _expand_to_article(
        max(reversed(tree.elements), key=lambda element: element.score)
    )
    if not best.score:
        return []
    siblings = best.parent.children if best.parent else []
    selected_elements = {
        best,
        *(sibling for sibling in siblings if _should_include_sibling(sibling, best)),
    }
    for element in tree.elements:
        if element.parent in selected_elements and not element.is_link_list:
            selected_elements.add(element)
    return [block.text for block in blocks if block.element in selected_elements]


def with_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Extract the main text of each full HTML page into ``output_col``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A null or empty page, or one with only boilerplate and links, yields an empty string. Pages are processed
    independently, so there is no shuffle, and other columns and duplicate rows are preserved.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("array<string>")
    def extract_blocks_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_blocks(page.as_py()) for page in batch),
            pa.list_(pa.string()),
            size=len(batch),
        )

    return pages.withColumn(
        output_col,
        array_join(extract_blocks_udf(make_valid_utf8(text_or_empty(html_col))), "\n"),
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }


def _marks(tag: str, attrs: dict[str, str]) -> tuple[bool, bool, bool]:
    """Classify an element by its tag and attributes, returning ``(is_hidden, is_boilerplate, is_content)``."""
    if not attrs:
        return tag in IGNORED_TAGS, tag in BOILERPLATE_TAGS, tag in ("article", "main")
    names = (
        _STATE_CLASS.sub("", attrs.get("class", ""))
        + " "
        + ("" if tag in HEADING_TAGS else attrs.get("id", ""))
    )
    words = set(map(str.lower, _NAME_WORDS.findall(names)))
    role = attrs.get("role", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    has_boilerplate_name = tag not in ("html", "body", "main") and not words.isdisjoint(
        BOILERPLATE_NAMES
    )
    return (
        tag in IGNORED_TAGS or bool(is_hidden),
        tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or has_boilerplate_name,
        "main" in (tag, role)
        or "article" in (tag, role)
        or tag != "body"
        and not words.isdisjoint(CONTENT_WORDS),
    )


def _compute_subtree_stats(elements: list[Element], blocks: list[TextBlock]) -> None:
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.element.chars += len(block.text)
        block.element.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title


def _remove_boilerplate(tree: PageTree) -> list[TextBlock]:
    """Return the non-boilerplate blocks. A form or layout wrapper around the title and most of the text is kept."""
    _compute_subtree_stats(tree.elements, tree.blocks)
    for container in _find_boilerplate_by_heading(tree.blocks):
        container.furniture = True
    for element in tree.elements[1:]:
        wraps_page = (
            element.has_title
            and 2 * element.chars > tree.elements[0].chars
            and element.tag != "header"
        )
        element.furniture = (
            element.parent.furniture or element.furniture and not wraps_page
        )
    return [block for block in tree.blocks if not block.element.furniture]


def _find_boilerplate_by_heading(blocks: list[TextBlock]) -> Iterator[Element]:
    """Yield containers that start with a heading such as "3 Comments", unless they are marked as content."""
    visited = set()
    for block in blocks:
        element = block.element
        container = block.element.parent
        if (
            element.tag in HEADING_TAGS
            and container not in visited
            and BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            if container.tag in ("div", "section") and not (
                container.has_title or container.marked_as_content
            ):
                yield container
        while element and element not in visited:
            visited.add(element)
            element = element.parent


def _ancestor_containers(element: Element | None) -> Iterator[Element]:
    """Yield a paragraph's ancestors. Text directly inside a container is treated as a child paragraph of it."""
    if element.tag in PARAGRAPH_TAGS:
        element = element.parent
    while element:
        yield element
        element = element.parent


def _expand_to_article(best: Element) -> Element:
    """Expand the top-scoring container to its enclosing ``<article>``, or else through wrappers that add no text."""
    for ancestor in _ancestor_containers(best):
        if ancestor.tag == "article":
            ancestor.points = max(ancestor.points, best.points)
            return ancestor
    while best.parent and (
        best.parent.chars == best.chars
        or best.tag in ("ul", "ol", "dl", "li", "blockquote")
    ):
        best.parent.points = max(best.parent.points, best.points)
        best = best.parent
    return best


def _should_include_sibling(sibling: Element, best: Element) -> bool:
    """Return whether a sibling is part of the main content. Only other articles can extend an ``<article>``."""
    if best.tag == "article" and sibling.tag != "article":
        return False
    if sibling.tag in PARAGRAPH_TAGS:
        is_prose = (
            sibling.tag in HEADING_TAGS
            or sibling.ends_sentence
            or sibling.chars >= MIN_PROSE_CHARS
        )
        return is_prose and sibling.link_density < MAX_PROSE_LINK_DENSITY
    if sibling.tag == best.tag == "section":
        return not sibling.is_link_list
    return (
        sibling.points * (1 - sibling.link_density) >= SIBLING_SCORE_RATIO * best.score
    )
