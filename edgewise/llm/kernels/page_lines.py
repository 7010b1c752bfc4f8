"""Parse HTML into lines of text, annotated with tag counts and markup hints."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from itertools import pairwise, product

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_ROOT_TAGS = ("", "html", "body")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINER_TAGS = frozenset(
    "article body center div form header html main section td".split()
)
_LIST_TAGS = frozenset("dl ol table ul".split())
_BLOCK_TAGS = (_HEADING_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | _LIST_TAGS).union(
    "address blockquote br caption dd details dt fieldset figcaption figure hgroup hr legend li p "
    "pre summary tbody tfoot th thead tr".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Distance that an element boundary adds between lines, in standard deviations of the smoothing kernel.
_BOUNDARY_WEIGHTS = dict.fromkeys(_CONTAINER_TAGS, 2.5) | dict.fromkeys(_LIST_TAGS, 1.5)
_BOILERPLATE_BOUNDARY_WEIGHT = 10.0

# Keywords in a class, id or role attribute that indicate boilerplate.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_UNAMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs contentinfo cookie "
    "footer gdpr masthead nav navbar newsletter pagination popup promo sidebar sponsored toolbar "
    "topbar".split()
)
_BOILERPLATE_WORDS = (_COMMENT_WORDS | _UNAMBIGUOUS_BOILERPLATE_WORDS).union(
    "advertising aside banner complementary consent cookies copyright dialog foot menu modal "
    "navigation notice pager recommended related search share sharing side signup social sponsor "
    "subscribe widget".split()
)
# These keywords also appear with a layout prefix or suffix, as in "topnav" or "related-posts".
_LAYOUT_PREFIXES = "bottom left main page post primary reader right secondary site sub top user".split()
_LAYOUT_SUFFIXES = (
    "area articles banner bar block body box buttons container form item links list posts section "
    "slot thread unit wrap wrapper"
).split()
_BOILERPLATE_NAMES = frozenset(
    map(
        "".join,
        product(["", *_LAYOUT_PREFIXES], _BOILERPLATE_WORDS, ["", *_LAYOUT_SUFFIXES]),
    )
)
_LAYOUT_NAMES = _BOILERPLATE_NAMES.union(_LAYOUT_PREFIXES, _LAYOUT_SUFFIXES)
# Names with these prefixes describe an element's topic or context, not the element itself.
_IGNORED_PREFIXES = ("category", "has", "no", "tag", "with", "without")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ )?((reader|user)s?'? )?(comments?|replies|responses|comentarios|commentaires|kommentare)"
    r"( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)
_MENU_SEPARATOR_PATTERN = re.compile(r"(\s*+[|·•»›]){2,}+\s*")
_OVERLONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{20})0*([0-9]{1,9})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class MarkupHint(IntEnum):
    """Classification of a line based on its markup.

    ``DECLARED`` lines are inside an explicitly marked article, and ``OUTSIDE`` lines are outside it.
    A ``REPLY`` follows the body text, has no heading, and is an ``<article>`` or starts with a byline.
    ``FURNITURE`` is content that the markup identifies as boilerplate.
    """

    NONE, DECLARED, OUTSIDE, REPLY, FURNITURE = range(5)


@dataclass(eq=False)
class Block:
    """A block element spanning lines ``[first, end)``; ``holds`` is the set of tags it contains.

    ``depth`` is the cumulative boundary weight of the element and its ancestors.
    """

    tag: str
    parent: Block | None = None
    first: int = 0
    end: int = 0
    style: str = ""
    named: bool = False
    in_article: bool = False
    holds: set[str] = field(default_factory=set)
    mark: MarkupHint = MarkupHint.NONE
    depth: float = 0.0


@dataclass
class Line:
    """The text between two block boundaries; ``prose`` is its number of non-link characters.

    ``shared`` is the lowest common ancestor of this line and the previous one; ``valley`` is its depth.
    """

    text: str
    prose: int
    tags: int
    block: Block
    shared: Block
    mark: MarkupHint

    @property
    def heading(self) -> bool:
        return self.block.tag in _HEADING_TAGS

    @property
    def depth(self) -> float:
        return self.block.depth + _BOILERPLATE_BOUNDARY_WEIGHT * (
            self.mark is MarkupHint.FURNITURE
        )

    @property
    def valley(self) -> float:
        return self.shared.depth


def parse_visible_lines(html: str) -> list[Line]:
    """Return all visible lines of a page in document order."""
    parser = _LineParser()
    # HTMLParser raises on two inputs that browsers tolerate: a comment that starts like a marked
    # section, and a numeric character reference with thousands of digits.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    lines = parser.lines
    blocks = [block for block in parser.blocks if block.first < block.end]
    _mark_boilerplate(blocks, lines)
    _mark_article(blocks, lines)
    _assign_boundary_weights(blocks)
    return lines


def _mark_boilerplate(blocks: list[Block], lines: list[Line]) -> None:
    title_count = sum(line.block.tag == "h1" for line in lines)
    for block in blocks:
        # A form, or an element with a boilerplate name, may still wrap the main content.
        is_wrapper = block.end - block.first == len(lines) or {"h1", "p"} <= block.holds
        is_wrapper |= "main" in block.holds or (
            block.tag == "form" and "article" in block.holds
        )
        has_sole_title = (
            "h1" in block.holds
            and title_count == 1
            and block.parent.tag not in _ROOT_TAGS
        )
        is_site_header = (
            block.tag == "header" and not block.in_article and not has_sole_title
        )
        if (
            block.parent.mark
            or block.tag in _BOILERPLATE_TAGS
            or is_site_header
            or (block.named and not is_wrapper)
        ):
            block.mark = MarkupHint.FURNITURE

    comments_end = 0
    for index, (line, next_line) in enumerate(pairwise([*lines, None])):
        if (
            line.heading
            and line.block.tag != "h1"
            and _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
        ):
            # An article section can have the same heading, but its text is a sibling of the heading.
            is_sibling = (
                next_line is not None and next_line.block.parent is line.block.parent
            )
            if not is_sibling or next_line.block.tag in _CONTAINER_TAGS:
                comments_end = max(comments_end, line.block.parent.end)
        if line.block.mark or index < comments_end:
            line.mark = MarkupHint.FURNITURE


def _mark_article(blocks: list[Block], lines: list[Line]) -> None:
    unmarked = [(index, line) for index, line in enumerate(lines) if not line.mark]
    content_start = next(
        (index for index, line in unmarked if line.block.tag == "p"), len(lines)
    )
    for block in blocks:
        first_line = lines[block.first]
        hint = MarkupHint.NONE
        has_byline = (
            first_line.block is block
            and first_line.text.count(" ") < 3
            and "p" in block.holds
        )
        if (
            block.first > content_start
            and block.holds.isdisjoint(_HEADING_TAGS)
            and block.tag in _CONTAINER_TAGS
        ):
            if block.tag == "article" or (
                has_byline and block.parent.mark is not MarkupHint.DECLARED
            ):
                hint = MarkupHint.REPLY
        elif block.tag == "article":
            hint = MarkupHint.DECLARED
        block.mark = max(block.mark, block.parent.mark, hint)

    if not any(line.block.mark is MarkupHint.DECLARED for _, line in unmarked):
        for block in blocks:
            block.mark = block.mark or (
                MarkupHint.DECLARED if block.in_article else MarkupHint.NONE
            )
    # If the title is outside the article elements, they are teasers or contain only the body text.
    has_outside_title = any(
        x.block.tag == "h1" and not x.block.mark for _, x in unmarked
    )
    has_article = any(line.block.mark is MarkupHint.DECLARED for _, line in unmarked)
    for _, line in unmarked:
        line.mark = line.block.mark or (
            MarkupHint.OUTSIDE if has_article > has_outside_title else MarkupHint.NONE
        )


def _assign_boundary_weights(blocks: list[Block]) -> None:
    """Set block depths, weighting multi-line blocks that are replies or have no same-class sibling."""
    class_counts = Counter(
        (block.parent, block.tag, block.style) for block in blocks if block.style
    )
    seen_spans = set()
    for block in blocks:
        block.depth, span = block.parent.depth, (block.first, block.end)
        if (
            block.tag in _BOUNDARY_WEIGHTS
            and block.end - block.first > 1
            and span not in seen_spans
        ):
            seen_spans.add(span)
            if (
                block.mark is MarkupHint.REPLY
                or class_counts[block.parent, block.tag, block.style] < 2
            ):
                block.depth += _BOUNDARY_WEIGHTS[block.tag]


def _is_boilerplate_attribute(attribute: str, value: str, is_section: bool) -> bool:
    """Check for boilerplate names. IDs often derive from headings, so they must be all layout words."""
    for name in value.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _BOILERPLATE_NAMES.isdisjoint(words) or words[0] in _IGNORED_PREFIXES:
            continue
        if attribute == "id" and is_section and _COMMENT_WORDS.isdisjoint(words):
            continue
        if _LAYOUT_NAMES.issuperset(words):
            return True
        if attribute != "id" and not _UNAMBIGUOUS_BOILERPLATE_WORDS.isdisjoint(words):
            return True
    return False


class _LineParser(HTMLParser):
    """Converts parser events into lines, tracking only open elements and blocks."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks: list[Block] = []
        self._block = self._shared = Block("")
        self._open: list[tuple[str, bool, bool]] = []
        self._open_counts: dict[str, int] = {}
        self._muted = self._linked = False
        self._pieces: list[str] = []
        self._unlinked: list[str] = []
        self._tags = 0

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()
        self._end_line()
        self._block.end = len(self.lines)

    def updatepos(self, start: int, end: int) -> int:
        """Skip the base parser's line number tracking, which is unused here."""
        return end

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._pieces.append(data)
            if not self._linked:
                self._unlinked.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._muted:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while tag != "br" and self._block.tag in tags_to_close:
                self._close_innermost()
            self._end_line()
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        self._open.append((tag, self._muted, self._linked))
        self._open_counts[tag] = self._open_counts.get(tag, 0) + 1
        attr_map = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attr_map or (
            "style" in attr_map and _HIDDEN_STYLE_PATTERN.search(attr_map["style"])
        )
        self._muted |= tag in _INVISIBLE_TAGS or bool(hidden)
        self._linked |= "href" in attr_map
        if tag in _BLOCK_TAGS:
            self._open_block(
                "main" if attr_map.get("role") == "main" else tag, attr_map
            )

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_counts.get(tag):
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def _open_block(self, tag: str, attr_map: dict[str, str]) -> None:
        parent = self._block
        css_class = attr_map.get("class", "")
        if tag == "div" and "header" in (attr_map.get("id"), *css_class.split()):
            tag = "header"
        block = self._block = Block(
            tag, parent, len(self.lines), style=css_class, holds={tag}
        )
        self.blocks.append(block)
        block.in_article = parent.in_article or tag in ("article", "main")
        block.named = tag == "form" or attr_map.get("aria-hidden") == "true"
        if attr_map and tag not in _HEADING_TAGS and "layout" not in css_class.split():
            is_section = tag == "section" or parent.in_article
            block.named |= attr_map.get(
                "aria-label", ""
            ).lower() in _BOILERPLATE_NAMES or any(
                _is_boilerplate_attribute(attribute, attr_map[attribute], is_section)
                for attribute in attr_map.keys() & {"class", "id", "itemprop", "role"}
            )

    def _close_innermost(self) -> str:
        tag, self._muted, self._linked = self._open.pop()
        self._open_counts[tag] -= 1
        if tag in _BLOCK_TAGS:
            if not self._muted:
                self._end_line()
            block, self._block = self._block, self._block.parent
            block.end = len(self.lines)
            if block.first < block.end:
                self._block.holds |= block.holds
            if self._shared is block:
                self._shared = self._block
        return tag

    def _end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next line."""
        if text := " ".join("".join(self._pieces).split()):
            non_link_text, hint = text, MarkupHint.NONE
            if len(self._unlinked) < len(self._pieces):
                non_link_text = " ".join("".join(self._unlinked).split())
                hint = (
                    MarkupHint.FURNITURE
                    if _MENU_SEPARATOR_PATTERN.fullmatch(non_link_text)
                    else hint
                )
            self.lines.append(
                Line(
                    text,
                    len(non_link_text),
                    self._tags,
                    self._block,
                    self._shared,
                    hint,
                )
            )
            self._tags, self._shared = 0, self._block
        self._pieces, self._unlinked = [], []
