"""Parse an HTML page into a tree of layout boxes and a list of text blocks. Tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their role in a page.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template".split()
)
HIDDEN_TAGS |= {"textarea", "title", "video"}
PROSE_TAGS = set("address blockquote caption dd dt figcaption li p pre summary".split())
PROSE_TAGS |= {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTENT_TAGS = {"article", "main"}
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = set(
    "center details div dl fieldset figure ol section table td th tr ul".split()
)
LAYOUT_TAGS |= CONTENT_TAGS | BOILERPLATE_TAGS

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate. Names containing an exempt word are ignored.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer header masthead menu nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
BOILERPLATE_EXEMPT_WORDS = {"category", "has", "no", "tag", "with"}

NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python raises on integer strings with thousands of digits, and no valid code point is that long.
OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Box:
    """A layout element. Plain paragraphs and headings belong to their enclosing box."""

    parent: int
    label: str
    is_furniture: bool = False
    in_content: bool = False
    child_labels: list[str] = field(default_factory=list)
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    box: int
    is_unseen: bool


def parse_page(html: str) -> tuple[list[Box], list[tuple[int, str]]]:
    """Return the boxes, parents first, and the ``(box index, text)`` blocks in document order."""
    parser = _PageParser()
    parser.feed(OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_block()
    return parser.boxes, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.boxes, self.blocks = [Box(-1, "body")], []
        self._stack = [_OpenElement("", 0, False)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID or tag in ("html", "head", "body"):
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        attr_map = dict(attrs)
        names = " ".join(filter(None, map(attr_map.get, ("class", "id", "role"))))
        is_hidden = tag in HIDDEN_TAGS or "hidden" in attr_map
        is_hidden = is_hidden or bool(
            HIDDEN_STYLE_PATTERN.search(attr_map.get("style") or "")
        )
        if tag not in LAYOUT_TAGS and tag not in PROSE_TAGS:
            self._in_link |= tag == "a" and "href" in attr_map
            if is_hidden or self._n_open[tag]:
                self._push(tag, self._stack[-1].box, is_hidden)
            return

        self.end_block()
        while self._stack[-1].tag == "p" or self._stack[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        box = self._stack[-1].box
        if tag in LAYOUT_TAGS or names:
            box = self._add_box(
                box, tag, names, tag in CONTENT_TAGS or attr_map.get("role") == "main"
            )
        self._push(tag, box, is_hidden)
        if (
            tag == "main"
            or tag == "h1"
            and self._n_open["article"]
            and not self._n_open["aside"]
        ):
            self._clear_wrappers()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in LAYOUT_TAGS or tag in PROSE_TAGS or tag == "br":
            self.end_block()
            self._in_link = False
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            if self._in_link and not self._n_open["h1"]:
                self.boxes[self._stack[-1].box].link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._stack[-1].box, text))
            self._pieces = []

    def _add_box(self, parent: int, tag: str, names: str, is_content: bool) -> int:
        parent_box = self.boxes[parent]
        name_words = [
            [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
            for name in names.split()
        ]
        boilerplate_matches = BOILERPLATE_TAGS & {tag}
        for words in filter(BOILERPLATE_EXEMPT_WORDS.isdisjoint, name_words):
            boilerplate_matches |= BOILERPLATE_WORDS.intersection(words)
        if parent_box.in_content:
            boilerplate_matches.discard("header")
        label = " ".join([tag, *sorted(map("-".join, name_words))])
        parent_box.child_labels.append(label)
        self.boxes.append(
            Box(
                parent,
                label,
                bool(boilerplate_matches),
                is_content or parent_box.in_content,
            )
        )
        return len(self.boxes) - 1

    def _clear_wrappers(self) -> None:
        """Clear the boilerplate flag on ancestors of the main content, even forms or unclosed menus."""
        for element in self._stack:
            if not self.boxes[element.box].in_content:
                self.boxes[element.box].is_furniture = False

    def _push(self, tag: str, box: int, is_hidden: bool) -> None:
        self._stack.append(
            _OpenElement(tag, box, is_hidden or self._stack[-1].is_unseen)
        )
        self._n_open[tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._n_open[tag] -= 1
        return tag
