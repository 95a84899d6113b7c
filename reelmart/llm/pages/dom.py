"""Parse HTML pages into block trees, stored as flat arrays for vectorized batch processing.

Only visible blocks become nodes. Inline markup is flattened into the enclosing block's text, and
blocks without text are dropped. As a result, every leaf is a text block and internal nodes have no text.
"""

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from reelmart.llm.pages.markup import (
    FORM_CONTROL_TAGS,
    KIND_ID_BY_TAG,
    KIND_IDS,
    VOID_TAGS,
    Attributes,
    get_cue_mask,
    is_hidden,
)

# Start tag -> (tags it implicitly closes, scope tags). Only an element open within the nearest scope tag is closed.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Eight digits already exceed the Unicode range, and Python's int() rejects strings with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_START_TAG_PATTERN = re.compile("<[A-Za-z][^>]*>")
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_PARENT, _END, _DEPTH, _KIND, _CUES, _LINK_CHARS, _TAGS, _CONTROLS = range(8)


class Forest(NamedTuple):
    """The nodes of a batch of pages in document order. Node ``i``'s subtree is the index range ``[i, end[i])``."""

    texts: list[str]
    parent: np.ndarray
    """Index of each node's parent. A page's root points to itself."""
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    controls: np.ndarray

    def pages(self) -> list[slice]:
        """Return the slice of node indices for each page."""
        return [slice(root, self.end[root]) for root in np.flatnonzero(self.depth == 0)]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse full pages, tolerating malformed HTML. Character references are decoded and whitespace is collapsed."""
    nodes, texts = [], []
    for page in pages:
        _BlockParser(nodes, texts).parse(page)
    return Forest(
        texts, *np.array(nodes, np.int64).reshape(-1, len(Forest._fields) - 1).T.copy()
    )


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_block: bool
    in_link: bool
    is_hidden: bool
    inline_cues: int


class _BlockParser(HTMLParser):
    """Appends one page's nodes to shared lists. Uses an explicit stack, so deep nesting needs no recursion."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self.nodes, self.texts = nodes, texts
        self.stack = [
            _OpenElement(
                "",
                self._add_node(len(nodes), 0, KIND_IDS["page"], 0),
                True,
                False,
                False,
                0,
            )
        ]
        self.levels: dict[str, list[int]] = {}
        self.run = []
        self.run_links = 0
        self.run_cues = -1
        self.after_break = False

    def parse(self, page: str) -> None:
        page = _OVERLONG_CHAR_REF_PATTERN.sub(
            r"&#\1", page.removeprefix("\N{BYTE ORDER MARK}")
        )
        # The trailing "<" flushes buffered text. An unterminated tag or comment is dropped, as in a browser;
        # calling close() would instead rescan it from each subsequent "<", which takes quadratic time.
        self.feed(f"{page}<")
        # The last single quote and the last double quote may each be unclosed. End such a tag at the next ">".
        for _ in range(2):
            if self.cdata_elem is None and (
                malformed_tag := _START_TAG_PATTERN.match(self.rawdata)
            ):
                self.reset()
                self.feed(malformed_tag.string[malformed_tag.end() :])
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        kind = KIND_ID_BY_TAG.get(tag)
        # Treat a custom element as a block unless it appears within inline text.
        if kind is None and "-" in tag and not (self.run or self.levels.get("p")):
            kind = KIND_IDS["box"]
        self._end_implied(tag)
        parent = self.stack[-1]
        self.nodes[parent.block][_TAGS] += 1
        self.nodes[parent.block][_CONTROLS] += tag in FORM_CONTROL_TAGS
        if tag in VOID_TAGS:
            if tag == "br":
                self._break_line()
            elif tag == "hr":
                self._end_run()
            return

        hidden = parent.is_hidden or is_hidden(tag, attrs)
        in_link = parent.in_link or tag == "a"
        if kind is None or hidden:
            element = _OpenElement(
                tag,
                parent.block,
                False,
                in_link,
                hidden,
                parent.inline_cues | get_cue_mask(tag, attrs),
            )
        else:
            self._end_run()
            depth = self.nodes[parent.block][_DEPTH] + 1
            cues = parent.inline_cues | get_cue_mask(tag, attrs)
            element = _OpenElement(
                tag,
                self._add_node(parent.block, depth, kind, cues),
                True,
                in_link,
                False,
                0,
            )
        self.levels.setdefault(tag, []).append(len(self.stack))
        self.stack.append(element)

    def handle_startendtag(self, tag: str, attrs: Attributes) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        level = self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        if not level:
            if tag == "br":
                self._break_line()
            elif tag == "p":
                self._end_run()
            return
        element = self.stack[level]
        # The end tag of a misnested formatting element must not close blocks opened inside it.
        if (
            element.is_block
            or element.is_hidden
            or tag == "a"
            or element.block == self.stack[-1].block
        ):
            self._close_from(level)

    def handle_data(self, data: str) -> None:
        element = self.stack[-1]
        if element.is_hidden:
            return
        if data.strip():
            self.after_break = False
            self.run_cues &= element.inline_cues
            self.run_links += len(data.strip()) if element.in_link else 0
        elif not self.run:
            return
        self.run.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Older versions of HTMLParser raise an error on unknown marked sections.
        return self.parse_bogus_comment(i, report)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and two consecutive breaks as a paragraph boundary."""
        if self.after_break:
            self._end_run()
        self.handle_data(" ")
        self.after_break = not self.stack[-1].is_hidden

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [levels[-1] for tag in tags if (levels := self.levels.get(tag))], default=0
        )

    def _end_implied(self, tag: str) -> None:
        if tag in KIND_ID_BY_TAG and self.levels.get("p"):
            level = self.levels["p"][-1]
            if self.stack[level].is_hidden == self.stack[-1].is_hidden:
                self._close_from(level)
        if tag in _IMPLIED_END_TAGS:
            level, scope_level = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if level > scope_level and (
                tag != "a" or self.stack[level].block == self.stack[-1].block
            ):
                self._close_from(level)

    def _add_node(self, parent: int, depth: int, kind: int, cues: int) -> int:
        self.nodes.append([parent, len(self.nodes) + 1, depth, kind, cues, 0, 0, 0])
        self.texts.append("")
        return len(self.nodes) - 1

    def _take_run(self, node: int) -> None:
        self.texts[node] = " ".join("".join(self.run).split())
        self.nodes[node][_CUES] |= self.run_cues
        self.nodes[node][_LINK_CHARS] = min(self.run_links, len(self.texts[node]))
        self.run, self.run_links, self.run_cues = [], 0, -1

    def _end_run(self) -> None:
        """Flush buffered inline text into an anonymous block under the current block."""
        if self.run:
            block = self.stack[-1].block
            self._take_run(
                self._add_node(block, self.nodes[block][_DEPTH] + 1, KIND_IDS["run"], 0)
            )

    def _close_from(self, level: int) -> None:
        while len(self.stack) > level:
            element = self.stack[-1]
            if element.is_block:
                self._end_block(element.block)
            self.stack.pop()
            if element.tag:
                self.levels[element.tag].pop()

    def _end_block(self, block: int) -> None:
        node = self.nodes[block]
        if block < len(self.nodes) - 1 or not node[_DEPTH]:
            self._end_run()
            node[_END] = len(self.nodes)
        elif self.run:
            self._take_run(block)
        else:
            self.nodes[node[_PARENT]][_TAGS] += node[_TAGS]
            self.nodes[node[_PARENT]][_CONTROLS] += node[_CONTROLS]
            del self.nodes[block], self.texts[block]
