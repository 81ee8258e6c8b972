"""Linear-time parsing of possibly malformed HTML into a layout tree and its text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements by layout type. All other elements are treated as inline.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Matching siblings with these tags are merged into one layout node, as their count varies by page.
PROSE_TAGS = set("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre tr".split())
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class or id words that mark an element as boilerplate, not main content.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header iframe label menu nav noscript object
    select svg template video""".split()
)
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search toolbar""".split()
)
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disqus footer gdpr header login masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class that starts with one of these words describes the page ("has-sidebar"), not the element.
MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with", "without"}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")


class ElementInfo(NamedTuple):
    """Element metadata parsed from a start tag.

    `signature` combines the tag, id and classes. `is_furniture` flags boilerplate or hidden
    elements.
    """

    signature: str
    is_furniture: bool = False
    is_article: bool = False


@dataclass(slots=True, eq=False)
class Node:
    """A layout tree node, with the text it directly contains and that text's link length."""

    tag: str
    kind: ElementInfo
    parent: "Node | None"
    children: list["Node"] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0


class Page:
    """A parsed HTML page.

    `nodes` lists parents before their children. `runs` holds (node, text) pairs in document order.
    """

    def __init__(self, html: str):
        self.nodes = [Node("body", ElementInfo("body"), None)]
        self.runs: list[tuple[Node | None, str]] = []
        # Stack of open elements as (tag, node receiving its text), indexed by tag and by block.
        self._open = [("body", self.nodes[0])]
        self._open_at: dict[str, list[int]] = {}
        self._blocks = [0]
        self._running: dict[tuple[Node, ElementInfo], Node] = {}
        parts = _MARKUP_RE.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)

    def text_of(self, nodes: set[Node]) -> str:
        """Return the text of `nodes` in document order.

        Runs of whitespace and block boundaries are collapsed to a single space.
        """
        fragments = (text if node in nodes else " " for node, text in self.runs)
        return " ".join("".join(fragments).split())

    def _add_text(self, text: str) -> None:
        node = self._open[-1][1]
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF_RE.sub("\ufffd", text))
        self.runs.append((node, text))
        if not text.isspace():
            node.texts.append(text)
            if self._open_at.get("a"):
                node.link_chars += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body") or tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.runs.append((None, " "))
            return
        if tag in BLOCK_TAGS:
            self.runs.append((None, " "))
            tags_to_close = IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                innermost := self._open[self._blocks[-1]][0]
            ) == "p" or innermost in tags_to_close:
                self._close_from(self._blocks[-1])
        elif tag == "a":
            self._end("a")
        info = _get_element_info(tag, attributes)
        node = self._open[-1][1]
        if tag in BLOCK_TAGS or info.is_furniture:
            node = self._child_of(node, tag, info)
        if tag in BLOCK_TAGS:
            self._blocks.append(len(self._open))
        self._open_at.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node))
        if attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            self._end(tag)

    def _child_of(self, parent: Node, tag: str, info: ElementInfo) -> Node:
        if node := self._running.get((parent, info)):
            return node
        node = Node(tag, info, parent)
        parent.children.append(node)
        self.nodes.append(node)
        if tag in PROSE_TAGS:
            self._running[parent, info] = node
        return node

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.runs.append((None, " "))
        if depths := self._open_at.get(tag):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_at[self._open.pop()[0]].pop()
        while self._blocks[-1] >= depth:
            self._blocks.pop()
            self.runs.append((None, " "))


def get_child_labels(node: Node) -> list[str]:
    """Return a label for each child that is stable across pages with the same layout.

    Children with the same signature are disambiguated by a suffix such as "2 of 3".
    """
    signatures = [child.kind.signature for child in node.children]
    if len(set(signatures)) == len(signatures):
        return signatures
    totals = Counter(signatures)
    seen = Counter()
    labels = []
    for signature in signatures:
        seen[signature] += 1
        suffix = (
            f" {seen[signature]} of {totals[signature]}"
            if totals[signature] > 1
            else ""
        )
        labels.append(signature + suffix)
    return labels


def _get_element_info(tag: str, attributes: str) -> ElementInfo:
    parse = _parse_element_info_cached if len(attributes) < 256 else _parse_element_info
    return parse(tag, attributes)


def _parse_element_info(tag: str, attributes: str) -> ElementInfo:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    names = f"{values.get('id', '')} {values.get('class', '')}".split()
    # Drop digits, which usually identify the page ("post-812") rather than its layout.
    names = [[word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names]
    words = [
        word
        for name in names
        if name and name[0] not in MODIFIER_WORDS
        for word in name
    ]
    role = values.get("role", "").lower()
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not BOILERPLATE_WORDS.isdisjoint(words)
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(values.get("style", "")))
    )
    is_article = (
        bool({tag, role} & {"article", "main"})
        or values.get("itemprop") == "articleBody"
    )
    return ElementInfo(".".join([tag, *words]), is_boilerplate, is_article)


_parse_element_info_cached = lru_cache(maxsize=1 << 14)(_parse_element_info)
