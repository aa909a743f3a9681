"""Parse HTML, even if malformed, into a tree of block elements and their text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from fieldlore.sources.tasks import pickle_module_by_value

# Elements that hold body text. Siblings with the same label share one layout entry.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address".split()
)
CONTAINER_TAGS = frozenset(
    """article section main div center table caption thead tbody tfoot tr td th details summary
    fieldset hgroup header""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags, roles and class name keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu footer aside form dialog button select".split())
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead topbar banner footer
    contentinfo sidebar aside complementary widget related share sharing social ad ads advert
    adverts advertisement advertising sponsor sponsored promo notice alert cookie cookies consent
    popup modal dialog newsletter subscribe signup login search comment comments reply
    replies""".split()
)
# Elements nested deeper than this become siblings, as in browsers. No text is lost.
MAX_DEPTH = 120

# Maps a start tag to the elements it implicitly closes. Any other block tag closes a paragraph.
_ENDED_BY = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "button": (),
    "select": (),
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|noscript|template|textarea|iframe|svg)(?=[\s>])[^>]*+(?<!/)
      (?:>.*?(?:</\1\s*>|\Z)|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed every Unicode code point, and thousands would fail int conversion.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|hidden|style|itemprop", re.IGNORECASE
)
_STATE_NAME = re.compile(r"(?:has|with|no|is|tag|category)[-_]")


@dataclass(slots=True, eq=False)
class Node:
    """A block element. ``role`` is article, main, header, furniture (boilerplate) or empty."""

    tag: str
    parent: "Node | None" = None
    role: str = ""
    place: int = 0
    depth: int = 0
    in_prose: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. ``weight`` is its number of non-link characters."""

    node: Node
    text: str
    weight: int


@dataclass
class Page:
    """Nodes and text blocks in document order, and a ``layout`` of (parent index, label) pairs."""

    nodes: list[Node] = field(default_factory=lambda: [Node("")])
    blocks: list[Block] = field(default_factory=list)
    layout: list[tuple[int, str]] = field(default_factory=lambda: [(-1, "")])

    def totals(self, node_values: list[tuple[Node, int]]) -> Counter:
        """Sum the given values over each node and all its descendants."""
        sums = Counter()
        for node, value in node_values:
            sums[node] += value
        for node in self.nodes[:0:-1]:
            if node in sums:
                sums[node.parent] += sums[node]
        return sums


def _classify_element(tag: str, raw_attrs: str) -> tuple[str, str]:
    """Return an element's label and role. The label omits numbers that vary between pages."""
    role = (
        "furniture"
        if tag in BOILERPLATE_TAGS
        else tag * (tag in ("article", "main", "header"))
    )
    if not _RELEVANT_ATTRIBUTE.search(raw_attrs):
        return tag, role
    attrs = {
        name.lower(): "".join(groups) for name, *groups in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    filtered_names = " ".join(name for name in names if not _STATE_NAME.match(name))
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or (words & BOILERPLATE_KEYWORDS and tag != "main"):
        role = "furniture"
    elif (
        attrs.get("role") in ("article", "main")
        or attrs.get("itemprop") == "articleBody"
    ):
        role = "main" if attrs.get("role") == "main" else "article"
    elif (
        "header" in words
        and not role
        and not words & {"article", "entry", "post", "story"}
    ):
        role = "header"
    return ".".join([tag, *(re.sub(r"\d+", "", name) for name in names[:1])]), role


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self._open = [(self.page.nodes[0], "", False)]
        self._open_tags = Counter()
        self._places: dict[tuple[int, str], int] = {}
        self._texts, self._linked = [], 0

    def text(self, raw_text: str) -> None:
        self._texts.append(text := unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw_text)))
        if self._open[-1][2]:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            weight = max(len(text) - self._linked, 0)
            self.page.blocks.append(Block(self._open[-1][0], text, weight))
        self._texts, self._linked = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        label, role = _classify_element(tag, raw_attrs)
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS
        if is_block:
            self._close_implied(tag)
        elif tag == "a":
            self.end(tag)
        parent, _, in_link = self._open[-1]
        in_link = in_link or (tag == "a" and "href" in raw_attrs.lower())
        if is_block or (role and not self._open_tags["pre"]):
            self.end_block()
            parent = self._add_node(parent, tag, label, role)
        self._open.append((parent, tag, in_link))
        self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        for unclosed_tag in _ENDED_BY.get(tag, ("p",)):
            if self._open[-1][0].tag == unclosed_tag:
                self.end(unclosed_tag)

    def _add_node(self, parent: Node, tag: str, label: str, role: str) -> Node:
        parent = parent.parent if parent.depth == MAX_DEPTH else parent
        layout = self.page.layout
        entry = (parent.place, label)
        in_prose = parent.in_prose or tag in PROSE_TAGS
        layout_index = (
            self._places.setdefault(entry, len(layout)) if in_prose else len(layout)
        )
        if layout_index == len(layout):
            layout.append(entry)
        in_article = parent.in_article or role in ("article", "main")
        node = Node(
            tag, parent, role, layout_index, parent.depth + 1, in_prose, in_article
        )
        self.page.nodes.append(node)
        return node

    def end(self, tag: str) -> None:
        while self._open_tags[tag]:
            node, closed_tag, _ = self._open[-1]
            if node is not self._open[-2][0]:
                self.end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def parse(html: str) -> Page:
    """Parse ``html`` into a ``Page``, skipping comments, scripts, styles and the title."""
    builder, pos = _PageBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > pos:
            builder.text(html[pos : match.start()])
        pos = match.end()
        _, closing, name, raw_attrs = match.groups()
        tag = name and name.lower()
        if tag in ("br", "hr") or (closing and tag == "p"):
            builder.text(" ")
        if not tag or tag in VOID_TAGS or tag in ("html", "head", "body"):
            continue
        if closing:
            builder.end(tag)
        elif (
            not raw_attrs.endswith("/")
            or tag in PROSE_TAGS
            or tag in CONTAINER_TAGS
            or tag == "a"
        ):
            builder.start(tag, raw_attrs)
    builder.text(html[pos:])
    builder.end_block()
    return builder.page


pickle_module_by_value(__name__)
