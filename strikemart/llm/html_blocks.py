"""Parse an HTML page into text blocks and a simplified DOM tree."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
    | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*/>) .*? (?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Character references with thousands of digits are invalid and exceed Python's int parsing limit.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# HTML elements grouped by role. All others are treated as inline, and only their text is kept.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tr ul".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead""".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements implicitly closed by each start tag. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_CLOSED_BY_ANY_BLOCK = HEADINGS | {"p"}

# Tags and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar""".split()
)
_ARTICLE_WORDS = frozenset("article entry main post story".split())

# As in a browser, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 100
# Identical sibling containers get distinct nodes up to this limit; the rest collapse as a list.
_MAX_DISTINCT_SIBLINGS = 3


class Page(NamedTuple):
    """A page's tree, as nested JSON `[label, *children]` lists, and its candidate article blocks.

    Each block has a preorder node index and a weight: its non-link character count divided by the
    number of repeated elements, such as teasers, collapsed into its container node.
    """

    shape: str
    nodes: list[int]
    texts: list[str]
    weights: list[int]


class _Element:
    furniture = header = in_article = False
    # Subtree counts: text blocks, prose blocks, links and non-link characters.
    blocks = prose = links = chars = 0
    node = offset = 0

    def __init__(self, tag: str, attributes: dict[str, str], parent: "_Element | None"):
        self.tag = self.label = tag
        self.parent, self.children = parent, []
        self.unread = (
            tag in _SKIPPED_TAGS or _is_hidden(attributes) or (parent and parent.unread)
        )
        self.has_landmark = tag in ("h1", "main")
        self.container = parent.container if tag in TEXT_TAGS else self
        self.words = {tag}
        if attributes:
            self._read_names(attributes)

    def _read_names(self, attributes: dict[str, str]) -> None:
        classes = attributes.get("class", "").split()
        name = attributes.get("id", "")
        # Classes such as "tag-social" describe a post's topic, not its role in the layout.
        layout_classes = [
            c for c in classes if not c.startswith(("tag-", "category-", "has-", "no-"))
        ]
        names = " ".join([*layout_classes, name, attributes.get("role", "")])
        if self.tag not in HEADINGS or classes:
            self.words.update(map(str.lower, _NAME_WORD.findall(names)))
        # Strip numeric ids, which would make the label unique to each page.
        name = re.sub(r"\d{3,}", "", classes[0]) if classes else re.sub(r"\d", "", name)
        if name := re.sub(r"[^\w-]", "", name):
            self.label = f"{self.tag}.{name}"


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
    )


class _PageParser:
    """Builds elements in document order, tolerating unmatched, misnested and missing end tags."""

    def __init__(self, html: str):
        self.elements = [_Element("body", {}, None)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._run = []
        self._linked = []
        self._in_link = False
        parts = iter(_MARKUP.split(html))
        self._text(next(parts))
        for _, closing, tag, raw_attrs, text in zip(*[parts] * 5):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._text(text)
        while self._open:
            self._close()

    def _text(self, text: str) -> None:
        if not self._open[-1].unread:
            self._run.append(unescape(_OVERLONG_CHAR_REF.sub("&#0;", text)))
            if self._in_link:
                self._linked.append(self._run[-1])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self._text(" ")
            return
        is_block, attributes = tag in _BLOCK_TAGS, {}
        if raw_attrs and (is_block or "hidden" in raw_attrs or "none" in raw_attrs):
            attributes = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(raw_attrs)
            }
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._open[-1].tag in _CLOSED_BY_ANY_BLOCK
                or self._open[-1].tag in tags_to_close
            ):
                self._close()
            self._flush()
            self._push(tag, attributes)
        elif tag in _SKIPPED_TAGS or (
            _is_hidden(attributes) and tag not in ("html", "body")
        ):
            if not raw_attrs.endswith("/"):
                self._push(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag == "p":
            self._flush()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = _Element(
            tag, attributes, self._open[min(len(self._open), MAX_DEPTH) - 1]
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        self._flush()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _flush(self) -> None:
        element = self._open[-1]
        if not self._run or element.unread:
            return
        if text := " ".join("".join(self._run).split()):
            chars = max(len(text) - sum(len(link.strip()) for link in self._linked), 0)
            self.blocks.append((element, text, chars))
            element.blocks += 1
            element.chars += chars
            element.links += len(self._linked)
            element.prose += (
                chars > 3 * len(self._linked) and element.tag not in HEADINGS
            )
        self._run, self._linked = [], []


def parse_page(html: str) -> Page:
    """Parse arbitrary text as HTML in linear time and memory."""
    parser = _PageParser(html.lstrip("\N{ZERO WIDTH NO-BREAK SPACE}"))
    elements = _prune_empty_elements(parser.elements)
    _mark_boilerplate(elements)
    _collapse_repeated_siblings(elements)
    elements_per_node = Counter(element.node for element in elements)
    blocks = [
        (element.node, text, -(-chars // elements_per_node[element.container.node]))
        for element, text, chars in parser.blocks
        if not element.furniture
        and (not element.header or (element.in_article and element.tag in HEADINGS))
    ]
    return Page(
        elements[0].shape, *([block[field] for block in blocks] for field in range(3))
    )


def _prune_empty_elements(elements: list[_Element]) -> list[_Element]:
    """Return the root and all elements containing text, with children and subtree counts set."""
    for element in reversed(elements[1:]):
        if element.blocks:
            parent = element.parent
            parent.blocks += element.blocks
            parent.prose += element.prose
            parent.links += element.links
            parent.chars += element.chars
            parent.has_landmark |= element.has_landmark
    non_empty = [element for element in elements[1:] if element.blocks]
    for element in non_empty:
        element.parent.children.append(element)
    return [elements[0], *non_empty]


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag link lists and elements with boilerplate tags or keywords, unless they wrap the page."""
    root = elements[0]
    for element in elements[1:]:
        parent, words = element.parent, element.words
        is_main = element.tag in ("article", "main") or 2 * element.chars > root.chars
        wraps_page = element.blocks == root.blocks >= 3 or (
            is_main and element.has_landmark and element.prose
        )
        has_marker = element.tag in _BOILERPLATE_TAGS or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        is_menu = element.links >= 2 and not element.prose and not element.has_landmark
        element.furniture = parent.furniture or (
            (has_marker or is_menu) and not wraps_page
        )
        element.header = parent.header or ("header" in words and not wraps_page)
        element.in_article = parent.in_article or not words.isdisjoint(_ARTICLE_WORDS)


def _collapse_repeated_siblings(elements: list[_Element]) -> None:
    """Assign each element's `shape` and `node`, collapsing repeated siblings of the same shape."""
    for element in reversed(elements):
        parts, offsets_by_shape, element.size = [f'"{element.label}"'], {}, 1
        for child in element.children:
            offsets = offsets_by_shape.setdefault(child.shape, [])
            if len(offsets) < (1 if child.tag in TEXT_TAGS else _MAX_DISTINCT_SIBLINGS):
                offsets.append(element.size)
                element.size += child.size
                parts.append(child.shape)
            child.offset = offsets[-1]
        element.shape = f"[{','.join(parts)}]"
    for element in elements[1:]:
        element.node = element.parent.node + element.offset
