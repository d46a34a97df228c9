"""Parse an HTML page into the leaf blocks of its DOM, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "search section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?""",
    re.DOTALL,
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A DOM element. `names` holds its class, id, role and itemprop tokens; `number` is its index in page order."""

    tag: str
    names: tuple[str, ...]
    parent: Element | None
    number: int
    is_hidden: bool = False
    in_link: bool = False


@dataclass(eq=False)
class Block:
    """Text between two block boundaries, with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed page: its visible blocks in page order, and all its elements with parents before children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, decoding entities and collapsing whitespace. One `<br>` is a space; two end a block."""
    builder = _PageBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if tag == "br":
            builder.break_line()
        elif is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    builder.end_block()
    return builder.page


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments have an empty tag. Skips raw text elements such as scripts."""
    position = 0
    while match := _MARKUP.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        is_raw_text = tag in _END_TAGS and not slash and not attributes.endswith("/")
        yield html[position : match.start()], bool(slash), (
            "" if is_raw_text else tag
        ), attributes
        position = (
            _END_TAGS[tag].search(html, match.end()).end()
            if is_raw_text
            else match.end()
        )
    yield html[position:], False, "", ""


class _PageBuilder:
    def __init__(self) -> None:
        root = Element("html", (), None, 0)
        self.page = Page([], [root])
        self._open, self._open_blocks = [root], [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        # Minimum stack depth since the block's first text, and the innermost element enclosing all of its text.
        self._depth, self._around = 0, root
        self._after_break = False

    def add_text(self, text: str) -> None:
        element, is_blank = self._open[-1], text.isspace()
        if element.is_hidden or (is_blank and not self._pieces):
            return
        if not is_blank:
            self._depth = self._depth or len(self._open)
            self._around, self._after_break = self._open[self._depth - 1], False
        self._pieces.append(unescape(text))
        if element.in_link:
            self._linked += len(self._pieces[-1].strip())

    def break_line(self) -> None:
        if self._after_break:
            self.end_block()
        self.add_text(" ")
        self._after_break = True

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                innermost := self._open_blocks[-1].tag
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(innermost)
        elif tag == "a" and self._open[-1].tag == "a":
            self.end("a")
        if tag in _VOID_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            return
        parent = self._open[-1]
        names, is_hidden = _read_attributes(attributes) if attributes else ((), False)
        is_hidden = is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS
        element = Element(
            tag,
            names,
            parent,
            len(self.page.elements),
            is_hidden,
            parent.in_link or tag == "a",
        )
        self.page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def end(self, tag: str) -> None:
        """Close the innermost open `tag` element and its open descendants. An unmatched end tag closes no elements."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self.end_block()
                self._open_blocks.pop()
        self._depth = min(self._depth, len(self._open))

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.page.blocks.append(
                Block(text, self._around, min(1.0, self._linked / len(text)))
            )
        self._pieces, self._linked, self._depth = [], 0, 0


def _read_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    names, is_hidden = [], False
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            names += map(str.lower, _NAME_PART.findall(value))
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            is_hidden = True
    return tuple(names), is_hidden
