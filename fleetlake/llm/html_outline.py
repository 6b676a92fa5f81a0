"""Parse a possibly malformed web page into a token sequence for template inference.

A token represents the start or end of a block element, or a text block. It encodes the path from
the root, so the same tag or text at two paths produces different tokens. Layout elements without
a class, id or role name are distinguished by their position among their siblings.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# The two lowest bits of a token encode its kind.
START, END, TEXT = range(3)

# HTML phrasing elements, which do not split a text block, and void elements.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_LAYOUT_TAGS = frozenset("div table td tr".split())

# Open elements that each start tag implicitly closes, innermost first, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer menu nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = frozenset("banner header masthead".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``furniture`` is set if its markup identifies it as boilerplate.

    ``hinted`` means the evidence is weak: a form or a class name, either of which may also wrap
    a whole page. A leaf contains no block elements or line breaks.
    """

    tag: str
    token: int
    parent: "Element | None"
    article: "Element | None" = None
    furniture: bool = False
    hinted: bool = False
    is_leaf: bool = True
    unnamed: bool = False
    n_unnamed_children: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block tags, with its count of non-link characters."""

    text: str
    token: int
    element: Element
    plain_chars: int


@dataclass
class Outline:
    """A page's tokens, elements and text blocks, each in document order."""

    tokens: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse a page's outline, skipping scripts, styles and comments and closing open elements."""
    parser = _OutlineParser()
    parts = _MARKUP.split(html)
    parser.text(parts[0])
    for i in range(1, len(parts), 5):
        _, closing, tag, attributes, text = parts[i : i + 5]
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()


def _hash_token(content: str, parent: int, kind: int) -> int:
    return xxh3_64_intdigest(content.encode(), parent) >> 3 << 2 | kind


class _OutlineParser:
    def __init__(self) -> None:
        self._outline = Outline()
        self._current: Element | None = None
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._push(Element("", START, None))

    def text(self, text: str) -> None:
        self._pending.append(text := unescape(text))
        if self._in_link:
            self._link_chars += len(text)

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body") or (
            tag in _INLINE_TAGS and (tag != "span" or not raw_attrs)
        ):
            self._in_link |= tag == "a" and "href" in raw_attrs.lower()
            return
        element = (
            self._described(tag, raw_attrs) if raw_attrs else Element(tag, 0, None)
        )
        if tag == "span" and not element.furniture:
            return
        self._flush()
        if tag in _VOID_TAGS or (tag == "svg" and raw_attrs.endswith("/")):
            self._current.is_leaf &= tag != "br"
            return
        if tag not in ("button", "label", "select", "span", "svg"):
            for tag_to_close in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.tag == tag_to_close:
                    self._pop()
        parent = element.parent = self._current
        parent.is_leaf = False
        if tag in _LAYOUT_TAGS and not element.token:
            parent.n_unnamed_children += 1
            element.unnamed, element.token = True, parent.n_unnamed_children
        element.token = _hash_token(tag, parent.token ^ element.token, START)
        element.article = parent.article or (element if tag == "article" else None)
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent.article):
            element.furniture, element.hinted = True, False
        self._push(element)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self._flush()
            while self._pop().tag != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._flush()

    def finish(self) -> Outline:
        self.end("")
        elements = self._outline.elements[1:]
        wrappers = set()
        for element in reversed(elements):
            if element.tag in ("h1", "main") or element in wrappers:
                wrappers.add(element.parent)
        for element in elements:
            is_boilerplate = element.furniture and not (
                element.hinted and element in wrappers
            )
            element.furniture = is_boilerplate or element.parent.furniture
        return self._outline

    def _described(self, tag: str, raw_attrs: str) -> Element:
        """Build an element from its attributes. Its token does not yet include the path."""
        attributes = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        keywords = {word.lower() for word in _NAME_WORD.findall(identifiers)}
        is_boilerplate = (
            "hidden" in attributes
            or _INVISIBLE.search(attributes.get("style", "")) is not None
            or not (self._current.article or keywords.isdisjoint(_HEADER_WORDS))
        )
        hinted = not (is_boilerplate or keywords.isdisjoint(_BOILERPLATE_WORDS))
        # Strip standalone numbers, as in "post-17", because they vary between pages.
        signature = (
            _hash_token(re.sub(r"\b\d+\b|[\"']", "", identifiers), 0, START)
            if keywords
            else 0
        )
        return Element(
            tag, signature, None, furniture=is_boilerplate or hinted, hinted=hinted
        )

    def _push(self, element: Element) -> None:
        if element.tag == "form" and not element.furniture:
            element.furniture = element.hinted = True
        self._current = element
        self._open[element.tag] += 1
        self._outline.elements.append(element)
        self._outline.tokens.append(element.token)

    def _pop(self) -> Element:
        element = self._current
        self._current = element.parent
        self._open[element.tag] -= 1
        self._outline.tokens.append(element.token | END)
        self._in_link = False
        return element

    def _flush(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            token = _hash_token(text, self._current.token, TEXT)
            plain_chars = max(len(text) - self._link_chars, 0)
            self._outline.blocks.append(Block(text, token, self._current, plain_chars))
            self._outline.tokens.append(token)
        self._pending, self._link_chars = [], 0
