"""A lenient HTML parser that returns elements and text blocks as flat lists, so nesting depth is unlimited.

The standard library parser raises on some malformed markup and takes quadratic time on other inputs.
Like a browser, this parser extends unclosed constructs to the end of the page, so it runs in linear time.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that can appear inside a paragraph without closing it.
PHRASING_TAGS = INLINE_TAGS | frozenset(
    "br button iframe input label noscript script select style svg template textarea".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
METADATA_TAGS = frozenset("base link meta noscript script style template title".split())
PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hr li main menu nav ol p pre section table td th tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?""",
    re.VERBOSE | re.DOTALL,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Closing patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?ai)</{tag}\b|\Z")
    for tag in ("script", "style", "textarea", "title")
}
LONG_NUMERIC_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
WHITESPACE = re.compile(r"[ \t-\r]{2,}|[\t-\r]")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `parent` and `container` (the nearest non-inline element) are indices into the element list."""

    tag: str
    attributes: dict[str, str]
    parent: int
    container: int
    is_in_link: bool


@dataclass(slots=True)
class Fragment:
    """A decoded text node directly inside `element`. Fragments with the same `block` number form one text block."""

    text: str
    element: int
    block: int


def parse_html(html: str) -> tuple[list[Element], list[Fragment]]:
    """Return elements and text fragments in document order. Element 0 is the root, and parents precede their children."""
    builder, position = _TreeBuilder(), 0
    while markup := MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        tag, attributes, position = (
            (markup["tag"] or "").lower(),
            markup["attributes"],
            markup.end(),
        )
        if markup["slash"]:
            builder.end(tag)
        elif tag:
            builder.start(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in ATTRIBUTE.findall(attributes)
                },
            )
            if attributes[-2:] in ("/", " /", '"/', "'/"):
                builder.end(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    return builder.elements, builder.fragments


def normalize_whitespace(text: str) -> str:
    """Collapse runs of ASCII whitespace to a single space and strip all Unicode whitespace from both ends."""
    return WHITESPACE.sub(" ", text).strip()


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("", {}, 0, 0, False)]
        self.fragments: list[Fragment] = []
        self._current = 0
        self._open_tags: Counter[str] = Counter()
        self._block = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if self.elements[self._current].tag == "head" and tag not in METADATA_TAGS:
            self._close("head")
        if tag in PARAGRAPH_CLOSING_TAGS and self._container_tag() == "p":
            self._close("p")
        while (container := self._container_tag()) in IMPLIED_END_TAGS.get(tag, ()):
            self._close(container)
        if tag == "br":
            self.add_text(" ")
        self._block += tag not in PHRASING_TAGS
        if tag not in VOID_TAGS:
            parent = self.elements[self._current]
            index = len(self.elements)
            is_in_link = parent.is_in_link or tag == "a" and "href" in attributes
            container = parent.container if tag in PHRASING_TAGS else index
            self.elements.append(
                Element(tag, attributes, self._current, container, is_in_link)
            )
            self._open_tags[tag] += 1
            self._current = index

    def end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._container_tag() in HEADING_TAGS:
            tag = self._container_tag()
        self._block += tag not in PHRASING_TAGS
        if self._open_tags[tag]:
            self._close(tag)

    def add_text(self, raw_text: str) -> None:
        if raw_text:
            # Truncate numeric references: eight digits already exceed the Unicode range, and `int` raises on thousands of digits.
            text = (
                unescape(LONG_NUMERIC_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self.fragments.append(Fragment(text, self._current, self._block))

    def _container_tag(self) -> str:
        return self.elements[self.elements[self._current].container].tag

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed descendants."""
        while True:
            element = self.elements[self._current]
            self._open_tags[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return
