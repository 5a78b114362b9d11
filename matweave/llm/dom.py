"""Parse HTML into a DOM tree, with browser-style error recovery for the cases that affect text extraction."""

from collections.abc import Iterator
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph tags hold one run of text, structure tags arrange those runs, and container tags can hold an article.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre dt caption figcaption address summary legend".split()
)
STRUCTURE_TAGS = frozenset(
    "ul ol li dl dd blockquote figure table thead tbody tfoot tr th hgroup details hr".split()
)
CONTAINER_TAGS = frozenset(
    "body div section article main center td header footer nav aside form fieldset".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | STRUCTURE_TAGS | CONTAINER_TAGS

# Void elements have no end tag. The content of raw text elements is never shown as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
# A start tag implicitly closes an open element in the first set, unless one in the second set lies between them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}


class Element:
    """A DOM element whose ``children`` are elements and strings, in document order."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def elements(self) -> list["Element"]:
        return [child for child in self.children if not isinstance(child, str)]

    def kind(self) -> tuple[str, str | None]:
        """Return the tag and class, which are shared by elements that a template repeats."""
        return self.tag, self.attributes.get("class")

    def text(self) -> str:
        """Return all text in the subtree. This is recursive, so use it only on shallow elements."""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def subtree(self) -> list["Element"]:
        """Return this element and its descendants in breadth-first order. Safe at any nesting depth."""
        elements = [self]
        for element in elements:
            elements += element.elements()
        return elements

    def path_to_root(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.body = Element("body", {}, None)
        self._open = [self.body]
        self._depths: dict[str, list[int]] = {}

    def _innermost(self, tags) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags, scope_tags=()) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body") or tag in _RAW_TEXT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close(HEADING_TAGS | {"p"} if tag in PARAGRAPH_TAGS else ("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attrs), self._open[-1])
        element.parent.children.append(element)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag):
        self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data):
        if not self.cdata_elem:
            self._open[-1].children.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment regardless of its content, as HTML requires."""
        return self.parse_bogus_comment(i, report)


def parse_html(html: str) -> Element:
    """Parse a page and return its body.

    As in a browser, everything after an unterminated tag, comment or script is dropped.
    """
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff") + "</html>")
    return builder.body
