"""Parse a web page into a tree of block elements and text nodes.

Inline markup is flattened into the surrounding text, so an unclosed ``<b>`` cannot corrupt the tree.
"""

import html
import re
from collections.abc import Iterator
from functools import lru_cache

# HTML element categories: void (no content), inline, and raw text (content is not parsed as markup).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
# Elements implied in every page, even when their tags are omitted.
DOCUMENT_TAGS = frozenset("html head body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Body text elements, which can appear in any order.
PROSE_TAGS = frozenset(
    "p h2 h3 h4 h5 h6 pre blockquote ul ol dl li dt dd figure".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Boilerplate indicators: tag names, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form button select menu dialog template svg canvas audio video object".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead footer sidebar widget related "
    "share sharing social cookie cookies consent gdpr notice popup modal newsletter subscribe signup login "
    "comment comments reply replies".split()
)
# Modifiers like "has-sidebar" or "tag-social" describe an element's contents or topic, not its role.
MODIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")

# As in browsers, elements nested deeper than this are flattened and only their text is kept.
MAX_DEPTH = 96

ATTRIBUTES = r"""[^>=]*(?:=(?:\s*"[^"]*"|\s*'[^']*')?[^>=]*)*"""
MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|({'|'.join(RAW_TEXT_TAGS)})(?=[\s>]){ATTRIBUTES}>?(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point needs this many digits, and Python refuses to parse integers with thousands of digits.
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node:
    """A block element, or a text node (``tag`` is ``#text``) holding the text between block boundaries.

    Attributes:
        label: The key that must match for nodes from different pages to be aligned.
        furniture: Whether the markup identifies the element as boilerplate, such as a menu, ad or comment.
        linked: The number of characters in a text node that are inside links.
        slot: The slot in the site's wrapper that the node has been aligned with.
    """

    __slots__ = (
        "tag",
        "label",
        "furniture",
        "parent",
        "children",
        "text",
        "linked",
        "slot",
    )

    def __init__(
        self, tag: str, label: str, parent: "Node | None", is_boilerplate: bool = False
    ):
        self.tag = tag
        self.label = label
        self.parent = parent
        self.furniture = is_boilerplate
        self.children: list[Node] = []
        self.text, self.linked, self.slot = "", 0, None
        if parent:
            parent.children.append(self)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def runs(self) -> list["Node"]:
        """Return the text nodes in this subtree in document order."""
        return [node for node in self.walk() if node.text]

    def ancestry(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, nearest first."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(markup: str) -> Node:
    """Parse HTML into a tree, dropping scripts, styles, comments and elements with no text.

    Character references are decoded and whitespace is collapsed. Accepts any string, even malformed HTML.
    """
    builder = _TreeBuilder()
    parts = MARKUP.split(markup.lstrip("\ufeff"))
    builder.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Node("body", "body", None)]
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted_by: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            text = (
                html.unescape(OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._linked += self._in_link and len(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in INLINE_TAGS:
            if tag not in VOID_TAGS and (
                tag in self._muted_by[:1]
                or attributes
                and _classify_element(tag, attributes)[1]
            ):
                self._muted_by.append(tag)
        elif (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or attributes.endswith("/")
            and tag == "svg"
        ):
            self._end_run()
        else:
            self._end_run()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1].tag in tags_to_close or self._open[-1].tag == "p":
                self._close()
            if len(self._open) < MAX_DEPTH:
                label, is_boilerplate = _classify_element(tag, attributes)
                self._open.append(Node(tag, label, self._open[-1], is_boilerplate))

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag in self._muted_by[-1:]:
            self._muted_by.pop()
        elif tag not in INLINE_TAGS:
            self._end_run()
            for depth in range(len(self._open) - 1, 0, -1):
                if (
                    self._open[depth].tag == tag
                    or tag in HEADINGS
                    and self._open[depth].tag in HEADINGS
                ):
                    while len(self._open) > depth:
                        self._close()
                    break

    def finish(self) -> Node:
        self._end_run()
        while len(self._open) > 1:
            self._close()
        return self._open[0]

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                text_node = Node("#text", "#text", self._open[-1])
                text_node.text, text_node.linked = text, min(self._linked, len(text))
            self._pieces, self._linked = [], 0

    def _close(self) -> None:
        self._in_link, self._muted_by = False, []
        if not self._open.pop().children:
            self._open[-1].children.pop()


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and boilerplate flag. Id and class digits vary by page and are ignored."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    id_and_class = MODIFIER.sub("", f"{attrs.get('id', '')} {attrs.get('class', '')}")
    words = [
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", id_and_class)
    ]
    hidden = "hidden" in attrs or re.search(
        r"display:\s*none|visibility:\s*hidden", attrs.get("style", "")
    )
    has_boilerplate_hint = (
        not BOILERPLATE_WORDS.isdisjoint(words)
        or attrs.get("role") in BOILERPLATE_ROLES
    )
    label = ".".join(["prose" if tag in PROSE_TAGS else tag, *words[:2]])
    return label, bool(hidden or has_boilerplate_hint or tag in BOILERPLATE_TAGS)
