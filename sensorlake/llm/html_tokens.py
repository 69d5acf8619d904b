"""Parse HTML into a well-nested tree of block elements and text nodes for wrapper inference.

Inline markup is flattened into the surrounding text, and invisible content is dropped.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

TEXT_TAG = "#text"
PAGE_TAG = "#page"

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Controls and embedded content, whose text is not part of the page's prose.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Deeper elements keep their text, but become siblings instead of children, as in browsers.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
          | (?P<raw>script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>])
            .*?(?:</(?P=raw)\b[^>]*+>?|\Z)
          | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>?
          | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_SERIAL_NUMBER_PATTERN = re.compile(r"\d{3,}")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Keywords in class names, ids and roles that identify ads and other boilerplate.
_AD_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies crumbs dialog disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup recommended related replies reply search
    share sharing side sidebar signup social subscribe toolbar topbar widget""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Class names with these prefixes describe an element's state or topic, e.g. "has-sidebar".
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")


@dataclass(eq=False, slots=True)
class Node:
    """A block element and its children, or a text node if ``tag`` is ``TEXT_TAG``.

    Two nodes can match the same part of a template only if they have the same ``label``.
    """

    tag: str
    label: str
    parent: Node | None = None
    children: list[Node] = field(default_factory=list)
    marked_as_furniture: bool = False
    text: str = ""
    link_chars: int = 0

    def texts(self) -> list[Node]:
        """Return the text nodes in this subtree, in document order."""
        if self.tag == TEXT_TAG:
            return [self]
        return [text for child in self.children for text in child.texts()]


def _parse_start_tag(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return a start tag's label, whether it is boilerplate, and whether to ignore its content.

    The label includes a boilerplate keyword if one matches, otherwise the first class, role or id
    with page-specific numbers stripped.
    """
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    # Ignore heading ids, which just repeat the heading text.
    element_id = "" if tag in HEADING_TAGS else attrs.get("id", "").rstrip("0123456789")
    names = [name for name in (*classes, attrs.get("role"), element_id) if name]
    keywords = _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _WORD_PATTERN.findall(" ".join(names)))
    )
    is_ignored = (
        tag in _IGNORED_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        or (tag not in _BLOCK_TAGS and not keywords.isdisjoint(_AD_KEYWORDS))
    )
    name = (
        min(keywords)
        if keywords
        else _SERIAL_NUMBER_PATTERN.sub("", names[0] if names else "")
    )
    return (
        f"{tag}.{name}" if name else tag,
        bool(keywords) or tag in _BOILERPLATE_TAGS,
        is_ignored,
    )


class _TreeBuilder:
    """Builds the node tree, closing unclosed elements and collecting text between block tags."""

    def __init__(self) -> None:
        self.open = [Node(PAGE_TAG, PAGE_TAG)]
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False
        self._mute_tag = ""
        self._mute_count = 0
        self._mute_depth = 0

    def text(self, source: str) -> None:
        if self._mute_count:
            return
        if "&" in source:
            source = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", source))
        self._parts.append(source)
        self._link_chars += len(source.strip()) if self._in_link else 0
        self._after_break &= source.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            parent = self.open[-1]
            link_chars = min(self._link_chars, len(text))
            parent.children.append(
                Node(TEXT_TAG, TEXT_TAG, parent, text=text, link_chars=link_chars)
            )
        self._parts, self._link_chars = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self._void_tag(tag)
            return
        label = tag
        is_boilerplate = tag in _BOILERPLATE_TAGS
        is_ignored = tag in _IGNORED_TAGS
        if attributes:
            label, is_boilerplate, is_ignored = _parse_start_tag(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
            del self.open[_MAX_DEPTH:]
            node = Node(tag, label, self.open[-1], marked_as_furniture=is_boilerplate)
            node.parent.children.append(node)
            self.open.append(node)
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if self._mute_count:
            self._mute_count += tag == self._mute_tag
        elif is_ignored:
            self._mute_tag, self._mute_count, self._mute_depth = tag, 1, len(self.open)

    def end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close({tag}, ())
        self._in_link &= tag != "a"
        if self._mute_count:
            self._mute_count -= tag == self._mute_tag

    def _void_tag(self, tag: str) -> None:
        """End the block on ``<hr>`` or a repeated ``<br>``; treat a single ``<br>`` as a space."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _close_implied(self, tag: str) -> None:
        innermost = self.open[-1].tag
        if innermost == "p" or (
            innermost in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close({innermost}, ())
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, tags: set[str], boundary_tags: set[str] | tuple) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in boundary_tags:
                return
            if self.open[depth].tag in tags:
                self._in_link &= self.open[depth].tag in HEADING_TAGS
                del self.open[depth:]
                self._mute_count *= depth >= self._mute_depth
                return


def parse_html(source: str) -> Node:
    """Parse any string, including malformed HTML, into a tree of blocks in linear time."""
    builder = _TreeBuilder()
    position = 0
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            builder.text(source[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.text(source[position:])
    builder.end_block()
    return builder.open[0]
