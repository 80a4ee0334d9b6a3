"""Parse possibly malformed HTML into elements and a flat sequence of tag and text tokens, in linear time."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT, LINK_TEXT, OTHER_TAG = "#text", "#link-text", "#other"
HIDDEN_ROLE = "#hidden"

# HTML tags grouped by their role in the text flow.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre section "
    "table tbody td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form head hr html main menu nav "
    "summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = ("script", "style", "textarea", "title")
_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
# Elements that each start tag implicitly closes. Block tags also close an open paragraph.
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
# Maps ARIA roles and schema.org properties to their equivalent HTML elements.
_ROLES = {
    "article": "article",
    "articlebody": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "dialog",
    "main": "main",
    "navigation": "nav",
    "search": "form",
}

_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
        | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    name: str
    role: str
    """Tag name of the semantically equivalent element, or HIDDEN_ROLE."""
    names: tuple[str, ...]
    """Class names and id, each normalized to lowercase words."""
    parent: int
    words: int = 0
    heading: int = len(_HEADING_RANKS) + 1
    """Rank of the highest-level heading inside the element."""


class Token(NamedTuple):
    kind: str
    """A tag name, or one of TEXT, LINK_TEXT and OTHER_TAG."""
    element: int
    text: str | None
    """None for a tag that ends a block of text."""
    amount: int = 1
    """Word count of a text token. Writing systems without spaces count one word per ten characters."""


class Page(NamedTuple):
    elements: list[Element]
    """Elements in document order, preceded by a synthetic root."""
    tokens: list[Token]


def parse_html(html: str) -> Page:
    """Parse HTML into elements and tokens, skipping comments, scripts and styles."""
    elements = [Element("", "", (), 0)]
    tokens = []
    stack = [0]
    open_tag_counts = Counter()
    position = 0

    def add_text(text: str) -> None:
        if text:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            word_count = max(len(text.split()), len(text.strip()) // 10)
            elements[stack[-1]].words += word_count
            tokens.append(
                Token(
                    LINK_TEXT if open_tag_counts["a"] else TEXT,
                    stack[-1],
                    text,
                    word_count,
                )
            )

    def close_element(name: str) -> int:
        while True:
            index = stack.pop()
            open_tag_counts[elements[index].name] -= 1
            if elements[index].name == name:
                return index

    for markup in _MARKUP_PATTERN.finditer(html):
        add_text(html[position : markup.start()])
        position = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        is_block = name in PROSE_TAGS or name in LAYOUT_TAGS
        kind = name if is_block or name in INLINE_TAGS else OTHER_TAG
        if markup["end"]:
            index = close_element(name) if open_tag_counts[name] else stack[-1]
        else:
            if is_block and name != "br" and open_tag_counts["p"]:
                close_element("p")
            if elements[stack[-1]].name in _IMPLICIT_END_TAGS.get(name, ()):
                close_element(elements[stack[-1]].name)
            index = len(elements)
            elements.append(_create_element(name, markup["attributes"], stack[-1]))
            if name not in _VOID_TAGS and not (
                kind == OTHER_TAG and markup["attributes"].endswith("/")
            ):
                stack.append(index)
                open_tag_counts[name] += 1
        tokens.append(Token(kind, index, None if is_block else ""))
    add_text(html[position:])

    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.words += element.words
        parent.heading = min(
            parent.heading, _HEADING_RANKS.get(element.name, element.heading)
        )
    return Page(elements, tokens)


def _create_element(name: str, attributes: str, parent: int) -> Element:
    # Ignore attributes on <html> and <body>: their classes and ids describe the whole page.
    if not attributes or name in ("html", "body"):
        return Element(name, name, (), parent)
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = _ROLES.get(values.get("role", values.get("itemprop", "")).lower(), name)
    if "hidden" in values or "display:none" in values.get("style", "").lower().replace(
        " ", ""
    ):
        role = HIDDEN_ROLE
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    return Element(name, role, tuple(map(_normalize_name, names)), parent)


def _normalize_name(name: str) -> str:
    """Normalize a name such as "ad-slot", "ad_slot2" or "adSlot" to space-separated lowercase words."""
    return " ".join(
        _NAME_WORD_PATTERN.findall(_CAMEL_CASE_BOUNDARY.sub("-", name).lower())
    )
