"""Parse possibly malformed HTML into a tree of blocks in a single non-recursive pass."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by their role in text extraction. All other elements are treated as inline.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LISTS = {"dl", "ol", "table", "ul"}
CONTAINERS = {
    *"article aside center details dialog div fieldset footer form header main menu nav".split(),
    *"section td".split(),
}
_BLOCKS = {
    *HEADINGS | LISTS | CONTAINERS,
    *"address blockquote caption dd dt figcaption figure hgroup hr legend li p pre".split(),
    *"summary tbody tfoot th thead tr".split(),
}
_VOID_TAGS = set(
    "area base col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = {"body", "head", "html"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = {
    *"aside audio button canvas datalist dialog footer form header label menu nav object".split(),
    *"select svg template video".split(),
}
_NON_ARTICLE_WORDS = {
    *"comment commentlist comments disqus feedback recommended related replies reply".split(),
    *"respond responses teaser comentarios commentaires kommentare".split(),
}
_BOILERPLATE_WORDS = {
    *_NON_ARTICLE_WORDS,
    *"ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb".split(),
    *"breadcrumbs complementary consent contentinfo cookie cookies copyright dialog".split(),
    *"disclaimer foot footer gdpr header login masthead menu menubar modal nav navbar".split(),
    *"navigation newsletter notice overlay pager pagination popup promo search share".split(),
    *"sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split(),
    *"anzeige fusszeile kopfzeile werbung publicite publicidad".split(),
}
# On these tags, the keyword "header" means a section or table header, not the page header.
_INNER_HEADERS = HEADINGS - {"h1"} | {"caption", "th", "thead", "tr"}
_HINT_ATTRIBUTES = ("class", "role", "itemprop")
_ARTICLE_WORDS = set("article blog body content entry main post story text".split())

_TOKEN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Names unrelated to an element's purpose: modifiers like "has-sidebar" and hashes like "c3ad5".
_IGNORED_NAME_PART = re.compile(
    r"(?<![^\W_])(?:(?:category|has|no|tag|with|without)[-_]\S*|[A-Za-z]*+\d++[A-Za-z][^\W_]*)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate numeric character references: eight digits already exceed the Unicode range, and Python
# raises an error when parsing integers with thousands of digits.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class ElementHints(NamedTuple):
    """Classification hints derived from an element's start tag."""

    tag: str = ""
    classes: str = ""
    is_furniture: bool = False
    is_header: bool = False
    is_story: bool = False
    lists_other_texts: bool = False


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a leaf with one block of ``text``. ``linked`` is the length of its link text.

    ``is_titled`` marks the leaf holding the longest heading that matches the page title.
    """

    parent: int
    look: ElementHints = ElementHints()
    text: str = ""
    linked: int = 0
    is_titled: bool = False


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order, rooted at the body. Parents are list indices."""
    builder, pos, title = _TreeBuilder(), 0, ""
    while token := _TOKEN.search(page, pos):
        builder.add_text(page[pos : token.start()])
        (is_end_tag, tag, attributes), pos = token.groups(""), token.end()
        tag = tag.lower()
        if tag == "br":
            builder.add_text(" ")
        elif is_end_tag:
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = (
                pos
                if attributes.endswith("/")
                else _END_TAGS[tag].search(page, pos).start()
            )
            title = title or (page[token.end() : pos] if tag == "title" else "")
        elif tag and tag not in _DOCUMENT_TAGS:
            builder.open(tag, attributes)
    builder.add_text(page[pos:])
    builder.end_block()
    _mark_title_heading(builder.nodes, " ".join(_decode_entities(title).split()))
    return builder.nodes


def subtree_sums(nodes: list[Node], values: dict[int, int]) -> list[int]:
    """Return the sum of ``values`` over each node and all of its descendants."""
    sums = [values.get(idx, 0) for idx in range(len(nodes))]
    for idx in range(len(nodes) - 1, 0, -1):
        sums[nodes[idx].parent] += sums[idx]
    return sums


class _TreeBuilder:
    """Track the stack of open elements. Inline elements are pushed only to suppress boilerplate."""

    def __init__(self):
        self.nodes = [Node(0, ElementHints("body"))]
        self._look_of = lru_cache(256)(_look_of)
        self._open, self._open_tags = [0], Counter()
        self._pieces, self._linked = [], 0
        # Stack depth at which the current link was opened; 0 outside links.
        self._link_depth = 0
        self._in_code = False

    def add_text(self, text: str) -> None:
        if not text or self._is_hiding():
            return
        self._pieces.append(text := _decode_entities(text))
        if self._link_depth:
            self._linked += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.nodes.append(Node(self._open[-1], text=text, linked=self._linked))
        self._pieces, self._linked, self._in_code = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCKS:
            self.end_block()
            while (
                self._innermost() == "p"
                or self._innermost() in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._pop()
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        if tag in _VOID_TAGS or (not is_block and attributes.endswith("/")):
            return
        self._in_code |= tag == "code"
        hints = self._look_of(tag, attributes, self._naming(tag))
        if is_block or hints.is_furniture or self._is_hiding():
            self.nodes.append(Node(self._open[-1], hints))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        self._in_code &= tag != "code"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def _pop(self) -> str:
        if (tag := self._innermost()) in _BLOCKS:
            self.end_block()
        if len(self._open) == self._link_depth:
            self._link_depth = 0
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _naming(self, tag: str) -> tuple[str, ...]:
        """Return the names of the attributes that indicate an element's purpose.

        Attributes inside code are ignored because they describe syntax highlighting. Heading and
        link IDs are ignored because they are derived from the element's text.
        """
        is_inline = tag not in _BLOCKS
        if is_inline and (self._in_code or self._innermost() == "pre"):
            return ()
        is_anchor = tag == "a" or (self._innermost() if is_inline else tag) in HEADINGS
        return _HINT_ATTRIBUTES if is_anchor else (*_HINT_ATTRIBUTES, "id")

    def _innermost(self) -> str:
        return self.nodes[self._open[-1]].look.tag

    def _is_hiding(self) -> bool:
        return len(self._open) > 1 and self._innermost() not in _BLOCKS


def _decode_entities(text: str) -> str:
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _mark_title_heading(nodes: list[Node], title: str) -> None:
    """Mark the heading that best matches the page title.

    The title may include the site name at either end, which is assumed to be the shorter part.
    """
    matches = (
        node
        for node in nodes
        if 2 * len(node.text) > len(title) > 0
        and nodes[node.parent].look.tag in HEADINGS
        if node.text in title or node.text.startswith(title)
    )
    if heading := max(
        matches, key=lambda node: len(node.text) - node.linked, default=None
    ):
        heading.is_titled = True


def _look_of(tag: str, attributes: str, naming: tuple[str, ...]) -> ElementHints:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = _IGNORED_NAME_PART.sub(
        "", " ".join(values.get(name, "") for name in naming)
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if tag in _INNER_HEADERS:
        boilerplate_markers.discard("header")
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE.search(values.get("style", "")):
        boilerplate_markers.add("hidden")
    return ElementHints(
        tag,
        values.get("class", ""),
        is_furniture=bool(boilerplate_markers),
        is_header=boilerplate_markers == {"header"},
        is_story=tag in ("article", "main") or not words.isdisjoint(_ARTICLE_WORDS),
        lists_other_texts=tag == "aside" or not words.isdisjoint(_NON_ARTICLE_WORDS),
    )
