"""Parse HTML into block elements and their text, tolerating the unclosed and unmatched tags found in real pages."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

from xxhash import xxh3_64_intdigest

# Matches a comment, an element with non-text content, a declaration, or a tag with its name and attributes.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
# Matches auto-generated names, and names like "has-sidebar" that describe the surrounding layout.
_MISLEADING_NAME = re.compile(r"\b\w*\d[A-Za-z]\w*|\b(?:has|with|no)-\S+")

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that make up body text.
PROSE_TAGS = HEADING_TAGS | {
    *"p blockquote pre ul ol li dl dt dd figure figcaption".split()
}
PROSE_TAGS |= {*"table caption thead tbody tfoot tr td th".split()}
_CONTAINER_TAGS = frozenset(
    "html body main article section div center details summary address fieldset hgroup".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTROL_TAGS = frozenset(
    "button select label svg canvas video audio object template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination header masthead footer contentinfo sidebar complementary widget related share social "
    "newsletter subscribe cookie cookies consent notice popup modal comment comments replies".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `digest` hashes its tag and all descendant text and elements, or is 0 if it has no text."""

    tag: str
    parent: "Element | None"
    is_furniture: bool = False
    is_inline: bool = False
    digest: int = 0
    characters: int = 0
    contents: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    """A span of text between block-level tags. `linked` is the number of characters inside links."""

    text: str
    owner: Element
    linked: int


@lru_cache(maxsize=10_000)
def _has_boilerplate_attributes(attributes: str) -> bool:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _MISLEADING_NAME.sub("", names))
    }
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return is_hidden or not words.isdisjoint(_BOILERPLATE_KEYWORDS)


class ParsedPage:
    """A page parsed into `elements` (parents first) and text `blocks` (in document order). Digests depend on `seed`."""

    def __init__(self, page_html: str, seed: int = 0):
        self.elements = [Element("", None)]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._seed = seed
        self._run = []
        self._linked = 0
        self._in_link = False
        leading_text, *tokens = _MARKUP.split(page_html)
        self._add_text(leading_text)
        for slash, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(1, 5)), strict=True
        ):
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        while self._current.parent:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._current.is_inline:
            self._run.append(
                html.unescape(
                    re.sub(r"&#0*\d{12,}", "&#0", text) if "&#" in text else text
                )
            )
            self._linked += len(text) * self._in_link

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                owner = (
                    self._current.parent if self._current.is_inline else self._current
                )
                self.blocks.append(Block(text, owner, self._linked))
                owner.contents.append(text)
                owner.characters += len(text)
            self._run, self._linked = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in PROSE_TAGS or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            self._end_block()
            while (
                (top := self._current.tag) == "p"
                or top in HEADING_TAGS
                or top in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._push(
                tag,
                tag in _BOILERPLATE_TAGS or _has_boilerplate_attributes(attributes),
                False,
            )
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/'))
            and not self._current.is_inline
        ):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            # Track inline elements only if they are boilerplate, so their text can be skipped.
            if tag in _CONTROL_TAGS or _has_boilerplate_attributes(attributes):
                self._push(tag, True, True)

    def _push(self, tag: str, is_boilerplate: bool, is_inline: bool) -> None:
        self._current = Element(tag, self._current, is_boilerplate, is_inline)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._close().tag != tag:
                pass

    def _close(self) -> Element:
        element = self._current
        if not element.is_inline:
            self._end_block()
        self._current = element.parent
        self._open[element.tag] -= 1
        if element.contents:
            element.digest = (
                xxh3_64_intdigest(
                    "\n".join([element.tag, *element.contents]).encode(), self._seed
                )
                >> 1
            )
            element.parent.contents.append(f"<{element.digest}>")
            element.parent.characters += element.characters
        return element
