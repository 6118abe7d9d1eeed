"""Parse an HTML page into text blocks and a tree of elements with subtree hashes."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import xxhash

INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp small source span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NUMERIC_CHAR_REF = re.compile(
    r"&#0*([0-9]{1,8})[0-9]*"
)  # 8 digits exceed the Unicode range; thousands break int()
_NAME_WORD = re.compile(r"(?:has|no|with|tag|category)[-_]\S*|([a-z0-9]+)")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's `blocks[first:end]`, with `plain_length` characters of non-menu text.

    `digest` is a hash of the tag, text and child digests. Attributes are excluded because they often vary.
    """

    tag: str
    names: str
    parent: "Element | None"
    first: int
    end: int = 0
    is_chrome: bool = False
    holds_title: bool = False
    holds_article: bool = False
    plain_length: int = 0
    digest: int = 0


class TextBlock(NamedTuple):
    """Contiguous text between block-level tags. `is_menu` is true if it is mostly link text."""

    text: str
    owner: Element
    is_menu: bool


class HtmlTree:
    """Linear-time HTML parser that accepts any string and tolerates missing or unmatched end tags.

    `blocks` and `elements` are in document order. The first element is a synthetic root for the whole page.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[TextBlock] = []
        self.elements = [Element("", "", None, 0)]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._start_block()

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
        )
        self._lengths[self._in_link] += len(self._pieces[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        classes, is_boilerplate = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else ("", False)
        )
        if tag == "a":
            self._in_link = True
        if tag in VOID_TAGS:
            self._pieces.append("" if tag in INLINE_TAGS else " ")
        elif tag not in INLINE_TAGS or is_boilerplate:
            tags_to_close = (
                ()
                if tag in INLINE_TAGS
                else ("p", *IMPLIED_END_TAGS.get(tag, "").split())
            )
            while self._open[-1].tag in tags_to_close:
                self._close()
            self._end_block()
            element = Element(
                tag,
                classes,
                self._open[-1],
                len(self.blocks),
                is_chrome=is_boilerplate or tag in BOILERPLATE_TAGS,
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag == "svg" and attributes.endswith("/"):
                self._close()

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag not in INLINE_TAGS:
            self._end_block()

    def _close(self) -> Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.blocks)
        element.holds_title |= element.tag == "h1"
        element.holds_article |= element.tag == "main" or (
            element.tag == "article" and element.holds_title
        )
        element.digest = xxhash.xxh64_intdigest(element.tag.encode(), element.digest)
        if parent := element.parent:
            parent.holds_title |= element.holds_title
            parent.holds_article |= element.holds_article
            parent.plain_length += element.plain_length
            parent.digest = xxhash.xxh64_intdigest(
                element.digest.to_bytes(8), parent.digest
            )
        return element

    def _start_block(self) -> None:
        """Reset the block state, ending any unclosed link. `_lengths` holds the non-link and link character counts."""
        self._pieces, self._lengths, self._in_link = [], [0, 0], False

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            owner = self._open[-1]
            is_menu = self._lengths[True] > 2 * self._lengths[False]
            owner.digest = xxhash.xxh64_intdigest(text.encode(), owner.digest)
            owner.plain_length += 0 if is_menu else len(text)
            self.blocks.append(TextBlock(text, owner, is_menu))
        self._start_block()


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class attribute and whether its attributes mark it as boilerplate or hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = re.sub(
        r"(?<=[a-z])(?=[A-Z])",
        "-",
        " ".join(values.get(name, "") for name in ("class", "id", "role")),
    )
    is_hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return values.get("class", ""), is_hidden or not BOILERPLATE_WORDS.isdisjoint(
        _NAME_WORD.findall(names.lower())
    )
