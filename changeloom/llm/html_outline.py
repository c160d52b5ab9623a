"""A single-pass HTML parser that extracts text blocks and hashes each block-level subtree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_digest

# The zone that contains a block. Higher zones are more likely to be main content.
BODY, MAIN, ARTICLE = range(3)

# Elements that start a new line of text, by the HTML standard's default rendering.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, and elements that enclose the whole page.
_UNTRACKED_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe".split()
)
# A class that starts with one of these describes the page, as in `has-sidebar` or `tag-cookies`.
_DESCRIPTIVE_WORDS = frozenset("category has no tag with without".split())

# Each alternative also matches at the end of the input, so that nothing is scanned twice.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
          (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Block(NamedTuple):
    text: str
    zone: int
    # Whether the block is inside any boilerplate, and inside boilerplate within its zone's element.
    in_furniture: bool
    in_zone_furniture: bool
    only_links: bool


class Subtree(NamedTuple):
    digest: int
    zone: int
    # The subtree covers `blocks[first:end]`.
    first: int
    end: int


@dataclass
class _Element:
    tag: str
    zone: int = BODY
    # The number of open boilerplate elements, and how many were open when the zone began.
    furniture: int = 0
    outer_furniture: int = 0
    first_block: int = 0
    container: _Element | None = None
    content: list[bytes] = field(default_factory=list)


class Outline:
    """The `blocks` and `subtrees` of a page. Unclosed and unmatched tags are tolerated.

    A subtree's digest covers its tags, text and zone but excludes attributes, since links and
    classes often differ between pages that share a template.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._container = self._open[0]
        self._pieces: list[str] = []
        self._only_links = True
        position = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            if tag := markup["tag"]:
                self._tag(tag.lower(), bool(markup["closing"]), markup["attributes"])
        self._text(html[position:])
        while len(self._open) > 1:
            self._pop()
        self._end_block()

    def _text(self, text: str) -> None:
        # Drop inline boilerplate, such as a button, from the surrounding line.
        if self._open[-1].furniture == self._container.furniture:
            self._pieces.append(_decode_char_references(text))
            if self._only_links and not self._open_tags["a"]:
                self._only_links = not any(map(str.isalnum, self._pieces[-1]))

    def _tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in _UNTRACKED_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
        elif not is_closing:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._container.tag, ()):
                self._close(self._container.tag)
            if tag in _BLOCK_TAGS or not attributes.endswith("/"):
                self._push(tag, attributes)
        elif self._open_tags[tag]:
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def _push(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        zone, is_boilerplate = _classify_element(tag, attributes)
        boilerplate_depth = parent.furniture + is_boilerplate
        element = _Element(tag, parent.zone, boilerplate_depth, parent.outer_furniture)
        if zone > parent.zone:
            element.zone, element.outer_furniture = zone, element.furniture
        # An article's heading counts as content, unlike the rest of its header.
        if tag in _HEADINGS and parent.tag == "header" and parent.zone == ARTICLE:
            element.furniture -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
            element.first_block, element.container = len(self.blocks), self._container
            self._container = element
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._pop().tag != tag:
            pass

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._container:
            self._end_block()
            self._container = element.container
            if element.content:
                tag = element.tag.encode()
                digest = xxh64_digest(b"\0".join([tag, *element.content]), element.zone)
                self._container.content.append(digest)
                digest_int = int.from_bytes(digest, signed=True)
                self.subtrees.append(
                    Subtree(
                        digest_int, element.zone, element.first_block, len(self.blocks)
                    )
                )
        return element

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        container = self._container
        if text:
            boilerplate_flags = (
                container.furniture > 0,
                container.furniture > container.outer_furniture,
            )
            only_links = self._only_links and any(map(str.isalnum, text))
            self.blocks.append(
                Block(text, container.zone, *boilerplate_flags, only_links)
            )
            container.content.append(text.encode())
        self._pieces, self._only_links = [], True


def _decode_char_references(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return the zone that an element opens and whether its markup indicates boilerplate."""
    zone = {"article": ARTICLE, "main": MAIN}.get(tag, BODY)
    is_boilerplate = tag in _BOILERPLATE_TAGS
    for name, quoted in _ATTRIBUTE.findall(attributes.lower()) if attributes else ():
        value = quoted.strip("\"'")
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            is_boilerplate = True
        elif name == "role" and value in ("article", "main"):
            zone = max(zone, ARTICLE if value == "article" else MAIN)
        elif (
            name in ("class", "id", "role")
            and tag in _BLOCK_TAGS
            and tag not in _HEADINGS
        ):
            for words in (re.split("[-_]", token) for token in value.split()):
                if words[
                    0
                ] not in _DESCRIPTIVE_WORDS and not _BOILERPLATE_WORDS.isdisjoint(
                    words
                ):
                    is_boilerplate = True
    return zone, is_boilerplate
