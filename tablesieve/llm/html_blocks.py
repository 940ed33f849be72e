"""Split a web page into text blocks, each with its tag path from the root."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML elements grouped by role. Layout and prose elements start a block; all others are inline.
LAYOUT_TAGS = frozenset(
    "main article div center nav aside header footer form fieldset dialog menu".split()
)
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup section blockquote pre address ul ol li dl dt dd "
    "table caption thead tbody tfoot tr th td figure figcaption details summary".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_ARTICLE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select label noscript template svg canvas "
    "iframe object audio video".split()
)
# Maps a start tag to the open block elements it implicitly closes. Any block element also closes a paragraph.
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}} | {
    tag: set(pair) for pair in (("dt", "dd"), ("td", "th")) for tag in pair
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar topbar "
    "header masthead footer contentinfo copyright disclaimer aside sidebar complementary related share social "
    "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login "
    "comment comments reply replies".split()
)
# Names with these prefixes describe a state or topic rather than boilerplate, e.g. "has-sidebar" or "tag-social".
DESCRIPTIVE_PREFIXES = frozenset("has with no without is tag category layout".split())
# Headers with these prefixes, e.g. "post-header", contain the article's headline.
ARTICLE_NAMES = frozenset("article entry post story".split())

# Maximum tag path depth. Deeper elements reuse the path of their ancestor at this depth.
MAX_PATH_STEPS = 48

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references that could exceed Python's digit limit for int conversion.
_OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{600,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class TagPath(NamedTuple):
    """A block's layout ancestors, each with its class, and the prose elements inside the innermost one."""

    layout: tuple[str, ...] = ()
    prose: tuple[str, ...] = ()
    in_article: bool = False


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: TagPath
    in_link: bool
    excluded: bool


def split_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in order, excluding those marked up as non-article content.

    Accepts any input and runs in linear time. Unmatched end tags are ignored, and unclosed elements are
    closed with their parent.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(page)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", TagPath(), False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].excluded:
            self._pieces.append(
                text := html.unescape(
                    _OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", raw_text)
                )
            )
            if self._stack[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(self._stack[-1].path, text, self._link_chars))
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in PROSE_TAGS or tag in LAYOUT_TAGS
        if is_block or tag in ("br", "hr"):
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
            and not is_block
            and tag != "a"
        ):
            return
        while is_block and (
            (current_tag := self._stack[-1].block_tag) == "p"
            or current_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(current_tag)

        _, block_tag, path, in_link, excluded = self._stack[-1]
        css_class, excluded_by_attributes = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_article_header = tag == "header" and self._open_tags["article"] > 0
        excluded = tag != "main" and (
            excluded
            or excluded_by_attributes
            or tag in NON_ARTICLE_TAGS
            and not is_article_header
        )
        if is_block and len(path.layout) + len(path.prose) < MAX_PATH_STEPS:
            if tag in PROSE_TAGS or is_article_header:
                path = TagPath(path.layout, (*path.prose, tag), path.in_article)
            else:
                in_article = path.in_article or tag in ("article", "main")
                path = TagPath((*path.layout, f"{tag}.{css_class}"), (), in_article)
        self._stack.append(
            _Element(
                tag,
                tag if is_block else block_tag,
                path,
                in_link or tag == "a",
                excluded,
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost = self._stack[-1]
            if innermost.tag == innermost.block_tag:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
            if innermost.tag == tag:
                break


def _parse_attributes(raw_attributes: str) -> tuple[str, bool]:
    """Return an element's first class with digits removed, and whether it is hidden or named as boilerplate."""
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    classes = attributes.get("class", "").split()
    tokenized_names = [
        re.findall("[a-z]+", name)
        for name in (*classes, attributes.get("id"), attributes.get("role"))
        if name
    ]
    is_hidden = (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return "-".join(tokenized_names[0]) if classes else "", is_hidden or any(
        map(_is_boilerplate_name, filter(None, tokenized_names))
    )


def _is_boilerplate_name(words: list[str]) -> bool:
    is_article_header = words[0] in ARTICLE_NAMES and words[1:] == ["header"]
    return not (
        BOILERPLATE_NAMES.isdisjoint(words)
        or words[0] in DESCRIPTIVE_PREFIXES
        or is_article_header
    )
