"""Parse an HTML page into visible text blocks and flag boilerplate based on its markup."""

import html
import re
import zlib
from collections.abc import Collection
from itertools import groupby
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z))
      | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A letter after a digit indicates an auto-generated name, where any keyword match is accidental.
_GENERATED_NAME_PATTERN = re.compile(r"(?<![^_-])[^_-]*\d[A-Za-z][^_-]*")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[-_]\d+\Z")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |readers?'? |leave a )?(?:comments?|replies|reply|kommentare|commentaires|comentarios)"
    r"(?: \(\d+\)|:)?",
    re.IGNORECASE,
)

# Standard HTML tags, grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article center div form header main section".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote body caption dd details dl dt fieldset figcaption figure hgroup hr".split(),
    "legend li ol p pre summary table tbody td tfoot th thead tr ul".split(),
)
# Maps a start tag to the open tags it implicitly closes within the same list or table.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "tr",
}
_SIBLING_SCOPE_TAGS = frozenset("dl menu ol table ul".split())
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Class/id keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# A class or id containing one of these words describes a state or topic, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Within an article, this many consecutive links with no words between them count as a menu.
_MIN_MENU_LINKS = 3
# Limit the stack search when matching an end tag, so malformed pages still parse in linear time.
_MAX_SEARCH_DEPTH = 256
_PAGE, _MAIN_AREA, _ARTICLE = range(3)


class Block(NamedTuple):
    """A span of text between block-level tags.

    `slot` is a hash of the enclosing containers and identifies a position in the site's template.
    `is_furniture` is true if the markup identifies the block as boilerplate.
    """

    text: str
    slot: int
    is_furniture: bool


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    slot: int = 0
    scope: int = _PAGE
    in_article_tag: bool = False
    in_form: bool = False
    is_furniture: bool = False
    is_invisible: bool = False
    is_link: bool = False
    block_tag: str = ""


class _BlockCandidate(NamedTuple):
    """A block's text, enclosing element and link count (zero if the block is prose)."""

    text: str
    holder: _Element
    bare_links: int


def parse_page_blocks(page_html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed.

    Malformed markup is tolerated: missing end tags are inferred and unmatched ones are ignored. If
    the page declares an article or main area, everything outside it is flagged as boilerplate. So
    are link lists, content after a "Comments" heading, and nested articles, which HTML uses for
    replies.
    """
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(page_html):
        if match.start() > position:
            parser.add_text(page_html[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page_html[position:])
    parser.end_block()

    scopes = [
        candidate.holder.scope
        for candidate in parser.found
        if not candidate.holder.is_furniture
    ]
    content_scope = max([parser.least_scope, *scopes])
    blocks = []
    for _, run in groupby(parser.found, key=lambda candidate: candidate.bare_links > 0):
        run = list(run)
        link_count = sum(candidate.bare_links for candidate in run)
        for text, element, _ in run:
            is_menu = link_count >= (
                _MIN_MENU_LINKS if element.scope == _ARTICLE else 1
            )
            is_outside_content = (
                element.is_furniture
                or element.in_form
                or element.scope != content_scope
            )
            blocks.append(Block(text, element.slot, is_menu or is_outside_content))
    return blocks


class _PageParser:
    """Tracks the stack of open elements and collects a page's text blocks."""

    def __init__(self) -> None:
        self.found: list[_BlockCandidate] = []
        self.least_scope = _PAGE
        self._open = [_Element()]
        self._parts: list[str] = []
        self._holder = self._open[0]
        self._has_plain_word, self._links = False, 0

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_invisible:
            return
        if "&" in text:
            text = _unescape_html(text)
        self._parts.append(text)
        self._holder = element
        self._links += element.is_link
        if not (self._has_plain_word or element.is_link):
            self._has_plain_word = any(map(str.isalnum, text))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._holder
            is_prose = self._has_plain_word or (
                element.block_tag in ("p", "h1") and self._links < 2
            )
            if element.block_tag in _HEADING_TAGS and element.block_tag != "h1":
                element = (
                    self._enter_comments()
                    if _COMMENTS_HEADING_PATTERN.fullmatch(text)
                    else element
                )
            self.found.append(
                _BlockCandidate(text, element, 0 if is_prose else self._links)
            )
        self._parts.clear()
        self._has_plain_word, self._links = False, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_nearest(("p",), _BLOCK_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(_IMPLIED_END_TAGS[tag].split(), _SIBLING_SCOPE_TAGS)
            if self._parts and not self._open[-1].is_invisible:
                self.end_block()
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self._close_nearest(("a",), _BLOCK_TAGS)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._open.append(
                element := _create_element(self._open[-1], tag, attributes)
            )
            if element.scope and not (element.is_furniture or element.is_invisible):
                self.least_scope = _MAIN_AREA

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or "-" in tag:
            self._close_nearest(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,), ())
        else:
            self._close_nearest((tag,), () if tag == "a" else _CONTAINER_TAGS)

    def _close_nearest(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> None:
        for depth in range(
            len(self._open) - 1, max(len(self._open) - _MAX_SEARCH_DEPTH, 0), -1
        ):
            element = self._open[depth]
            if element.tag in tags:
                if (
                    element.tag in _BLOCK_TAGS
                    and self._parts
                    and not element.is_invisible
                ):
                    self.end_block()
                del self._open[depth:]
                return
            if element.tag in boundary_tags:
                return

    def _enter_comments(self) -> _Element:
        """Flag the rest of the innermost container as boilerplate."""
        for depth in reversed(range(len(self._open))[-_MAX_SEARCH_DEPTH:]):
            self._open[depth] = self._open[depth]._replace(is_furniture=True)
            if self._open[depth].tag in _CONTAINER_TAGS:
                break
        return self._open[-1]


def _create_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    names = attrs.get("class", "").split()
    # Heading ids are usually derived from the heading text and don't indicate the element's purpose.
    names += [] if tag in _HEADING_TAGS else attrs.get("id", "").split()
    is_article = "article" in (tag, role) or attrs.get("itemprop") == "articleBody"
    is_main = "main" in (tag, role)
    # In code blocks, class names such as "comment" are for syntax highlighting.
    is_exempt = is_main or tag in ("html", "body") or parent.block_tag == "pre"
    words = _words([] if is_exempt else names)
    is_header = (tag == "header" or "header" in words) and words.isdisjoint(
        _ARTICLE_WORDS
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or (is_header and parent.scope == _PAGE)
        or (tag == "article" and parent.in_article_tag)
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or (
            "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
        )
    )
    slot = parent.slot
    if tag in _CONTAINER_TAGS or (names and tag in ("p", "td")):
        slot = zlib.crc32(
            _NUMERIC_SUFFIX_PATTERN.sub("", " ".join([tag, *names[:1]])).encode(), slot
        )
    return _Element(
        tag,
        slot,
        scope=max(parent.scope, _ARTICLE * is_article, _MAIN_AREA * is_main),
        in_article_tag=parent.in_article_tag or tag == "article",
        # Some sites wrap the whole page in a form or in a layout named after its sidebar.
        in_form=tag == "form" or (parent.in_form and not (is_article or is_main)),
        is_furniture=(parent.is_furniture or is_boilerplate) and not is_main,
        is_invisible=parent.is_invisible
        or is_hidden
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
    )


def _words(names: list[str]) -> set[str]:
    words = set()
    for name in names:
        parts = {
            part.lower()
            for part in _NAME_PART_PATTERN.findall(
                _GENERATED_NAME_PATTERN.sub("", name)
            )
        }
        if parts.isdisjoint(_QUALIFIERS):
            words |= parts
    return words


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncating to eight keeps them out of range.
        return html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
