"""Parse any HTML, however broken, into a tree of block elements that can be aligned with others.

Siblings that repeat, such as paragraphs or list items, are folded into one node, so that pages with
the same layout get the same small tree whatever their length. Elements that the markup itself calls
menus, adverts, comments and the like are left out.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import filterfalse

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks of running text, and blocks that lay a page out. All other elements are inline.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure li ol p pre summary table tbody"
    " tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset("article center div fieldset hgroup main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never shown as running text.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# The tags, and the words in a class, id or role, that mark what surrounds an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies dialog footer header login masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
# Class names that tell an article's topic or what stands around it, not what the element is.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:category|format|has|no|tag|topic|with|without)[-_A-Z]|comments-(?:closed|open)$"
)
# The open elements that a start tag closes, since their end tags may be omitted.
CLOSED_BY = {
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}
# Deeper elements share their ancestor's node, and further siblings one node per tag.
MAX_DEPTH, MAX_SIBLINGS = 60, 100
MAX_LABEL_CACHE_SIZE = 4096
_RELEVANT_ATTRIBUTES = frozenset("class hidden id role style".split())
# A character reference with more digits than Python agrees to read as a number.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{600,};?")
# Tags that every parser reads alike: lower case, double quotes, no references, no raw text inside.
_PLAIN_START_TAG = re.compile(
    r"<(?!iframe|no|plaintext|script|style|textarea|title|xmp)"
    r'([a-z][a-z0-9]*)((?: [a-z-]+="[^"&<>]*")*)>'
)
_PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
_PLAIN_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Tasks receive this module by value, which rules out ``functools.lru_cache``.
_label_cache: dict[tuple, tuple[str, frozenset[str]]] = {}


@dataclass(eq=False)
class Element:
    """A block element, or a run of like siblings. ``blocks`` holds ``(place in page, text)``."""

    tag: str
    label: str
    chrome: frozenset[str] = frozenset()
    children: list["Element"] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)
    n_instances: int = 1
    n_link_chars: int = 0

    def walk(self) -> Iterator["Element"]:
        """This element and all below it."""
        yield self
        for child in self.children:
            yield from child.walk()

    def find(self, tag: str) -> list["Element"]:
        """The elements with this tag, from this one down."""
        return [element for element in self.walk() if element.tag == tag]

    def total_chars(self) -> int:
        """The length of all text from this element down."""
        return sum(len(text) for element in self.walk() for _, text in element.blocks)

    def link_share(self) -> float:
        """The share of the text from this element down that lies in links."""
        return sum(element.n_link_chars for element in self.walk()) / max(
            self.total_chars(), 1
        )


def parse_page(html: str | None) -> Element:
    """The body of a page, with character references decoded and white space collapsed."""
    builder = _TreeBuilder()
    builder.feed(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    builder.close()
    _remove_boilerplate(builder.root, builder.root.total_chars(), in_article=False)
    return builder.root


@dataclass
class _OpenElement:
    tag: str
    element: Element | None
    seen: dict[str, int] = field(default_factory=dict)


class _TreeBuilder(HTMLParser):
    """The stack holds open blocks, and from a silent element on every open element, as None."""

    def __init__(self) -> None:
        super().__init__()
        self.root = Element("body", "body")
        self._stack = [_OpenElement("body", self.root)]
        self._open_tags: Counter = Counter()
        self._folded: dict[tuple, Element] = {}
        self._text: list[str] = []
        self._n_blocks = 0
        self._link_depth = 0
        self._in_code = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag in ("html", "head", "body"):
            return
        is_block = tag in FLOW_TAGS or tag in LAYOUT_TAGS or tag in BOILERPLATE_TAGS
        while is_block and self._stack[-1].tag in ("p", *CLOSED_BY.get(tag, ())):
            self._pop()
        label, chrome, is_hidden = _classify_element(tag, dict(attrs))
        # In a listing, a class like "comment" is syntax highlighting.
        self._in_code |= tag == "code"
        is_inline_chrome = chrome and not (
            is_block or self._in_code or self._open_tags["pre"]
        )
        if (
            not self._stack[-1].element
            or tag in IGNORED_TAGS
            or is_hidden
            or is_inline_chrome
        ):
            self._push(tag, None)
        elif is_block:
            self._end_block()
            self._push(tag, self._enter(tag, label, chrome))
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._stack)

    def handle_endtag(self, tag: str) -> None:
        self._in_code &= tag != "code" and not self._open_tags[tag]
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if element := self._stack[-1].element:
            self._text.append(data)
            if self._link_depth:
                element.n_link_chars += len(" ".join(data.split()))

    def parse_starttag(self, position: int) -> int:
        """Most tags are plain, and need none of the base class's care."""
        if plain := _PLAIN_START_TAG.match(self.rawdata, position):
            self.handle_starttag(plain[1], _PLAIN_ATTRIBUTE.findall(plain[2]))
            return plain.end()
        return super().parse_starttag(position)

    def parse_endtag(self, position: int) -> int:
        if not self.cdata_elem and (
            plain := _PLAIN_END_TAG.match(self.rawdata, position)
        ):
            self.handle_endtag(plain[1])
            return plain.end()
        return super().parse_endtag(position)

    def updatepos(self, start: int, end: int) -> int:
        """Nothing asks for line numbers, so they are not counted."""
        return end

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Browsers read ``<![...`` as a comment, where the base class would raise an error."""
        return self.parse_bogus_comment(position, report)

    def close(self) -> None:
        """A page that is cut off inside a tag or a comment loses that markup, not its text."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _enter(self, tag: str, label: str, chrome: frozenset[str]) -> Element:
        """Anonymous boxes, cells and lists are told apart by position. Others fold by label."""
        parent = self._stack[-1].element
        seen = self._stack[-1].seen
        if len(self._stack) > MAX_DEPTH and (parent.chrome or not chrome):
            return parent
        is_crowded = len(parent.children) >= MAX_SIBLINGS
        seen[label] = seen.get(label, 0) + (label in ("div", "ol", "td", "ul"))
        key = (parent, chrome, *((tag, 0) if is_crowded else (label, seen[label])))
        if key in self._folded:
            self._folded[key].n_instances += 1
        else:
            self._folded[key] = Element(tag, label, chrome)
            parent.children.append(self._folded[key])
        return self._folded[key]

    def _push(self, tag: str, element: Element | None) -> None:
        self._stack.append(_OpenElement(tag, element))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_block()
        closed = self._stack.pop()
        self._open_tags[closed.tag] -= 1
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return closed.tag

    def _end_block(self) -> None:
        if self._text and (element := self._stack[-1].element):
            if text := " ".join("".join(self._text).split()):
                element.blocks.append((self._n_blocks, text))
                self._n_blocks += 1
            self._text.clear()


def _classify_element(
    tag: str, attributes: dict[str, str | None]
) -> tuple[str, frozenset[str], bool]:
    """An element's label, the marks that make it chrome, and whether it is hidden."""
    if _RELEVANT_ATTRIBUTES.isdisjoint(attributes) and tag not in BOILERPLATE_TAGS:
        return tag, frozenset(), False
    # Ids of headings and long ids are mostly made from the text, and say nothing of its role.
    own_id = attributes.get("id") or ""
    telling_id = own_id if tag not in HEADING_TAGS and own_id.count("-") < 2 else ""
    label, chrome = _get_label(
        tag, attributes.get("class") or "", attributes.get("role"), telling_id
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    return label, chrome, is_hidden


def _get_label(
    tag: str, classes: str, role: str | None, own_id: str
) -> tuple[str, frozenset[str]]:
    """A template uses the same few names on every page, so their labels are remembered."""
    if known := _label_cache.get(key := (tag, classes, role, own_id)):
        return known
    names = [*filterfalse(MODIFIER_CLASS_PATTERN.match, classes.split()), role, own_id]
    words = re.findall("[A-Z]?[a-z]+", " ".join(filter(None, names)))
    words = sorted(set(map(str.lower, words)))
    chrome = BOILERPLATE_TAGS.intersection([tag]) | BOILERPLATE_WORDS.intersection(
        words
    )
    if tag in HEADING_TAGS:
        chrome -= {"header"}
    if len(_label_cache) >= MAX_LABEL_CACHE_SIZE:
        _label_cache.clear()
    return _label_cache.setdefault(key, (".".join([tag, *words]), chrome))


def _remove_boilerplate(element: Element, page_chars: int, in_article: bool) -> None:
    kept = []
    for child in element.children:
        if not child.chrome or _wraps_article(child, page_chars):
            _remove_boilerplate(
                child, page_chars, in_article or child.tag in ("article", "main")
            )
            kept.append(child)
        elif in_article and child.chrome == {"header"}:
            kept += [heading for heading in child.walk() if heading.tag in HEADING_TAGS]
    element.children = kept


def _wraps_article(element: Element, page_chars: int) -> bool:
    """A form around the whole page, a class like ``sidebar-left``, or a menu left unclosed."""
    if element.find("main") or any(
        article.find("h1") for article in element.find("article")
    ):
        return True
    could_wrap = (
        element.tag in (*LAYOUT_TAGS, "form") and "header" not in element.chrome
    )
    return (
        could_wrap
        and bool(element.find("h1"))
        and 2 * element.total_chars() > page_chars
    )
