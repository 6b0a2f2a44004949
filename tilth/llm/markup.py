"""Tokenize an HTML page into text and tag tokens, each with a feature that determines its weight.

A feature combines a token's zone and kind. The zone is ``article`` inside the element that the page marks as its main
content, ``beside`` outside that element, and ``unmarked`` if the page has no such element. Boilerplate elements (the
``furniture`` label), such as menus, ads and comment sections, are collapsed to a single tag with no words.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace
from html import unescape
from itertools import accumulate, groupby

# HTML element categories. Any element not listed as a block is treated as inline.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set("p br blockquote pre figure figcaption".split())
_LIST_TAGS = set("ul ol li dl dt dd table caption thead tbody tfoot tr td th".split())
_LAYOUT_TAGS = set(
    "html body main article section div center hr address details summary hgroup fieldset legend "
    "nav header footer aside form dialog menu".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LIST_TAGS | _LAYOUT_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "nav header footer aside form dialog menu button select label template svg object".split()
)

# ARIA roles and class/id keywords that identify the sections of a page.
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer "
    "sidebar aside widget related recommended trending ad ads advert adverts advertisement advertising sponsor "
    "sponsored promo banner cookie cookies consent gdpr notice alert disclaimer copyright popup modal newsletter "
    "subscribe signup login share sharing social comment comments replies reply discussion".split()
)
_QUALIFIERS = set("has with without no is tag category".split())
_ARTICLE_WORDS = set("article post entry story".split())
_CONTENT_WORDS = set("content main".split())

_MAX_FORM_WORDS = 100

# Markers that identify a page's main content, strongest signal first.
_CONTENT_MARKERS = (
    "article element",
    "article name",
    "headed paragraphs",
    "main element",
    "content name",
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|<(?P<closing>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Token:
    """A tag, or the text between two tags. ``words`` is its word count and ``block`` is the index of its text block."""

    kind: str
    block: int
    text: str = ""
    words: int = 0
    headline: bool = False
    zone: str = "unmarked"

    @property
    def feature(self) -> str:
        """The feature name used to look up the token's weight."""
        return f"{self.zone} {self.kind}"

    @property
    def units(self) -> int:
        """The multiplier for the feature weight: 1 for a tag, or the word count for text."""
        return self.words if self.text else 1


@dataclass(slots=True)
class _Element:
    name: str
    purpose: str | None
    first: int
    end: int = 0
    holds_headline: bool = False
    paragraph_words: int = 0


def _class_and_id_keywords(
    tag: str, attributes: dict[str, str], open_tags: Counter[str]
) -> set[str]:
    """Extract the keywords from an element's classes and id that may identify its role on the page.

    Misleading keywords are ignored: classes in code blocks are for syntax highlighting (such as "comment"), a heading's
    id repeats its text, and an article's heading or table row labeled "header" is still part of the article.
    """
    if (open_tags["pre"] or open_tags["code"]) and tag not in _BLOCK_TAGS:
        return set()
    labels = f"{attributes.get('class', '')} {'' if tag in _HEADING_TAGS else attributes.get('id', '')}".split()
    label_words = [
        [word.lower() for word in _NAME_WORD.findall(label)] for label in labels
    ]
    keywords = {
        word
        for words in label_words
        if words and _QUALIFIERS.isdisjoint(words)
        for word in (words[0], words[-1])
    }
    return (
        keywords - {"header"}
        if open_tags["article"] and (tag in _HEADING_TAGS or tag in _LIST_TAGS)
        else keywords
    )


def _classify_element(
    tag: str, raw_attributes: str, open_tags: Counter[str]
) -> str | None:
    """Classify an element as ``furniture`` (boilerplate), ``article header``, a content marker, or None."""
    if tag in ("html", "body"):
        return None
    attributes = {
        key.lower(): "".join(values)
        for key, *values in _ATTRIBUTE.findall(raw_attributes)
    }
    keywords = (
        _class_and_id_keywords(tag, attributes, open_tags) if attributes else set()
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    role = attributes.get("role")
    if (
        open_tags["article"]
        and not is_hidden
        and (tag == "header" or keywords & _BOILERPLATE_WORDS == {"header"})
    ):
        return "article header"
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _BOILERPLATE_WORDS
    ):
        return "furniture"
    markers = {
        "article element": tag == "article"
        or attributes.get("itemprop") == "articleBody",
        "article name": tag in _LAYOUT_TAGS and keywords & _ARTICLE_WORDS,
        "main element": tag == "main" or role == "main",
        "content name": (tag in _LAYOUT_TAGS or tag == "td")
        and keywords & _CONTENT_WORDS,
    }
    return next((marker for marker, matched in markers.items() if matched), None)


class _PageParser:
    """A single-pass HTML parser that, like a browser, tolerates unclosed and misnested elements."""

    def __init__(self, html: str) -> None:
        self.tokens: list[Token] = []
        self.elements: list[_Element] = []
        self._open = [_Element("", None, 0)]
        self._paragraph_holder = self._wordiest = self._open[0]
        self._depth: Counter[str] = Counter()
        self._block = position = 0
        for match in _MARKUP.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            if match["name"]:
                self._tag(
                    match["name"].lower(), match["attributes"], bool(match["closing"])
                )
        self._text(html[position:])
        for element in self._open:
            element.end = len(self.tokens)
        if self._wordiest.holds_headline and self._wordiest.name not in (
            "",
            "html",
            "body",
        ):
            self.elements.append(replace(self._wordiest, purpose="headed paragraphs"))

    def _text(self, raw_text: str) -> None:
        if text := unescape(raw_text):
            in_headline = self._depth["h1"] > 0
            in_link = self._depth["a"] > 0
            kind = (
                "link word"
                if in_link and not in_headline
                else "paragraph word" if self._depth["p"] else "loose word"
            )
            self.tokens.append(
                Token(kind, self._block, text, len(text.split()), in_headline)
            )
            if kind == "paragraph word":
                self._paragraph_holder.paragraph_words += self.tokens[-1].words
                if (
                    self._paragraph_holder.paragraph_words
                    > self._wordiest.paragraph_words
                ):
                    self._wordiest = self._paragraph_holder

    def _close(self, tag: str) -> None:
        while self._depth[tag]:
            element = self._open.pop()
            element.end = len(self.tokens)
            self._depth[element.name] -= 1
            if element.name == tag:
                return

    def _tag(self, tag: str, raw_attributes: str, is_closing: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._block += 1
            if not is_closing and tag != "br":
                self._close("p")
        if not is_closing and self._open[-1].name in _IMPLICITLY_CLOSED_TAGS.get(
            tag, ()
        ):
            self._close(self._open[-1].name)
        kind = (
            "prose"
            if tag in _PROSE_TAGS
            else (
                "list"
                if tag in _LIST_TAGS
                else "layout" if tag in _LAYOUT_TAGS else "inline"
            )
        )
        self.tokens.append(
            Token("link tag" if tag == "a" else f"{kind} tag", self._block)
        )
        if is_closing:
            self._close(tag)
        elif tag not in _VOID_TAGS and not (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            element = _Element(
                tag,
                _classify_element(tag, raw_attributes, self._depth),
                len(self.tokens) - 1,
            )
            if tag == "h1":
                self._open[-1].holds_headline = True
            elif tag == "p":
                self._paragraph_holder = self._open[-1]
            self._open.append(element)
            self._depth[tag] += 1
            if element.purpose:
                self.elements.append(element)


class _WordPrefixSums:
    """Prefix sums for counting the non-link words and headline words in any element in constant time."""

    def __init__(self, tokens: list[Token]) -> None:
        self._words = [
            0,
            *accumulate(token.words * (token.kind != "link word") for token in tokens),
        ]
        self._headlines = [
            0,
            *accumulate(token.words * token.headline for token in tokens),
        ]

    def share(self, element: _Element) -> float:
        return (self._words[element.end] - self._words[element.first]) / max(
            self._words[-1], 1
        )

    def has_headline(self, element: _Element) -> bool:
        return self._headlines[element.end] > self._headlines[element.first]

    def wraps_page(self, element: _Element) -> bool:
        """Return whether an element classified as boilerplate is actually a page wrapper.

        It must contain most of the words, and be either a long form or a non-header element containing the headline.
        """
        is_long_form = (
            element.name == "form"
            and self._words[element.end] - self._words[element.first] > _MAX_FORM_WORDS
        )
        return self.share(element) > 0.5 and (
            is_long_form or (element.name != "header" and self.has_headline(element))
        )


def _outermost_elements(elements: Iterable[_Element]) -> list[_Element]:
    outermost: list[_Element] = []
    for element in elements:
        if not outermost or element.first >= outermost[-1].end:
            outermost.append(element)
    return outermost


def _collapse_boilerplate(tokens: list[Token], elements: list[_Element]) -> None:
    """Collapse each boilerplate element to a single tag, and each article header to its headline, in place."""
    prefix_sums = _WordPrefixSums(tokens)
    headers = [element for element in elements if element.purpose == "article header"]
    boilerplate = [
        element
        for element in elements
        if element.purpose == "furniture" and not prefix_sums.wraps_page(element)
    ]
    for element in [*_outermost_elements(headers), *_outermost_elements(boilerplate)]:
        for i in range(element.first, element.end):
            if not (tokens[i].headline and element.purpose == "article header"):
                tokens[i] = Token(
                    "furniture tag" if i == element.first else "", tokens[i].block
                )


def _find_content_elements(
    tokens: list[Token], elements: list[_Element]
) -> list[_Element]:
    """Return the elements with the strongest content marker that contain the headline or at least 25% of the words."""
    prefix_sums = _WordPrefixSums(tokens)
    for marker in _CONTENT_MARKERS:
        candidates = _outermost_elements(
            element
            for element in elements
            if element.purpose == marker and prefix_sums.share(element)
        )
        if candidates and marker == "article element":
            candidates = [
                max(
                    candidates,
                    key=lambda element: (
                        prefix_sums.has_headline(element),
                        prefix_sums.share(element),
                    ),
                )
            ]
        has_headline = not marker.endswith("name") and any(
            map(prefix_sums.has_headline, candidates)
        )
        if has_headline or sum(map(prefix_sums.share, candidates)) >= 0.25:
            return candidates
    return []


def tokenize_page(html: str) -> list[Token]:
    """Tokenize a full page into text and tag tokens in linear time, skipping comments, scripts and styles."""
    page = _PageParser(html.removeprefix("\ufeff"))
    _collapse_boilerplate(page.tokens, page.elements)
    if content_elements := _find_content_elements(page.tokens, page.elements):
        for token in page.tokens:
            token.zone = "beside"
        for element in content_elements:
            for token in page.tokens[element.first + 1 : element.end]:
                token.zone = "article"
    prose_blocks = {
        token.block
        for token in page.tokens
        if token.kind != "link word" and any(map(str.isalnum, token.text))
    }
    for token in page.tokens:
        if token.kind.startswith("link") and token.block not in prose_blocks:
            token.kind = f"bare {token.kind}"
    return [token for token in page.tokens if token.kind]


def tokens_to_text(tokens: Iterable[Token]) -> str:
    """Join the tokens' text, separating blocks with a space and collapsing runs of whitespace."""
    blocks = (
        "".join(token.text for token in block)
        for _, block in groupby(tokens, lambda token: token.block)
    )
    return " ".join(" ".join(blocks).split())
