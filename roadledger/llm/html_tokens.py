"""Tokenize HTML into a flat sequence of tags and text runs, each with the context needed to weight it."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

PLAIN = "plain"
LINK = "link"
FURNITURE = "furniture"

# HTML element categories: void (no end tag), inline, hidden (raw text or non-rendered content) and
# boilerplate (surrounds the main content).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_HIDDEN_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the page's state or topic, not the element itself.
_STATE_WORDS = frozenset("category closed has no open tag with".split())

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       | <(?P<unshown>{_HIDDEN_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=unshown)\s*>|\Z)
       | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
       | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Element(NamedTuple):
    """An open element. ``role`` labels it or its nearest block, and ``marked`` is True inside an article or main."""

    name: str
    role: str
    zone: str
    marked: bool


class Token(NamedTuple):
    """A ``tag`` or a run of ``text``. Runs with the same ``block`` number make up one line of text."""

    tag: str
    text: str
    block: int
    element: Element


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's tags and decoded text, tolerating malformed nesting. Skip comments, scripts and styles."""
    stack = [Element("", "", PLAIN, False)]
    open_counts = Counter()
    block = 0
    position = 0

    def close_element(name: str) -> Element:
        while (element := stack.pop()).name != name:
            open_counts[element.name] -= 1
        open_counts[name] -= 1
        return element

    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            yield Token(
                "", _decode_entities(html[position : markup.start()]), block, stack[-1]
            )
        position = markup.end()
        if not markup["name"]:
            continue
        name = markup["name"].lower()
        block += name not in _INLINE_TAGS
        if markup["closing"]:
            yield Token(
                f"/{name}",
                "",
                block,
                close_element(name) if open_counts[name] else stack[-1],
            )
            continue
        # A new block implicitly closes an open <p>, and a new <li> implicitly closes the previous one.
        if open_counts["p"] and name not in _INLINE_TAGS and name != "br":
            close_element("p")
        if name == stack[-1].name == "li":
            close_element(name)
        element = _create_child_element(stack[-1], name, markup["attributes"])
        if name not in _VOID_TAGS and not (name == "svg" and markup[0].endswith("/>")):
            stack.append(element)
            open_counts[name] += 1
        yield Token(name, "", block, element)
    if position < len(html):
        yield Token("", _decode_entities(html[position:]), block, stack[-1])


def _decode_entities(text: str) -> str:
    # Replace oversized numeric references: they are not valid code points and can exceed Python's int parsing limit.
    return (
        unescape(re.sub(r"&#\d{20,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=1024)
def _create_child_element(parent: Element, name: str, attributes: str) -> Element:
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = [
        re.findall("[a-z]+", label)
        for key in ("class", "id", "role")
        for label in attrs.get(key, "").split()
    ]
    words = {
        word for label in labels if _STATE_WORDS.isdisjoint(label) for word in label
    }
    is_main = name == "main" or attrs.get("role") == "main"
    boilerplate_hints = (words & _BOILERPLATE_WORDS) | ({name} & _BOILERPLATE_TAGS)
    if parent.marked:
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )

    if is_main or name in ("html", "body"):
        zone = PLAIN
    elif boilerplate_hints or is_hidden or parent.zone == FURNITURE:
        zone = FURNITURE
    else:
        zone = LINK if name == "a" and "href" in attrs else parent.zone
    role = (
        parent.role
        if name in _INLINE_TAGS or (name == "p" and not words)
        else ".".join([name, *sorted(words)])
    )
    return Element(name, role, zone, parent.marked or is_main or name == "article")
