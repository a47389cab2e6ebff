"""The lines of text of an HTML page, each with what its markup says about it."""

from __future__ import annotations

import re
from html import unescape

# What the markup says of a line: part of the article, surely not part of it, or nothing.
ARTICLE, CLUTTER, OPEN = 1, 0, 2

# Elements whose content is no text of the page, up to their end tag whatever stands in between.
_RAW = "script|style|title|textarea|template|noscript|iframe|svg|select|button|object|math|xmp"

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\b[^>]*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)

# Elements that don't begin a new line.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of this kind ends where the next begins, if not before.
_CLOSED_BY_NEXT = frozenset("dd dt li option p td th tr".split())
_CLUTTER = frozenset("aside dialog footer form head menu nav".split())
_ARTICLE = frozenset(("article", "main"))
_CLUTTER_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())

# The last telling word of a class or id names what an element is: "site-footer", "ad_wrapper", "postComments".
_CLUTTER_WORDS = frozenset(
    "ad ads advert advertisement advertisements adverts advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pager pagination popup promo promotion recommended related replies respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
_FILLER_WORDS = frozenset(
    "area bar block body bottom box col column container content form group holder inner item items left links list outer panel right "
    "section slot text title top unit wrap wrapper".split()
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SPACE = re.compile(r"\s+")


def _named_clutter(attributes: str, in_article: bool) -> bool:
    for kind, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if kind.lower() == "role":
            if value.strip().lower() in _CLUTTER_ROLES:
                return True
            continue
        for name in value.split():
            words = [w.lower() for w in _WORD.findall(name)]
            if not words or words[0] in ("has", "no", "with"):
                continue
            while len(words) > 1 and words[-1] in _FILLER_WORDS:
                words.pop()
            if words[-1] in _CLUTTER_WORDS or (words[-1] == "header" and not in_article):
                return True
    return False


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The page's lines in order, and ARTICLE, CLUTTER or OPEN for each.

    A line is the text of a block with white space turned into single spaces. References are decoded once. End
    tags may be missing: a block ends where the next begins.
    """
    lines, kinds, parts = [], [], []
    open_elements: list[tuple[str, int]] = []
    kind, at = OPEN, 0

    def finish() -> None:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip() if parts else ""
        parts.clear()
        if text:
            lines.append(text)
            kinds.append(kind)

    for match in _MARKUP.finditer(html):
        if match.start() > at:
            parts.append(html[at : match.start()])
        at = match.end()
        name = match["name"]
        if name is None:
            continue
        name = name.lower()
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        finish()
        if match["end"]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    kind = open_elements[i][1]
                    del open_elements[i:]
                    break
        elif name not in _EMPTY:
            if name in _CLOSED_BY_NEXT and open_elements and open_elements[-1][0] == name:
                kind = open_elements.pop()[1]
            open_elements.append((name, kind))
            in_article = kind == ARTICLE
            if name == "body":
                kind = OPEN  # even if the head was never closed
            elif kind == CLUTTER:
                continue
            elif name in _CLUTTER or (name == "header" and not in_article):
                kind = CLUTTER
            elif name != "html" and (in_article or name not in _ARTICLE) and _named_clutter(match["attributes"], in_article):
                kind = CLUTTER
            elif name in _ARTICLE:
                kind = ARTICLE
    parts.append(html[at:])
    finish()
    return lines, kinds
