"""The main text of web pages: a minimum cut separates content from boilerplate.

Every text block has a cost for being called content and one for being called boilerplate, from its
markup and its links. Neighbouring blocks, and blocks of one parent, pay for being told apart. The
labels of least total cost are a minimum cut of that graph.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html import unescape
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import with_result

#: Elements whose text is never shown as page text.
SILENT = {"script", "style", "template", "noscript", "head", "title", "textarea", "select", "button", "svg", "math",
          "iframe", "object", "canvas", "audio", "video", "datalist"}
#: Of these, the content is no markup, so nothing but the end tag ends them.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Starting one of these ends an open one of the same group.
SELF_CLOSING = {"p": "p", "li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
#: What an element adds to the score of the blocks inside; above 0 is content.
ELEMENTS = {"article": 4, "main": 3, "nav": -12, "footer": -12, "aside": -12, "form": -12, "menu": -12, "dialog": -12}
HEADER_OUTSIDE_ARTICLE = -12
#: Boilerplate wherever it stands; all other elements may also be wrapped around the main text.
NEVER_WRAPS = {"nav", "footer", "aside", "menu", "dialog", "header"}
#: Words in class, id and role that mark content or boilerplate.
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
CONTENT_WORD = 2
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "discussion", "disqus", "footer", "gdpr", "header", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "replies", "reply", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
BOILERPLATE_WORD = -12
LINKS_ONLY = -3
LONG_TEXT, LONG_TEXT_WORDS = 2, 12
SHORT_TEXT = 0.5
NEXT_BLOCK, SAME_PARENT = 0.5, 1.0
#: Blocks below this score are boilerplate by their own markup. They say nothing about the blocks beside them.
PLAIN_BOILERPLATE = -6

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
_NAMES = ("class", "id", "role", "aria-label")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)


class Block(NamedTuple):
    """A stretch of text between block elements."""

    text: str
    parent: int
    score: float


class _Open(NamedTuple):
    tag: str
    number: int
    silent: bool
    link: bool
    article: bool


class _Element(NamedTuple):
    tag: str
    over: int
    score: float
    main: bool


def _attributes(raw: str) -> dict[str, str]:
    """Attribute values by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, a, b, c in _ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), a or b or c)
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden", "").strip().lower() == "true"
            or "style" in attributes and bool(_NOT_DISPLAYED.search(attributes["style"])))


def _element(tag: str, over: int, attributes: dict[str, str], inside_article: bool) -> _Element:
    """The element with what it adds to the score, and whether its markup says that it holds a main text."""
    score, main = ELEMENTS.get(tag, 0), tag in ("article", "main")
    if tag == "header" and not inside_article:
        score += HEADER_OUTSIDE_ARTICLE
    if attributes and tag not in ("html", "body"):
        found = {w.lower() for name in _NAMES if name in attributes for w in _WORD.findall(attributes[name])}
        boilerplate, content = not found.isdisjoint(BOILERPLATE_WORDS), not found.isdisjoint(CONTENT_WORDS)
        if boilerplate and not (main or tag == "h1" or inside_article and tag == "header"):
            score += BOILERPLATE_WORD
        elif content:
            score += CONTENT_WORD
        main = content or main and not boilerplate
    return _Element(tag, over, score, main and score > 0)


def _scores(elements: list[_Element], prose: dict[int, int]) -> list[float]:
    """The score of each element with all those around it; ``prose`` has the words of long texts by element.

    Forms and elements with a name like "has-sidebar" are boilerplate on one page and wrap everything on
    another. So the largest text of the page is found first, and what is wrapped around it costs nothing.
    """
    place, barred, told, size = [0], [False], {0}, dict.fromkeys(range(len(elements)), 0)
    for i, e in enumerate(elements[1:], 1):
        outer = place[e.over]
        starts = e.score < 0 or e.tag in ("article", "main") or e.main and not elements[outer].main
        place.append(i if starts else outer)
        barred.append(barred[e.over] or e.score < 0 and e.tag in NEVER_WRAPS)
        if e.main:
            told.add(place[i])
        elif e.tag in ("h1", "nav"):
            told.add(outer)
    for i, words in prose.items():
        size[place[i]] += words
    largest = max((i for i in told if not barred[i]), key=lambda i: (size[i], -i))
    wrappers, at = set(), largest if size[largest] else 0
    while at:
        wrappers.add(at)
        at = elements[at].over
    totals = [0.0]
    for i, e in enumerate(elements[1:], 1):
        totals.append(totals[e.over] + (max(0, e.score) if i in wrappers else e.score))
    return totals


def blocks(html: str) -> list[Block]:
    """The visible text blocks of a page in order, with character references decoded."""
    found: list[tuple[str, int, int, float]] = []
    elements, prose = [_Element("", 0, 0.0, False)], Counter()
    stack = [_Open("", 0, False, False, False)]
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            owner = next(e for e in reversed(stack) if e.tag not in INLINE)
            parent = stack[max(0, stack.index(owner) - 1)].number
            n_words, links_only = text.count(" ") + 1, 2 * linked > len(text)
            if n_words >= LONG_TEXT_WORDS and not links_only:
                prose[owner.number] += n_words
            score = LONG_TEXT if n_words >= LONG_TEXT_WORDS else SHORT_TEXT
            found.append((text, parent, owner.number, score + LINKS_ONLY * links_only))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1].silent:
            parts.append(unescape(text))
            linked += len(text) * stack[-1].link

    while m := _TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3]
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break
            continue
        if tag in VOID or attributes.endswith("/") and tag in ("svg", "math"):
            continue
        if group := SELF_CLOSING.get(tag):
            for i in range(len(stack) - 1, 0, -1):
                if SELF_CLOSING.get(stack[i].tag) == group:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE and stack[i].tag not in SELF_CLOSING:
                    break
        over, named = stack[-1], _attributes(attributes) if attributes else {}
        silent = over.silent or tag in SILENT or _hidden(named)
        stack.append(_Open(tag, len(elements), silent, over.link or tag == "a", over.article or tag in ("article", "main")))
        elements.append(_element(tag, over.number, named, over.article))
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    add(html[at:])
    end_block()
    scores = _scores(elements, prose)
    return [Block(text, parent, scores[owner] + score) for text, parent, owner, score in found]


def content_side(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes a minimum cut puts on the content side.

    A positive score is the capacity from the source, a negative one that to the sink; edges carry flow
    both ways. Flow is sent from node to node while a way to the sink is left. What a node with
    unsent flow can still reach then lies on its side of the cut.
    """
    room: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), capacity in edges.items():
        room[a][b] = room[b][a] = capacity
    left, content = [*scores], [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, sink = {start: start}, deque([start]), None
            while queue and sink is None:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not content[b]:
                        came[b] = a
                        queue.append(b)
                        if left[b] < -1e-9:
                            sink = b
                            break
            if sink is None:
                for a in came:
                    content[a] = True
                break
            way = [sink]
            while way[-1] != start:
                way.append(came[way[-1]])
            steps = [*zip(way[1:], way)]
            flow = min(left[start], -left[sink], *(room[a][b] for a, b in steps))
            left[start] -= flow
            left[sink] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(html: str) -> str:
    """The blocks labelled as content, joined by blank lines."""
    found = [b for b in blocks(html) if b.score > PLAIN_BOILERPLATE]
    edges: dict[tuple[int, int], float] = {}
    last_of: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT_BLOCK
        if block.parent in last_of:
            pair = last_of[block.parent], i
            edges[pair] = edges.get(pair, 0) + SAME_PARENT
        last_of[block.parent] = i
    content = content_side([b.score for b in found], edges)
    return "\n\n".join(b.text for b, keep in zip(found, content, strict=True) if keep)


def extract(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each whole page; empty if there is none or the page is null.

    Broken markup is read as far as it goes. A column called ``out`` is replaced, all others stay.
    """
    found = with_result(pages, out, html, "text string", lambda all_html: ((main_text(h),) for h in all_html))
    return found.withColumn(out, F.col(f"{out}.text"))
