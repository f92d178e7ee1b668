"""Extract the main text of web pages by tag-path ratios.

The blocks of a page are grouped by their path of tags from the root. For each path the
average text length and punctuation of its blocks are taken, smoothed over the
neighbouring paths and multiplied: article text has long, punctuated blocks on few
paths, menus and notices have not. Paths over a threshold are content. They tell the
element that holds the article, and all of it is kept: headings, lists and tables, too.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidemark.llm import text as tx

THRESHOLD = 0.2  # of the highest ratio of the page

# elements without text to read, whose content may hold anything that looks like tags
_RAW = "script|style|template|noscript|textarea|title|iframe|select"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({_RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)(?:>|\Z)"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MARKS = re.compile(r"[.,;:!?…。、，！？]")

_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label
    mark math object param q s samp small span strike strong sub sup svg time tt u var wbr""".split())
_EMPTY = frozenset("area base col embed hr input link meta param source track".split())
_ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul""".split())
_ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_ENDS_FORMULA = _ENDS_PARAGRAPH | {"body", "li", "dt", "dd", "tr", "td", "th"}
_ARTICLE = frozenset(("article", "main"))
_BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog head".split())
# whole names in class, id or role of a part of the page around the article
_BOILERPLATE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer login menu
    modal nav navbar navigation newsletter notice notification popup promo promotion related reply replies
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# those that may as well name what a part of the article is about
_TOPICS = frozenset("banner login modal navigation related search signup social subscribe toolbar widget".split())


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body") or tag in _ARTICLE or "=" not in attributes:
        return False
    names = _BOILERPLATE_NAMES - _TOPICS if in_article else _BOILERPLATE_NAMES
    return any(not names.isdisjoint(x.strip("\"'").lower().split()) for x in _NAMES.findall(attributes))


class _Element(NamedTuple):
    parent: int
    tag: str
    path: int  # the same number for elements with the same tags from the root
    boilerplate: bool
    article: int  # the outermost article it lies in, 0 if there is none


def _blocks(page: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The page's elements, and its blocks of text with the element of each."""
    blocks: list[tuple[int, str]] = []
    elements = [_Element(0, "", 0, False, 0)]
    paths: dict[tuple[int, str], int] = {}
    stack = [0]
    opened = Counter()
    parts: list[str] = []
    at = 0
    formula = False  # in a formula or drawing, whose own elements are part of the text around it

    def finish() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                blocks.append((stack[-1], text))
            parts.clear()

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in ("math", "svg"):
            formula = not m[2] and not m[4].endswith("/")
        formula = formula and tag not in _ENDS_FORMULA
        if not tag or tag in _INLINE or formula:
            if tag == "br" or tag == "img":
                parts.append(" ")
            continue
        finish()
        if m[2]:
            while opened[tag]:
                last = elements[stack.pop()].tag
                opened[last] -= 1
                if last == tag:
                    break
            continue
        if tag in _EMPTY:
            continue
        ends = ("p",) if tag in _ENDS_PARAGRAPH else _ENDS_ITSELF.get(tag, ())
        while elements[stack[-1]].tag in ends:
            opened[elements[stack.pop()].tag] -= 1
        above = elements[stack[-1]]
        boilerplate = _is_boilerplate(tag, m[4], above.article > 0)
        article = above.article or (len(elements) if tag in _ARTICLE else 0)
        elements.append(_Element(stack[-1], tag, paths.setdefault((above.path, tag), len(paths) + 1),
                                 boilerplate, article))
        stack.append(len(elements) - 1)
        opened[tag] += 1
    parts.append(page[at:])
    finish()
    return elements, blocks


def _without_boilerplate(elements: list[_Element], blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The blocks outside boilerplate; what holds the article is none.

    On pages without an article element that is what holds most of the text. Only blocks
    with punctuation count for it, if there are any, so long menus do not.
    """
    holders, articles = set(), Counter()
    for element, text in blocks:
        if article := elements[element].article:
            articles[article] += len(text)
    if articles:
        at = max(articles, key=articles.__getitem__)
        while at:
            at = elements[at].parent
            holders.add(at)
    else:
        size = [0] * len(elements)
        for element, text in [x for x in blocks if _MARKS.search(x[1])] or blocks:
            size[element] += len(text)
        for i in range(len(elements) - 1, 0, -1):
            size[elements[i].parent] += size[i]
        holders = {i for i, n in enumerate(size) if 2 * n > size[0]}
    skipped = [False] * len(elements)
    for i, e in enumerate(elements):
        skipped[i] = skipped[e.parent] or (e.boilerplate and i not in holders)
    return [(element, text) for element, text in blocks if not skipped[element]]


def _holder(elements: list[_Element], content: list[int]) -> int:
    """The innermost element that holds all of some elements; parents have smaller numbers."""
    held = [0] * len(elements)
    for i in content:
        held[elements[i].parent] += 1
    for i in range(len(elements) - 1, 0, -1):
        if held[i] == len(content):
            return i
        held[elements[i].parent] += held[i]
    return 0


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article of an HTML page, one block a line; empty if the page has no text."""
    elements, blocks = _blocks(page or "")
    blocks = _without_boilerplate(elements, blocks)
    if not blocks:
        return ""
    paths: dict[int, list[int]] = {}
    for element, text in blocks:
        sums = paths.setdefault(elements[element].path, [0, 0, 0])
        sums[0] += 1
        sums[1] += len(text)
        sums[2] += len(_MARKS.findall(text))
    n, length, marks = np.array(list(paths.values()), float).T
    smooth = np.array([0.25, 0.5, 0.25])
    ratio = np.convolve(length / n, smooth)[1:-1] * np.convolve(1 + marks / n, smooth)[1:-1]
    chosen = {p for p, r in zip(paths, ratio, strict=True) if r >= threshold * ratio.max()}
    content = [(element, len(text)) for element, text in blocks if elements[element].path in chosen]
    articles = {elements[element].article for element, _ in content} - {0}
    inside = sum(size for element, size in content if elements[element].article)
    if 2 * inside > sum(size for _, size in content):  # the page marks where its text is
        return "\n".join(text for element, text in blocks if elements[element].article in articles)
    holder = _holder(elements, [element for element, _ in content])
    inner = [False] * len(elements)
    for i, e in enumerate(elements):
        inner[i] = i == holder or inner[e.parent]
    held = [inner[element] for element, _ in blocks]
    titles = [i for i, (element, _) in enumerate(blocks) if elements[element].tag == "h1"]
    if not any(held[i] for i in titles) and (before := [i for i in titles if i < held.index(True)]):
        held[before[-1]] = True  # the title may stand above the element with the text
    return "\n".join(text for (_, text), is_held in zip(blocks, held, strict=True) if is_held)


def extract_main_text(pages: DataFrame, *, html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; null and empty pages give an empty text.

    Character references are decoded, and white space inside a block becomes one blank. An
    input column named like the new one is replaced.
    """
    return tx.add_columns(pages, [F.col(f"`{html}`").cast("string")], [StructField(column, StringType())],
                          lambda: lambda c: [pa.array([main_text(x) for x in c.to_pylist()], pa.string())])
