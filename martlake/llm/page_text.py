"""Main text of web pages by tag-path ratios.

Every block of text on a page has a path of tags from the root.  Navigation,
adverts and notices have paths with many short, unpunctuated blocks; an article
has paths with long, punctuated ones.  Per path, the text length and the
punctuation per block are computed, smoothed over neighbouring blocks, fused by
multiplication, and compared with a threshold.

The text above it finds the article: the ``article`` or ``main`` that holds it,
else the smallest element with most of it, widened as long as that adds no
menu.  Headings and short paragraphs inside belong to the article; paths that
consist of links do not, wherever they lie, unless it is an ``article``.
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

from martlake.llm.batches import batch_with, map_batches, pieces, schema_with, texts

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style noscript template textarea title iframe svg".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
ASIDE = set("nav header footer aside menu dialog button select head".split())
#: Whole class names, ids and roles that mark a part of the page as no article text.
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising adsense ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper banner breadcrumb breadcrumbs "
    "consent consent-banner cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice footer footer-widgets header "
    "main-menu main-nav main-navigation masthead menu nav nav-links nav-menu navbar navigation newsletter newsletter-form newsletter-signup notice "
    "popup promo promoted related related-articles related-links related-posts share share-buttons sharing sidebar signup site-footer "
    "site-header site-nav site-navigation social social-links social-media social-share sponsor sponsored subscribe subscribe-form toolbar "
    "widget widget-area".split()
)
COMMENT_NAMES = set("comment comments comment-form comment-list comment-respond comment-section comments-area comments-section disqus disqus_thread post-comments".split())
NEVER_ASIDE = {"html", "body", "main", "article"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A quote matters only behind an equals sign.  Nothing is matched twice, so a page of broken tags takes no longer.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S
)
DEEPEST = 256  # elements inside each other; the text of deeper ones counts as that of the last
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


class Block:
    """Text between two block boundaries, with the elements (by number) and tags around it.

    ``links`` is the length of its linked text.  ``named`` holds those of the
    elements that may be asides: forms, and elements whose names say so.
    ``comment`` is set inside readers' comments.
    """

    __slots__ = ("comment", "elements", "links", "named", "path", "text")

    def __init__(self, elements: tuple[int, ...], path: str, text: str, links: int = 0, named: tuple[int, ...] = (), comment: bool = False):
        self.elements, self.path, self.text, self.links, self.named, self.comment = elements, path, text, links, named, comment

    @property
    def heading(self) -> bool:
        return self.path[-3:-1] == "/h" and self.path[-1] in "123456"


class _Open(NamedTuple):
    """An element that is open, with what it takes from those around it."""

    tag: str
    elements: tuple[int, ...]
    path: str
    left_out: bool = False
    named: tuple[int, ...] = ()
    comment: bool = False
    article: bool = False
    linked: bool = False


def blocks(html: str) -> list[Block]:
    """Blocks of visible text outside the elements for menus, headers, footers and sidebars."""
    out: list[Block] = []
    stack = [_Open("", (0,), "")]
    parts: list[str] = []
    at, number, links = 0, 0, 0
    last = html.rfind(">")

    def add(text: str) -> None:
        nonlocal links
        parts.append(text)
        if stack[-1].linked:
            links += len(text.strip())

    def flush() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text and not stack[-1].left_out:
            out.append(Block(stack[-1].elements, stack[-1].path, text, links, stack[-1].named, stack[-1].comment))
        parts.clear()
        links = 0

    def close(index: int) -> None:
        if any(e.tag not in INLINE for e in stack[index:]):
            flush()
        del stack[index:]

    while at < len(html):
        m = MARKUP.search(html, at) if at <= last or html.find("<!--", at) >= 0 else None
        if not m:
            add(html[at:])
            break
        add(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    close(i)
                    break
            continue
        if tag in RAW:
            raw_end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = raw_end.end() if raw_end else len(html)
            continue
        if tag == "br" or tag == "hr":
            parts.append(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in CLOSES.get(tag, ()) or stack[i].tag == "p":
                    close(i)
                    break
                if stack[i].tag not in INLINE and stack[i].tag not in ("td", "th"):
                    break
            flush()
        if len(stack) >= DEEPEST:
            continue
        number += 1
        names = set()
        if "=" in m[3] and tag not in NEVER_ASIDE:
            names = {w for a, b, c in MARKS.findall(m[3]) for w in (a or b or c).lower().split()}
        around = stack[-1]
        if around.article:
            names.discard("header")
        aside = tag in ASIDE and not (tag == "header" and around.article)
        outer = (around.elements, around.path) if tag in INLINE else ((*around.elements, number), f"{around.path}/{tag}")
        stack.append(_Open(
            tag, *outer, around.left_out or aside, (*around.named, number) if tag == "form" or names & ASIDE_NAMES else around.named,
            around.comment or bool(names & COMMENT_NAMES), around.article or tag == "article", around.linked or tag == "a",
        ))
    close(1)
    flush()
    return out


def path_scores(found: list[Block]) -> np.ndarray:
    """Fused and smoothed ratio of each block: text length times punctuation per block of its path."""
    count, length, signs = Counter(), Counter(), Counter()
    for b in found:
        count[b.path] += 1
        length[b.path] += len(b.text)
        signs[b.path] += len(PUNCTUATION.findall(b.text))
    fused = np.array([length[b.path] / count[b.path] * (1 + signs[b.path] / count[b.path]) for b in found])
    padded = np.pad(fused, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def high_scoring(found: list[Block]) -> np.ndarray:
    """Which blocks reach half the average score of the text."""
    scores, sizes = path_scores(found), np.array([len(b.text) for b in found])
    return scores >= (scores * sizes).sum() / sizes.sum() / 2


def landmarks(block: Block) -> list[int]:
    """The elements ``article`` and ``main`` around a block, the outermost first."""
    return [n for n, tag in zip(block.elements, block.path.split("/"), strict=True) if tag in ("article", "main")]


def without_asides(found: list[Block]) -> list[Block]:
    """The blocks outside readers' comments and elements named as asides.

    A name says nothing where the element holds most of the page's high-scoring
    text, unless the page has an article beside it.  Comments stay only if the
    page has no other text.
    """
    found = [b for b in found if not b.comment] or found
    if not any(b.named for b in found):
        return found
    held, total, near = Counter(), 0, set()
    for b, yes in zip(found, high_scoring(found).tolist(), strict=True):
        if yes:
            total += len(b.text)
            held.update(dict.fromkeys(b.named, len(b.text)))
        if landmarks(b):
            near.update(b.named)
    article = any(landmarks(b) for b in found)
    asides = {n for b in found for n in b.named if 2 * held[n] <= total or (article and n not in near)}
    return [b for b in found if not asides.intersection(b.named)]


def menus(found: list[Block]) -> list[bool]:
    """Which blocks lie on paths that consist of links for the most part; headings never do."""
    links, length = Counter(), Counter()
    for b in found:
        links[b.path] += b.links
        length[b.path] += len(b.text)
    return [2 * links[b.path] > length[b.path] and not b.heading for b in found]


def _story(found: list[Block], weight: list[int]) -> set[int]:
    """The ``article`` elements that hold the page's story: the one with the main heading or most of the text, else all."""
    held, titled = Counter(), set()
    for b, w in zip(found, weight, strict=True):
        if outer := [n for n, tag in zip(b.elements, b.path.split("/"), strict=True) if tag == "article"][:1]:
            held[outer[0]] += w
            if b.path.endswith("/h1"):
                titled.add(outer[0])
    if len(titled) == 1 and held[min(titled)]:
        return titled
    return {n for n, w in held.items() if 2 * w > held.total()} or set(held)


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by an empty line; empty if the page has none."""
    found = without_asides(blocks(html))
    if not found:
        return ""
    menu = menus(found)
    high = [yes and not m for yes, m in zip(high_scoring(found).tolist(), menu, strict=True)]
    if not any(high):
        high = [True] * len(found)
    weight = [len(b.text) * yes for b, yes in zip(found, high, strict=True)]
    total = sum(weight)
    in_article = sum(w for b, w in zip(found, weight, strict=True) if "/article" in b.path)
    beside = sum(w for b, w in zip(found, weight, strict=True) if "/article" not in b.path and "/main" not in b.path)
    if in_article and in_article >= max(0.5 * total, 4 * beside):
        story = _story(found, weight)
        inside = [bool(story.intersection(b.elements)) for b in found]
        menu = [m and not i for m, i in zip(menu, inside, strict=True)]
    else:
        held = Counter()
        for b, w in zip(found, weight, strict=True):
            held.update(dict.fromkeys(b.elements, w))
        around = max(n for n, w in held.items() if w >= 0.8 * total)  # the innermost: elements are numbered as they open
        chain, tags = next((b.elements, b.path.split("/")) for b in found if around in b.elements)
        listed = [set(b.elements) for b, m in zip(found, menu, strict=True) if m]
        for at in range(chain.index(around), 0, -1):
            if tags[at] in ("article", "main") or any(chain[at - 1] in e and around not in e for e in listed):
                break
            around = chain[at - 1]
        inside = [around in b.elements for b in found]
    first = inside.index(True)
    if not any(i and b.path.endswith("/h1") for b, i in zip(found, inside, strict=True)):
        for i in range(first - 1, -1, -1):  # a title just above the article
            if menu[i]:
                break
            if found[i].path.endswith("/h1"):
                inside[i] = True
                break
    return "\n\n".join(b.text for b, i, m in zip(found, inside, menu, strict=True) if i and not m)


def extract_pages(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text of the whole page (null page: empty text).

    Character references are decoded and white space inside a block becomes one
    blank.  An existing column ``text`` is replaced.
    """
    pages = pages.withColumn(html, F.col(html).cast("string"))
    kept = [c for c in pages.columns if c not in (html, text)]

    def work(batches):
        for batch in pieces(batches):
            yield batch_with(batch, [(text, pa.array([main_text(h) for h in texts(batch, html)], pa.string()))], kept)

    return map_batches(pages, work, schema_with(pages, [(text, "string")], kept))
