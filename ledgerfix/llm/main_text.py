"""Main text of web pages: flat text blocks kept or dropped by a decision tree.

A page is cut into blocks at every block-level tag. What the tree sees of a
block is where it stands, its number of words and share of linked words, and
those of the blocks before and after it. The tree is fitted on EXAMPLES.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfix.llm.hashing import text_slices

# Where a block stands: page furniture; outside the article of a page that has one; a page without one; the article.
FURNITURE, OUTSIDE, ANYWHERE, ARTICLE = -2, -1, 0, 1

# Labelled blocks, made up for training: place, words, linked share, then words and linked share of the
# block before and of the block after, and whether the block is main text.
EXAMPLES = np.array([
    # place, words, links, before, links, after, links, main
    (FURNITURE, 4, 1.0, 0, 0.0, 3, 1.0, 0), (FURNITURE, 60, 0.0, 40, 0.0, 50, 0.0, 0),
    (FURNITURE, 12, 0.0, 80, 0.0, 0, 0.0, 0), (FURNITURE, 25, 0.1, 30, 0.0, 6, 0.5, 0),
    (FURNITURE, 90, 0.0, 70, 0.0, 90, 0.0, 0), (FURNITURE, 1, 0.0, 1, 0.0, 1, 0.0, 0),
    (OUTSIDE, 9, 0.0, 1, 1.0, 12, 0.0, 0), (OUTSIDE, 45, 0.0, 20, 0.0, 70, 0.0, 0),
    (OUTSIDE, 3, 1.0, 2, 1.0, 4, 1.0, 0), (OUTSIDE, 70, 0.0, 60, 0.1, 80, 0.0, 0),
    (OUTSIDE, 15, 0.3, 90, 0.0, 0, 0.0, 0), (OUTSIDE, 2, 0.0, 90, 0.0, 50, 0.0, 0),
    (ANYWHERE, 2, 1.0, 3, 1.0, 2, 1.0, 0), (ANYWHERE, 5, 0.8, 4, 0.9, 80, 0.0, 0),
    (ANYWHERE, 30, 0.9, 5, 1.0, 4, 1.0, 0), (ANYWHERE, 18, 0.6, 60, 0.0, 3, 1.0, 0),
    (ANYWHERE, 4, 0.0, 2, 1.0, 3, 1.0, 0), (ANYWHERE, 6, 0.0, 5, 1.0, 4, 0.5, 0),
    (ANYWHERE, 7, 0.0, 0, 0.0, 2, 1.0, 0), (ANYWHERE, 5, 0.0, 3, 1.0, 0, 0.0, 0),
    (ANYWHERE, 60, 0.0, 8, 0.0, 50, 0.0, 1), (ANYWHERE, 35, 0.1, 70, 0.0, 5, 0.0, 1),
    (ANYWHERE, 20, 0.0, 4, 1.0, 40, 0.1, 1), (ANYWHERE, 90, 0.2, 3, 1.0, 3, 1.0, 1),
    (ANYWHERE, 8, 0.0, 3, 1.0, 60, 0.0, 1), (ANYWHERE, 5, 0.0, 40, 0.0, 45, 0.1, 1),
    (ANYWHERE, 3, 0.0, 55, 0.0, 30, 0.0, 1), (ANYWHERE, 14, 0.0, 0, 0.0, 0, 0.0, 1),
    (ANYWHERE, 5, 0.0, 0, 0.0, 0, 0.0, 1), (ANYWHERE, 2, 0.0, 0, 0.0, 0, 0.0, 1),
    (ARTICLE, 8, 0.0, 0, 0.0, 60, 0.0, 1), (ARTICLE, 2, 0.0, 40, 0.0, 1, 0.0, 1),
    (ARTICLE, 1, 0.0, 2, 0.0, 3, 0.0, 1), (ARTICLE, 70, 0.0, 90, 0.0, 50, 0.0, 1),
    (ARTICLE, 30, 0.5, 20, 0.1, 25, 0.0, 1), (ARTICLE, 5, 1.0, 60, 0.0, 70, 0.0, 1),
    (ARTICLE, 4, 0.0, 3, 1.0, 0, 0.0, 1), (ARTICLE, 3, 0.0, 0, 0.0, 0, 0.0, 1),
    (ARTICLE, 6, 1.0, 0, 0.0, 30, 0.0, 1), (ARTICLE, 9, 1.0, 40, 0.0, 0, 0.0, 1),
    (ARTICLE, 12, 0.0, 30, 0.0, 4, 1.0, 1), (ARTICLE, 25, 0.0, 5, 1.0, 6, 1.0, 1),
    (ARTICLE, 8, 0.9, 5, 0.8, 7, 0.9, 1), (ARTICLE, 3, 1.0, 2, 1.0, 2, 1.0, 1),
    (ARTICLE, 200, 0.0, 300, 0.0, 250, 0.0, 1), (ARTICLE, 6, 0.2, 90, 0.0, 100, 0.6, 1),
    (ARTICLE, 2, 1.0, 3, 1.0, 2, 1.0, 1), (ARTICLE, 5, 0.8, 4, 0.9, 80, 0.0, 1),
    (ARTICLE, 30, 0.9, 5, 1.0, 4, 1.0, 1), (ARTICLE, 18, 0.6, 60, 0.0, 3, 1.0, 1),
    (ARTICLE, 4, 0.0, 2, 1.0, 3, 1.0, 1), (ARTICLE, 6, 0.0, 5, 1.0, 4, 0.5, 1),
])

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split())
# Their text is never shown as text, and may hold what looks like tags.
RAW_TAGS = frozenset("script style title textarea iframe noembed noframes xmp".split())
FURNITURE_TAGS = frozenset(
    "nav header footer aside form menu dialog search head button select noscript template svg canvas object audio video".split())
# Elements whose end tag may be left out: the next one ends them.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies reply responses".split())
# What is marked so lists articles other than the page's own.
LIST_WORDS = COMMENT_WORDS | frozenset("related teaser teasers".split())
FURNITURE_WORDS = LIST_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent "
    "contentinfo cookie cookies dialog disclaimer footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination pager popup promo promotion search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription toolbar widget".split())

# A quote opens a value only right after "="; elsewhere in a tag it is a character like any other.
TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LETTERS = re.compile(r"[a-z]+")
# Names like has-sidebar tell what stands beside or in an element, not what it is.
BESIDE = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S*")


@dataclass
class Block:
    place: int
    text: str
    words: int
    linked: float


@dataclass(eq=False)
class Wrapper:
    """A form or an element marked as furniture by name: layout if it holds the page's main element."""
    lists: bool


@dataclass(eq=False)
class Article:
    wrappers: tuple[Wrapper, ...]
    words: float = 0


@dataclass
class Level:
    """An element in which the place, the wrappers or the article changed, and how many of each tag are open in it."""
    tag: str
    place: int
    wrappers: tuple[Wrapper, ...] = ()
    article: Article | None = None
    open: Counter[str] = field(default_factory=Counter)


def _wrapper(tag: str, attributes: str, place: int) -> Wrapper | None:
    if tag in ("html", "body") or not attributes and tag != "form":
        return None
    names = (BESIDE.sub("", (m[1] or m[2] or m[3] or "").lower()) for m in NAMES.finditer(attributes))
    words = {w for name in names for w in LETTERS.findall(name)}
    if tag in ("article", "main"):
        marked = bool(words & COMMENT_WORDS)
    else:
        marked = bool(words & FURNITURE_WORDS) and not (place == ARTICLE and words & {"header"} and not words & COMMENT_WORDS)
    return Wrapper(bool(words & LIST_WORDS)) if marked or tag == "form" else None


def _layout(found: list[tuple[Block, Level]], mains: list[tuple[Wrapper, ...]], articles: list[Article]) -> set[Wrapper]:
    """The wrappers around the page's <main> and its main article.

    The main article is the longest of those in the fewest wrappers. One in a
    wrapper must also be longer than the text that stays without it, or else
    it is a teaser beside a text that has no article element.
    """
    layout = set(min(mains, key=len, default=()))
    own = [a for a in articles if a.words and not any(w.lists for w in a.wrappers if w not in layout)]
    if own:
        best = min(own, key=lambda a: (len(set(a.wrappers) - layout), -a.words))
        # Wrappers around both the article and other text don't set them apart.
        rest = [(b, at) for b, at in found if b.place != FURNITURE and at.article is not best
                and (layout.issuperset(at.wrappers) or at.wrappers == best.wrappers[: len(at.wrappers)] != best.wrappers)]
        top = max((b.place for b, _ in rest), default=OUTSIDE)
        if best.words > sum(b.words * (1 - b.linked) for b, _ in rest if b.place == top):
            layout.update(best.wrappers)
    return layout


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and single spaces.

    Line breaks inside a block count as white space. End tags that are
    missing, and a page that breaks off, are tolerated.
    """
    found: list[tuple[Block, Level]] = []
    text: list[str] = []
    linked = in_link = 0
    inside = [Level("", OUTSIDE)]
    mains: list[tuple[Wrapper, ...]] = []
    articles: list[Article] = []

    def close() -> None:
        nonlocal linked
        words = "".join(text).split()
        if words:
            level, share = inside[-1], min(1.0, linked / len(words))
            found.append((Block(level.place, " ".join(words), len(words), share), level))
            if level.article and level.place != FURNITURE:
                level.article.words += len(words) * (1 - share)
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece.split()) if in_link else 0

    at = 0
    while (m := TOKEN.search(page, at)) is not None:
        add(page[at: m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not m[1]
        if tag in BLOCK_TAGS:
            close()
        if tag in VOID_TAGS:
            continue
        if m[1]:
            depth = next((i for i in range(len(inside) - 1, -1, -1) if inside[i].tag == tag or inside[i].open[tag]), 0)
            more = inside[depth].open[tag] > 0
            inside[depth].open[tag] -= more
            if inside[depth].tag == tag:
                close()
                del inside[depth + more:]
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if inside[-1].tag in OPEN_ENDED and (tag == inside[-1].tag or inside[-1].tag == "p" and tag in BLOCK_TAGS):
            inside.pop()
        now = inside[-1]
        if now.place == FURNITURE:
            level = None
        elif tag in FURNITURE_TAGS and tag != "form" and (tag != "header" or now.place != ARTICLE):  # an article's own header holds its title
            level = Level(tag, FURNITURE, now.wrappers)
        elif tag != "header" and (wrapper := _wrapper(tag, m[3], now.place)):
            level = Level(tag, now.place, (*now.wrappers, wrapper))
        elif tag == "main" or tag == "article" and not now.article:
            level = Level(tag, ARTICLE, now.wrappers, now.article)
            if tag == "main":
                mains.append(now.wrappers)
            else:
                level.article = Article(now.wrappers)
                articles.append(level.article)
        else:
            level = None
        if level:
            close()
            inside.append(level)
        else:
            now.open[tag] += 1
    add(page[at:])
    close()
    layout = _layout(found, mains, articles)
    for b, level in found:
        if not layout.issuperset(level.wrappers):
            b.place = FURNITURE
    out = [b for b, _ in found]
    if all(b.place != ARTICLE for b in out):
        for b in out:
            b.place = max(b.place, ANYWHERE) if b.place == OUTSIDE else b.place
    return out


def features(page: list[Block]) -> np.ndarray:
    own = np.array([(b.words, b.linked) for b in page], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.column_stack([[b.place for b in page], own, around[:-2], around[2:]])


@dataclass(frozen=True)
class Cut:
    feature: int
    at: float
    low: Cut | float
    high: Cut | float


def grow(rows: np.ndarray, main: np.ndarray) -> Cut | float:
    """A decision tree that tells the labelled rows apart; a leaf is the share of main text."""
    best = (main.var() * len(main) - 1e-9, 0, 0.0)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for at in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= at
            best = min(best, (main[low].var() * low.sum() + main[~low].var() * (~low).sum(), f, float(at)))
    low = rows[:, best[1]] <= best[2]
    if low.all() or not low.any() or main.min() == main.max():
        return float(main.mean())
    return Cut(best[1], best[2], grow(rows[low], main[low]), grow(rows[~low], main[~low]))


def decide(tree: Cut | float, rows: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Cut):
        return np.full(len(rows), tree >= 0.5)
    return np.where(rows[:, tree.feature] <= tree.at, decide(tree.low, rows), decide(tree.high, rows))


@cache
def block_tree() -> Cut | float:
    return grow(EXAMPLES[:, :-1], EXAMPLES[:, -1])


def main_texts(pages: list[str | None]) -> list[str]:
    """The main text of each page, its blocks joined by line feeds; empty for null, empty or text-free pages."""
    found = [blocks(p or "") for p in pages]
    if not any(found):
        return [""] * len(pages)
    keep = decide(block_tree(), np.vstack([features(x) for x in found if x]))
    out, at = [], 0
    for x in found:
        out.append("\n".join(b.text for b, k in zip(x, keep[at: at + len(x)], strict=True) if k))
        at += len(x)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages (page_id, url, html, ...); n_chars counts code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = main_texts(part.column("html").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
