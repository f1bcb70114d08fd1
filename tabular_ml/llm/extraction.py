"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks of text at its block-level tags.  Each block is described by its words
and link density, those of its neighbours, and what its surroundings are named.  A decision tree
grown on a few labelled pages keeps or drops each block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                    "strike strong sub sup time tt u var wbr "
                    # formulas
                    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow "
                    "ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = frozenset("script style template noscript textarea select button svg iframe object title annotation annotation-xml".split())
_BOILERPLATE_TAGS = frozenset("nav footer aside form head menu dialog".split())
# Names in class, id and role attributes that mark what is not the article.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus dialog footer form gdpr login menu modal nav navbar navigation newsletter notice popup "
    "promo promoted related reply replies search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
# A quote opens a value only after an equals sign; elsewhere it is a character like any other.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_SPACES = re.compile(r"\s+")


@dataclass
class Block:
    text: str
    words: int
    linked: int
    boilerplate: bool
    article: bool
    heading: bool


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    named = {part for found in _NAMED.findall(attributes) for part in re.split(r"[^a-z]+", "".join(found).lower())}
    # An article's own header holds its title.
    return (tag in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(named)
            or not in_article and (tag == "header" or "header" in named))


def _unmark_wrappers(blocks: list[Block], inside: list[tuple[tuple, tuple]], wrappers: list[str], around: list[tuple]) -> None:
    """Set ``boilerplate`` of each block, without the marks of wrappers around the article or the whole page.

    ``inside`` has the marked elements and the articles that hold each block, ``wrappers`` the tag of
    each marked element and ``around`` the marked elements that hold each article.
    """
    words, within = [0] * len(around), [0] * len(wrappers)
    for block, (marks, articles) in zip(blocks, inside, strict=True):
        for article in articles:
            words[article] += block.words
        for mark in marks:
            within[mark] += block.words
    void = set(around[words.index(max(words))]) if any(words) else set()
    titles = [marks for block, (marks, _) in zip(blocks, inside, strict=True) if block.heading]
    total = sum(b.words for b in blocks)
    for mark, tag in enumerate(wrappers):
        # Long comments are no wrapper: the page's first heading stands outside.
        if tag not in ("nav", "footer", "aside", "menu", "dialog", "head", "header") and (
                within[mark] > total / 2 and mark in titles[0] if titles else within[mark] > 0.9 * total):
            void.add(mark)
    for block, (marks, _) in zip(blocks, inside, strict=True):
        block.boilerplate = not void.issuperset(marks)


def text_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, tuple, tuple]] = []  # tag, marked elements and articles that it is in
    inside: list[tuple[tuple, tuple]] = []
    wrappers: list[str] = []
    around: list[tuple] = []
    open_tags: Counter[str] = Counter()  # tags on the stack, so that a stray end tag need not search it
    links, heading, at = 0, False, 0

    def close() -> None:
        text = _SPACES.sub(" ", unescape("".join(p for p, _ in parts))).strip()
        if text:
            linked = sum(len(unescape(p).split()) for p, link in parts if link)
            _, marks, articles = stack[-1] if stack else ("", (), ())
            blocks.append(Block(text, len(text.split()), linked, bool(marks), bool(articles), heading))
            inside.append((marks, articles))
        parts.clear()

    while at < len(html):
        mark = html.find("<", at)
        if mark != at:
            parts.append((html[at:mark if mark >= 0 else len(html)], links > 0))
            if mark < 0:
                break
        if html.startswith("<!--", mark):
            end = html.find("-->", mark + 4)
            at = end + 3 if end >= 0 else len(html)
            continue
        found = _TAG.match(html, mark)
        if not found:
            if html[mark + 1:mark + 2] in ("!", "?", "/") or html[mark + 1:mark + 2].isalpha():
                end = html.find(">", mark)  # a declaration, or a tag that the page's end cuts
                at = end + 1 if end >= 0 else len(html)
            else:
                parts.append(("<", links > 0))
                at = mark + 1
            continue
        closing, tag, attributes = (a or b or "" for a, b in zip(found.groups()[:3], found.groups()[3:], strict=True))
        tag, at = tag.lower(), found.end()
        if tag == "svg" and attributes.endswith("/"):
            continue
        if tag in _SKIPPED and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in _INLINE:
            if tag == "br":
                parts.append((" ", False))
        else:
            close()
            if closing:
                while open_tags[tag]:
                    ended = stack.pop()[0]
                    open_tags[ended] -= 1
                    if ended == tag:
                        break
            elif tag not in _VOID:
                _, marks, articles = stack[-1] if stack else ("", (), ())
                if tag in ("p", "li", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                    stack.pop()  # these end where the next one starts
                    open_tags[tag] -= 1
                    _, marks, articles = stack[-1] if stack else ("", (), ())
                if tag not in ("html", "body", "main") and _is_boilerplate(tag, attributes, bool(articles)):
                    marks = (*marks, len(wrappers))
                    wrappers.append(tag)
                if tag in ("article", "main"):
                    articles = (*articles, len(around))
                    around.append(marks if tag == "main" else stack[-1][1] if stack else ())
                stack.append((tag, marks, articles))
                open_tags[tag] += 1
            heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6") and not closing
    close()
    _unmark_wrappers(blocks, inside, wrappers, around)
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: words and link density of it, the one before and the one after, and its place."""
    own = np.array([(min(b.words, 100), b.linked / b.words) for b in blocks], float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.boilerplate, b.article, b.heading) for b in blocks], float).reshape(-1, 3)
    return np.hstack([own, around[:-2], around[2:], place])


# Pages made up for training.  Blocks that belong to the main text start with "+".
LABELLED_PAGES = [
    """<head><title>Harvest</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/n>News of the day</a></ul></nav>
    <div class="ad">Buy two and get one free today only.</div>
    <article><h1>+ Harvest begins</h1><p>+ The first fields were cut on Monday, a week before the usual date in this valley.</p>
    <p>+ Early.</p><p>+ <a href=/r>A longer report on the river</a></p><aside>Also on this site: ten tools for small gardens</aside>
    <p>+ Farmers expect a good year if the rain holds off until the barns are full and the roads are dry again.</p>
    <ul><li>+ Wheat</li><li>+ Barley and oats</li></ul><div class="share">Share this</div>
    <section class="comments"><p>I have never seen such tall wheat in all my years here, great report!</p></section></article>
    <footer>All rights reserved by the valley paper and its owners.</footer></body>""",
    """<body><header><a href=/>The Daily Note</a> <p>Free news for everyone in the town and the hills</p></header>
    <div id="cookie-notice"><p>We use cookies to give you the best experience on our site. Read more or accept.</p></div>
    <div class="content"><h2>+ Bridge closed</h2><p>+ The old bridge will stay closed for three weeks while its stones are set again.</p>
    <p>+ Walkers can use the ford below the mill, which is safe when the water is low and the weather is calm.</p>
    <p>+ No cars.</p></div>
    <div><a href=/1>Ten best walks</a> <a href=/2>Where to eat</a> <a href=/3>Maps</a></div>
    <div class="sidebar"><p>Most read this week: the fair, the flood and the new school on the hill.</p></div>
    <form><p>Sign up for our letter</p></form><div>Top</div></body>""",
    """<body><p>+ A plain page without any frame has only its text, and all of that text is what a reader came for.</p>
    <p>+ A second paragraph follows the first and is about as long as paragraphs on such pages usually are.</p>
    <table><tr><td>+ Year and yield of the northern fields in tons</td></tr></table>
    <div><a href=/p>Previous page</a></div><div><a href=/n>Next page of the list</a></div><div>Print</div></body>""",
    """<main><h1>+ Notes</h1><p>+ Short.</p><p>+ Two words.</p><p>+ See <a href=/x>the other list</a></p><h2>+ More</h2>
    <p>+ And some longer closing words that end the page in an orderly way.</p>
    <div class="newsletter">Get our weekly letter with all the news that matters to you</div></main>
    <footer><a href=/i>Imprint</a> <a href=/c>Contact</a></footer>""",
    """<nav><a href=/>Home</a></nav><article><h1>+ After the menu</h1><p>+ A title may follow the menu at once.</p>
    <p>+ <a href=/s>Source of the story</a></p><p>+ Then the text goes on for a while after the link.</p></article>
    <footer>Imprint and contact</footer>""",
    """<div><a href=/>Home</a></div><div><h1>+ No article tag</h1><p>+ Older pages part their text with plain blocks, and
    their title may follow the links at once.</p><p>+ The text is what stands between links and the end.</p></div>
    <ul><li><a href=/a>More on this</a><li><a href=/b>Older stories from here</a></ul>""",
    """<p>+ One paragraph alone is a page too, and nothing comes before or after it.</p>""",
    """<p>+ A short note.</p>""",
    """<article><h1>+ Cut off</h1><p>+ Some pages end before their frame does, so the last words stand at the end.</p>
    <p>+ End.</p></article>""",
    """<article><p>+ The last paragraph may be longer as well, and then it still belongs to the article.</p></article>""",
    """<body class="has-sidebar"><form id="page-form"><nav><a href=/>Home</a></nav><svg/><h1>+ A form around it all</h1>
    <p>+ Some sites put the whole page into one form, and their text is as good as any other.</p>
    <div class="sidebar">Most read today: the fair and the flood</div></form></body>""",
    """<div class="sidebar-layout"><article><h1>+ Named after its frame</h1><p>+ The frame around an article may be named after
    the column beside it.</p></article><aside>Also on this site: ten tools for small gardens</aside></div>""",
    """<div>Print</div><p>+ Pages without a frame may end with their text, which is longer than a button.</p>
    <p>+ This is such an end, and no block of any kind follows it.</p>""",
]


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A binary tree by Gini impurity: (column, limit, tree up to the limit, tree above), or a label."""
    if not depth or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, column, limit, low)
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    return column, float(limit), grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree() -> tuple:
    """The tree grown on LABELLED_PAGES."""
    pages = [text_blocks(page) for page in LABELLED_PAGES]
    labels = np.array([b.text.startswith("+") for blocks in pages for b in blocks], float)
    for block in (b for blocks in pages for b in blocks if b.text.startswith("+")):
        block.words -= 1  # the mark itself
    return grow_tree(np.vstack([block_features(blocks) for blocks in pages]), labels)


def _kept(tree: tuple | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def main_text(html: str) -> str:
    """The kept blocks of a page, joined by an empty line."""
    blocks, tree = text_blocks(html), block_tree()
    return "\n\n".join(b.text for b, row in zip(blocks, block_features(blocks).tolist(), strict=True) if _kept(tree, row))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text.

    Null html counts as empty and gives an empty text.  Repeated rows are kept.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, rows.select("page_id", "url", F.lit("").alias("text")).schema)
