"""The main text of web pages, without menus, adverts and other matter around it.

A page is read as a flat list of text blocks. Each block is judged by how many words
it has, how many of them are links, the same for the blocks before and after it, and
what kind of element holds it. A decision tree, trained on the small labelled table
below, decides which blocks are the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
# Elements whose content is never shown as text of the page.
SILENT_TAGS = frozenset("""audio button canvas datalist head iframe math noscript object script select style svg
    template textarea title video""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements, and words in class, id and role, that mark matter around an article.
ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer masthead menu modal nav navbar
    navigation newsletter notice popup promo promotion recommended related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
MAIN_NAMES = frozenset("article article-body articlebody entry-content main post-body post-content story-body".split())

# Blocks of example pages, one page to a line: where a block lies (a: article, m: main part, n: matter around it,
# .: elsewhere), its words, how many are links, h if it is a heading, and + if it belongs to the main text.
LABELLED_PAGES = """
    n6/6 n8/0 a12/0h+ a80/0+ a3/0+ a1/0+ n8/1
    n3/3 .9/0 a7/0h+ a5/0+ a120/1+ a1/1+ a12/0+ n30/0 .25/0
    n1/1 n110/0 a9/0h+ n15/0 a200/9+ n70/3 .80/0
    .3/0h .30/2 a8/0h+ a4/4+ a9/9+ a25/0+ .4/0h .35/35
    n5/5 m6/0h+ m90/3+ m4/0+ m1/0+ n20/0 .12/2
    .1/1 m3/0+ m8/8+ m15/1+ .90/4 n150/1
    .1/1 .2/2 .7/0h+ .60/1+ .8/0+ .45/0+ .3/3 .6/2
    .3/3 .9/0h+ .35/0+ .22/3+ .2/0+ .70/0+ .5/0 .2/2 .10/3
    n4/4 .5/0h+ .18/0+ .25/1+ .14/0+ n12/0 n90/0 .3/3
    .12/12 .30/29 .6/0h+ .140/2+ .5/0h+ .75/5+ .8/8 .7/7
    .4/4 .4/0 .3/3 .5/5 .20/18 .2/0 .3/2
    .2/2 .4/0h+ .17/0+ .4/0+ .19/1+ .1/1 .3/0
    .3/3 .12/0h+ .16/0+ .6/0+ .30/0+ .3/0+ .24/0+ .4/0
    .5/5 .6/0 .3/0h+ .21/1+ .1/0+ .16/0+ .5/0
    .40/0+
    .5/0h+ .11/0+
    .2/0 .5/0 .3/0 .4/4
    .2/0h .3/3 .2/0h .4/4 .3/0h .5/5
    n30/0 n60/30 .10/0h+ .28/0+ .50/2+ n9/0 n6/0h n25/0
"""


class Block(NamedTuple):
    """A run of text without a block element's edge in it, and where it lies."""

    text: str
    words: int
    linked: int
    place: str  # a, m, n or . as in the labelled pages
    heading: bool


class Context(NamedTuple):
    """An open element, and what holds for all text in it."""

    tag: str
    silent: bool = False
    aside: bool = False
    form: bool = False
    article: bool = False
    main: bool = False
    heading: bool = False


class BlockReader(HTMLParser):
    """Splits a page into text blocks. Unclosed and misplaced tags are read as browsers do, roughly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.stack, self.link, self.parts, self.links, self.where = [Context("")], False, [], [], None

    def close_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            at = self.where
            place = "n" if at.aside or at.form else "a" if at.article else "m" if at.main else "."
            self.blocks.append(Block(" ".join(words), len(words), len("".join(self.links).split()), place, at.heading))
        self.parts, self.links, self.where = [], [], None

    def leave(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element ``tag``, and all in it, unless it lies outside one of ``within``."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.link = True
        if tag in BLOCK_TAGS:
            self.close_block()
            if tag == "body":
                del self.stack[1:]
            elif self.stack[-1].tag == "p":
                self.stack.pop()
            if tag == "li":
                self.leave("li", frozenset(("ul", "ol", "menu")))
        if tag in VOID_TAGS or tag not in BLOCK_TAGS | SILENT_TAGS:
            return
        above, given = self.stack[-1], {k: (v or "").lower() for k, v in attrs}
        names = [] if tag in ("html", "body") else f"{given.get('class', '')} {given.get('id', '')} {given.get('role', '')}".split()
        parts = {p for n in names if not n.startswith(("has-", "with-", "no-")) for p in re.split("[-_]+", n)}
        article = above.article or tag == "article"
        self.stack.append(Context(
            tag, above.silent or tag in SILENT_TAGS or "hidden" in given or "display:none" in given.get("style", "").replace(" ", ""),
            # A header inside an article is its own. A form around an article isn't one to fill in.
            above.aside or tag in ASIDE_TAGS or bool(parts & ASIDE_WORDS) or (
                not article and (tag == "header" or "header" in parts)),
            tag == "form" or (above.form and tag not in ("article", "main")),
            article, above.main or tag == "main" or bool(MAIN_NAMES & {*names, given.get("itemprop")}),
            above.heading or tag in HEADINGS))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        elif tag in BLOCK_TAGS:
            self.close_block()
            self.link = False
            self.leave(tag)
        elif tag in SILENT_TAGS:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.stack[-1].silent:
            return
        self.parts.append(data)
        if self.link:
            self.links.append(data + " ")
        if self.where is None and not data.isspace():
            self.where = self.stack[-1]


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page, in order, with character references decoded and white space as single spaces."""
    reader = BlockReader()
    reader.feed(re.sub(r"<!\[[^>]*>", "", html) if "<![" in html else html)
    reader.close()
    reader.close_block()
    return reader.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """What the tree sees of each block of one page: a row of numbers."""
    places = {b.place for b in blocks}
    inner = "a" if "a" in places else "m"
    own = np.array([(b.words, b.linked / b.words) for b in blocks])
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    kind = [(b.place == "n", (b.place == inner) - (inner in places and b.place != inner), b.heading) for b in blocks]
    return np.hstack([own, around[:-2], around[2:], np.array(kind, float)])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A decision tree by least Gini impurity: ``(feature, limit, tree up to it, tree above)``, or a leaf's verdict."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


def is_main(tree, rows: np.ndarray) -> np.ndarray:
    """The tree's verdict on each row of features."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    below = rows[:, feature] <= limit
    verdict = np.empty(len(rows), bool)
    verdict[below], verdict[~below] = is_main(low, rows[below]), is_main(high, rows[~below])
    return verdict


def trained_tree(pages: str = LABELLED_PAGES):
    """The tree that the labelled pages give."""
    rows, labels = [], []
    for page in pages.strip().splitlines():
        found = re.findall(r"([amn.])(\d+)/(\d+)(h?)(\+?)", page)
        rows.append(block_features([Block("", int(words), int(linked), place, bool(h)) for place, words, linked, h, _ in found]))
        labels += [bool(main) for *_, main in found]
    return grow_tree(np.vstack(rows), np.array(labels, float))


def extract_text(pages: DataFrame, labelled: str = LABELLED_PAGES) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page's ``html``, a line for each block.

    A null or empty page, and one without main text, gives an empty text. Repeated
    rows give a row each. An empty table gives an empty result. Other columns aren't
    read.
    """
    tree = trained_tree(labelled)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html").to_pylist():
                blocks = text_blocks(html or "")
                main = is_main(tree, block_features(blocks)) if blocks else ()
                texts.append("\n".join(b.text for b, kept in zip(blocks, main) if kept))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page of a folder."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
