"""The main text of web pages, without what surrounds it.

A page is read as a row of tokens. Words score above zero and tags below it, so
the stretch with the greatest sum is the longest run of prose with little markup
between; one pass finds it. How much a word or tag is worth depends on its
element and is learned from labelled pages: those that mark their article
themselves. The weights then apply to every page, marked or not.

Elements that are never part of an article (menus, forms, scripts, adverts,
notices, reader comments) are left out before the scan, so one in the middle of
an article does not split it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.session import prepare

#: Elements whose contents are not article text, by their meaning in HTML.
LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head iframe input label math menu nav noscript object option script select style svg template textarea title".split()
)
#: Words in a class or id that mark the same in any element.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav navbar navigation "
    "newsletter notice popup promo promoted related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
MARKED = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Scores of words and tags in elements that no labelled page has, and their greatest size.
NEW_WORD, NEW_TAG, MOST = 1.0, -0.5, 8.0
#: No words outweigh the edge of an element that marks the article.
EDGE = -1e9
#: Labelled pages to learn from.
SAMPLE_PAGES = 2000


class _Tokens(HTMLParser):
    """Tokens of a page: ``(element, words, text)`` for text, ``(element, 0, None)`` for a tag.

    ``marked`` tells for each whether it lies inside an article.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tokens: list[tuple[str, int, str | None]] = []
        self.marked: list[bool] = []
        # Open elements: name, whether left out, and whether within a marked one.
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]
        self.count: Counter[str] = Counter()

    def _leaves_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in LEFT_OUT or (tag == "header" and not self.open[-1][2]):
            return True
        for name, value in attrs:
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True
            if name in ("class", "id", "role") and value:
                value = value.lower()
                whole = tag in MARKED or tag in ("html", "body")
                if not LEFT_OUT_NAMES.isdisjoint(value.split() if whole else re.split(r"[^a-z]+", value)):
                    return True
        return False

    def _close(self, tag: str) -> bool:
        """Close the innermost such element and all within it; tells whether it was left out."""
        while True:
            name, left_out, _ = self.open.pop()
            self.count[name] -= 1
            if name == tag:
                return left_out

    def _add(self, tag: str, words: int, text: str | None) -> None:
        self.tokens.append((tag, words, text))
        self.marked.append(self.open[-1][2])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH and self.count["p"]:
            self._close("p")
        _, left_out, marked = self.open[-1]
        if not left_out and not (left_out := tag not in VOID and self._leaves_out(tag, attrs)):
            self._add(tag, 0, None)
        elif tag not in INLINE and not self.open[-1][1]:
            self._add("", 0, None)  # what is left out still parts the text around it
        if tag not in VOID:
            self.open.append((tag, left_out, marked or tag in MARKED))
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] > 0 and not self._close(tag):
            self._add(tag, 0, None)

    def handle_data(self, data: str) -> None:
        name, left_out, _ = self.open[-1]
        if not left_out:
            self._add(name, len(data.split()), data)

    def unknown_decl(self, data: str) -> None:
        """Marked sections other than text are no content."""


def page_tokens(html: str) -> _Tokens:
    page = _Tokens()
    page.feed(html)
    page.close()
    return page


def _best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the consecutive scores with the greatest sum above zero."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def extract(html: str, word_scores: dict[str, float], tag_scores: dict[str, float]) -> str:
    """Main text of one page; its blocks are lines, white space within them single spaces."""
    tokens = page_tokens(html).tokens
    scores = [
        words * word_scores.get(tag, NEW_WORD) if text is not None
        else 0.0 if not tag else EDGE if tag in MARKED else tag_scores.get(tag, NEW_TAG)
        for tag, words, text in tokens
    ]
    start, end = _best_stretch(scores)
    lines, line = [], []
    for tag, _, text in tokens[start:end]:
        if text is not None:
            line.append(text)
        elif tag == "br":
            line.append(" ")
        elif tag not in INLINE:
            lines.append("".join(line))
            line = []
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(part.split()) for part in lines)))


def learn_scores(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> tuple[dict[str, float], dict[str, float]]:
    """Scores of words and tags by element, from about ``sample_pages`` pages that mark their article.

    A word scores by how much more often its element's words stand inside
    articles than outside, a tag by how much more often it stands outside.
    Without labelled pages both are empty and every element counts alike.
    """
    labelled = pages.select(F.col(html_col).alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    share = sample_pages / max(labelled.count(), 1)
    if share < 1:
        labelled = labelled.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool, bool]] = Counter()
        for batch in batches:
            for html in batch.column(0):
                page = page_tokens(html.as_py())
                for (tag, words, text), marked in zip(page.tokens, page.marked):
                    if tag and len(tag) <= 20:
                        seen[tag, text is not None, marked] += words if text is not None else 1
        if seen:
            tag, is_word, marked = zip(*seen)
            yield pa.RecordBatch.from_arrays([pa.array(tag), pa.array(is_word), pa.array(marked), pa.array(seen.values())], names=["tag", "is_word", "marked", "n"])

    counts = labelled.mapInArrow(tally, "tag string, is_word boolean, marked boolean, n long").groupBy("tag", "is_word").agg(
        F.sum(F.when(F.col("marked"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(F.col("marked"), 0).otherwise(F.col("n"))).alias("outside")
    )
    words, tags = {}, {}
    for r in counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "tag").limit(1000).collect():
        odds = math.log((r["inside"] + 1) / (r["outside"] + 1))
        if r["is_word"]:
            words[r["tag"]] = min(max(odds, 0.1), MOST)
        else:
            tags[r["tag"]] = max(min(odds, -0.1), -MOST)
    return words, tags


def main_texts(pages: DataFrame, html_col: str = "html", scores: tuple[dict[str, float], dict[str, float]] | None = None) -> DataFrame:
    """The pages with their main text as ``main_text``.

    ``scores`` are those of :func:`learn_scores`, by default learned from
    ``pages``. All rows and columns stay; a column ``main_text`` is replaced.
    NULL and empty pages, and pages without any text, give an empty text. Equal
    pages give equal texts; of two equally good regions the first is taken. A
    page is always read whole, however long.
    """
    prepare(pages.sparkSession)
    words, tags = scores or learn_scores(pages, html_col)
    rest = [c for c in pages.columns if c != "main_text"]
    source = pages.select(*rest, F.coalesce(F.col(html_col), F.lit("")).alias("main_text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(html.as_py(), words, tags) for html in batch.column(len(rest))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return source.mapInArrow(read, source.schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
