"""Extract the main text of web pages.

A page is cut into blocks at its block-level tags.  The first pass decides
the clear cases: blocks inside menus, footers, adverts and similar containers
and blocks made mostly of links are boilerplate; blocks of some length with a
normal density of stop words are content.  The second pass lets every block
that is still open, such as a heading or a one-word paragraph, take the label
of the nearest decided block in the same container, then of the containers
around it.  Blocks without any decided neighbour are kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostscope.llm.tables import read

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
als auch auf aus das dem den der des die ein eine einen für im ist mit nicht sich und von zu
au avec ce dans de des du elle en est et il la le les pas par pour qui que sur un une
con del el es las lo los no para por se su una y
""".split())
# Elements whose text is never part of an article.
SILENT = frozenset("script style noscript template title svg annotation iframe object canvas select button textarea "
                   "audio video datalist".split())
# Containers of boilerplate, by element and by words in class, id and role.  A name
# counts when all its words are of these or say nothing: "search" and "search-box",
# but not "search-algorithms".
BOILERPLATE = frozenset("nav footer aside form menu dialog".split())
BOILERPLATE_NAMES = frozenset("""
ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu breadcrumb breadcrumbs
sidebar aside complementary footer masthead cookie cookies consent gdpr notice notification alert popup modal
comment comments respond disqus share sharing social related recommended newsletter subscribe subscription
signup login search widget toolbar pagination pager contentinfo copyright skip
""".split())
CONTENT_NAMES = frozenset("article content main body post entry page wrapper container layout with has no".split())
PLAIN_NAMES = frozenset("""
area bar bars block box button buttons container div footer form group header holder inner item items link links list
module outer page panel post posts article articles section site slot small large top bottom left right center wrap wrapper text title
icon icons inline primary secondary global local fixed sticky row col column js no has with is the
""".split())
CONTAINERS = frozenset("body article main section div header ul ol dl table figure blockquote fieldset details".split())
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre hr address figcaption summary caption legend option".split())
# Elements that end where one of these starts, when their own end tag is left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
VOID = frozenset("br img input meta link hr area base col embed source track wbr".split())
TAG_START = re.compile(r"<[/!?A-Za-z]|<$")
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

LONG, LINKED, STOPS = 70, 0.5, 0.12


@dataclass
class Block:
    text: str
    linked: int
    path: tuple[int, ...]
    boilerplate: bool
    article_paragraph: bool = False


class BlockReader(HTMLParser):
    """Collects the text blocks of a page; tolerates tags that are never closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open containers: (tag, serial number, inside boilerplate).
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.serial = 0
        self.silent: str | None = None
        self.silent_depth = 0
        self.link = False
        self.parts: list[str] = []
        self.linked = 0
        self.tag = ""

    def in_article(self) -> bool:
        return any(x[0] in ("article", "main") for x in self.open)

    def finish(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.linked, tuple(x[1] for x in self.open), self.open[-1][2],
                                         self.tag == "p" and self.in_article()))
            self.parts, self.linked = [], 0

    def is_boilerplate(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in BOILERPLATE or tag == "header" and not self.in_article():
            return True
        if tag in ("body", "article", "main"):
            return False
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
            # The id of a heading or paragraph is where links to it lead, and says what it is about.
            if value and (name in ("class", "role") or name == "id" and tag not in BREAKS):
                names = [{w.lower() for w in NAME_WORDS.findall(v)} for v in value.split()]
                marked = any(n & BOILERPLATE_NAMES and n <= BOILERPLATE_NAMES | PLAIN_NAMES for n in names)
                if marked and not any(n and n <= CONTENT_NAMES for n in names):
                    return True
        return False

    def end_open_element(self, tag: str) -> None:
        """Close a marked paragraph or list item whose end tag was left out before ``tag``."""
        if self.open[-1][0] == "p" or tag in ENDED_BY.get(self.open[-1][0], ()):
            self.open.pop()

    def handle_starttag(self, tag, attrs):
        if self.silent:
            self.silent_depth += tag == self.silent
            return
        if tag in SILENT:
            self.silent, self.silent_depth = tag, 1
        elif tag == "a":
            self.link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in ("td", "th"):
            self.parts.append(" ")
        elif tag in CONTAINERS or tag in BOILERPLATE:
            self.finish()
            self.end_open_element(tag)
            self.link = False
            self.tag = ""
            self.serial += 1
            self.open.append((tag, self.serial, self.open[-1][2] or self.is_boilerplate(tag, attrs)))
        elif tag in BREAKS:
            self.finish()
            self.end_open_element(tag)
            self.link = False
            self.tag = tag
            if attrs and tag not in VOID and self.is_boilerplate(tag, attrs):
                self.serial += 1
                self.open.append((tag, self.serial, True))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent:
                self.silent_depth -= 1
                if not self.silent_depth:
                    self.silent = None
            return
        if tag == "a":
            self.link = False
        elif tag in CONTAINERS or tag in BOILERPLATE or tag in BREAKS:
            self.finish()
            self.tag = ""
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if self.link:
                self.linked += len(data)


def first_pass(b: Block) -> bool | None:
    """True for content, False for boilerplate, None when the block alone does not tell."""
    if b.boilerplate:
        return False
    if b.linked > LINKED * len(b.text):
        # An article may give a link a paragraph of its own; lists of links are menus there too.
        return None if b.article_paragraph else False
    if len(b.text) < LONG:
        return None
    words = b.text.lower().split()
    stops = sum(w.strip(".,;:!?\"'()%$&*#") in STOP_WORDS for w in words)
    return True if stops >= STOPS * len(words) else None


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Give open blocks the label of the nearest decided block in the innermost shared container."""
    decided: dict[int, list[int]] = {}
    for i, (b, label) in enumerate(zip(blocks, labels)):
        if label is not None and not b.boilerplate:
            for container in b.path:
                decided.setdefault(container, []).append(i)
    out = []
    for i, (b, label) in enumerate(zip(blocks, labels)):
        if label is None:
            near = next((decided[c] for c in reversed(b.path) if c in decided), None)
            if near is None:
                label = True
            else:
                at = bisect_left(near, i)
                # On a tie in distance, content wins.
                label = labels[min(near[max(at - 1, 0):at + 1], key=lambda j: (abs(i - j), not labels[j]))]
        out.append(bool(label))
    return out


def main_text(html: str) -> str:
    """The article text of one page, one line per block; empty when there is none."""
    last = html[html.rfind("<"):] if "<" in html else ""
    if ">" not in last and TAG_START.match(last):
        html = html[:-len(last)]  # the page was cut off inside a tag
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.finish()
    labels = second_pass(reader.blocks, [first_pass(b) for b in reader.blocks])
    return "\n".join(b.text for b, keep in zip(reader.blocks, labels) if keep)


@F.pandas_udf(T.StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of column ``html``.  Null and empty pages give an empty text."""
    return pages.withColumn("text", main_text_of(F.coalesce("html", F.lit(""))))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read(spark, sf_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
