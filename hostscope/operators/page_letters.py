"""How much of each host's page text is written in each Unicode block."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostscope.functions.keys import url_key
from hostscope.functions.metrics import pct_half_up
from hostscope.schema import KEY

# Comments, script and style elements, and tags; what is never closed runs to
# the end.  A quoted attribute value may hold a ">".
_INSIDE_TAG = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
MARKUP = re.compile(rf"""(?isx) <!--.*?(?:-->|\Z)
    | <(script|style)(?![^\s/>]){_INSIDE_TAG}(?:>.*?(?:</\1(?![^\s/>])[^>]*(?:>|\Z)|\Z)|\Z)
    | <[a-z/!?]{_INSIDE_TAG}(?:>|\Z)""")
CODE_POINTS = 0x110000
# How names of Unicode blocks differ from the constants that the JVM has for them.
BLOCK_NAMES = (
    (r"\bCjk\b", "CJK"), (r"\bIpa\b", "IPA"), (r"^Nko$", "NKo"), (r"^Phags Pa$", "Phags-pa"), (r"^Latin 1 ", "Latin-1 "),
    (r"\bAnd\b", "and"), (r"\bFor\b", "for"), (r"\b(Extended|Forms|Symbols|Area) ([A-Z])$", "$1-$2"), (r"Signwriting", "SignWriting"),
    (r"^Greek$", "Greek and Coptic"), (r"^Cyrillic Supplementary$", "Cyrillic Supplement"),
)


def unicode_blocks(spark: SparkSession) -> tuple[np.ndarray, list[str]]:
    """The number of the block of every 16 code points, and the blocks' names.

    Blocks start at multiples of 16.  The JVM knows them, so no table of
    ranges has to be kept; letters of blocks newer than the JVM are in
    ``No_Block``.
    """
    name = F.initcap(F.replace(F.reflect(F.lit("java.lang.Character$UnicodeBlock"), F.lit("of"), F.col("id").cast("int")), F.lit("_"), F.lit(" ")))
    for pattern, better in BLOCK_NAMES:
        name = F.regexp_replace(name, pattern, better)
    rows = spark.range(0, CODE_POINTS, 16, 1).select("id", F.coalesce(F.nullif(name, F.lit("Null")), F.lit("No_Block")).alias("name")).collect()
    names, block = np.unique([r.name for r in sorted(rows)], return_inverse=True)
    return block, names.tolist()


@cache
def letters() -> np.ndarray:
    """True for every code point that is a letter."""
    return np.array([category(chr(c))[0] == "L" for c in range(CODE_POINTS)])


def page_text(page: str) -> str:
    """A page without comments, scripts, styles and tags, and with character references resolved."""
    return html.unescape(MARKUP.sub("", page))


def letter_counts(text: str, block: np.ndarray) -> np.ndarray:
    """Letters of ``text`` per block number."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.bincount(block[points[letters()[points]] >> 4])


def host_unicode_blocks(pages: DataFrame) -> DataFrame:
    """Per host and Unicode block: letters, pages that have any, and the share of the host's letters.

    A page is reduced to one row per block where it is read, so a host with
    very many pages combines map-side.
    """
    spark = pages.sparkSession
    shared = spark.sparkContext.broadcast(unicode_blocks(spark))

    @F.pandas_udf("array<struct<block:string,letters:bigint>>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block, names = shared.value
        for batch in batches:
            counts = [letter_counts(page_text(page), block) for page in batch]
            yield pd.Series([[{"block": names[n], "letters": c[n]} for n in np.flatnonzero(c)] for c in counts])

    per_page = pages.where("url is not null and html is not null").select(url_key("url").alias(KEY), F.inline(count("html")))
    per_host = per_page.groupBy(KEY, "block").agg(F.sum("letters").alias("letters"), F.count("*").alias("pages"))
    total = F.sum("letters").over(Window.partitionBy(KEY))
    return per_host.withColumn("letters_pct", pct_half_up(F.col("letters"), total))
