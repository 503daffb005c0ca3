"""URL patterns under which a host has ever more pages.

Patterns form a tree: ``/calendar/#/#`` lies below ``/calendar/#/`` and
``/calendar/``.  Reported are the lowest branches that hold a large share of
the host's URLs, then higher ones that still do without them (hierarchical
heavy hitters).  Only branches that are large with everything below them can
be reported.  At one depth a host has at most ``1 / share`` of those, so once
they are counted the rest is a short list per host, whatever its size.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostscope.functions.keys import url_key, url_path
from hostscope.schema import CRAWL, KEY

COUNTS = ("urls", "new_urls", "unfetched")


def url_pattern(page_path: Column) -> Column:
    """The path without its query, with every run of digits as one ``#``."""
    path = F.coalesce(F.nullif(F.substring_index(page_path, "?", 1), F.lit("")), F.lit("/"))
    return F.regexp_replace(path, "[0-9]+", "#")


def branches(pattern: Column) -> Column:
    """A pattern and its beginnings that end in ``/``, except ``/`` itself."""
    parts = F.split(pattern, "/")
    above = F.transform(F.sequence(F.lit(2), F.greatest(F.size(parts) - 1, F.lit(2))),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    own = F.when(pattern.endswith("/"), F.array().cast("array<string>")).otherwise(F.array(pattern))
    return F.when(pattern != "/", F.concat(F.when(F.size(parts) > 2, above).otherwise(F.array().cast("array<string>")), own))


def large_branches(candidates: list[dict], least: float) -> list[dict]:
    """The branches that hold at least ``least`` URLs without those of longer reported ones.

    ``candidates`` have a pattern and its counts with everything below it.
    """
    reported: list[dict] = []
    outermost: list[dict] = []  # reported branches that lie below no other reported one
    for c in sorted(candidates, key=lambda c: (-len(c["pattern"]), c["pattern"])):
        below = [r for r in outermost if c["pattern"].endswith("/") and r["pattern"].startswith(c["pattern"])]
        rest = {k: c[k] - sum(r[k] for r in below) for k in COUNTS}
        if rest["urls"] >= least:
            reported.append({"pattern": c["pattern"], **rest})
            outermost = [r for r in outermost if r not in below] + [c]
    return reported


def crawl_traps(url_states: DataFrame, min_urls: int = 20, min_share: float = 0.1) -> DataFrame:
    """Reported patterns per crawl and host, with the URLs that count for them.

    new_urls are those that the host has in no earlier crawl, unfetched those
    that are not fetched in any of their records of the crawl.
    """
    urls = (url_states.select(CRAWL, url_key("url").alias(KEY), F.coalesce(F.nullif(url_path("url"), F.lit("")), F.lit("/")).alias("page_path"),
                              (F.col("state") == "db_unfetched").alias("unfetched"))
            .groupBy(CRAWL, KEY, "page_path").agg(F.bool_and(F.coalesce("unfetched", F.lit(False))).alias("unfetched")))
    is_new = F.col(CRAWL) == F.min(CRAWL).over(Window.partitionBy(KEY, "page_path"))
    patterns = (urls.select(CRAWL, KEY, url_pattern(F.col("page_path")).alias("pattern"), "unfetched", is_new.alias("new"))
                .groupBy(CRAWL, KEY, "pattern")
                .agg(F.count("*").alias("urls"), F.count_if("new").alias("new_urls"), F.count_if("unfetched").alias("unfetched")))
    host_urls = patterns.groupBy(CRAWL, KEY).agg(F.sum("urls").alias("host_urls")).where(F.col("host_urls") >= min_urls)
    large = (patterns.select(CRAWL, KEY, F.explode(branches(F.col("pattern"))).alias("pattern"), *COUNTS)
             .groupBy(CRAWL, KEY, "pattern").agg(*[F.sum(c).alias(c) for c in COUNTS]).where(F.col("urls") >= min_urls)
             .join(host_urls, [CRAWL, KEY]).where(F.col("urls") >= F.col("host_urls") * min_share))
    least = F.greatest(F.lit(float(min_urls)), F.first("host_urls") * min_share)
    lists = large.groupBy(CRAWL, KEY).agg(F.collect_list(F.struct("pattern", *COUNTS)).alias("candidates"), least.alias("least"))

    @F.pandas_udf("array<struct<pattern:string,urls:bigint,new_urls:bigint,unfetched:bigint>>")
    def report(candidates: pd.Series, least: pd.Series) -> pd.Series:
        return pd.Series([large_branches(list(c), n) for c, n in zip(candidates, least)], dtype=object)

    return lists.select(CRAWL, KEY, F.inline(report("candidates", "least")))
