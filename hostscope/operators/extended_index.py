"""The host index with truncations, link degrees, languages, redirects and domain ranks added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.functions.keys import key_tld, url_key
from hostscope.functions.metrics import is_robots_url, pct_half_up, primary_language
from hostscope.operators import captures as ops
from hostscope.operators import graph
from hostscope.operators.build import build_index, with_registered_domain, without_copies
from hostscope.schema import CRAWL, INDEX_COLUMN_NAMES, KEY

DOMAIN = "url_host_registered_domain"
DOMAIN_RANK_COLUMNS = ("domain_hcrank", "domain_prank", "domain_hcrank10")
# Columns without a value when a host has no such page or no single robots.txt.
NULLABLE = ("content_language_top", "robots_digest")
ADDED_COLUMNS = (
    *(f"trunc_{c}" for c in ops.TRUNCATION_CAUSES), "indegree", "outdegree",
    "content_language_top", "content_language_top_pct", "robots_digest_count_distinct", "robots_digest",
    "redirect_same_url", "redirect_same_host", "redirect_other", *DOMAIN_RANK_COLUMNS,
)


def capture_summaries(captures: DataFrame) -> DataFrame:
    """Truncations, top language, robots.txt digests and redirect targets of every host per crawl.

    The columns are those of the single summaries in ``captures``, from one
    scan.  Rows are first counted per language and robots.txt digest, so a
    host's captures are a few rows when its summary is made.
    """
    status, robots = F.col("status"), is_robots_url("url")
    page_200 = ~robots & (status == 200)
    redirect = ~robots & status.between(300, 399) & (status != 304) & F.col("redirect_url").isNotNull()
    same_url = ops.canonical_url(F.col("url")) == ops.canonical_url(F.col("redirect_url"))
    target = F.when(redirect, F.when(same_url, "same_url").when(url_key("url") == url_key("redirect_url"), "same_host").otherwise("other"))
    rows = captures.select(
        "capture_id", CRAWL, url_key("url").alias(KEY), "truncated", target.alias("target"), page_200.alias("page_200"),
        F.when(page_200, primary_language("content_languages")).alias("lang"),
        F.when(robots & (status == 200), F.col("digest")).alias("digest")).transform(without_copies)
    counts = {"pages": F.count_if("page_200"), **{f"trunc_{c}": F.count_if(F.col("truncated") == c) for c in ops.TRUNCATION_CAUSES},
              **{f"redirect_{t}": F.count_if(F.col("target") == t) for t in ("same_url", "same_host", "other")}}
    parts = rows.groupBy(CRAWL, KEY, "lang", "digest").agg(*[n.alias(c) for c, n in counts.items()])
    top = F.min(F.when(F.col("lang").isNotNull(), F.struct((-F.col("pages")).alias("less"), "lang")))
    hosts = parts.groupBy(CRAWL, KEY).agg(*[F.sum(c).alias(c) for c in counts], top.alias("top"),
                                          F.count("digest").alias("robots_digest_count_distinct"), F.min("digest").alias("digest"))
    return hosts.select(
        CRAWL, KEY, *[c for c in counts if c != "pages"], F.col("top.lang").alias("content_language_top"),
        F.coalesce(pct_half_up(-F.col("top.less"), F.col("pages")), F.lit(0)).alias("content_language_top_pct"),
        "robots_digest_count_distinct", F.when(F.col("robots_digest_count_distinct") == 1, F.col("digest")).alias("robots_digest"))


def build_extended_index(captures: DataFrame, url_states: DataFrame, graph_ranks: DataFrame, links: DataFrame,
                         suffixes: DataFrame) -> DataFrame:
    """One row per (crawl, host) seen in any input: the index columns, then ``ADDED_COLUMNS``, then ``crawl``.

    Every summary arrives with one row per crawl and host, partitioned by
    them, so joining the summaries moves no rows again.  Hosts known only
    from links have 0 everywhere else.
    """
    out = build_index(captures, url_states, graph_ranks, suffixes).join(graph.host_degrees(links), [CRAWL, KEY], "full")
    out = out.join(capture_summaries(captures), [CRAWL, KEY], "left")
    out = with_registered_domain(out, suffixes).withColumn("url_host_tld", key_tld(F.col(KEY)))
    ranks = graph.domain_ranks(graph_ranks, suffixes).select(
        CRAWL, F.col("registered_domain").alias(DOMAIN), *DOMAIN_RANK_COLUMNS)
    out = out.join(ranks, [CRAWL, DOMAIN], "left")
    numbers = [f.name for f in out.schema if f.dataType.typeName() != "string"]
    columns = [c for c in INDEX_COLUMN_NAMES if c != CRAWL] + [*ADDED_COLUMNS, CRAWL]
    return out.fillna(0, numbers).select(*columns).withColumnRenamed("warc_record_length_av", "warc_record_length_avg")
