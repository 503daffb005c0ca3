"""Record-size percentiles of any group of hosts, from stored summaries.

Each host's record sizes in a crawl are kept as a KLL sketch.  Sketches merge,
so a domain, a top-level domain or a host list is answered from the sketches
of its hosts, without reading captures again.  A sketch has a bounded size,
however many records went in, and exact counts; with ``ACCURACY`` its ranks
are within a quarter of a percent with 99% confidence, far below the 1% that
reports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.functions.keys import key_tld
from hostscope.operators.build import with_registered_domain
from hostscope.operators.captures import ok_pages
from hostscope.operators.selection import broadest_keys, covered_rows
from hostscope.schema import CRAWL, KEY

ACCURACY = 2048
PERCENTILES = (10, 50, 90, 99)


def size_sketches(captures: DataFrame) -> DataFrame:
    """One sketch of record sizes per crawl and host with status-200 pages."""
    return ok_pages(captures, "record_length").groupBy(CRAWL, KEY).agg(
        F.kll_sketch_agg_bigint("record_length", ACCURACY).alias("sizes"))


def group_sketches(sketches: DataFrame, suffixes: DataFrame, list_keys: DataFrame) -> DataFrame:
    """(crawl, group_type, group_name, sizes) for hosts, registered domains, top-level domains and host lists.

    ``list_keys`` holds ``list_name`` and ``key``; a wildcard key covers all
    hosts below it, and a host counts once per list.
    """
    group = lambda kind, name: F.struct(F.lit(kind).alias("group_type"), name.alias("group_name"))
    domains = with_registered_domain(sketches, suffixes, out="domain").select(
        CRAWL, F.inline(F.array(group("domain", F.col("domain")), group("tld", key_tld(F.col(KEY))))), "sizes")
    lists = covered_rows(sketches, broadest_keys(list_keys, ["list_name"])).select(
        CRAWL, F.lit("list").alias("group_type"), F.col("list_name").alias("group_name"), "sizes")
    merged = domains.unionByName(lists).groupBy(CRAWL, "group_type", "group_name").agg(F.kll_merge_agg_bigint("sizes", ACCURACY).alias("sizes"))
    return sketches.select(CRAWL, F.lit("host").alias("group_type"), F.col(KEY).alias("group_name"), "sizes").unionByName(merged)


def percentiles(groups: DataFrame) -> DataFrame:
    """The number of records and their size percentiles, read off each group's sketch."""
    return groups.select(
        CRAWL, "group_type", "group_name", F.kll_sketch_get_n_bigint("sizes").alias("n"),
        *[F.kll_sketch_get_quantile_bigint("sizes", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])
