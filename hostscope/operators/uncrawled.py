"""Why hosts of the web graph have no successful page in a crawl."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.functions.keys import reversed_host_to_key, url_key
from hostscope.functions.metrics import is_robots_url
from hostscope.operators.build import distinct_rows, without_copies
from hostscope.schema import CRAWL, KEY


def uncrawled_hosts(graph_ranks: DataFrame, captures: DataFrame, url_states: DataFrame, robots_log: DataFrame) -> DataFrame:
    """Graph hosts without a status-200 page per crawl, with what the crawler tried and the first ``reason`` that holds.

    ``no_success``: pages were captured, but none successfully; ``no_answer``:
    robots.txt requests all failed; ``robots_error``: they were only answered
    with server errors; ``not_fetched``: URLs are known, but none was tried;
    ``no_urls``: nothing is known of the host.

    The four inputs are reduced by one aggregation over their union, which
    combines map-side, so a host with very many captures is a few rows by then.
    """
    one = lambda *names: [F.lit(1).cast("long").alias(n) for n in names]
    count = lambda condition, name: F.coalesce(condition, F.lit(False)).cast("long").alias(name)
    pages = (captures.where(~is_robots_url("url")).select("capture_id", CRAWL, url_key("url").alias(KEY), (F.col("status") == 200).alias("success"))
             .transform(without_copies))
    attempts = distinct_rows(robots_log.select("attempt_id", CRAWL, url_key("url").alias(KEY), "status"), "attempt_id")
    parts = [
        graph_ranks.select(CRAWL, reversed_host_to_key("host_rev").alias(KEY), F.col("hc_val").alias("hcrank"), *one("in_graph")),
        pages.select(CRAWL, KEY, *one("page_captures"), count(F.col("success"), "successes")),
        distinct_rows(url_states, "url").select(CRAWL, url_key("url").alias(KEY), *one("known_urls")),
        attempts.select(CRAWL, KEY, *one("robots_attempts"), count(F.col("status").isNotNull(), "robots_answers"),
                        count(F.col("status").between(500, 599), "server_errors")),
    ]
    counts = ("in_graph", "successes", "page_captures", "known_urls", "robots_attempts", "robots_answers", "server_errors")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    hosts = rows.groupBy(CRAWL, KEY).agg(F.max("hcrank").alias("hcrank"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    reason = (F.when(F.col("page_captures") > 0, "no_success")
              .when((F.col("robots_attempts") > 0) & (F.col("robots_answers") == 0), "no_answer")
              .when((F.col("robots_answers") > 0) & (F.col("server_errors") == F.col("robots_answers")), "robots_error")
              .when(F.col("known_urls") > 0, "not_fetched").otherwise("no_urls"))
    return hosts.where("in_graph > 0 and successes = 0").select(
        CRAWL, KEY, "hcrank", "page_captures", "known_urls", "robots_attempts", "robots_answers", reason.alias("reason"))
