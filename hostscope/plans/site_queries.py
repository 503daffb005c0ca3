"""Questions about what websites hold and how they are built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostscope.operators import crawl_traps as traps
from hostscope.operators import page_letters, size_sketches, uncrawled
from hostscope.operators.selectors import classified_lines
from hostscope.plans import sql_parts as _q
from hostscope.session import scratch_path
from hostscope.sources.tables import Tables


def host_unicode_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters of every host's pages by Unicode block."""
    return page_letters.host_unicode_blocks(Tables(spark, tables_dir).pages)


def record_size_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record-size percentiles of hosts, domains, top-level domains and host lists.

    The sketches are stored per crawl and host; all groups are answered from
    what is stored.
    """
    t = Tables(spark, tables_dir)
    location = scratch_path(spark, "size-sketches")
    size_sketches.size_sketches(t.capture_log).write.partitionBy("crawl").parquet(location)
    stored = spark.read.schema("surt_host_name string, sizes binary, crawl string").parquet(location)
    keys = classified_lines(t.host_selectors).where("key is not null").select("list_name", "key")
    return size_sketches.percentiles(size_sketches.group_sketches(stored, t.public_suffixes, keys))


def crawl_traps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL patterns that hold much of a host's crawl budget."""
    return traps.crawl_traps(Tables(spark, tables_dir).crawldb_records)


def uncrawled_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts of the web graph without a successful page, and why."""
    t = Tables(spark, tables_dir)
    return uncrawled.uncrawled_hosts(t.graph_ranks, t.capture_log, t.crawldb_records, t.robots_log)


# Reference SQL (DuckDB).

UNCRAWLED_HOSTS_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}, {_q.CRAWLER_CTE},
r AS (SELECT crawl, {_q.url_key('url')} AS surt_host_name, count(*) AS a, count(status) AS s, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS e
      FROM (SELECT DISTINCT attempt_id, crawl, url, status FROM robots_log) GROUP BY ALL)
SELECT crawl, surt_host_name, hc_val AS hcrank, coalesce(pages, 0) AS page_captures, coalesce(nutch_numRecords, 0) AS known_urls,
  coalesce(a, 0) AS robots_attempts, coalesce(s, 0) AS robots_answers,
  CASE WHEN pages > 0 THEN 'no_success' WHEN a > 0 AND s = 0 THEN 'no_answer' WHEN s > 0 AND s = e THEN 'robots_error'
    WHEN nutch_numRecords > 0 THEN 'not_fetched' ELSE 'no_urls' END AS reason
FROM (SELECT crawl, replace(host_rev, '.', ',') AS surt_host_name, hc_val FROM graph_ranks)
LEFT JOIN cap USING (crawl, surt_host_name) LEFT JOIN nut USING (crawl, surt_host_name) LEFT JOIN r USING (crawl, surt_host_name)
WHERE coalesce(fetch_200, 0) = 0"""
