"""Questions answered from the raw capture log and the crawl calendar."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from hostscope.operators import captures as ops
from hostscope.operators.quality import quarantine_captures
from hostscope.operators.selectors import load_host_list
from hostscope.plans import sql_parts as _q
from hostscope.plans.index_queries import LATEST_CRAWL
from hostscope.session import checkpoint_root, scratch_path
from hostscope.sources.tables import Tables

LOG = logging.getLogger(__name__)


def gov_lote_by_crawl(spark: SparkSession, tables_dir: str, tld: str = "gov") -> DataFrame:
    return ops.tld_page_sums(Tables(spark, tables_dir).capture_log, tld)


def quarantine_bad_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate bad captures from clean ones; the quarantined ids with their reasons.

    The number of captures per reason is logged.
    """
    t = Tables(spark, tables_dir)
    clean, quarantine = scratch_path(spark, "clean-captures"), scratch_path(spark, "quarantined-captures")
    for reason, captures in quarantine_captures(t.capture_log, t.crawl_calendar, clean, quarantine).items():
        LOG.info("quarantined %d captures: %s", captures, reason)
    schema = StructType([*t.capture_log.schema, StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(quarantine).select("capture_id", "reason")


def late_capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.late_capture_report(t.capture_log, t.crawl_calendar)


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return ops.redirect_chains(Tables(spark, tables_dir).capture_log)


def top_language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.top_language_share(Tables(spark, tables_dir).capture_log)


def hosts_by_language(spark: SparkSession, tables_dir: str, language: str = "lat",
                      crawl: str = LATEST_CRAWL, min_pages: int = 5) -> DataFrame:
    return ops.hosts_by_language(Tables(spark, tables_dir).capture_log, language, crawl, min_pages)


def truncation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.truncation_counts(Tables(spark, tables_dir).capture_log)


def robots_digest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.robots_digest_summary(Tables(spark, tables_dir).capture_log)


def redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.redirect_targets(Tables(spark, tables_dir).capture_log)


def approx_record_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_record_median(Tables(spark, tables_dir).capture_log)


def approx_distinct_hosts_per_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_hosts_per_tld(Tables(spark, tables_dir).capture_log)


def host_language_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.host_language_profile(Tables(spark, tables_dir).capture_log)


def language_share_by_tld(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.language_share_by_tld(Tables(spark, tables_dir).capture_log)


def crawl_daily_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.crawl_daily_captures(Tables(spark, tables_dir).capture_log)


def listed_host_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to read the latest stored copy of every page of the hosts on any uploaded list."""
    t = Tables(spark, tables_dir)
    keys, _ = load_host_list(t.host_selectors)
    return ops.latest_copies(t.capture_log, keys)


# Reference SQL (DuckDB) for the capture questions.

# A host is covered by its own key and by every key ending in a comma that it starts with.
LISTED_HOST_PAGES_SQL = f"""WITH {_q.CAPTURES_CTE}, {_q.classify_cte()},
hosts AS (SELECT DISTINCT surt_host_name FROM k JOIN cls
          ON surt_host_name = key OR (kind = 'wildcard' AND starts_with(surt_host_name, key))),
pages AS (SELECT capture_id, surt_host_name,
            coalesce(nullif(regexp_replace(regexp_replace(url, '{_q.SCHEME}[^/?#]*', ''), '#.*$', '', 's'), ''), '/') AS page_path
          FROM k JOIN hosts USING (surt_host_name) WHERE status = 200 AND NOT is_robots)
SELECT surt_host_name, page_path, capture_id, crawl, fetch_time, warc_filename, record_length
FROM pages JOIN c USING (capture_id)
QUALIFY row_number() OVER (PARTITION BY surt_host_name, page_path ORDER BY fetch_time DESC, capture_id DESC) = 1"""

GOV_LOTE_BY_CRAWL_SQL = f"""WITH {_q.CAPTURES_CTE}
SELECT crawl, count(*) FILTER (WHERE status = 200) AS sum_fetch_200,
  count(*) FILTER (WHERE status = 200 AND lang IS NOT NULL AND lang <> 'eng') AS sum_fetch_200_lote
FROM k WHERE NOT is_robots AND starts_with(surt_host_name, 'gov,') GROUP BY crawl ORDER BY crawl"""

QUARANTINE_BAD_CAPTURES_SQL = f"""WITH {_q.CAPTURES_CTE}
SELECT capture_id, reason FROM (
  SELECT k.capture_id,
    CASE WHEN k.surt_host_name = '' THEN 'bad_url'
         WHEN cal.crawl IS NULL THEN 'unknown_crawl'
         WHEN k.fetch_time > cal.ended_at THEN 'late'
         WHEN k.fetch_time < cal.started_at THEN 'early'
         WHEN k.status IS NULL THEN 'no_status'
         WHEN k.status NOT BETWEEN 100 AND 599 THEN 'bad_status'
         WHEN k.record_length < 0 THEN 'negative_length' END AS reason
  FROM k LEFT JOIN crawl_calendar cal ON k.crawl = cal.crawl)
WHERE reason IS NOT NULL"""

LATE_CAPTURE_REPORT_SQL = f"""WITH {_q.CAPTURES_CTE},
a AS (SELECT k.crawl, count(*) AS total, count(*) FILTER (WHERE fetch_time > ended_at) AS late,
        max(CAST(floor((epoch_us(fetch_time) - epoch_us(ended_at)) / 3600000000) AS BIGINT))
          FILTER (WHERE fetch_time > ended_at) AS max_late_hours
      FROM k JOIN crawl_calendar cal ON k.crawl = cal.crawl GROUP BY k.crawl)
SELECT cal.crawl, coalesce(total, 0) AS total, coalesce(late, 0) AS late, max_late_hours,
  {_q.pct('coalesce(late, 0)', 'coalesce(total, 0)')} AS late_pct
FROM (SELECT DISTINCT crawl FROM crawl_calendar) cal LEFT JOIN a USING (crawl)"""

_OK_PAGES = "FROM k WHERE NOT is_robots AND status = 200"

TOP_LANGUAGE_SHARE_SQL = f"""WITH {_q.CAPTURES_CTE},
pl AS (SELECT crawl, surt_host_name, lang, count(*) AS n {_OK_PAGES} GROUP BY ALL),
h AS (SELECT crawl, surt_host_name, sum(n) AS total,
        arg_min(lang, ROW(-n, lang)) FILTER (WHERE lang IS NOT NULL) AS top,
        max(n) FILTER (WHERE lang IS NOT NULL) AS top_n
      FROM pl GROUP BY crawl, surt_host_name)
SELECT crawl, surt_host_name, top AS content_language_top,
  CASE WHEN top IS NULL THEN 0 ELSE {_q.pct('top_n', 'total')} END AS content_language_top_pct FROM h"""

HOSTS_BY_LANGUAGE_SQL = f"""WITH {_q.CAPTURES_CTE},
p AS (SELECT surt_host_name,
        count(*) FILTER (WHERE list_contains(list_transform(string_split(coalesce(c.content_languages, ''), ','),
                                                            lambda x: lower(trim(x))), 'lat')) AS lang_pages,
        count(*) AS pages
      FROM k JOIN c USING (capture_id)
      WHERE NOT k.is_robots AND k.status = 200 AND k.crawl = 'CRAWL-2025-47' GROUP BY surt_host_name)
SELECT surt_host_name, lang_pages, pages, {_q.pct('lang_pages', 'pages')} AS share_pct FROM p WHERE lang_pages >= 5"""

TRUNCATION_COUNTS_SQL = f"""WITH {_q.CAPTURES_CTE}
SELECT crawl, surt_host_name,
  {", ".join(f"count(*) FILTER (WHERE truncated = '{t}') AS trunc_{t}" for t in ("length", "time", "disconnect", "unspecified"))}
FROM k GROUP BY crawl, surt_host_name"""

ROBOTS_DIGEST_SUMMARY_SQL = f"""WITH {_q.CAPTURES_CTE},
r AS (SELECT crawl, surt_host_name,
        count(DISTINCT digest) FILTER (WHERE status = 200) AS n, min(digest) FILTER (WHERE status = 200) AS d
      FROM k WHERE is_robots GROUP BY crawl, surt_host_name)
SELECT crawl, surt_host_name, n AS robots_digest_count_distinct, CASE WHEN n = 1 THEN d END AS robots_digest FROM r"""

_CANON = "{k} || ')' || regexp_replace(regexp_extract({u}, '" + _q.SCHEME + "[^/?#]*(.*)$', 1), '#.*$', '')"

REDIRECT_TARGETS_SQL = f"""WITH {_q.CAPTURES_CTE},
r AS (SELECT crawl, surt_host_name,
        {_CANON.format(k='surt_host_name', u='url')} AS src,
        {_CANON.format(k=_q.url_key('redirect_url'), u='redirect_url')} AS dst,
        {_q.url_key('redirect_url')} AS dst_key
      FROM k WHERE NOT is_robots AND status BETWEEN 300 AND 399 AND status <> 304 AND redirect_url IS NOT NULL)
SELECT crawl, surt_host_name, count(*) FILTER (WHERE src = dst) AS redirect_same_url,
  count(*) FILTER (WHERE src <> dst AND dst_key = surt_host_name) AS redirect_same_host,
  count(*) FILTER (WHERE src <> dst AND dst_key <> surt_host_name) AS redirect_other
FROM r GROUP BY crawl, surt_host_name"""

LANGUAGE_SHARE_BY_TLD_SQL = f"""WITH {_q.CAPTURES_CTE},
p AS (SELECT crawl, split_part(surt_host_name, ',', 1) AS tld, coalesce(lang, 'und') AS language, count(*) AS pages
      {_OK_PAGES} GROUP BY ALL)
SELECT crawl, tld, language, pages,
  {_q.pct('pages', 'sum(pages) OVER (PARTITION BY crawl, tld)')} AS share_pct FROM p"""

HOST_LANGUAGE_PROFILE_SQL = f"""WITH {_q.CAPTURES_CTE},
p AS (SELECT crawl, surt_host_name, coalesce(lang, 'und') AS language, count(*) AS pages
      {_OK_PAGES} GROUP BY ALL)
SELECT crawl, surt_host_name, language, pages,
  {_q.pct('pages', 'sum(pages) OVER (PARTITION BY crawl, surt_host_name)')} AS share_pct FROM p"""

CRAWL_DAILY_CAPTURES_SQL = f"""WITH {_q.CAPTURES_CTE}
SELECT crawl, DATE '1970-01-01' + CAST(floor(epoch_us(fetch_time) / 86400000000) AS INTEGER) AS day, subset,
  count(*) AS captures, CAST(sum(record_length) AS BIGINT) AS bytes
FROM k GROUP BY ALL"""


def duplicate_content_hosts(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    checkpoint_root(spark)
    return ops.duplicate_content_hosts(Tables(spark, tables_dir).capture_log, min_shared)


def mirror_host_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.mirror_host_groups(Tables(spark, tables_dir).capture_log)


DUPLICATE_CONTENT_HOSTS_SQL = f"""WITH {_q.CAPTURES_CTE},
hd AS (SELECT DISTINCT crawl, surt_host_name, digest {_OK_PAGES} AND digest IS NOT NULL)
SELECT a.crawl, a.surt_host_name AS host_a, b.surt_host_name AS host_b, count(*) AS shared_digests
FROM hd a JOIN hd b ON a.crawl = b.crawl AND a.digest = b.digest AND a.surt_host_name < b.surt_host_name
GROUP BY ALL HAVING count(*) >= 3"""

MIRROR_HOST_GROUPS_SQL = f"""WITH {_q.CAPTURES_CTE},
s AS (SELECT crawl, surt_host_name, list_sort(list(DISTINCT digest)) AS d {_OK_PAGES} AND digest IS NOT NULL GROUP BY ALL),
g AS (SELECT crawl, d, min(surt_host_name) AS group_host, count(*) AS hosts FROM s GROUP BY ALL HAVING count(*) > 1)
SELECT crawl, surt_host_name, group_host, hosts, CAST(len(d) AS BIGINT) AS digests FROM s JOIN g USING (crawl, d)"""
