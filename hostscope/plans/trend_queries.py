"""Cross-crawl questions over the published index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostscope.operators import crawl_comparison, phases, trends
from hostscope.operators.quality import dedupe_index
from hostscope.plans import sql_parts as _q
from hostscope.plans.index_queries import DEDUPE_ORDER
from hostscope.session import scratch_path
from hostscope.sources.tables import Tables


def host_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.host_churn(Tables(spark, tables_dir).host_index)


def host_rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.host_rank_movers(Tables(spark, tables_dir).host_index)


def host_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.host_history_gaps(Tables(spark, tables_dir).host_index)


def redirect_spike_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.redirect_spike_hosts(Tables(spark, tables_dir).host_index)


def crawl_budget_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.crawl_budget_trend(Tables(spark, tables_dir).host_index)


def crawl_budget_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.crawl_budget_by_domain(Tables(spark, tables_dir).host_index)


def tld_crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.tld_crawl_summary(Tables(spark, tables_dir).host_index)


def index_capture_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trends.index_capture_reconciliation(t.host_index, t.capture_log)


def robots_blocked_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trends.robots_blocked_hosts(t.robots_log, t.capture_log, t.crawl_calendar)


def compare_crawls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every number of the index changed from each crawl to the next."""
    by_host = crawl_comparison.store_by_host(dedupe_index(Tables(spark, tables_dir).host_index), scratch_path(spark, "index-by-host"))
    return crawl_comparison.compare_crawls(by_host)


def host_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host's crawl history, cut where its behaviour changed."""
    return phases.host_phases(Tables(spark, tables_dir).host_index)


# Reference SQL (DuckDB) for the cross-crawl questions.

_CRAWLS = "ords AS (SELECT crawl, row_number() OVER (ORDER BY crawl) - 1 AS ord FROM (SELECT DISTINCT crawl FROM host_index))"
_DEDUPED = f"dd AS (SELECT DISTINCT ON (crawl, surt_host_name) * FROM host_index ORDER BY crawl, surt_host_name, {DEDUPE_ORDER})"

HOST_CHURN_SQL = f"""WITH {_CRAWLS},
p AS (SELECT DISTINCT h.surt_host_name, o.ord FROM host_index h JOIN ords o USING (crawl)
      WHERE coalesce(fetch_200, 0) > 0),
pairs AS (SELECT coalesce(cur.ord, prev.ord) AS ord, cur.surt_host_name AS c, prev.surt_host_name AS pv
          FROM (SELECT p.* FROM p WHERE ord > 0) cur
          FULL JOIN (SELECT surt_host_name, ord + 1 AS ord FROM p) prev
            ON cur.ord = prev.ord AND cur.surt_host_name = prev.surt_host_name)
SELECT o.crawl, coalesce(c, pv) AS surt_host_name, CASE WHEN c IS NOT NULL THEN 'new' ELSE 'gone' END AS change
FROM pairs JOIN ords o ON o.ord = pairs.ord WHERE c IS NULL OR pv IS NULL"""

HOST_HISTORY_GAPS_SQL = f"""WITH {_CRAWLS},
p AS (SELECT DISTINCT surt_host_name, ord FROM host_index JOIN ords USING (crawl)),
b AS (SELECT surt_host_name, min(ord) AS lo, max(ord) AS hi FROM p GROUP BY surt_host_name)
SELECT b.surt_host_name, o.crawl FROM b JOIN ords o ON o.ord > b.lo AND o.ord < b.hi
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.surt_host_name = b.surt_host_name AND p.ord = o.ord)"""

REDIRECT_SPIKE_HOSTS_SQL = f"""WITH {_CRAWLS}, {_DEDUPED},
r AS (SELECT surt_host_name, crawl, ord, CAST(coalesce(fetch_redirPerm, 0) AS BIGINT) AS rp FROM dd JOIN ords USING (crawl))
SELECT cur.crawl, cur.surt_host_name, prev.rp AS prev_redir_perm, cur.rp AS cur_redir_perm
FROM r cur JOIN r prev ON prev.surt_host_name = cur.surt_host_name AND prev.ord = cur.ord - 1
WHERE cur.rp >= 20 AND cur.rp >= 3 * prev.rp + 10"""

_CRAWL_BUDGET_TEMPLATE = f"""WITH {_DEDUPED},
a AS (SELECT crawl, {{level}}, count(*) AS hosts, CAST(sum(nutch_numRecords) AS BIGINT) AS records,
        CAST(sum(nutch_unfetched) AS BIGINT) AS unfetched,
        count(*) FILTER (WHERE 2 * nutch_unfetched > nutch_numRecords) AS exhausted_hosts
      FROM dd GROUP BY ALL)
SELECT *, {_q.pct('coalesce(unfetched, 0)', 'coalesce(records, 0)')} AS unfetched_pct FROM a"""

CRAWL_BUDGET_TREND_SQL = _CRAWL_BUDGET_TEMPLATE.format(level="url_host_tld")

CRAWL_BUDGET_BY_DOMAIN_SQL = _CRAWL_BUDGET_TEMPLATE.format(level="url_host_registered_domain")

TLD_CRAWL_SUMMARY_SQL = f"""WITH {_DEDUPED},
a AS (SELECT crawl, url_host_tld, count(*) AS hosts, count(*) FILTER (WHERE fetch_200 > 0) AS crawled_hosts,
        CAST(sum(fetch_200) AS BIGINT) AS pages, CAST(sum(fetch_200_lote) AS BIGINT) AS lote
      FROM dd GROUP BY ALL)
SELECT *, {_q.pct('coalesce(lote, 0)', 'coalesce(pages, 0)')} AS lote_pct FROM a"""

INDEX_CAPTURE_RECONCILIATION_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}, {_DEDUPED},
j AS (SELECT coalesce(d.crawl, r.crawl) AS crawl, coalesce(d.surt_host_name, r.surt_host_name) AS surt_host_name,
        CAST(coalesce(d.fetch_200, 0) AS BIGINT) AS published, CAST(coalesce(r.fetch_200, 0) AS BIGINT) AS rebuilt
      FROM dd d FULL JOIN (SELECT * FROM cap WHERE pages > 0) r
        ON d.crawl = r.crawl AND d.surt_host_name = r.surt_host_name)
SELECT crawl, surt_host_name, published, rebuilt, rebuilt - published AS diff FROM j WHERE published <> rebuilt"""

ROBOTS_BLOCKED_HOSTS_SQL = f"""WITH {_q.CAPTURES_CTE},
cal AS (SELECT crawl, row_number() OVER (ORDER BY crawl) AS ord FROM (SELECT DISTINCT crawl FROM crawl_calendar)),
r AS (SELECT crawl, {_q.url_key('url')} AS surt_host_name, status FROM (SELECT DISTINCT ON (attempt_id) * FROM robots_log)),
b AS (SELECT ord, crawl, surt_host_name, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
        count(*) FILTER (WHERE status IS NULL) AS silent
      FROM r JOIN cal USING (crawl)
      WHERE NOT EXISTS (SELECT 1 FROM k WHERE NOT is_robots AND k.crawl = r.crawl AND k.surt_host_name = r.surt_host_name)
      GROUP BY ALL
      HAVING errors > 0 AND errors + silent = count(*)),
starts AS (SELECT surt_host_name, ord FROM b WHERE NOT EXISTS
           (SELECT 1 FROM b p WHERE p.surt_host_name = b.surt_host_name AND p.ord = b.ord - 1)),
runs AS (SELECT b.*, (SELECT max(s.ord) FROM starts s WHERE s.surt_host_name = b.surt_host_name AND s.ord <= b.ord) AS start FROM b)
SELECT surt_host_name, min(crawl) AS first_crawl, max(crawl) AS last_crawl, count(*) AS crawls,
  CAST(sum(errors) AS BIGINT) AS server_errors, CAST(sum(silent) AS BIGINT) AS no_response
FROM runs GROUP BY surt_host_name, start HAVING count(*) >= 2"""

_VALUES = ", ".join(f"CASE WHEN isfinite(CAST({m} AS DOUBLE)) THEN CAST({m} AS DOUBLE) END AS {m}" for m in crawl_comparison.METRICS)

COMPARE_CRAWLS_SQL = f"""WITH {_CRAWLS}, {_DEDUPED},
v AS (UNPIVOT (SELECT ord, surt_host_name, {_VALUES} FROM dd JOIN ords USING (crawl))
      ON {", ".join(crawl_comparison.METRICS)} INTO NAME metric VALUE x),
d AS (SELECT n.ord, n.metric, n.surt_host_name AS h, p.x AS p, n.x AS n, n.x - p.x AS c
      FROM v n JOIN v p ON n.ord = p.ord + 1 AND n.metric = p.metric AND n.surt_host_name = p.surt_host_name),
top AS (SELECT ord, metric, h AS top_host, c AS top_change FROM d WHERE c <> 0
        QUALIFY row_number() OVER (PARTITION BY ord, metric ORDER BY abs(c) DESC, h) = 1),
s AS (SELECT ord, metric, count(*) AS hosts, count(*) FILTER (WHERE c > 0) AS rose, count(*) FILTER (WHERE c < 0) AS fell,
        sum(p) AS prev_total, sum(n) AS total FROM d GROUP BY ALL)
SELECT crawl, metric, coalesce(hosts, 0) AS hosts, coalesce(rose, 0) AS rose, coalesce(fell, 0) AS fell,
  coalesce(prev_total, 0.0) AS prev_total, coalesce(total, 0.0) AS total, top_host, top_change
FROM ords CROSS JOIN (SELECT unnest({list(crawl_comparison.METRICS)}) AS metric)
LEFT JOIN s USING (ord, metric) LEFT JOIN top USING (ord, metric) WHERE ord > 0"""
