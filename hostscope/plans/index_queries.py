"""Questions answered from the published index and the uploaded host lists."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.operators import aggregates, history, ranking, selection, selectors
from hostscope.operators.build import host_domains
from hostscope.operators.quality import dedupe_index as _dedupe
from hostscope.operators.quality import validate_index as _validate
from hostscope.plans import sql_parts as _q
from hostscope.schema import CRAWL, HOST_VIEWS, INDEX_COLUMN_NAMES, INDEX_COLUMNS, KEY, LIST_VIEWS
from hostscope.sources.tables import Tables

LOG = logging.getLogger(__name__)
LATEST_CRAWL = "CRAWL-2025-47"
SITE = "openrecords.gov"


def selector_key(spark: SparkSession, selector: str) -> str:
    """Key of one selector given on the command line (a URL, host, wildcard or key)."""
    row = selectors.classify_selectors(spark.createDataFrame([(selector,)], "line string")).first()
    if row["kind"] not in ("exact", "wildcard"):
        raise ValueError(f"selector {selector!r} is {row['kind']}")
    return row["key"]


def list_keys(tables: Tables, *list_names: str, kinds=("exact",)) -> DataFrame:
    """Distinct keys of the named uploaded lists, of the given kinds."""
    sel = tables.host_selectors.where(F.col("list_name").isin(list(list_names)))
    keys, _ = selectors.load_host_list(sel)
    return keys.where(F.col("kind").isin(list(kinds)))


# Keys and host lists

def key_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    caps = Tables(spark, tables_dir).capture_log
    return selectors.key_urls(caps.select("capture_id", "url"))


def classify_selectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    sel = Tables(spark, tables_dir).host_selectors
    return selectors.classify_selectors(sel).select("selector_id", "kind", "key")


def rejected_list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every uploaded line that no list uses, and why."""
    rows = selectors.rejected_lines(selectors.classified_lines(Tables(spark, tables_dir).host_selectors))
    return rows.select("selector_id", "list_name", "line", "kind", "reason")


def load_host_list(spark: SparkSession, tables_dir: str, list_name: str = "federal.txt") -> DataFrame:
    """The distinct keys of one uploaded list.

    The number of lines that gave no key is logged, skipped and invalid ones apart.
    """
    sel = Tables(spark, tables_dir).host_selectors.where(F.col("list_name") == list_name)
    keys, report = selectors.load_host_list(sel)
    for row in report.where("kind in ('skipped', 'invalid')").orderBy("kind").collect():
        LOG.warning("%s: %d %s lines", list_name, row.lines, row.kind)
    return keys.select("key", "kind")


def host_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selectors.host_display_names(Tables(spark, tables_dir).host_index)


# Selection

def filter_host(spark: SparkSession, tables_dir: str,
                selector: str = "https://www.QuillNest.com/") -> DataFrame:
    key = selector_key(spark, selector)
    idx = Tables(spark, tables_dir).host_index
    return selection.filter_host(idx, key, [CRAWL, KEY, "fetch_200", "hcrank10"])


def filter_subdomains(spark: SparkSession, tables_dir: str, selector: str = "*.quillnest.com") -> DataFrame:
    key = selector_key(spark, selector)
    idx = Tables(spark, tables_dir).host_index
    return selection.filter_subdomains(idx, key).select(CRAWL, KEY, "fetch_200")


def filter_tld(spark: SparkSession, tables_dir: str, tld: str = "va") -> DataFrame:
    idx = Tables(spark, tables_dir).host_index
    return selection.filter_tld(idx, tld).select(CRAWL, KEY, "url_host_tld")


def filter_crawl_threshold(spark: SparkSession, tables_dir: str, crawl: str = LATEST_CRAWL,
                           metric: str = "fetch_200_lote_pct", bound: float = 90) -> DataFrame:
    idx = Tables(spark, tables_dir).host_index
    return selection.filter_crawl_threshold(idx, crawl, metric, bound).select(
        CRAWL, KEY, "fetch_200_lote_pct", "fetch_200_lote")


def filter_host_list(spark: SparkSession, tables_dir: str, list_name: str = "federal.txt") -> DataFrame:
    t = Tables(spark, tables_dir)
    return selection.filter_host_list(t.host_index, list_keys(t, list_name)).select(
        CRAWL, KEY, "fetch_200")


# Aggregations

def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.count_rows(Tables(spark, tables_dir).host_index)


def sum_by_crawl(spark: SparkSession, tables_dir: str,
                 columns=("fetch_200", "fetch_gone", "nutch_numRecords")) -> DataFrame:
    aggregates.check_additive(columns)
    return aggregates.sum_by_crawl(Tables(spark, tables_dir).host_index, columns)


def domain_sum(spark: SparkSession, tables_dir: str, selector: str = "*.quillnest.com") -> DataFrame:
    key = selector_key(spark, selector)
    return aggregates.domain_sum(Tables(spark, tables_dir).host_index, key)


def tld_sum(spark: SparkSession, tables_dir: str, selector: str = "gov") -> DataFrame:
    key = selector_key(spark, selector)
    return aggregates.domain_sum(Tables(spark, tables_dir).host_index, key)


def _list_sum(spark, tables_dir, list_name, view):
    t = Tables(spark, tables_dir)
    return aggregates.list_sum(t.host_index, list_keys(t, list_name), LIST_VIEWS[view])


def list_sum(spark: SparkSession, tables_dir: str, list_name: str = "federal.txt") -> DataFrame:
    return _list_sum(spark, tables_dir, list_name, "sum")


def list_sum_lote(spark: SparkSession, tables_dir: str, list_name: str = "federal.txt") -> DataFrame:
    return _list_sum(spark, tables_dir, list_name, "sum_lote")


def list_sum_nutch(spark: SparkSession, tables_dir: str, list_name: str = "federal.txt") -> DataFrame:
    return _list_sum(spark, tables_dir, list_name, "sum_nutch")


def list_files_sum(spark: SparkSession, tables_dir: str,
                   list_names=("federal.txt", "watchlist.txt")) -> DataFrame:
    t = Tables(spark, tables_dir)
    return aggregates.list_sum(t.host_index, list_keys(t, *list_names), ("fetch_200",),
                               restrict_tld=False)


# One host's history

def _history(spark, tables_dir, site, view):
    key = selector_key(spark, site)
    return history.host_history(Tables(spark, tables_dir).host_index, key, view)


def host_rank(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "rank")


def host_fetch(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "fetch")


def host_pagesize(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "pagesize")


def host_nutch(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "nutch")


def host_nutch_pct(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "nutch_pct")


def host_nutch_all(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "nutch_all")


def host_robots(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return _history(spark, tables_dir, site, "robots")


# Rankings

def top_lote_hosts(spark: SparkSession, tables_dir: str, crawl: str = LATEST_CRAWL) -> DataFrame:
    return ranking.top_lote_hosts(Tables(spark, tables_dir).host_index, crawl, 90, 10)


def top_lote_hosts_in_tld(spark: SparkSession, tables_dir: str, crawl: str = LATEST_CRAWL,
                          tld: str = "va") -> DataFrame:
    return ranking.top_lote_hosts(Tables(spark, tables_dir).host_index, crawl, 50, 10, tld=tld)


def majority_lote_hosts(spark: SparkSession, tables_dir: str, crawl: str = LATEST_CRAWL) -> DataFrame:
    return ranking.majority_lote_hosts(Tables(spark, tables_dir).host_index, crawl)


def thin_popular_hosts(spark: SparkSession, tables_dir: str, crawl: str = LATEST_CRAWL) -> DataFrame:
    return ranking.thin_popular_hosts(Tables(spark, tables_dir).host_index, crawl, 0.5, 2500, 50)


def unspent_budget_hosts(spark: SparkSession, tables_dir: str, crawl: str = LATEST_CRAWL) -> DataFrame:
    return ranking.unspent_budget_hosts(Tables(spark, tables_dir).host_index, crawl, 0.5, 50)


# Index quality

def validate_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _validate(Tables(spark, tables_dir).host_index)


def dedupe_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedupe(Tables(spark, tables_dir).host_index).select(
        CRAWL, KEY, "fetch_200", "nutch_numRecords", "hcrank10")


def build_host_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return host_domains(t.host_index, t.public_suffixes)


# Reference SQL (DuckDB) for the index questions.

KEY_URLS_SQL = f"SELECT capture_id, url, {_q.url_key('url')} AS surt_host_name FROM capture_log"

CLASSIFY_SELECTORS_SQL = f"WITH {_q.classify_cte()} SELECT selector_id, kind, key FROM cls"

LOAD_HOST_LIST_SQL = f"""WITH {_q.classify_cte()}, {_q.list_keys_cte(('federal.txt',), ('exact', 'wildcard'))}
SELECT key, kind FROM lk"""

HOST_DISPLAY_NAMES_SQL = """
SELECT DISTINCT surt_host_name,
  CASE WHEN ends_with(surt_host_name, ',')
       THEN '*.' || array_to_string(list_reverse(string_split(left(surt_host_name, length(surt_host_name) - 1), ',')), '.')
       ELSE array_to_string(list_reverse(string_split(surt_host_name, ',')), '.') END AS display
FROM host_index"""

FILTER_HOST_SQL = """SELECT crawl, surt_host_name, fetch_200, hcrank10 FROM host_index
WHERE surt_host_name = 'com,quillnest'"""

FILTER_SUBDOMAINS_SQL = """SELECT crawl, surt_host_name, fetch_200 FROM host_index
WHERE starts_with(surt_host_name, 'com,quillnest,')"""

FILTER_TLD_SQL = "SELECT crawl, surt_host_name, url_host_tld FROM host_index WHERE url_host_tld = 'va'"

FILTER_CRAWL_THRESHOLD_SQL = """SELECT crawl, surt_host_name, fetch_200_lote_pct, fetch_200_lote FROM host_index
WHERE crawl = 'CRAWL-2025-47' AND fetch_200_lote_pct > 90"""

FILTER_HOST_LIST_SQL = f"""WITH {_q.classify_cte()}, {_q.list_keys_cte(('federal.txt',))}
SELECT crawl, surt_host_name, fetch_200 FROM host_index WHERE surt_host_name IN (SELECT key FROM lk)"""

COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM host_index"

SUM_BY_CRAWL_SQL = """SELECT crawl, CAST(sum(fetch_200) AS BIGINT) AS sum_fetch_200,
  CAST(sum(fetch_gone) AS BIGINT) AS sum_fetch_gone, CAST(sum(nutch_numRecords) AS BIGINT) AS sum_nutch_numRecords
FROM host_index GROUP BY crawl ORDER BY crawl"""

DOMAIN_SUM_SQL = """SELECT crawl, CAST(sum(fetch_200) AS BIGINT) AS sum_fetch_200,
  CAST(sum(fetch_200_lote) AS BIGINT) AS sum_fetch_200_lote
FROM host_index WHERE starts_with(surt_host_name, 'com,quillnest,') AND url_host_tld = 'com'
GROUP BY crawl ORDER BY crawl"""

TLD_SUM_SQL = """SELECT crawl, CAST(sum(fetch_200) AS BIGINT) AS sum_fetch_200,
  CAST(sum(fetch_200_lote) AS BIGINT) AS sum_fetch_200_lote
FROM host_index WHERE starts_with(surt_host_name, 'gov,') AND url_host_tld = 'gov'
GROUP BY crawl ORDER BY crawl"""


def _list_sum_sql(lists: tuple[str, ...], columns: tuple[str, ...], restrict_tld: bool = True) -> str:
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS sum_{c}" for c in columns)
    tld = ("AND ((SELECT count(DISTINCT split_part(key, ',', 1)) FROM lk) <> 1 "
           "OR url_host_tld = (SELECT min(split_part(key, ',', 1)) FROM lk))") if restrict_tld else ""
    return f"""WITH {_q.classify_cte()}, {_q.list_keys_cte(lists)}
SELECT crawl, {sums} FROM host_index
WHERE surt_host_name IN (SELECT key FROM lk) {tld}
GROUP BY crawl ORDER BY crawl"""


LIST_SUM_SQL = _list_sum_sql(("federal.txt",), ("fetch_200",))
LIST_SUM_LOTE_SQL = _list_sum_sql(("federal.txt",), ("fetch_200", "fetch_200_lote"))
LIST_SUM_NUTCH_SQL = _list_sum_sql(("federal.txt",), (
    "fetch_200", "fetch_200_lote", "nutch_fetched", "nutch_unfetched", "nutch_gone",
    "nutch_redirTemp", "nutch_redirPerm", "nutch_notModified"))
LIST_FILES_SUM_SQL = _list_sum_sql(("federal.txt", "watchlist.txt"), ("fetch_200",), restrict_tld=False)


def _history_sql(view: str) -> str:
    return (f"SELECT crawl, {', '.join(HOST_VIEWS[view])} FROM host_index "
            "WHERE surt_host_name = 'gov,openrecords' AND url_host_tld = 'gov' ORDER BY crawl")


HOST_RANK_SQL = _history_sql("rank")
HOST_FETCH_SQL = _history_sql("fetch")
HOST_PAGESIZE_SQL = _history_sql("pagesize")
HOST_NUTCH_SQL = _history_sql("nutch")
HOST_NUTCH_PCT_SQL = _history_sql("nutch_pct")
HOST_NUTCH_ALL_SQL = _history_sql("nutch_all")
HOST_ROBOTS_SQL = _history_sql("robots")


def _top_sql(cols: str, where: str, order: str, k: int) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, * FROM (
  SELECT DISTINCT {cols} FROM host_index WHERE {where}) ORDER BY {order} LIMIT {k}"""


TOP_LOTE_HOSTS_SQL = _top_sql(
    "crawl, surt_host_name, hcrank10, fetch_200_lote_pct, fetch_200_lote",
    "crawl = 'CRAWL-2025-47' AND fetch_200_lote_pct > 90 AND hcrank10 IS NOT NULL",
    "hcrank10 DESC, surt_host_name ASC, fetch_200_lote DESC NULLS LAST", 10)

TOP_LOTE_HOSTS_IN_TLD_SQL = _top_sql(
    "crawl, surt_host_name, hcrank10, fetch_200_lote_pct, fetch_200_lote",
    "crawl = 'CRAWL-2025-47' AND fetch_200_lote_pct > 50 AND hcrank10 IS NOT NULL AND url_host_tld = 'va'",
    "hcrank10 DESC, surt_host_name ASC, fetch_200_lote DESC NULLS LAST", 10)

MAJORITY_LOTE_HOSTS_SQL = """SELECT surt_host_name, max(fetch_200) AS fetch_200,
  arg_max(fetch_200_lote, CAST(fetch_200 AS BIGINT) * 1000000000 + fetch_200_lote) AS fetch_200_lote
FROM host_index WHERE crawl = 'CRAWL-2025-47' AND 2 * fetch_200_lote > fetch_200 GROUP BY surt_host_name"""

THIN_POPULAR_HOSTS_SQL = _top_sql(
    "surt_host_name, hcrank10, warc_record_length_median, fetch_200",
    "crawl = 'CRAWL-2025-47' AND hcrank10 >= 0.5 AND fetch_200 > 0 AND warc_record_length_median <= 2500",
    "hcrank10 DESC, surt_host_name ASC, fetch_200 DESC", 50)

UNSPENT_BUDGET_HOSTS_SQL = _top_sql(
    "surt_host_name, hcrank10, nutch_unfetched, nutch_numRecords",
    "crawl = 'CRAWL-2025-47' AND hcrank10 >= 0.5 AND 2 * nutch_unfetched > nutch_numRecords",
    "hcrank10 DESC, surt_host_name ASC, nutch_numRecords DESC", 50)

_PCT_BAD = " OR ".join(f"NOT coalesce({c} BETWEEN 0 AND 100, TRUE)" for c in (
    "fetch_200_lote_pct", "nutch_fetched_pct", "nutch_gone_pct", "nutch_notModified_pct",
    "nutch_redirPerm_pct", "nutch_redirTemp_pct", "nutch_unfetched_pct"))

VALIDATE_INDEX_SQL = f"""WITH r AS (
  SELECT crawl, surt_host_name,
    ({" OR ".join(f"{c} IS NULL" for c in INDEX_COLUMN_NAMES)}) AS null_row,
    ({_PCT_BAD}) AS pct_bad,
    (NOT coalesce(hcrank10 BETWEEN 0 AND 10, TRUE) OR NOT coalesce(prank10 BETWEEN 0 AND 10, TRUE)) AS rank_bad,
    coalesce(url_host_tld <> split_part(surt_host_name, ',', 1), FALSE) AS tld_bad
  FROM host_index),
d AS (SELECT crawl, count(*) FILTER (WHERE n > 1) AS dup_keys FROM
      (SELECT crawl, surt_host_name, count(*) AS n FROM r GROUP BY ALL) GROUP BY crawl)
SELECT crawl, any_value(dup_keys) AS dup_keys, count(*) FILTER (WHERE null_row) AS null_rows,
  count(*) FILTER (WHERE pct_bad) AS pct_out_of_range, count(*) FILTER (WHERE rank_bad) AS rank_out_of_range,
  count(*) FILTER (WHERE tld_bad) AS tld_mismatch
FROM r JOIN d USING (crawl) GROUP BY crawl ORDER BY crawl"""

def _sortable(name: str) -> str:
    """A column with null ordered below every value, as in Spark's struct ordering."""
    kind = dict(INDEX_COLUMNS)[name].simpleString()
    low = {"string": "''", "double": "-1e308", "int": "-2147483648"}[kind]
    return f"coalesce({name}, {low})"


_DEDUPE_KEYS = (
    [f"-({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in INDEX_COLUMN_NAMES)})",
     _sortable("fetch_200"), _sortable("nutch_numRecords")]
    + [_sortable(c) for c in INDEX_COLUMN_NAMES if c not in (CRAWL, KEY)])
_DEDUPE_SCORE = ", ".join(_DEDUPE_KEYS)

# ORDER BY text that puts the row dedupe_index keeps first.
DEDUPE_ORDER = ", ".join(f"{x} DESC" for x in _DEDUPE_KEYS)

DEDUPE_INDEX_SQL = f"""SELECT crawl, surt_host_name,
  arg_max_null(fetch_200, score) AS fetch_200, arg_max_null(nutch_numRecords, score) AS nutch_numRecords,
  arg_max_null(hcrank10, score) AS hcrank10
FROM (SELECT *, ROW({_DEDUPE_SCORE}) AS score FROM host_index)
GROUP BY crawl, surt_host_name"""

BUILD_HOST_DOMAINS_SQL = f"""WITH {_q.registered_domain_cte('dom', 'host_index')}
SELECT surt_host_name, split_part(surt_host_name, ',', 1) AS url_host_tld, url_host_registered_domain FROM dom"""
