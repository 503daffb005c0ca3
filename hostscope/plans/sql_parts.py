"""Fragments of DuckDB SQL shared by the reference SQL of the jobs.

The reference SQL states what each job returns, independently of the Spark
code, for tests that run it with DuckDB over the same Parquet tables.
"""

from __future__ import annotations

SCHEME = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?"


def url_authority(c: str) -> str:
    return f"regexp_extract({c}, '{SCHEME}([^/?#]*)', 1)"


def url_key(c: str) -> str:
    """Host key of a URL: lower-case host without credentials, port, outer dots and one www."""
    host = (f"regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace({url_authority(c)}, "
            f"'^.*@', ''), ':[0-9]*$', '')), '^\\.+|\\.+$', '', 'g'), '^www\\.', '')")
    return f"array_to_string(list_reverse(string_split({host}, '.')), ',')"


def is_robots(c: str) -> str:
    return f"regexp_matches({c}, '{SCHEME}[^/?#]*/robots\\.txt(?:[?#].*)?$')"


def bucket(s: str) -> str:
    return (f"CASE WHEN {s} = 200 THEN '200' WHEN {s} IN (301, 308) THEN 'redirPerm' "
            f"WHEN {s} IN (302, 307) THEN 'redirTemp' WHEN {s} = 304 THEN 'notModified' "
            f"WHEN {s} BETWEEN 300 AND 399 THEN '3xx' WHEN {s} IN (404, 410) THEN 'gone' "
            f"WHEN {s} BETWEEN 400 AND 499 THEN '4xx' WHEN {s} BETWEEN 500 AND 599 THEN '5xx' "
            f"ELSE 'other' END")


BUCKETS = ("200", "redirPerm", "redirTemp", "notModified", "3xx", "gone", "4xx", "5xx", "other")


def bucket_counts(prefix: str, where: str = "TRUE") -> str:
    return ", ".join(f"count(*) FILTER (WHERE ({where}) AND b = '{x}') AS {prefix}_{x}" for x in BUCKETS)


def pct(n: str, d: str) -> str:
    return f"CAST(CASE WHEN {d} > 0 THEN (200 * ({n}) + ({d})) // (2 * ({d})) ELSE 0 END AS INTEGER)"


def primary_language(c: str) -> str:
    return f"nullif(lower(trim(split_part({c}, ',', 1))), '')"


# Distinct captures with key, robots flag, bucket and primary language.
CAPTURES_CTE = f"""
c AS (SELECT DISTINCT ON (capture_id) * FROM capture_log),
k AS (
  SELECT capture_id, crawl, {url_key('url')} AS surt_host_name, {is_robots('url')} AS is_robots,
         status, {bucket('status')} AS b, {primary_language('content_languages')} AS lang,
         record_length, digest, truncated, redirect_url, url, fetch_time, subset
  FROM c)"""

CAPTURE_STATS_CTE = CAPTURES_CTE + f""",
cap AS (
  SELECT crawl, surt_host_name,
    {bucket_counts('fetch', 'NOT is_robots')},
    {bucket_counts('robots', 'is_robots')},
    count(*) FILTER (WHERE NOT is_robots AND status = 200 AND lang IS NOT NULL AND lang <> 'eng') AS fetch_200_lote,
    avg(record_length) FILTER (WHERE NOT is_robots AND status = 200) AS av_raw,
    quantile_cont(record_length, 0.5) FILTER (WHERE NOT is_robots AND status = 200) AS median_raw,
    count(*) FILTER (WHERE NOT is_robots) AS pages,
    count(*) FILTER (WHERE is_robots) AS robots
  FROM k GROUP BY crawl, surt_host_name)"""

STATES = (("db_fetched", "fetched"), ("db_unfetched", "unfetched"), ("db_gone", "gone"),
          ("db_redir_temp", "redirTemp"), ("db_redir_perm", "redirPerm"), ("db_notmodified", "notModified"))

CRAWLER_CTE = f"""
u AS (SELECT crawl, {url_key('url')} AS surt_host_name, state FROM (SELECT DISTINCT * FROM crawldb_records)),
nut AS (
  SELECT crawl, surt_host_name, count(*) AS nutch_numRecords,
    {", ".join(f"count(*) FILTER (WHERE state = '{s}') AS nutch_{c}" for s, c in STATES)}
  FROM u GROUP BY crawl, surt_host_name)"""

RANK_CTE = """
g AS (SELECT crawl, replace(host_rev, '.', ',') AS surt_host_name, hc_val AS hcrank, pr_val AS prank
      FROM graph_ranks),
gb AS (SELECT crawl, min(hcrank) AS hmin, max(hcrank) AS hmax,
              min(CASE WHEN prank > 0 THEN log10(prank) END) AS pmin,
              max(CASE WHEN prank > 0 THEN log10(prank) END) AS pmax
       FROM g GROUP BY crawl),
rk AS (
  SELECT g.crawl, surt_host_name, hcrank, prank,
    CASE WHEN hmax > hmin THEN round(10.0 * (hcrank - hmin) / (hmax - hmin), 3) ELSE 0.0 END AS hcrank10,
    CASE WHEN prank > 0 AND pmax > pmin THEN round(10.0 * (log10(prank) - pmin) / (pmax - pmin), 3)
         ELSE 0.0 END AS prank10
  FROM g JOIN gb USING (crawl))"""


def registered_domain_cte(name: str, source: str) -> str:
    """CTE ``name`` with ``surt_host_name, url_host_registered_domain`` for the keys of ``source``."""
    return f"""
{name}_l AS (SELECT DISTINCT surt_host_name, string_split(surt_host_name, ',') AS labels FROM {source}),
{name}_c AS (SELECT surt_host_name, labels, unnest(generate_series(1, len(labels))) AS i FROM {name}_l),
{name}_m AS (SELECT surt_host_name, max(i) AS m FROM {name}_c
             JOIN public_suffixes s ON array_to_string(list_reverse(labels[1:i]), '.') = s.suffix
             GROUP BY surt_host_name),
{name} AS (
  SELECT l.surt_host_name,
    array_to_string(list_reverse(labels[1:CASE WHEN m.m IS NULL THEN least(len(labels), 2)
                                               ELSE least(m.m + 1, len(labels)) END]), '.')
      AS url_host_registered_domain
  FROM {name}_l l LEFT JOIN {name}_m m USING (surt_host_name))"""


def classify_cte(source: str = "host_selectors") -> str:
    """CTE ``cls`` with ``selector_id, list_name, kind, key`` for each host-list line."""
    ws = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    return f"""
sel0 AS (SELECT selector_id, list_name, lower(trim(line, {ws})) AS s FROM {source}),
sel1 AS (
  SELECT *, NOT contains(s, '/') AND NOT contains(s, '.') AS keyform,
    CASE WHEN ends_with(s, ',*') THEN left(s, length(s) - 1) ELSE s END AS t,
    regexp_extract(s, '{SCHEME}([^/?#]*)(.*)$', 2) AS rest,
    regexp_replace(regexp_replace(regexp_replace({url_authority('s')}, '^.*@', ''), ':[0-9]*$', ''),
                   '^\\.+|\\.+$', '', 'g') AS host
  FROM sel0),
sel2 AS (
  SELECT *, starts_with(host, '*.') AS wild,
    regexp_replace(CASE WHEN starts_with(host, '*.') THEN host[3:] ELSE host END, '^www\\.', '') AS bare
  FROM sel1),
sel3 AS (
  SELECT *, CASE WHEN NOT contains(t, ',') THEN t || ',' ELSE t END AS kf,
    array_to_string(list_reverse(string_split(bare, '.')), ',') || CASE WHEN wild THEN ',' ELSE '' END AS uk
  FROM sel2),
sel4 AS (
  SELECT *, CASE WHEN keyform THEN
                   CASE WHEN NOT contains(t, '*') AND NOT contains(t, ',,') AND s <> '' THEN kf END
                 ELSE CASE WHEN rest IN ('', '/') AND bare <> '' AND NOT contains(bare, ',')
                                AND NOT contains(uk, ',,') THEN uk END END AS key
  FROM sel3),
cls AS (
  SELECT selector_id, list_name,
    CASE WHEN ends_with(key, ',') THEN 'wildcard' WHEN key IS NOT NULL THEN 'exact'
         WHEN s = '' OR (NOT keyform AND rest NOT IN ('', '/')) THEN 'skipped' ELSE 'invalid' END AS kind,
    key
  FROM sel4)"""


def list_keys_cte(lists: tuple[str, ...], kinds: tuple[str, ...] = ("exact",)) -> str:
    """CTE ``lk`` with the distinct keys of the named lists, after ``classify_cte``."""
    names = ", ".join(f"'{x}'" for x in lists)
    ks = ", ".join(f"'{x}'" for x in kinds)
    return f"""
lk AS (SELECT DISTINCT key, kind FROM cls WHERE list_name IN ({names}) AND kind IN ({ks}))"""
