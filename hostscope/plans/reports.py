"""Report jobs: many selectors at once, chart series, and CSV report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.operators import aggregates, reports, selection, selectors
from hostscope.plans import sql_parts as _q
from hostscope.plans.index_queries import SITE, list_keys, selector_key
from hostscope.schema import CRAWL, DOMAIN_VIEWS, HOST_VIEWS, LIST_VIEWS
from hostscope.session import scratch_path
from hostscope.sources.sinks import export_csv
from hostscope.sources.tables import Tables

HOST_VIEW_NAMES = {f"host_{v}": v for v in
                   ("rank", "fetch", "pagesize", "nutch", "nutch_pct", "nutch_all", "robots")}
LIST_VIEW_NAMES = {"list_sum": "sum", "list_sum_lote": "sum_lote", "list_sum_nutch": "sum_nutch"}


def batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct selector of every uploaded list, each with its own series."""
    t = Tables(spark, tables_dir)
    keys, _ = selectors.load_host_list(t.host_selectors)
    return reports.batch_report(t.host_index, keys)


def report_series(spark: SparkSession, tables_dir: str, site: str = SITE, view: str = "rank") -> DataFrame:
    key = selector_key(spark, site)
    rows = selection.filter_host(Tables(spark, tables_dir).host_index, key, with_tld=True)
    return reports.report_series(rows.select(CRAWL, *HOST_VIEWS[view]))


def drop_zero_series(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    key = selector_key(spark, site)
    rows = selection.filter_host(Tables(spark, tables_dir).host_index, key, with_tld=True)
    cols = list(dict.fromkeys(c for v in ("fetch", "pagesize", "nutch_all", "robots", "rank")
                              for c in HOST_VIEWS[v]))
    series = reports.report_series(rows.select(CRAWL, *cols))
    return reports.drop_zero_series(series)


def _host_views(rows: DataFrame) -> dict[str, DataFrame]:
    return {name: rows.select("title", CRAWL, *HOST_VIEWS[v]) for name, v in HOST_VIEW_NAMES.items()}


def _write_titled(views: dict[str, DataFrame], title: str, root: str) -> None:
    """Write the views of a report that has one title."""
    spark = next(iter(views.values())).sparkSession
    reports.write_views(views, spark.createDataFrame([(title, v) for v in views], "title string, view string"), root)


def write_site_report(idx: DataFrame, key: str, title: str, root: str) -> None:
    """The seven history views of one host as CSV files under ``root``.

    The host's rows are selected once, persisted, and reused by every view.
    A host without rows gets files with only their header, which also replace
    those of an earlier run.
    """
    rows = selection.filter_host(idx, key, with_tld=True).withColumn("title", F.lit(title)).persist()
    try:
        _write_titled(_host_views(rows), title, root)
    finally:
        rows.unpersist()


def host_site_report(spark: SparkSession, tables_dir: str, site: str = "nuntia.va") -> DataFrame:
    key = selector_key(spark, site)
    title = site
    root = scratch_path(spark, "site-report")
    write_site_report(Tables(spark, tables_dir).host_index, key, title, root)
    cols = {name: HOST_VIEWS[v] for name, v in HOST_VIEW_NAMES.items()}
    return reports.read_views(spark, root, cols).select("view", CRAWL, "metric", "value")


def write_list_report(idx: DataFrame, keys: DataFrame, title: str, root: str) -> None:
    """The three summed views of a host list as CSV files under ``root``."""
    rows = selection.filter_host_list(idx, keys)
    tld = selection.common_tld(keys)
    if tld is not None:
        rows = rows.where(F.col("url_host_tld") == tld)
    rows = rows.select(CRAWL, *LIST_VIEWS["sum_nutch"]).persist()
    try:
        views = {name: aggregates.sum_by_crawl(rows, LIST_VIEWS[v]).withColumn("title", F.lit(title))
                 for name, v in LIST_VIEW_NAMES.items()}
        _write_titled(views, title, root)
    finally:
        rows.unpersist()


def write_rejected_lines(lines: DataFrame, root: str) -> None:
    """The classified lines that a report does not use, each with its reason, as CSV files under ``root/rejected``."""
    export_csv(selectors.rejected_lines(lines).select("line", "kind", "reason"), f"{root}/rejected")


def host_list_report(spark: SparkSession, tables_dir: str, list_name: str = "universities.txt", root: str | None = None) -> DataFrame:
    """The summed views of one uploaded list, written under ``root`` with the lines that it could not use."""
    t = Tables(spark, tables_dir)
    lines = selectors.classified_lines(t.host_selectors.where(F.col("list_name") == list_name))
    root = root or scratch_path(spark, "list-report")
    write_list_report(t.host_index, lines.where("kind = 'exact'").select("key").distinct(), list_name, root)
    write_rejected_lines(lines, root)
    cols = {name: [f"sum_{c}" for c in LIST_VIEWS[v]] for name, v in LIST_VIEW_NAMES.items()}
    return reports.read_views(spark, root, cols, "bigint").select("view", CRAWL, "metric", "value")


def write_list_files_report(idx: DataFrame, lists: str, root: str) -> DataFrame:
    """Sums per crawl for every host-list file at ``lists``, one CSV file per list under ``root/sums``.

    Lines that no list uses are written with their reason under
    ``root/rejected``.  Returns the sums.
    """
    lines = selectors.classified_lines(selectors.read_host_lists(idx.sparkSession, lists))
    sums = reports.list_sums(idx, lines.where("key is not null"), LIST_VIEWS["sum_nutch"]).checkpoint()
    rejected = selectors.rejected_lines(lines).select("list_name", "line", "kind", "reason")
    for name, rows in (("sums", sums), ("rejected", rejected)):
        (rows.repartition("list_name").write.mode("overwrite").option("header", True)
         .partitionBy("list_name").csv(f"{root}/{name}"))
    return sums


def write_selector_report(idx: DataFrame, keys: DataFrame, root: str) -> None:
    """Every view of every selector of a list, as CSV under ``root/title=<t>/view=<v>/``.

    Exact keys get the seven history views, wildcards the domain sums.  One
    aggregation over one scan of the index gives both: the rows of an exact
    key as a list, those below a wildcard as sums.  A view without rows (a
    selector matching no index row) still gets a file holding only its header.
    """
    cols = list(dict.fromkeys(c for v in HOST_VIEWS.values() for c in v))
    sums = [f"sum_{c}" for c in DOMAIN_VIEWS["sum"]]
    of_host = (F.col("kind") == "exact") & (F.col("url_host_tld") == F.substring_index("key", ",", 1))
    found = reports.with_title(reports.match_selectors(idx, keys, cols).groupBy("key", "kind", CRAWL).agg(
        *[F.sum(F.col(c).cast("long")).alias(f"sum_{c}") for c in DOMAIN_VIEWS["sum"]],
        F.collect_list(F.when(of_host, F.struct(*cols))).alias("rows"))).persist()
    try:
        hosts = found.select("title", CRAWL, F.explode("rows").alias("row")).select("title", CRAWL, "row.*")
        views = _host_views(hosts)
        views["domain_sum"] = found.where("kind = 'wildcard'").select("title", CRAWL, *sums)
        names = F.when(F.col("kind") == "exact", F.array(*map(F.lit, HOST_VIEW_NAMES))).otherwise(F.array(F.lit("domain_sum")))
        expected = reports.with_title(keys.select("key", "kind").distinct()).select("title", F.explode(names).alias("view"))
        reports.write_views(views, expected, root)
    finally:
        found.unpersist()


def export_report(spark: SparkSession, tables_dir: str, list_name: str = "watchlist.txt") -> DataFrame:
    t = Tables(spark, tables_dir)
    keys = list_keys(t, list_name, kinds=("exact", "wildcard"))
    root = scratch_path(spark, "export-report")
    write_selector_report(t.host_index, keys, root)
    cols = {name: HOST_VIEWS[v] for name, v in HOST_VIEW_NAMES.items()}
    cols["domain_sum"] = ("sum_fetch_200", "sum_fetch_200_lote")
    return reports.read_views(spark, root, cols).select("title", "view", CRAWL, "metric", "value")



# Reference SQL (DuckDB) for the report jobs.

_SCALE = ("CASE WHEN metric IN ('hcrank10', 'prank10') THEN 'rank10' WHEN metric IN ('hcrank', 'prank') THEN 'rank' "
          "WHEN ends_with(metric, '_pct') THEN 'percent' ELSE 'count' END")


def _unpivot(source: str, ids: str, cols, value_type: str = "DOUBLE") -> str:
    casts = ", ".join(f"CAST({c} AS {value_type}) AS {c}" for c in cols)
    return (f"(SELECT * FROM (SELECT {ids}, {casts} FROM {source}) "
            f"UNPIVOT INCLUDE NULLS (value FOR metric IN ({', '.join(cols)})))")


_SITE_ROWS = "(SELECT * FROM host_index WHERE surt_host_name = '{k}' AND url_host_tld = '{t}')"

BATCH_REPORT_SQL = f"""WITH {_q.classify_cte()},
sk AS (SELECT DISTINCT key, kind FROM cls WHERE key IS NOT NULL)
SELECT key, kind, crawl, CAST(fetch_200 AS BIGINT) AS fetch_200, CAST(fetch_200_lote AS BIGINT) AS fetch_200_lote
FROM host_index JOIN sk ON surt_host_name = key AND kind = 'exact'
UNION ALL
SELECT key, kind, crawl, CAST(sum(fetch_200) AS BIGINT), CAST(sum(fetch_200_lote) AS BIGINT)
FROM host_index JOIN sk ON kind = 'wildcard' AND starts_with(surt_host_name, key)
  AND url_host_tld = split_part(key, ',', 1)
GROUP BY key, kind, crawl"""

REPORT_SERIES_SQL = f"""SELECT crawl, regexp_replace(crawl, '^CRAWL-', '') AS label, metric, {_SCALE} AS scale, value
FROM {_unpivot(_SITE_ROWS.format(k='gov,openrecords', t='gov'), 'crawl', HOST_VIEWS['rank'])}"""

_ALL_SITE_COLUMNS = list(dict.fromkeys(c for v in ("fetch", "pagesize", "nutch_all", "robots", "rank")
                                       for c in HOST_VIEWS[v]))

DROP_ZERO_SERIES_SQL = f"""SELECT crawl, label, metric, scale, value FROM (
  SELECT crawl, regexp_replace(crawl, '^CRAWL-', '') AS label, metric, {_SCALE} AS scale, value,
         sum(value) OVER (PARTITION BY metric) AS total
  FROM {_unpivot(_SITE_ROWS.format(k='gov,openrecords', t='gov'), 'crawl', _ALL_SITE_COLUMNS)})
WHERE total IS NOT NULL AND total <> 0"""

HOST_SITE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view, crawl, metric, value FROM "
    f"{_unpivot(_SITE_ROWS.format(k='va,nuntia', t='va'), 'crawl', HOST_VIEWS[v])}"
    for name, v in HOST_VIEW_NAMES.items())


def _list_report_sql(list_name: str) -> str:
    rows = ("(SELECT * FROM host_index WHERE surt_host_name IN (SELECT key FROM lk) "
            "AND ((SELECT count(DISTINCT split_part(key, ',', 1)) FROM lk) <> 1 "
            "OR url_host_tld = (SELECT min(split_part(key, ',', 1)) FROM lk)))")
    parts = []
    for name, v in LIST_VIEW_NAMES.items():
        cols = LIST_VIEWS[v]
        sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS sum_{c}" for c in cols)
        agg = f"(SELECT crawl, {sums} FROM {rows} GROUP BY crawl)"
        parts.append(f"SELECT '{name}' AS view, crawl, metric, value FROM "
                     f"{_unpivot(agg, 'crawl', [f'sum_{c}' for c in cols], 'BIGINT')}")
    return (f"WITH {_q.classify_cte()}, {_q.list_keys_cte((list_name,))}\n"
            + "\nUNION ALL\n".join(parts))


HOST_LIST_REPORT_SQL = _list_report_sql("universities.txt")


def _export_report_sql(list_name: str) -> str:
    title = ("CASE WHEN ends_with(key, ',') THEN '*.' || array_to_string(list_reverse(string_split("
             "left(key, length(key) - 1), ',')), '.') ELSE array_to_string(list_reverse(string_split(key, ',')), '.') END")
    exact = ("(SELECT h.*, " + title + " AS title FROM host_index h JOIN lk ON lk.kind = 'exact' "
             "AND h.surt_host_name = lk.key AND h.url_host_tld = split_part(lk.key, ',', 1))")
    wild = ("(SELECT " + title + " AS title, crawl, CAST(sum(fetch_200) AS BIGINT) AS sum_fetch_200, "
            "CAST(sum(fetch_200_lote) AS BIGINT) AS sum_fetch_200_lote FROM host_index h JOIN lk ON "
            "lk.kind = 'wildcard' AND starts_with(h.surt_host_name, lk.key) "
            "AND h.url_host_tld = split_part(lk.key, ',', 1) GROUP BY key, crawl)")
    parts = [f"SELECT title, '{name}' AS view, crawl, metric, value FROM "
             f"{_unpivot(exact, 'title, crawl', HOST_VIEWS[v])}" for name, v in HOST_VIEW_NAMES.items()]
    parts.append("SELECT title, 'domain_sum' AS view, crawl, metric, value FROM "
                 f"{_unpivot(wild, 'title, crawl', ['sum_fetch_200', 'sum_fetch_200_lote'])}")
    return (f"WITH {_q.classify_cte()}, {_q.list_keys_cte((list_name,), ('exact', 'wildcard'))}\n"
            + "\nUNION ALL\n".join(parts))


EXPORT_REPORT_SQL = _export_report_sql("watchlist.txt")
