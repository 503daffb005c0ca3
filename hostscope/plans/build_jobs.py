"""Building the index from the raw tables, one contributing summary at a time or whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostscope.operators import build
from hostscope.operators.quality import breach_total, validate_index
from hostscope.plans import sql_parts as _q
from hostscope.session import checkpoint_root, scratch_path
from hostscope.sources.index_store import scan_index
from hostscope.sources.sinks import write_index
from hostscope.sources.tables import Tables


def build_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.fetch_counts(Tables(spark, tables_dir).capture_log)


def build_robots_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.robots_counts(Tables(spark, tables_dir).capture_log)


def build_lote(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.lote_counts(Tables(spark, tables_dir).capture_log)


def build_record_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.record_sizes(Tables(spark, tables_dir).capture_log)


def build_crawler_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.crawler_counts(Tables(spark, tables_dir).crawldb_records)


def build_rank10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.rank10(Tables(spark, tables_dir).graph_ranks)


def built_index(tables: Tables, crawls: list[str] | None = None) -> DataFrame:
    """The index built from the raw tables, optionally for some crawls only.

    The crawl filter sits on each raw scan, so only those crawls are read.
    """
    caps, states, ranks = tables.capture_log, tables.crawldb_records, tables.graph_ranks
    if crawls is not None:
        caps = caps.where(caps.crawl.isin(crawls))
        states = states.where(states.crawl.isin(crawls))
        ranks = ranks.where(ranks.crawl.isin(crawls))
    return build.build_index(caps, states, ranks, tables.public_suffixes)


def build_and_write_index(spark: SparkSession, tables_dir: str, location: str,
                          crawls: list[str] | None = None) -> DataFrame:
    """Build (some crawls of) the index, check it, then write it under ``location``.

    The built rows are checkpointed to the shared checkpoint folder and
    validated there; any breach of the index contract raises before
    anything is written.  Only the crawls built are replaced, each crawl
    directory swapped whole at commit, so a failed run leaves no partial
    crawl and a rerun gives the same contents.
    """
    checkpoint_root(spark)
    idx = built_index(Tables(spark, tables_dir), crawls).checkpoint()
    report = validate_index(idx)
    bad = breach_total(report)
    if bad:
        raise ValueError(f"built index breaks its contract in {bad} places: {report.collect()}")
    write_index(idx, location)
    return scan_index(spark, location)


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full build: raw tables in, a validated crawl-partitioned index out."""
    return build_and_write_index(spark, tables_dir, scratch_path(spark, "index"))


def append_crawl(spark: SparkSession, tables_dir: str, location: str, crawl: str) -> DataFrame:
    """Build one crawl from the raw tables and merge it into the index at ``location``,
    replacing that crawl only."""
    return build_and_write_index(spark, tables_dir, location, [crawl])


# Reference SQL (DuckDB) for the build jobs.

BUILD_FETCH_COUNTS_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}
SELECT crawl, surt_host_name, {", ".join(f"fetch_{b}" for b in _q.BUCKETS)} FROM cap WHERE pages > 0"""

BUILD_ROBOTS_COUNTS_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}
SELECT crawl, surt_host_name, {", ".join(f"robots_{b}" for b in _q.BUCKETS)} FROM cap WHERE robots > 0"""

BUILD_LOTE_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}
SELECT crawl, surt_host_name, fetch_200, fetch_200_lote, {_q.pct('fetch_200_lote', 'fetch_200')} AS fetch_200_lote_pct
FROM cap WHERE pages > 0"""

BUILD_RECORD_SIZES_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}
SELECT crawl, surt_host_name,
  CAST(coalesce(floor(av_raw + 0.5), 0) AS INTEGER) AS warc_record_length_av,
  CAST(coalesce(floor(median_raw + 0.5), 0) AS INTEGER) AS warc_record_length_median
FROM cap WHERE pages > 0"""

BUILD_CRAWLER_COUNTS_SQL = f"""WITH {_q.CRAWLER_CTE}
SELECT crawl, surt_host_name, nutch_numRecords, nutch_fetched, nutch_unfetched, nutch_gone,
  nutch_redirTemp, nutch_redirPerm, nutch_notModified,
  {", ".join(f"{_q.pct('nutch_' + c, 'nutch_numRecords')} AS nutch_{c}_pct"
             for c in ("fetched", "unfetched", "gone", "redirTemp", "redirPerm", "notModified"))}
FROM nut"""

BUILD_RANK10_SQL = f"""WITH {_q.RANK_CTE}
SELECT crawl, surt_host_name, hcrank, prank, hcrank10, prank10 FROM rk"""

BUILD_INDEX_SQL = f"""WITH {_q.CAPTURE_STATS_CTE}, {_q.CRAWLER_CTE}, {_q.RANK_CTE},
keys AS (SELECT crawl, surt_host_name FROM cap UNION SELECT crawl, surt_host_name FROM nut
         UNION SELECT crawl, surt_host_name FROM rk),
{_q.registered_domain_cte('dom', 'keys')}
SELECT keys.surt_host_name, dom.url_host_registered_domain, split_part(keys.surt_host_name, ',', 1) AS url_host_tld,
  coalesce(rk.hcrank10, 0) AS hcrank10, coalesce(rk.prank10, 0) AS prank10,
  coalesce(rk.prank, 0) AS prank, coalesce(rk.hcrank, 0) AS hcrank,
  CAST(coalesce(floor(av_raw + 0.5), 0) AS INTEGER) AS warc_record_length_av,
  CAST(coalesce(floor(median_raw + 0.5), 0) AS INTEGER) AS warc_record_length_median,
  CAST(coalesce(fetch_200, 0) AS INTEGER) AS fetch_200,
  CAST(coalesce(fetch_200_lote, 0) AS INTEGER) AS fetch_200_lote,
  CASE WHEN coalesce(pages, 0) > 0 THEN {_q.pct('fetch_200_lote', 'fetch_200')} ELSE 0 END AS fetch_200_lote_pct,
  {", ".join(f"CAST(coalesce(fetch_{b}, 0) AS INTEGER) AS fetch_{b}"
             for b in ("3xx", "4xx", "5xx", "gone", "notModified", "other", "redirPerm", "redirTemp"))},
  {", ".join(f"CAST(coalesce(nutch_{c}, 0) AS INTEGER) AS nutch_{c}, "
             f"CAST(coalesce({_q.pct('nutch_' + c, 'nutch_numRecords')}, 0) AS INTEGER) AS nutch_{c}_pct"
             for c in ("fetched", "gone", "notModified"))},
  CAST(coalesce(nutch_numRecords, 0) AS INTEGER) AS nutch_numRecords,
  {", ".join(f"CAST(coalesce(nutch_{c}, 0) AS INTEGER) AS nutch_{c}, "
             f"CAST(coalesce({_q.pct('nutch_' + c, 'nutch_numRecords')}, 0) AS INTEGER) AS nutch_{c}_pct"
             for c in ("redirPerm", "redirTemp", "unfetched"))},
  {", ".join(f"CAST(coalesce(robots_{b}, 0) AS INTEGER) AS robots_{b}"
             for b in ("200", "3xx", "4xx", "5xx", "gone", "notModified", "other", "redirPerm", "redirTemp"))},
  keys.crawl
FROM keys
LEFT JOIN cap USING (crawl, surt_host_name)
LEFT JOIN nut USING (crawl, surt_host_name)
LEFT JOIN rk USING (crawl, surt_host_name)
LEFT JOIN dom ON dom.surt_host_name = keys.surt_host_name"""
