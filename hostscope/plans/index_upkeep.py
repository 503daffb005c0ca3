"""Jobs that write a new index: repairing a published one, and building the extended one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.operators import extended_index, quality
from hostscope.operators.build import CAPTURE_COLUMNS, ROBOTS_COLUMNS
from hostscope.plans import sql_parts as _q
from hostscope.plans.build_jobs import BUILD_INDEX_SQL
from hostscope.plans.capture_queries import (
    REDIRECT_TARGETS_SQL, ROBOTS_DIGEST_SUMMARY_SQL, TOP_LANGUAGE_SHARE_SQL, TRUNCATION_COUNTS_SQL,
)
from hostscope.plans.graph_queries import DOMAIN_RANKS_SQL, HOST_DEGREES_SQL
from hostscope.plans.index_queries import DEDUPE_ORDER
from hostscope.schema import CRAWL, INDEX_COLUMN_NAMES, KEY, PCT_COLUMNS, RANK10_COLUMNS
from hostscope.session import checkpoint_root, scratch_path
from hostscope.sources.index_store import scan_index
from hostscope.sources.lookup_layout import write_for_lookups
from hostscope.sources.sinks import write_index
from hostscope.sources.tables import Tables


SHARE_COLUMNS = [f"{c}_pct" for c in (*CAPTURE_COLUMNS, *ROBOTS_COLUMNS)]


def _require_sound(idx: DataFrame) -> None:
    report = quality.validate_index(idx)
    if bad := quality.breach_total(report):
        raise ValueError(f"index breaks its contract in {bad} places: {report.collect()}")


def write_repaired_index(idx: DataFrame, suffixes: DataFrame, location: str, set_aside: str) -> None:
    """Repair ``idx`` into ``location``; rows beyond repair go to ``set_aside`` with their reason.

    The repaired rows are checkpointed and checked before anything is written.
    """
    checkpoint_root(idx.sparkSession)
    repaired = quality.repair_index(idx, suffixes).checkpoint()
    sound = repaired.where("reason is null").drop("reason")
    _require_sound(sound)
    write_index(sound, location)
    repaired.where("reason is not null").write.mode("overwrite").partitionBy("reason").parquet(set_aside)


def repair_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published index repaired: repeated rows, domains and percentages."""
    t = Tables(spark, tables_dir)
    location = scratch_path(spark, "repaired-index")
    write_repaired_index(t.host_index, t.public_suffixes, location, scratch_path(spark, "beyond-repair"))
    return scan_index(spark, location).select(
        CRAWL, KEY, "url_host_tld", "url_host_registered_domain", "fetch_200", "fetch_200_lote_pct",
        "nutch_numRecords", "nutch_unfetched_pct", "hcrank10")


def upgrade_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published index, repaired and in its next version, in files made for lookups by host and by rank."""
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    sound = quality.repair_index(t.host_index, t.public_suffixes).where("reason is null").drop("reason")
    upgraded = quality.upgrade_columns(sound).checkpoint()
    location = scratch_path(spark, "upgraded-index")
    write_for_lookups(upgraded, location)
    return spark.read.schema(upgraded.schema).parquet(f"{location}/rows").select(CRAWL, KEY, "warc_record_length_avg", *SHARE_COLUMNS)


def build_extended_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with truncations, link degrees, languages, robots.txt digests, redirects and domain ranks."""
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    idx = extended_index.build_extended_index(
        t.capture_log, t.crawldb_records, t.graph_ranks, t.host_links, t.public_suffixes).checkpoint()
    _require_sound(idx.withColumnRenamed("warc_record_length_avg", "warc_record_length_av"))
    location = scratch_path(spark, "extended-index")
    write_index(idx, location)
    return spark.read.schema(idx.schema).parquet(location).select(idx.columns)


# Reference SQL (DuckDB).

def _share(column: str) -> str:
    n, d = column.removesuffix("_pct"), "fetch_200" if column.startswith("fetch") else "nutch_numRecords"
    return (f"CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL WHEN {d} <= 0 THEN 0 "
            f"ELSE CAST(floor((200 * CAST({n} AS BIGINT) + {d}) / (2 * CAST({d} AS BIGINT))) AS BIGINT) END AS {column}")


_SOUND = " AND ".join([*(f"{c} IS NOT NULL" for c in INDEX_COLUMN_NAMES),
                       *(f"{c} BETWEEN 0 AND 100" for c in PCT_COLUMNS),
                       *(f"{c} BETWEEN 0 AND 10" for c in RANK10_COLUMNS)])

_REPAIRED = f"""WITH {_q.registered_domain_cte('dom', 'host_index')},
one AS (SELECT * FROM host_index
        QUALIFY row_number() OVER (PARTITION BY crawl, surt_host_name ORDER BY {DEDUPE_ORDER}) = 1),
repaired AS (SELECT one.* REPLACE (split_part(surt_host_name, ',', 1) AS url_host_tld,
               dom.url_host_registered_domain AS url_host_registered_domain, {", ".join(map(_share, PCT_COLUMNS))})
             FROM one JOIN dom USING (surt_host_name))"""

REPAIR_INDEX_SQL = f"""{_REPAIRED}
SELECT crawl, surt_host_name, url_host_tld, url_host_registered_domain, fetch_200, fetch_200_lote_pct,
  nutch_numRecords, nutch_unfetched_pct, hcrank10
FROM repaired WHERE {_SOUND}"""


def _family_shares(family: tuple[str, ...]) -> str:
    total = " + ".join(f"greatest(CAST({c} AS BIGINT), 0)" for c in family)
    return ", ".join(f"{_q.pct(f'greatest(CAST({c} AS BIGINT), 0)', f'({total})')} AS {c}_pct" for c in family)


UPGRADE_INDEX_SQL = f"""{_REPAIRED}
SELECT crawl, surt_host_name, warc_record_length_av AS warc_record_length_avg, {_family_shares(CAPTURE_COLUMNS)}, {_family_shares(ROBOTS_COLUMNS)}
FROM repaired WHERE {_SOUND}"""


def _extended_column(name: str) -> str:
    if name in extended_index.NULLABLE or name == CRAWL:
        return name
    return f"coalesce({name}, 0) AS {name}"


_COUNTED = [c for c in INDEX_COLUMN_NAMES if c not in (CRAWL, KEY, "url_host_tld", "url_host_registered_domain")]

BUILD_EXTENDED_INDEX_SQL = f"""WITH hosts AS (
  SELECT * FROM ({BUILD_INDEX_SQL}) FULL JOIN ({HOST_DEGREES_SQL}) USING (crawl, surt_host_name)),
{_q.registered_domain_cte('names', 'hosts')}
SELECT surt_host_name, names.url_host_registered_domain, split_part(surt_host_name, ',', 1) AS url_host_tld,
  {", ".join(map(_extended_column, _COUNTED)).replace("AS warc_record_length_av,", "AS warc_record_length_avg,")},
  {", ".join(map(_extended_column, extended_index.ADDED_COLUMNS))}, crawl
FROM hosts JOIN names USING (surt_host_name)
LEFT JOIN ({TRUNCATION_COUNTS_SQL}) USING (crawl, surt_host_name)
LEFT JOIN ({TOP_LANGUAGE_SHARE_SQL}) USING (crawl, surt_host_name)
LEFT JOIN ({ROBOTS_DIGEST_SUMMARY_SQL}) USING (crawl, surt_host_name)
LEFT JOIN ({REDIRECT_TARGETS_SQL}) USING (crawl, surt_host_name)
LEFT JOIN ({DOMAIN_RANKS_SQL}) r ON r.crawl = hosts.crawl AND r.registered_domain = names.url_host_registered_domain"""
