"""Table schemas, column groups and the named views of the host index.

The host index has one row per (crawl, host) and 43 columns: three strings,
four doubles, 35 integer counts, sizes and percentages, and the ``crawl``
partition column last.  Every reader in this package uses the explicit
schemas below instead of inferring types from the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "surt_host_name"
CRAWL = "crawl"

# Status-bucket suffixes, in the order the stored table lists its columns.
STATUS_BUCKETS_STORED = (
    "200", "3xx", "4xx", "5xx", "gone", "notModified", "other", "redirPerm", "redirTemp",
)

# Status-bucket suffixes, in the order the history views show them.
STATUS_BUCKETS_VIEW = (
    "200", "gone", "redirPerm", "redirTemp", "notModified", "3xx", "4xx", "5xx", "other",
)

# Crawler-database states and the suffix of the count column each feeds.
CRAWLER_STATES = {
    "db_fetched": "fetched",
    "db_unfetched": "unfetched",
    "db_gone": "gone",
    "db_redir_temp": "redirTemp",
    "db_redir_perm": "redirPerm",
    "db_notmodified": "notModified",
}

_NUTCH_STORED = (
    "nutch_fetched", "nutch_fetched_pct", "nutch_gone", "nutch_gone_pct",
    "nutch_notModified", "nutch_notModified_pct", "nutch_numRecords",
    "nutch_redirPerm", "nutch_redirPerm_pct", "nutch_redirTemp", "nutch_redirTemp_pct",
    "nutch_unfetched", "nutch_unfetched_pct",
)

INDEX_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    (KEY, T.StringType()),
    ("url_host_registered_domain", T.StringType()),
    ("url_host_tld", T.StringType()),
    ("hcrank10", T.DoubleType()),
    ("prank10", T.DoubleType()),
    ("prank", T.DoubleType()),
    ("hcrank", T.DoubleType()),
    ("warc_record_length_av", T.IntegerType()),
    ("warc_record_length_median", T.IntegerType()),
    ("fetch_200", T.IntegerType()),
    ("fetch_200_lote", T.IntegerType()),
    ("fetch_200_lote_pct", T.IntegerType()),
    *((f"fetch_{b}", T.IntegerType()) for b in STATUS_BUCKETS_STORED[1:]),
    *((c, T.IntegerType()) for c in _NUTCH_STORED),
    *((f"robots_{b}", T.IntegerType()) for b in STATUS_BUCKETS_STORED),
    (CRAWL, T.StringType()),
)

INDEX_COLUMN_NAMES = tuple(name for name, _ in INDEX_COLUMNS)
INDEX_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INDEX_COLUMNS])
# The stored columns of one crawl partition: everything but ``crawl``.
INDEX_FILE_SCHEMA = T.StructType([f for f in INDEX_SCHEMA.fields if f.name != CRAWL])

RANK10_COLUMNS = ("hcrank10", "prank10")
RANK_COLUMNS = ("hcrank", "prank")
PCT_COLUMNS = tuple(c for c in INDEX_COLUMN_NAMES if c.endswith("_pct"))
SIZE_COLUMNS = ("warc_record_length_av", "warc_record_length_median")
# Columns whose sum across hosts means nothing.
NON_ADDITIVE = frozenset(RANK10_COLUMNS + RANK_COLUMNS + PCT_COLUMNS + SIZE_COLUMNS)

# The seven views of one host's history; each is shown after ``crawl``.
HOST_VIEWS: dict[str, tuple[str, ...]] = {
    "rank": ("fetch_200", "fetch_200_lote", "prank10", "hcrank10"),
    "fetch": tuple(f"fetch_{b}" for b in STATUS_BUCKETS_VIEW),
    "pagesize": SIZE_COLUMNS,
    "nutch": (
        "nutch_numRecords", "nutch_fetched", "nutch_unfetched", "nutch_gone",
        "nutch_redirTemp", "nutch_redirPerm", "nutch_notModified",
    ),
    "nutch_pct": (
        "nutch_fetched_pct", "nutch_unfetched_pct", "nutch_gone_pct",
        "nutch_redirTemp_pct", "nutch_redirPerm_pct", "nutch_notModified_pct",
    ),
    "robots": tuple(f"robots_{b}" for b in STATUS_BUCKETS_VIEW),
}
HOST_VIEWS["nutch_all"] = HOST_VIEWS["nutch"] + HOST_VIEWS["nutch_pct"]

# Summed views of a wildcard domain and of a host list.
DOMAIN_VIEWS: dict[str, tuple[str, ...]] = {"sum": ("fetch_200", "fetch_200_lote")}
LIST_VIEWS: dict[str, tuple[str, ...]] = {
    "sum": ("fetch_200",),
    "sum_lote": ("fetch_200", "fetch_200_lote"),
    "sum_nutch": (
        "fetch_200", "fetch_200_lote", "nutch_fetched", "nutch_unfetched", "nutch_gone",
        "nutch_redirTemp", "nutch_redirPerm", "nutch_notModified",
    ),
}


def metric_scale(name: str) -> str:
    """Chart scale of a metric: ``rank10``, ``rank``, ``percent`` or ``count``."""
    if name in RANK10_COLUMNS:
        return "rank10"
    if name in RANK_COLUMNS:
        return "rank"
    if name.endswith("_pct"):
        return "percent"
    return "count"


# Raw inputs of the index builder and the other tables of the data set.
CAPTURE_LOG_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetch_time", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("subset", T.StringType()),
    T.StructField("mime", T.StringType()),
    T.StructField("content_languages", T.StringType()),
    T.StructField("content_charset", T.StringType()),
    T.StructField("digest", T.StringType()),
    T.StructField("record_length", T.LongType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("redirect_url", T.StringType()),
    T.StructField("truncated", T.StringType()),
])

ROBOTS_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt_time", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

CRAWLDB_SCHEMA = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("retries", T.IntegerType()),
    T.StructField("fetch_time", T.TimestampType()),
    T.StructField("modified_time", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("signature", T.StringType()),
])

GRAPH_RANKS_SCHEMA = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("host_rev", T.StringType()),
    T.StructField("hc_val", T.DoubleType()),
    T.StructField("pr_val", T.DoubleType()),
])

HOST_LINKS_SCHEMA = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("src_host_rev", T.StringType()),
    T.StructField("dst_host_rev", T.StringType()),
])

HOST_SELECTORS_SCHEMA = T.StructType([
    T.StructField("selector_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("line", T.StringType()),
])

PUBLIC_SUFFIXES_SCHEMA = T.StructType([
    T.StructField("suffix", T.StringType()),
    T.StructField("section", T.StringType()),
])

CRAWL_CALENDAR_SCHEMA = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("crawler_window_start", T.TimestampType()),
])

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "capture_log": CAPTURE_LOG_SCHEMA,
    "crawldb_records": CRAWLDB_SCHEMA,
    "robots_log": ROBOTS_LOG_SCHEMA,
    "graph_ranks": GRAPH_RANKS_SCHEMA,
    "host_links": HOST_LINKS_SCHEMA,
    "host_index": INDEX_SCHEMA,
    "host_selectors": HOST_SELECTORS_SCHEMA,
    "public_suffixes": PUBLIC_SUFFIXES_SCHEMA,
    "crawl_calendar": CRAWL_CALENDAR_SCHEMA,
    "pages": PAGES_SCHEMA,
}
