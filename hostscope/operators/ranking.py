"""Top-k reports over one crawl of the index.

Each takes the distinct candidate rows, orders them with a full tie-break
and keeps the first k.  Spark plans ``orderBy().limit(k)`` as a per-task
top-k followed by a merge of k rows per task, so no task sorts a crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostscope.schema import CRAWL, KEY


def top_k(rows: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``position`` column first."""
    top = rows.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).alias("position")
    return top.select(pos, *rows.columns)


def top_lote_hosts(idx: DataFrame, crawl: str, min_pct: int = 90, k: int = 10,
                   tld: str | None = None) -> DataFrame:
    """Highest-ranked hosts of a crawl whose status-200 pages are over ``min_pct``% non-English."""
    cond = (F.col(CRAWL) == crawl) & (F.col("fetch_200_lote_pct") > min_pct) & F.col("hcrank10").isNotNull()
    if tld is not None:
        cond = cond & (F.col("url_host_tld") == tld)
    rows = idx.where(cond).select(CRAWL, KEY, "hcrank10", "fetch_200_lote_pct", "fetch_200_lote").distinct()
    return top_k(rows, [F.desc("hcrank10"), F.asc(KEY), F.desc("fetch_200_lote")], k)


def majority_lote_hosts(idx: DataFrame, crawl: str) -> DataFrame:
    """Every host with more than half its status-200 pages not primarily English.

    Exact counts decide (``2 * lote > pages``), not the rounded share.  A
    host with conflicting rows takes the qualifying row with most pages.
    """
    q = idx.where((F.col(CRAWL) == crawl) & (F.col("fetch_200_lote").cast("long") * 2 > F.col("fetch_200")))
    best = F.max(F.struct("fetch_200", "fetch_200_lote")).alias("_b")
    return q.groupBy(KEY).agg(best).select(KEY, "_b.fetch_200", "_b.fetch_200_lote")


def thin_popular_hosts(idx: DataFrame, crawl: str, min_rank: float = 0.5,
                       max_median_bytes: int = 2500, k: int = 50) -> DataFrame:
    """Well-ranked hosts whose successful pages are small enough to suggest script-built content."""
    cond = ((F.col(CRAWL) == crawl) & (F.col("hcrank10") >= min_rank) & (F.col("fetch_200") > 0)
            & (F.col("warc_record_length_median") <= max_median_bytes))
    rows = idx.where(cond).select(KEY, "hcrank10", "warc_record_length_median", "fetch_200").distinct()
    return top_k(rows, [F.desc("hcrank10"), F.asc(KEY), F.desc("fetch_200")], k)


def unspent_budget_hosts(idx: DataFrame, crawl: str, min_rank: float = 0.5, k: int = 50) -> DataFrame:
    """Well-ranked hosts that ended a crawl with most of their URL records unfetched."""
    cond = ((F.col(CRAWL) == crawl) & (F.col("hcrank10") >= min_rank)
            & (F.col("nutch_unfetched").cast("long") * 2 > F.col("nutch_numRecords")))
    rows = idx.where(cond).select(KEY, "hcrank10", "nutch_unfetched", "nutch_numRecords").distinct()
    return top_k(rows, [F.desc("hcrank10"), F.asc(KEY), F.desc("nutch_numRecords")], k)
