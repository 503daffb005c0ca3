"""Per-crawl sums over the index.

Sums are 64-bit, named ``sum_<column>``, grouped by crawl and ordered by
it; a crawl with no matching row yields no row.  The aggregation combines
map-side, so each task ships one partial row per crawl.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.operators import selection
from hostscope.schema import CRAWL, NON_ADDITIVE


def check_additive(columns: Sequence[str]) -> None:
    """Refuse ranks, percentages, means and medians, whose sums mean nothing."""
    bad = [c for c in columns if c in NON_ADDITIVE]
    if bad:
        raise ValueError(f"columns cannot be summed across hosts: {bad}")


def count_rows(idx: DataFrame) -> DataFrame:
    return idx.agg(F.count(F.lit(1)).alias("row_count"))


def sum_by_crawl(idx: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``sum_<c>`` per crawl for additive columns; the check runs before any planning."""
    check_additive(columns)
    return (
        idx.groupBy(CRAWL)
        .agg(*[F.sum(F.col(c).cast("long")).alias(f"sum_{c}") for c in columns])
        .orderBy(CRAWL)
    )


def domain_sum(idx: DataFrame, wildcard_key: str,
               columns: Sequence[str] = ("fetch_200", "fetch_200_lote")) -> DataFrame:
    """Sums over every host below a wildcard key, restricted to the key's TLD."""
    check_additive(columns)
    return sum_by_crawl(selection.filter_subdomains(idx, wildcard_key, with_tld=True), columns)


def list_sum(idx: DataFrame, keys: DataFrame, columns: Sequence[str],
             restrict_tld: bool = True, key_col: str = "key") -> DataFrame:
    """Sums over the hosts of a list, matching keys exactly.

    With ``restrict_tld``, a list whose keys all share one TLD also filters
    on ``url_host_tld``, as the single-host views do.
    """
    check_additive(columns)
    rows = selection.filter_host_list(idx, keys, key_col)
    if restrict_tld:
        tld = selection.common_tld(keys, key_col)
        if tld is not None:
            rows = rows.where(F.col("url_host_tld") == F.lit(tld))
    return sum_by_crawl(rows, columns)
