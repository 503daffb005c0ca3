"""Row selection on the index: one host, a wildcard subtree, a TLD, a host list.

Every predicate compares the bare key column with a literal, so Parquet
receives it as a pushed filter (``EqualTo``, ``StringStartsWith``)
and row groups of an index sorted by key are skipped.  A wildcard is a
literal ``startswith``, never ``LIKE``, so ``_`` and ``%`` in a key match
only themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.functions.keys import wildcard_prefixes
from hostscope.schema import CRAWL, KEY


def key_tld_of(key: str) -> str:
    return key.split(",", 1)[0]


def filter_host(idx: DataFrame, key: str, columns: Sequence[str] | None = None,
                with_tld: bool = False) -> DataFrame:
    """Rows whose key equals ``key``; with ``with_tld`` also the key's TLD column."""
    cond = F.col(KEY) == F.lit(key)
    if with_tld:
        cond = cond & (F.col("url_host_tld") == F.lit(key_tld_of(key)))
    out = idx.where(cond)
    return out.select(*columns) if columns else out


def filter_subdomains(idx: DataFrame, wildcard_key: str, include_apex: bool = False,
                      with_tld: bool = False) -> DataFrame:
    """Hosts under a wildcard key (ending in a comma) at any depth.

    The apex host itself (the key without its comma) is excluded unless
    ``include_apex`` is set.
    """
    if not wildcard_key.endswith(","):
        raise ValueError(f"not a wildcard key: {wildcard_key!r}")
    cond = F.col(KEY).startswith(F.lit(wildcard_key))
    if include_apex:
        cond = cond | (F.col(KEY) == F.lit(wildcard_key[:-1]))
    if with_tld:
        cond = cond & (F.col("url_host_tld") == F.lit(key_tld_of(wildcard_key)))
    return idx.where(cond)


def filter_tld(idx: DataFrame, tlds: str | Sequence[str]) -> DataFrame:
    """Rows whose stored ``url_host_tld`` is one of ``tlds``."""
    tlds = [tlds] if isinstance(tlds, str) else list(tlds)
    return idx.where(F.col("url_host_tld").isin(tlds))


def filter_crawl_threshold(idx: DataFrame, crawl: str, metric: str, bound: float) -> DataFrame:
    """One crawl's rows whose metric is strictly above ``bound`` (null excluded)."""
    return idx.where((F.col(CRAWL) == F.lit(crawl)) & (F.col(metric) > F.lit(bound)))


def filter_host_list(idx: DataFrame, keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Index rows whose key is in ``keys``; repeated list entries do not repeat rows.

    A left semi-join for lists of any length.  The list's lowest and highest
    key reach the Parquet scan as a range, which skips the row groups of an
    index sorted by key that hold no listed host.
    """
    wanted = keys.select(F.col(key_col).alias(KEY)).where(F.col(KEY).isNotNull())
    low, high = wanted.agg(F.min(KEY), F.max(KEY)).first()
    if low is None:
        return idx.limit(0)
    return idx.where(F.col(KEY).between(low, high)).join(wanted, KEY, "left_semi").select(idx.columns)


def broadest_keys(keys: DataFrame, list_cols: Sequence[str] = (), key_col: str = "key") -> DataFrame:
    """The distinct keys without those that a wildcard key of the same list already covers.

    ``list_cols`` name the list a key belongs to.  Every host is covered by
    at most one of the keys that remain in a list.
    """
    own = keys.select(*list_cols, F.col(key_col).alias("key")).where(F.col("key").isNotNull()).distinct()
    above = own.select("*", F.explode(wildcard_prefixes(F.col("key"))).alias("above")).where("above <> key")
    wildcards = own.select(*list_cols, F.col("key").alias("above"))
    covered = above.join(wildcards, [*list_cols, "above"], "left_semi").select(*list_cols, "key")
    return own.join(covered, [*list_cols, "key"], "left_anti")


def covered_rows(rows: DataFrame, broadest: DataFrame) -> DataFrame:
    """``rows`` once for every list of ``broadest`` that covers their host, with the list's columns.

    ``broadest`` comes from ``broadest_keys``.  A host is looked up by its key
    and by every wildcard above it, which is an equi-join instead of a prefix
    test against every key.
    """
    candidates = F.concat(F.array(F.col(KEY)), wildcard_prefixes(F.col(KEY)))
    return rows.select("*", F.explode(candidates).alias("key")).join(broadest, "key").drop("key")


def common_tld(keys: DataFrame, key_col: str = "key") -> str | None:
    """The one TLD shared by every key of a list, or None when they differ."""
    row = keys.select(F.substring_index(F.col(key_col), ",", 1).alias("t")).agg(
        F.count_distinct("t").alias("n"), F.min("t").alias("t")).first()
    return row["t"] if row and row["n"] == 1 else None
