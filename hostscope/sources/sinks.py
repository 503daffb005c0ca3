"""Writers: the crawl-partitioned index and CSV result files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostscope.schema import CRAWL, INDEX_COLUMN_NAMES, KEY


def write_index(idx: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write index rows as ``crawl=`` partitions, replacing only the crawls present.

    Rows are range-partitioned on (crawl, key) and sorted within each file,
    so each crawl's files hold disjoint, ordered key ranges and Parquet
    statistics let point and prefix lookups skip row groups.  Dynamic
    partition overwrite stages the files and swaps whole crawl directories
    at commit, so other crawls are untouched and a rerun after a failure
    gives the same contents.
    """
    n = partitions or int(idx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in INDEX_COLUMN_NAMES if c in idx.columns] + \
        [c for c in idx.columns if c not in INDEX_COLUMN_NAMES]
    (
        idx.select(*cols)
        .repartitionByRange(n, CRAWL, KEY)
        .sortWithinPartitions(CRAWL, KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(CRAWL)
        .parquet(path)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing what ``path`` held.

    Fields containing the delimiter are quoted, so keys with commas survive.
    """
    df.write.mode("overwrite").option("header", True).csv(path)
