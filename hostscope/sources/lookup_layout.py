"""An index whose files serve lookups by host as well as by rank.

Sorted by host, an index finds one host in one file, but its highest-ranked
hosts are in all files.  Here rows are laid along a Z-order curve over both,
so each file holds a narrow range of keys and a narrow range of ranks, and
either lookup needs about the square root of a crawl's files.  The ranges of
every file are kept in a small table, which readers use to choose files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.schema import CRAWL, KEY

RANK = "hcrank10"
# Steps per dimension, as a power of two.
BITS = 6


def interleaved(*numbers: Column) -> Column:
    """The place on the Z-order curve of points with these coordinates of ``BITS`` bits."""
    bits = [F.shiftleft(F.shiftright(n, b).bitwiseAND(F.lit(1)), b * len(numbers) + k) for b in range(BITS) for k, n in enumerate(numbers)]
    return reduce(Column.bitwiseOR, bits)


def write_for_lookups(idx: DataFrame, root: str, files_per_crawl: int = 64) -> None:
    """Write ``idx`` under ``root``: ``rows`` as crawl partitions, the ranges of its ``files``, and a ``manifest``.

    The manifest is gzipped text with one path per line, relative to ``root``.
    Rows are dealt into steps of equal size by key and by rank, which sampled
    range partitions give without sorting the table as a whole.
    """
    crawls = idx.select(CRAWL).distinct().count()
    by_key = idx.repartitionByRange(1 << BITS, KEY).withColumn("_key_step", F.spark_partition_id())
    # Equal ranks would share one step and with it one task; the key tells them apart.
    by_both = by_key.repartitionByRange(1 << BITS, RANK, KEY).withColumn("_rank_step", F.spark_partition_id())
    place = interleaved(F.col("_key_step"), F.col("_rank_step"))
    (by_both.withColumn("_place", place).repartitionByRange(max(1, files_per_crawl * crawls), CRAWL, "_place")
     .sortWithinPartitions(CRAWL, KEY).drop("_key_step", "_rank_step", "_place").write.partitionBy(CRAWL).parquet(f"{root}/rows"))
    written = idx.sparkSession.read.schema(idx.schema).parquet(f"{root}/rows")
    path = F.concat(F.lit("rows/"), F.substring_index(F.col("_metadata.file_path"), "/rows/", -1))
    ranges = written.groupBy(CRAWL, path.alias("path")).agg(
        F.min(KEY).alias("first_key"), F.max(KEY).alias("last_key"), F.max(RANK).alias("highest"), F.count("*").alias("hosts"))
    ranges.coalesce(1).write.parquet(f"{root}/files")
    (idx.sparkSession.read.parquet(f"{root}/files").select("path").orderBy("path").coalesce(1)
     .write.option("compression", "gzip").text(f"{root}/manifest"))


def read_files(spark: SparkSession, root: str, schema, files: DataFrame) -> DataFrame:
    """The rows of the chosen files, a part of the ``files`` table."""
    paths = [f"{root}/{r.path}" for r in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/rows").parquet(*paths)


def find_host(spark: SparkSession, root: str, schema, key: str) -> DataFrame:
    """All crawls of one host, from the files whose keys span it."""
    files = spark.read.parquet(f"{root}/files").where(F.lit(key).between(F.col("first_key"), F.col("last_key")))
    return read_files(spark, root, schema, files).where(F.col(KEY) == key)


def highest_ranked(spark: SparkSession, root: str, schema, crawl: str, count: int) -> DataFrame:
    """The ``count`` highest-ranked hosts of a crawl, ties to the smaller key.

    A few files with high ranks give a rank that ``count`` hosts reach.  Only
    files that reach it too can hold others.
    """
    files = spark.read.parquet(f"{root}/files").where(F.col(CRAWL) == crawl)
    best = [F.desc(RANK), KEY]
    order, enough, chosen = files.orderBy(F.desc("highest"), "path").select("path", "hosts").toLocalIterator(), 0, []
    for row in order:
        chosen.append(row.path)
        enough += row.hosts
        if enough >= count:
            break
    first = read_files(spark, root, schema, files.where(F.col("path").isin(chosen))).orderBy(*best).limit(count)
    reached = first.agg(F.min(RANK)).first()[0]
    return read_files(spark, root, schema, files.where(F.col("highest") >= F.lit(reached))).orderBy(*best).limit(count)
