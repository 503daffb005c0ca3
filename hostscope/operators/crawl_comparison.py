"""Compare each crawl's index with the crawl before, number by number.

The index is stored once in buckets by host, every bucket sorted by host and
crawl.  A host's rows then lie side by side, so comparing crawls, however
often, shuffles nothing but the final counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostscope.schema import CRAWL, INDEX_COLUMNS, KEY

METRICS = tuple(name for name, dtype in INDEX_COLUMNS if dtype.typeName() != "string")


def store_by_host(idx: DataFrame, location: str, buckets: int | None = None) -> DataFrame:
    """Write ``idx`` to ``location`` in buckets by host, one file each, and read it back as such."""
    spark = idx.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"index_by_host_{uuid.uuid4().hex[:12]}"
    (idx.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY, CRAWL)
     .option("path", location).format("parquet").saveAsTable(name))
    return spark.table(name)


def _value(column: Column) -> Column:
    """The column as a double; NaN and infinite values are no values."""
    x = column.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def compare_crawls(by_host: DataFrame) -> DataFrame:
    """One row per crawl after the first and metric: how many hosts rose and fell, and which changed most.

    ``by_host`` has one row per crawl and host.  Compared are hosts with a
    value in this crawl and in the one just before.
    """
    spark: SparkSession = by_host.sparkSession
    crawls = sorted(r[0] for r in by_host.select(CRAWL).distinct().collect())
    pairs = spark.createDataFrame(list(zip(crawls[1:], crawls)), f"{CRAWL} string, _previous string")
    history = Window.partitionBy(KEY).orderBy(CRAWL)
    values = F.array(*[_value(F.col(m)) for m in METRICS])
    rows = by_host.select(CRAWL, KEY, values.alias("now")).select(
        CRAWL, KEY, "now", F.lag(CRAWL).over(history).alias("_previous"), F.lag("now").over(history).alias("before"))
    # One row per crawl is broadcast.
    both = rows.join(F.broadcast(pairs), [CRAWL, "_previous"], "left_semi").select(
        CRAWL, KEY, F.posexplode(F.arrays_zip("before", "now")).alias("at", "v")).where("v.before is not null and v.now is not null")
    change = F.col("v.now") - F.col("v.before")
    found = both.groupBy(CRAWL, "at").agg(
        F.count("*").alias("hosts"), F.count_if(change > 0).alias("rose"), F.count_if(change < 0).alias("fell"),
        F.sum("v.before").alias("prev_total"), F.sum("v.now").alias("total"),
        F.min(F.when(change != 0, F.struct((-F.abs(change)).alias("size"), F.col(KEY).alias("host"), change.alias("change")))).alias("top"))
    every = pairs.select(CRAWL, F.posexplode(F.array(*map(F.lit, METRICS))).alias("at", "metric"))
    zero = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return every.join(found, [CRAWL, "at"], "left").select(
        CRAWL, "metric", *[zero(c, "long") for c in ("hosts", "rose", "fell")], *[zero(c, "double") for c in ("prev_total", "total")],
        F.col("top.host").alias("top_host"), F.col("top.change").alias("top_change"))
